"""Judge web captures by the URL lists that were in force when they were fetched.

A list is a dated record of changes: an entry is added at one time and may
be removed later. Each entry's changes become validity intervals, and an
as-of join finds for every capture the entries active at its fetch time.

An entry names a domain, which covers its subdomains, with an optional path
prefix after it: ``example.com`` or ``example.com/shop``. Letter case of
domains, a leading ``*.`` and a port don't matter.

Hosts, not captures, are joined with the list: each distinct host is
expanded to its parent domains once and gathers its intervals, so a host
with a third of all captures costs no more than any other. A host's
intervals are as many as the list has changes for its own few domains.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

HOST = r"^(?:[A-Za-z][A-Za-z0-9+.-]*:)?//(?:[^/?#@]*@)?([^/?#:]+)"
PATH = r"^(?:[A-Za-z][A-Za-z0-9+.-]*:)?//[^/?#]*([^?#]*)"


def url_host(url: Column) -> Column:
    """The lower-case host of an absolute URL; null if there is none."""
    return F.nullif(F.lower(F.regexp_extract(url, HOST, 1)), F.lit(""))


def validity_intervals(changes: DataFrame, entry_col: str = "entry", at_col: str = "changed_at",
                       listed_col: str = "listed") -> DataFrame:
    """Rows (domain, path, valid_from, valid_to) from dated changes; ``valid_to`` is exclusive, null while in force.

    ``listed`` tells whether the entry is on the list from then on. If one
    entry has several changes at one time, being listed wins. Changes that
    lack an entry, a time or a direction are left out.
    """
    entry = F.regexp_replace(F.trim(f"`{entry_col}`"), r"^\*\.", "")
    rows = (changes.select(F.lower(F.regexp_extract(entry, r"^([^/:]*)", 1)).alias("domain"),
                           F.regexp_extract(entry, r"^[^/]*(/.*)?$", 1).alias("path"),
                           F.col(f"`{at_col}`").alias("valid_from"), F.col(f"`{listed_col}`").alias("listed"))
            .filter("domain <> '' and valid_from is not null and listed is not null")
            .groupBy("domain", "path", "valid_from").agg(F.bool_or("listed").alias("listed")))
    following = F.lead("valid_from").over(Window.partitionBy("domain", "path").orderBy("valid_from"))
    return rows.withColumn("valid_to", following).filter("listed").drop("listed")


def active_entries(captures: DataFrame, changes: DataFrame, url_col: str = "url", at_col: str = "fetched_at",
                   into: str = "listed_entries") -> DataFrame:
    """Add the sorted array ``into`` of list entries that cover each capture at its fetch time.

    Every capture is returned once. Without a host or a fetch time nothing
    is known to cover it and the array is empty. A column named like
    ``into`` is replaced.
    """
    url, at, kept = F.col(f"`{url_col}`"), F.col(f"`{at_col}`"), [c for c in captures.columns if c != into]
    hosts = captures.select(url_host(url).alias("host")).filter("host is not null").distinct()
    labels = F.split("host", r"\.")
    parents = F.transform(F.sequence(F.lit(1), F.size(labels)),
                          lambda k: F.array_join(F.slice(labels, k, F.size(labels)), "."))
    covering = (hosts.select("host", F.explode(parents).alias("domain"))
                .join(validity_intervals(changes), "domain").groupBy("host")
                .agg(F.collect_list(F.struct("domain", "path", "valid_from", "valid_to")).alias("intervals")))

    path = F.regexp_extract(url, PATH, 1)
    active = F.filter("r.intervals", lambda i: (i["valid_from"] <= at) & (i["valid_to"].isNull() | (at < i["valid_to"]))
                      & path.startswith(i["path"]))
    names = F.array_sort(F.array_distinct(F.transform(active, lambda i: F.concat(i["domain"], i["path"]))))
    return (captures.alias("l").join(covering.alias("r"), url_host(url) == F.col("r.host"), "left")
            .select(*[F.col(f"l.`{c}`") for c in kept],
                    F.coalesce(names, F.array().cast("array<string>")).alias(into)))

"""Shards of near equal bytes by histogram sort: find exact splitters first, move the documents once.

Documents are ordered by a hash of their text, then by a hash of their id.
That mixes sources and languages, and puts equal texts side by side. To cut
the order into equal parts, a histogram counts the exact bytes below evenly
spaced keys. Each cut then lies between two of them; where that is not close
enough, the next histogram counts within that stretch only, and so on until
every cut meets its tolerance. Only these counts reach the driver, at most
``FANOUT`` for each cut still open.

A cut goes between texts where that meets the tolerance, and through a group
of equal texts only where the group is larger. Rows equal in text and id
stay together. Missing text counts one byte, as does every text's end.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from martlet.session import checkpointed, ship_package

KEY_BITS = 64
STEP_BITS = 8
FANOUT = 1 << STEP_BITS

# A cut is a pair of keys; rows with a smaller pair lie before it.
Cut = tuple[int, int]
LOWEST = -(1 << (KEY_BITS - 1))


@dataclass
class _Open:
    """A cut still sought: its target lies ``below`` bytes or more into the order, within one stretch of keys."""

    target: float
    tolerance: float
    below: int = 0
    prefix: int = 0  # leading bits of the key, as a signed number
    group: int | None = None  # the text key whose rows are being divided by id


def _counts(keys: DataFrame, column: str, bits: int, stretches: DataFrame | None) -> dict[int, list[tuple]]:
    """Bytes and key limits for each value of the leading ``bits`` of ``column``, by the stretch it lies in."""
    bucket = F.shiftright(F.col(column), KEY_BITS - bits)
    rows = keys.withColumn("bucket", bucket).withColumn("stretch", F.shiftright("bucket", STEP_BITS))
    by = ["stretch", "bucket"]
    if stretches is not None:
        on = [c for c in stretches.columns]
        rows, by = rows.join(F.broadcast(stretches), on), list(dict.fromkeys([*on, *by]))
    found: dict = {}
    counted = rows.groupBy(*by).agg(F.sum("size").alias("size"), F.min(column).alias("low"), F.max(column).alias("high"))
    for row in counted.collect():
        key = (row["text_key"], row["stretch"]) if "text_key" in by else row["stretch"]
        found.setdefault(key, []).append((row["bucket"], row["size"], row["low"], row["high"]))
    return {key: sorted(buckets) for key, buckets in found.items()}


def find_cuts(keys: DataFrame, targets: list[tuple[float, float]]) -> list[Cut]:
    """The cut for each (bytes below it, tolerance), over rows (text_key, id_key, size)."""
    spark = keys.sparkSession
    cuts: dict[int, Cut] = {}
    open_cuts = {k: _Open(target, tolerance) for k, (target, tolerance) in enumerate(targets)}
    for column in ("text_key", "id_key"):
        bits, held = 0, {}
        while open_cuts:
            bits += STEP_BITS
            stretches = None
            if column == "id_key":
                rows = {(c.group, c.prefix) for c in open_cuts.values()}
                schema = "text_key long" if bits == STEP_BITS else "text_key long, stretch long"
                rows = {r[:1] for r in rows} if bits == STEP_BITS else rows
                stretches = spark.createDataFrame(sorted(rows), schema)
            elif bits > STEP_BITS:
                stretches = spark.createDataFrame(sorted({(c.prefix,) for c in open_cuts.values()}), "stretch long")
            counted = _counts(keys, column, bits, stretches)
            for k, cut in list(open_cuts.items()):
                if bits == STEP_BITS:
                    # The first histogram spans negative and positive keys, which differ in their stretch.
                    buckets = sorted(b for key, found in counted.items() for b in found
                                     if column == "text_key" or key[0] == cut.group)
                else:
                    buckets = counted[(cut.group, cut.prefix) if column == "id_key" else cut.prefix]
                below = cut.below
                for bucket, size, low, high in buckets:
                    if below + size >= cut.target:
                        break
                    below += size
                ends = ((abs(cut.target - below), low), (abs(below + size - cut.target), high + 1))
                error, key = min(ends)
                if error <= cut.tolerance or (low == high and column == "id_key"):
                    key = min(key, -LOWEST - 1)
                    cuts[k] = (key, LOWEST) if column == "text_key" else (cut.group, key)
                    del open_cuts[k]
                else:
                    cut.below, cut.prefix = below, bucket
                    if low == high:
                        # One text is larger than the tolerance: go on by id within it.
                        cut.group, cut.prefix, held[k] = low, 0, cut
                        del open_cuts[k]
        open_cuts = held
    return [cuts[k] for k in range(len(targets))]


def part_of(text_key: Column, id_key: Column, cuts: list[Cut]) -> Column:
    """How many of the sorted ``cuts`` lie at or below a pair of keys."""
    first, second = (np.array([c[i] for c in cuts], dtype=np.int64) for i in (0, 1))

    @F.pandas_udf("int")
    def part(text_key: pd.Series, id_key: pd.Series) -> pd.Series:
        low, high = (np.searchsorted(first, text_key, side) for side in ("left", "right"))
        parts = low.astype(np.int32)
        for start in np.unique(low[low < high]):
            here = (low == start) & (low < high)
            parts[here] += np.searchsorted(second[start:high[here][0]], id_key[here], "right")
        return pd.Series(parts)

    return part(text_key, id_key)


def shard_documents(df: DataFrame, shards: int, id_col: str = "doc_id", text_col: str = "text", into: str = "placed",
                    tolerance: float = 0.005) -> DataFrame:
    """Add the struct ``into`` with ``shard`` and ``slot``, the row's place in its shard, both from 0.

    A column of that name is replaced. Shards differ from equal bytes by at
    most ``tolerance`` of a shard or by one document, whichever is more.
    """
    spark = df.sparkSession
    ship_package(spark)
    text = F.col(f"`{text_col}`")
    text_key = F.xxhash64(F.coalesce(text, F.lit("")))
    id_key = F.xxhash64(F.col(f"`{id_col}`"))
    size = F.coalesce(F.octet_length(text), F.lit(0)).cast("long") + 1
    keys = checkpointed(df.select(text_key.alias("text_key"), id_key.alias("id_key"), size.alias("size")))
    total = keys.agg(F.sum("size")).first()[0] or 0
    # Shards are cut further, so that no task has to hold or sort a whole one.
    parts = max(1, -(-int(spark.conf.get("spark.sql.shuffle.partitions")) // shards))
    count = shards * parts
    targets = [(total * k / count, total / shards * (tolerance if k % parts == 0 else 0.2 / parts))
               for k in range(1, count)]
    cuts = sorted(find_cuts(keys, targets)) if total else []
    sizes = dict(keys.groupBy(part_of(F.col("text_key"), F.col("id_key"), cuts).alias("part")).count().collect())
    before = [sum(sizes.get(p, 0) for p in range(part - part % parts, part)) for part in range(count)]

    part = F.col(f"`{into}`")["part"]
    order = Window.partitionBy(part).orderBy(f"`{into}`")
    keyed = df.withColumn(into, F.struct(part_of(text_key, id_key, cuts).alias("part"), text_key.alias("text_key"),
                                         id_key.alias("id_key")))
    slot = F.row_number().over(order) - 1 + F.get(F.lit(before), part)
    return keyed.withColumn(into, F.struct(F.floor(part / parts).cast("int").alias("shard"),
                                           slot.cast("long").alias("slot")))

"""Readers for the formats raw data lands in.

* CSV exports, aligned by header name: one scan per distinct header.
* JSON documents, either arrays of records or column-oriented documents
  ``{column: {row label: value}}``; labels restart in every file.
* Avro containers with their embedded schema.
* Spreadsheet workbooks: the first sheet of each, decoded on executors.

Every reader returns text or typed columns that ``schemas.conform`` then
casts by name. Missing-value tokens follow the usual CSV conventions.
"""

from __future__ import annotations

import csv
import io
from functools import reduce

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from martlet.session import ship_package

# Text that means "missing" in CSV exports and spreadsheet cells, matched
# exactly and case-sensitively (the empty field is missing too).
MISSING_TOKENS = ["#N/A", "#N/A N/A", "#NA", "-1.#IND", "-1.#QNAN", "-NaN", "-nan", "1.#IND", "1.#QNAN",
                  "<NA>", "N/A", "NA", "NULL", "NaN", "None", "n/a", "nan", "null"]

AVRO_FORMATS = ("avro", "org.apache.spark.sql.avro.AvroFileFormat")


def null_missing_tokens(df: DataFrame, tokens: list[str] | None = None) -> DataFrame:
    """Turn empty strings and missing-value tokens into nulls in every text column."""
    tokens = MISSING_TOKENS if tokens is None else tokens
    out = []
    for field in df.schema.fields:
        c = F.col(f"`{field.name}`")
        if isinstance(field.dataType, T.StringType):
            c = F.when((c == "") | c.isin(tokens), F.lit(None).cast("string")).otherwise(c).alias(field.name)
        out.append(c)
    return df.select(*out)


def list_files(spark: SparkSession, pattern: str) -> list[str]:
    """Paths matching ``pattern``; a pattern that matches nothing raises.

    Listing goes through the binary-file source with only ``path``
    selected, so file contents are not read.
    """
    listed = spark.read.format("binaryFile").load(pattern).select("path")
    paths = sorted(r["path"] for r in listed.collect())
    if not paths:
        raise FileNotFoundError(f"no file matches {pattern}")
    return paths


def _first_lines(batches):
    from pyarrow import fs as pafs

    for pdf in batches:
        heads = []
        for path in pdf["path"]:
            filesystem, inner = pafs.FileSystem.from_uri(path)
            with filesystem.open_input_stream(inner) as stream:
                head = b""
                while b"\n" not in head:
                    chunk = stream.read(4096)
                    if not chunk:
                        break
                    head += chunk
                heads.append(head.split(b"\n", 1)[0].decode("utf-8-sig").rstrip("\r"))
        yield pd.DataFrame({"path": pdf["path"], "header": heads})


def csv_headers(spark: SparkSession, paths: list[str]) -> dict[str, list[str]]:
    """Header row of each file, read by executors (only the first line of each)."""
    ship_package(spark)
    listing = spark.createDataFrame([(p,) for p in paths], "path string")
    rows = listing.mapInPandas(_first_lines, "path string, header string").collect()
    return {r["path"]: r["header"] for r in rows}


def _header_names(line: str) -> list[str]:
    names = next(csv.reader(io.StringIO(line)), [])
    return [name if name != "" else f"_c{i}" for i, name in enumerate(names)]


def read_csv_files(spark: SparkSession, pattern: str, multiline: bool = True,
                   tokens: list[str] | None = None) -> DataFrame:
    """All CSV files matching ``pattern`` as one table of text columns.

    Spark binds CSV columns by position, so files are grouped by their
    header and each group is scanned with that header as its schema; the
    groups are united by column name, a column missing from a group being
    null. Quoted fields may hold commas, doubled quotes and line breaks
    (``multiline`` keeps such records whole; it makes each file one split).
    """
    paths = list_files(spark, pattern)
    groups: dict[tuple[str, ...], list[str]] = {}
    for path, header in csv_headers(spark, paths).items():
        groups.setdefault(tuple(_header_names(header)), []).append(path)
    frames = []
    for names, members in sorted(groups.items()):
        schema = T.StructType([T.StructField(n, T.StringType(), True) for n in names])
        frames.append(spark.read.schema(schema).csv(
            members, header=True, escape='"', multiLine=multiline, enforceSchema=True, mode="FAILFAST"))
    united = reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), frames)
    return null_missing_tokens(united, tokens)


def _is_time_column(name: str) -> bool:
    """Columns whose JSON values are read as dates: *_at, *_time, timestamp*, date, datetime, modified."""
    lowered = name.lower()
    return (lowered.endswith("_at") or lowered.endswith("_time") or lowered.startswith("timestamp")
            or lowered in ("date", "datetime", "modified"))


def json_time_value(text: Column, epoch_unit: str = "ms") -> Column:
    """Epoch numbers (in ``epoch_unit``) or ISO-8601 text to a timestamp without zone."""
    as_int = text.cast("long")
    epoch = {
        "s": F.timestamp_seconds(as_int),
        "ms": F.timestamp_millis(as_int),
        "us": F.timestamp_micros(as_int),
        "ns": F.timestamp_micros(F.floor(text.cast("decimal(38,0)") / 1000).cast("long")),
    }[epoch_unit].cast(T.TimestampNTZType())
    return F.when(text.rlike(r"^-?[0-9]+$"), epoch).otherwise(F.to_timestamp_ntz(text))


def read_json_documents(spark: SparkSession, pattern: str, epoch_unit: str = "ms") -> DataFrame:
    """Every JSON document matching ``pattern`` as one table of text cells.

    A document is either an array of records or a column-oriented object
    ``{column: {row label: value}}``. Both become rows where they are read.
    Only column objects whose columns don't all list the same rows in the same
    order become (document, row, column, value) cells, pivoted to one row per
    (document, row), since sorting cells takes many times the memory of the
    document. A column that a row lacks is null. Values arrive as their JSON
    text (numbers keep their digits, so integers are never widened to floating
    point). Each document must fit in one task. Columns named like times are
    parsed with ``json_time_value``.
    """
    list_files(spark, pattern)
    docs = spark.read.text(pattern, wholetext=True).select(
        F.monotonically_increasing_id().alias("_number"), F.ltrim("value").alias("_doc"))
    records = docs.filter(F.col("_doc").startswith("[")).select(
        F.explode(F.from_json("_doc", "array<map<string,string>>")).alias("_rec"))
    columns = docs.filter(F.col("_doc").startswith("{")).select(
        "_number", F.from_json("_doc", "map<string,map<string,string>>").alias("_columns"))
    labels = F.map_keys(F.get(F.map_values("_columns"), F.lit(0)))
    even = F.coalesce(F.forall(F.map_values("_columns"), lambda cells: F.map_keys(cells) == labels)
                      & (F.size(F.array_distinct(labels)) == F.size(labels)), F.lit(False))
    found = records.select(F.explode(F.map_keys("_rec")).alias("_col"), F.lit(True).alias("_even")).union(
        columns.select(F.explode(F.map_keys("_columns")).alias("_col"), even.alias("_even"))).distinct().collect()
    names = sorted({r["_col"] for r in found})
    wide = records.select(*[F.col("_rec")[n].alias(n) for n in names])
    if names:
        values = [F.coalesce(F.map_values(F.col("_columns")[n]), F.array().cast("array<string>")) for n in names]
        wide = wide.union(columns.select(F.inline(F.when(even, F.arrays_zip(*values))).alias(*names)))
    if not all(r["_even"] for r in found):
        cells = (columns.select("_number", F.explode(F.when(~even, F.col("_columns"))).alias("_col", "_cells"))
                 .select("_number", "_col", F.explode("_cells").alias("_row", "_val")))
        pivoted = cells.groupBy("_number", "_row").pivot("_col", names).agg(F.first("_val"))
        wide = wide.union(pivoted.select(*[F.col(f"`{n}`") for n in names]))
    out = [F.col(f"`{n}`") if not _is_time_column(n) else json_time_value(F.col(f"`{n}`"), epoch_unit).alias(n)
           for n in names]
    return wide.select(*out)


def read_avro(spark: SparkSession, path: str) -> DataFrame:
    """An Avro container (or folder of them) with its embedded schema."""
    last_error: Exception | None = None
    for fmt in AVRO_FORMATS:
        try:
            return spark.read.format(fmt).load(path)
        except Exception as exc:  # the short name needs the external module registered
            last_error = exc
    raise last_error


def write_avro(df: DataFrame, path: str, mode: str = "overwrite") -> None:
    last_error: Exception | None = None
    for fmt in AVRO_FORMATS:
        try:
            df.write.mode(mode).format(fmt).save(path)
            return
        except Exception as exc:
            last_error = exc
    raise last_error


# ---------------------------------------------------------------- workbooks

# Rows of a workbook that are handed from Python to Spark at once.
SHEET_ROWS_AT_ONCE = 10_000


def _cell_text(value) -> str | None:
    """Spreadsheet cell to text: integral numbers without a trailing .0, blanks to null."""
    if value is None:
        return None
    if isinstance(value, float):
        if value != value:
            return None
        return str(int(value)) if value.is_integer() else repr(value)
    if isinstance(value, pd.Timestamp):
        return value.isoformat()
    text = str(value)
    return text if text != "" else None


def decode_first_sheet(content: bytes) -> list[list]:
    """Rows (header first) of a workbook's first sheet.

    Uses ``pandas.read_excel`` when an Excel engine is installed; otherwise
    reads Office Open XML workbooks (.xlsx) with the standard library.
    """
    try:
        frame = pd.read_excel(io.BytesIO(content), sheet_name=0, header=None, dtype=object,
                              keep_default_na=False)
        return frame.where(frame.notna(), None).values.tolist()
    except ImportError:
        from martlet.sources.xlsx import first_sheet_rows

        return first_sheet_rows(content)


def _workbook_rows(decoder):
    def run(batches):
        for pdf in batches:
            for content in pdf["content"]:
                table = decoder(bytes(content))
                if not table:
                    continue
                header = [_cell_text(h) or f"_c{i}" for i, h in enumerate(table[0])]
                places = {name: header.index(name) for name in header}
                for start in range(1, len(table), SHEET_ROWS_AT_ONCE):
                    yield pd.DataFrame({"_cells": [
                        {name: _cell_text(values[i]) if i < len(values) else None for name, i in places.items()}
                        for values in table[start:start + SHEET_ROWS_AT_ONCE]]})
    return run


def read_workbooks(spark: SparkSession, pattern: str, decoder=decode_first_sheet) -> DataFrame:
    """The first sheet of every workbook matching ``pattern``, united by header name.

    Workbooks are decoded on executors (one workbook per call of
    ``decoder``, which returns the sheet's rows, header first), so a task
    needs memory for one workbook's values. Cells arrive as text as written
    (a country may be ``NA``); only empty cells are null.
    """
    ship_package(spark)
    list_files(spark, pattern)
    books = spark.read.format("binaryFile").load(pattern).select("content")
    rows = books.mapInPandas(_workbook_rows(decoder), "_cells map<string,string>")
    names = rows.select(F.explode(F.map_keys("_cells")).alias("_col")).distinct().collect()
    return rows.select(*[F.col("_cells")[name].alias(name) for name in sorted(r["_col"] for r in names)])

"""Field-by-field validation of raw order files, with a quarantine for rejects.

Every line is read as text. A valid line has exactly four fields
(id, customer_id, status, created_at); id and customer_id are empty or a
base-10 integer that fits 64 bits; created_at is empty or a real
ISO-8601 date-time; status is any text; empty means null. Valid lines
are typed as the order table; every other line goes, whole and as read,
to the quarantine with its file and the first failing check, left to
right (``field_count`` first, then the failing column).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from martlet.functions import instant_to_ntz
from martlet.sources.warehouse import Warehouse

ORDER_FIELDS = ["id", "customer_id", "status", "created_at"]
_INTEGER = r"^[+-]?[0-9]+$"
_DATE_TIME = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}[T ][0-9]{2}:[0-9]{2}(:[0-9]{2}([.][0-9]{1,6})?)?"
_OFFSET = r"(Z|[+-][0-9]{2}:[0-9]{2})$"


def _field_count(line):
    """Fields in a CSV line, ignoring delimiters inside quoted text."""
    unquoted = F.regexp_replace(line, r'"[^"]*"', "")
    return F.size(F.split(unquoted, ",", -1))


def _integer_ok(text):
    return text.isNull() | (text.rlike(_INTEGER) & text.try_cast("bigint").isNotNull())


def _time(text):
    """The wall-clock time of a date-time; one with an offset is converted to UTC, anything else is null."""
    local = F.when(text.rlike(_DATE_TIME + "$"), text.try_cast("timestamp_ntz"))
    return F.coalesce(local, F.when(text.rlike(_DATE_TIME + _OFFSET), instant_to_ntz(text.try_cast("timestamp"))))


def _time_ok(text):
    return text.isNull() | _time(text).isNotNull()


def validate_order_lines(lines: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split (file, line) rows into typed valid orders and quarantined lines."""
    schema = ", ".join(f"`{f}` string" for f in ORDER_FIELDS)
    parsed = lines.select(
        "file", "line", _field_count(F.col("line")).alias("_n"),
        F.from_csv(F.col("line"), schema, {"escape": '"', "ignoreLeadingWhiteSpace": "false",
                                           "ignoreTrailingWhiteSpace": "false", "nullValue": ""}).alias("f"))
    fields = {name: F.when(F.col(f"f.{name}") == "", None).otherwise(F.col(f"f.{name}")) for name in ORDER_FIELDS}
    checks = [
        ("field_count", F.col("_n") == len(ORDER_FIELDS)),
        ("id", _integer_ok(fields["id"])),
        ("customer_id", _integer_ok(fields["customer_id"])),
        ("created_at", _time_ok(fields["created_at"])),
    ]
    failing = F.lit(None).cast("string")
    for name, ok in reversed(checks):
        failing = F.when(~ok, F.lit(name)).otherwise(failing)
    checked = parsed.withColumn("failing_column", failing)
    valid = checked.filter(F.col("failing_column").isNull()).select(
        fields["id"].cast("bigint").alias("id"),
        fields["customer_id"].cast("bigint").alias("customer_id"),
        fields["status"].alias("status"),
        _time(fields["created_at"]).alias("created_at"),
    )
    rejected = checked.filter(F.col("failing_column").isNotNull()).select("file", "failing_column", "line")
    return valid, rejected


def read_lines(spark: SparkSession, pattern: str, header: bool = False) -> DataFrame:
    """Every line of the matching text files with its file name; a header line per file is dropped."""
    lines = spark.read.text(pattern).select(F.col("_metadata.file_path").alias("file"), F.col("value").alias("line"))
    if header:
        lines = lines.filter(F.col("line") != ",".join(ORDER_FIELDS))
    return lines


def validate_order_files(spark: SparkSession, pattern: str, warehouse: Warehouse | None = None,
                         quarantine: str = "order_quarantine", header: bool = False) -> DataFrame:
    """Load valid order rows; write rejected lines to table ``quarantine``."""
    valid, rejected = validate_order_lines(read_lines(spark, pattern, header))
    (warehouse or Warehouse(spark)).replace(rejected, quarantine)
    return valid

"""Required columns of every raw and modelled table.

Schemas are declared, never inferred: each reader casts the required
columns by name to these types and keeps any extra column in place, since
extra columns take part in whole-row cleaning and flow into the fact.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

LONG = T.LongType()
TEXT = T.StringType()
MONEY = T.DecimalType(18, 2)
TIME = T.TimestampNTZType()
FLAG = T.BooleanType()


def _struct(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(name, kind, True) for name, kind in fields])


# Warehouse table name -> required columns, in the order the source writes them.
RAW_SCHEMAS: dict[str, T.StructType] = {
    "order": _struct(("id", LONG), ("customer_id", LONG), ("status", TEXT), ("created_at", TIME)),
    "order_item": _struct(
        ("id", LONG), ("order_id", LONG), ("product_id", LONG), ("amount", LONG), ("coupon_id", LONG)
    ),
    "product": _struct(
        ("id", LONG), ("name", TEXT), ("price", MONEY), ("category_id", LONG), ("supplier_id", LONG)
    ),
    "product_category": _struct(("id", LONG), ("name", TEXT)),
    "supplier": _struct(("id", LONG), ("name", TEXT), ("country", TEXT)),
    "coupons": _struct(("id", LONG), ("discount_percent", LONG)),
    "customers": _struct(("id", LONG), ("name", TEXT)),
    "login_attempts": _struct(("id", LONG), ("customer_id", LONG), ("succeeded", FLAG), ("attempted_at", TIME)),
    "activities": _struct(("action_type", TEXT), ("timestamp", TIME), ("person_id", LONG)),
}

RAW_TABLES = ("order", "order_item", "product", "product_category", "supplier", "coupons", "customers",
              "login_attempts")


def conform(df: DataFrame, schema: T.StructType, strict: bool = True) -> DataFrame:
    """Cast the required columns by name; keep extra columns where they are.

    A required column that is missing raises when ``strict``; otherwise it
    is added as a typed null (the behaviour of a union of files where one
    file lacks a column).
    """
    present = set(df.columns)
    missing = [f.name for f in schema.fields if f.name not in present]
    if missing and strict:
        raise ValueError(f"missing required columns {missing}; found {df.columns}")
    wanted = {f.name: f.dataType for f in schema.fields}
    exprs = []
    for name in df.columns:
        kind = wanted.get(name)
        if kind is None or df.schema[name].dataType == kind:
            exprs.append(F.col(f"`{name}`"))
        else:
            exprs.append(F.col(f"`{name}`").cast(kind).alias(name))
    exprs.extend(F.lit(None).cast(wanted[name]).alias(name) for name in missing)
    return df.select(*exprs)


def empty_frame(spark, table: str) -> DataFrame:
    """An empty DataFrame with a raw table's schema."""
    return spark.createDataFrame([], RAW_SCHEMAS[table])

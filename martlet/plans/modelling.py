"""The order-line fact and the seven marts of the modelling run.

Every raw table passes through the standard cleaning step first. "Lines"
are clean orders joined to clean order lines; each mart then joins only
the dimensions it needs, so the marts cover different sets of lines (an
inner join drops its own orphans). The names and figures below are those
the warehouse has always published, including two that mislead:

* ``sales_trend_analysis.average_order_value`` is the mean of
  ``order_id * amount`` over lines: not a money figure.
* ``sales_trend_analysis.number_of_orders`` and
  ``customer_purchase_behavior.avg_order_value`` are per line, not per
  order; ``customer_order_status.status`` is a line count.

Corrected figures live beside these under new names (see ``analytics``).
A null in any column removes a row before any join, so lines without a
coupon are in no mart.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.window import Window

from martlet.functions import (
    WIDE_INT,
    as_double,
    col,
    growth_rate,
    line_revenue,
    month_end_timestamp,
    month_label,
    month_start,
)
from martlet.operators.cleaning import clean
from martlet.operators.joins import BROADCAST_ROW_LIMIT, bounded_broadcast, merge


# Rows that a task joins when orders stay whole, so that its memory doesn't grow with the tables.
ROWS_PER_PART = 500_000


def clean_dimension(tables, name: str) -> DataFrame:
    """A cleaned dimension, broadcast when its raw rows and bytes prove it small."""
    return bounded_broadcast(clean(tables[name]), tables.bound(name),
                             tables.byte_bound(name, BROADCAST_ROW_LIMIT))


def order_lines(orders: DataFrame, items: DataFrame) -> DataFrame:
    """Clean orders joined to their clean lines on ``id = order_id``."""
    return merge(clean(orders), clean(items), "id", "order_id")


def lines_of(tables) -> DataFrame:
    return order_lines(tables["order"], tables["order_item"])


def with_product(lines: DataFrame, product: DataFrame) -> DataFrame:
    return merge(lines, product, "product_id", "id", ("", "_product"))


def order_fact(lines: DataFrame, product: DataFrame, coupons: DataFrame) -> DataFrame:
    """Lines with every product and coupon column; the discount is carried, not applied.

    Inputs are clean and every column is kept, so the result holds no
    repeated row and needs no further cleaning.
    """
    fact = with_product(lines, product)
    return merge(fact, coupons, "coupon_id", "id", ("", "_coupons"))


def fact_of(tables) -> DataFrame:
    return order_fact(lines_of(tables), clean_dimension(tables, "product"), clean_dimension(tables, "coupons"))


def fact_by_order(tables) -> DataFrame:
    """The rows of ``fact_of``, in parts that hold orders whole and about ``ROWS_PER_PART`` raw rows each.

    For figures that count or sum within orders. Those are grouped by the
    task that joins an order's lines, so Spark never splits its part, and a
    part of the usual size would fill several tables in memory at once.
    """
    orders, items = tables["order"], tables["order_item"]
    rows = tables.bound("order") + tables.bound("order_item")
    parts = max(orders.sparkSession.sparkContext.defaultParallelism, -(-rows // ROWS_PER_PART))
    lines = merge(clean(orders).repartition(parts, "id"), clean(items).repartition(parts, "order_id"), "id", "order_id")
    return order_fact(lines, clean_dimension(tables, "product"), clean_dimension(tables, "coupons"))


def sales_by_country(lines: DataFrame, product: DataFrame, supplier: DataFrame) -> DataFrame:
    """Units per supplier country, largest first; countries compare exactly."""
    joined = merge(with_product(lines, product), supplier, "supplier_id", "id", ("", "_supplier"))
    return (joined.groupBy("country").agg(F.sum("amount").alias("amount"))
            .orderBy(F.desc("amount"), F.asc("country")))


def with_category(lines: DataFrame, product: DataFrame, category: DataFrame) -> DataFrame:
    """Lines joined to product then category; the category name becomes ``name_category``."""
    return merge(with_product(lines, product), category, "category_id", "id", ("", "_category"))


def sales_by_category(lines: DataFrame, product: DataFrame, category: DataFrame) -> DataFrame:
    """Units per category name, largest first; names compare exactly."""
    joined = with_category(lines, product, category)
    return (joined.groupBy("name_category").agg(F.sum("amount").alias("amount"))
            .orderBy(F.desc("amount"), F.asc("name_category")))


def monthly_sales(lines: DataFrame) -> DataFrame:
    """Units per calendar month of order time; months without lines have no row."""
    return (lines.groupBy(month_label("created_at").alias("order_month"))
            .agg(F.sum("amount").alias("amount"))
            .orderBy("order_month"))


def month_spine(monthly: DataFrame, month_col: str = "month") -> DataFrame:
    """Every month start from the first to the last month of ``monthly``.

    ``monthly`` has one row per month, so the spine is as small as the
    number of months in the span; it never grows with the row count.
    """
    bounds = monthly.agg(F.min(month_col).alias("lo"), F.max(month_col).alias("hi"))
    return bounds.select(F.explode(F.sequence("lo", "hi", F.expr("INTERVAL 1 MONTH"))).alias(month_col))


def sales_trend_analysis(fact: DataFrame) -> DataFrame:
    """Gap-filled monthly metrics and month-over-month unit growth.

    Months are labelled by their last day at midnight. Empty months get
    total_sales 0, total_revenue 0.0, number_of_orders 0 and a null
    average_order_value.
    """
    monthly = fact.groupBy(month_start("created_at").alias("month")).agg(
        F.sum("amount").alias("total_sales"),
        F.sum(line_revenue()).alias("revenue"),
        F.sum(col("order_id").cast(WIDE_INT) * col("amount")).alias("id_amount"),
        F.count(F.lit(1)).alias("number_of_orders"),
    )
    filled = month_spine(monthly).join(monthly, "month", "left")
    total_sales = F.coalesce(col("total_sales"), F.lit(0).cast(T.LongType()))
    ordered = Window.orderBy("month")
    return (filled.select(
        month_end_timestamp(col("month")).alias("created_at"),
        total_sales.alias("total_sales"),
        F.coalesce(as_double(col("revenue")), F.lit(0.0)).alias("total_revenue"),
        (as_double(col("id_amount")) / as_double(col("number_of_orders"))).alias("average_order_value"),
        F.coalesce(col("number_of_orders"), F.lit(0).cast(T.LongType())).alias("number_of_orders"),
        growth_rate(total_sales, F.lag(total_sales).over(ordered)).alias("growth_rate"),
    ).orderBy("created_at"))


def product_sales_performance(fact: DataFrame) -> DataFrame:
    """Units and distinct orders per product name (products sharing a name merge)."""
    return (fact.groupBy("name").agg(
        F.sum("amount").alias("total_sales"),
        F.count_distinct("order_id").alias("total_orders"),
    ).orderBy("name"))


def most_popular_product(performance: DataFrame) -> DataFrame:
    """The name with the most units; ties go to the smallest name."""
    return performance.orderBy(F.desc("total_sales"), F.asc("name")).limit(1)


def least_popular_product(performance: DataFrame) -> DataFrame:
    """The name with the fewest units among names that sold; ties to the smallest name."""
    return performance.orderBy(F.asc("total_sales"), F.asc("name")).limit(1)


def customer_purchase_behavior(fact: DataFrame) -> DataFrame:
    """Distinct orders, mean line value and total spend per customer id.

    The discount is not applied; the mean is per line. Customer ids
    unknown to the customers table appear.
    """
    revenue = line_revenue()
    return (fact.groupBy("customer_id").agg(
        F.count_distinct("order_id").alias("purchase_count"),
        F.sum(revenue).alias("spend"),
        F.count(revenue).alias("n"),
    ).select(
        "customer_id",
        "purchase_count",
        (as_double(col("spend")) / as_double(col("n"))).alias("avg_order_value"),
        as_double(col("spend")).alias("total_spending"),
    ).orderBy("customer_id"))


def customer_order_status(lines: DataFrame, product: DataFrame, customers: DataFrame) -> DataFrame:
    """Latest order time and joined line count per known customer.

    A true join, not an existence test: a customer id with two clean rows
    counts each line twice. ``status`` holds the line count.
    """
    joined = merge(with_product(lines, product), customers, "customer_id", "id", ("", "_customers"))
    return (joined.select("customer_id", "status", "created_at")
            .groupBy("customer_id")
            .agg(F.max("created_at").alias("created_at"), F.count("status").alias("status"))
            .orderBy(F.desc("created_at"), F.asc("customer_id")))


# Mart name -> function of a table set. The fact-based marts take the fact
# from the same set, so a refresh can hand them the stored fact instead.
def mart_builders():
    return {
        "sales_by_country": lambda t, fact: sales_by_country(
            lines_of(t), clean_dimension(t, "product"), clean_dimension(t, "supplier")),
        "sales_by_category": lambda t, fact: sales_by_category(
            lines_of(t), clean_dimension(t, "product"), clean_dimension(t, "product_category")),
        "monthly_sales": lambda t, fact: monthly_sales(lines_of(t)),
        "sales_trend_analysis": lambda t, fact: sales_trend_analysis(fact),
        "product_sales_performance": lambda t, fact: product_sales_performance(fact),
        "customer_purchase_behavior": lambda t, fact: customer_purchase_behavior(fact),
        "customer_order_status": lambda t, fact: customer_order_status(
            lines_of(t), clean_dimension(t, "product"), clean_dimension(t, "customers")),
    }

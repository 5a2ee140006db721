"""Structured Streaming jobs over folders where raw files keep landing.

Every job reads its folders as file streams and records its progress in
a checkpoint folder given by the caller (on shared storage in a
cluster). Stopping a job at any point and starting it again with the
same checkpoint resumes from the last committed batch:

* Landing files into a table uses the file sink, which commits each
  batch's files in its own log; readers of the folder see committed
  batches only, so no file is loaded twice or skipped.
* Jobs that merge into the fact or its aggregates run each micro-batch
  through ``foreachBatch`` with the idempotent merge of
  ``plans.incremental``; a batch replayed after a stop changes nothing.

Late rows need no special handling in the fact jobs: a line joins its
order whenever both have arrived, in either order, however late.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from martlet.plans import modelling as m
from martlet.plans.incremental import CustomerTotals, FactState, FailureWindows, MonthlyTotals, add_batch
from martlet.schemas import RAW_SCHEMAS
from martlet.sources.warehouse import Warehouse
from martlet.session import checkpointed

ISO_MICROS = "yyyy-MM-dd'T'HH:mm:ss.SSSSSS"


def file_stream(spark: SparkSession, path: str, fmt: str, schema: T.StructType,
                max_files: int | None = None) -> DataFrame:
    reader = spark.readStream.schema(schema).format(fmt).option("timestampNTZFormat", ISO_MICROS)
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    return reader.load(path)


def _start(writer, checkpoint: str, once: bool):
    writer = writer.option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if once else writer.trigger(processingTime="1 second")
    return writer.start()


# ---------------------------------------------------------------- landing files into a table


def land_files(spark: SparkSession, source: str, fmt: str, schema: T.StructType, warehouse: Warehouse,
               table: str, checkpoint: str, once: bool = True, max_files: int | None = None):
    """Append every file landing in ``source`` to the folder of ``table``, exactly once.

    Returns the started query and the table folder; with ``once`` the
    query stops by itself after processing what has landed. Repeats
    inside files are kept: nothing is cleaned on load. ``table`` is a view
    over the folder; it shows committed batches only.
    """
    path = f"{warehouse.root}/{table}/stream"
    if not warehouse.exists(table):
        # An empty first version gives the view a schema before any batch commits.
        spark.createDataFrame([], schema).write.mode("ignore").parquet(path)
        warehouse.expose(table, path)
    rows = file_stream(spark, source, fmt, schema, max_files)
    query = _start(rows.writeStream.format("parquet").option("path", path), checkpoint, once)
    return query, path


# ---------------------------------------------------------------- order and line streams


def order_and_line_stream(spark: SparkSession, orders_src: str, items_src: str, fmt: str = "parquet",
                          max_files: int | None = None) -> DataFrame:
    """Both streams as one, each row tagged with its side."""
    o_schema, i_schema = RAW_SCHEMAS["order"], RAW_SCHEMAS["order_item"]
    orders = file_stream(spark, orders_src, fmt, o_schema, max_files)
    items = file_stream(spark, items_src, fmt, i_schema, max_files)
    return orders.select(F.struct(*orders.columns).alias("o"), F.lit(None).cast(i_schema).alias("i")).unionByName(
        items.select(F.lit(None).cast(o_schema).alias("o"), F.struct(*items.columns).alias("i")))


def _split(batch: DataFrame) -> tuple[DataFrame, DataFrame]:
    return (batch.filter(F.col("o").isNotNull()).select("o.*"),
            batch.filter(F.col("i").isNotNull()).select("i.*"))


def stream_order_fact(spark: SparkSession, orders_src: str, items_src: str, tables, warehouse: Warehouse,
                      checkpoint: str, once: bool = True, max_files: int | None = None):
    """Keep ``order_fact2`` equal to the fact over every order and line that has arrived."""
    product = checkpointed(m.clean_dimension(tables, "product"))
    coupons = checkpointed(m.clean_dimension(tables, "coupons"))
    state = FactState(warehouse)
    state.ensure(product, coupons)

    def each_batch(batch: DataFrame, batch_id: int) -> None:
        orders, items = _split(checkpointed(batch))
        state.merge_batch(orders, items, product, coupons, batch_id)

    stream = order_and_line_stream(spark, orders_src, items_src, max_files=max_files)
    return _start(stream.writeStream.foreachBatch(each_batch), checkpoint, once)


def customer_behavior_tables(warehouse: Warehouse, product: DataFrame,
                             coupons: DataFrame) -> tuple[FactState, CustomerTotals]:
    """What ``stream_customer_purchase_behavior`` keeps, ready to read and to add batches to."""
    state = FactState(warehouse, fact="cpb_fact", orders="cpb_orders", items="cpb_items")
    state.ensure(product, coupons)
    totals = CustomerTotals(warehouse)
    totals.ensure()
    return state, totals


def monthly_sales_tables(warehouse: Warehouse) -> tuple[FactState, MonthlyTotals]:
    """What ``stream_monthly_sales`` keeps, ready to read and to add batches to."""
    state = FactState(warehouse, fact="monthly_sales_lines", orders="monthly_sales_orders",
                      items="monthly_sales_items", with_dimensions=False)
    state.ensure(None, None)
    monthly = MonthlyTotals(warehouse)
    monthly.ensure()
    return state, monthly


def stream_customer_purchase_behavior(spark: SparkSession, orders_src: str, items_src: str, tables,
                                      warehouse: Warehouse, checkpoint: str, once: bool = True,
                                      max_files: int | None = None):
    """Keep ``customer_purchase_behavior`` current from each batch's new fact rows.

    The fact is merged as in ``stream_order_fact``; the customer totals
    then take the batch's deltas (see ``plans.incremental.CustomerTotals``),
    so each batch reads only its own order ranges.
    """
    product = checkpointed(m.clean_dimension(tables, "product"))
    coupons = checkpointed(m.clean_dimension(tables, "coupons"))
    state, totals = customer_behavior_tables(warehouse, product, coupons)

    def each_batch(batch: DataFrame, batch_id: int) -> None:
        add_batch(state, totals, *_split(checkpointed(batch)), product, coupons, batch_id)

    stream = order_and_line_stream(spark, orders_src, items_src, max_files=max_files)
    return _start(stream.writeStream.foreachBatch(each_batch), checkpoint, once), totals


def stream_monthly_sales(spark: SparkSession, orders_src: str, items_src: str, warehouse: Warehouse,
                         checkpoint: str, once: bool = True, max_files: int | None = None):
    """Keep monthly unit sales current; a late line updates its own month.

    Clean orders and lines are merged into lines as in ``stream_order_fact``
    (no product join); the monthly totals then add the batch's new lines
    (see ``plans.incremental.MonthlyTotals``).
    """
    state, monthly = monthly_sales_tables(warehouse)

    def each_batch(batch: DataFrame, batch_id: int) -> None:
        add_batch(state, monthly, *_split(checkpointed(batch)), None, None, batch_id)

    stream = order_and_line_stream(spark, orders_src, items_src, max_files=max_files)
    return _start(stream.writeStream.foreachBatch(each_batch), checkpoint, once), monthly


# ---------------------------------------------------------------- windowed failures


def stream_login_failure_windows(spark: SparkSession, source: str, warehouse: Warehouse, checkpoint: str,
                                 once: bool = True, max_files: int | None = None,
                                 table: str = "login_failure_windows"):
    """Failed sign-ins per customer per 10-minute window, current after every batch.

    Rows are cleaned as a table is (an exact repeat counts once, a row with
    a null is dropped). A sign-in reaches its window however late it
    arrives. Windows are aligned to whole hours.
    """
    windows = FailureWindows(warehouse, table)
    windows.ensure()
    rows = file_stream(spark, source, "json", RAW_SCHEMAS["login_attempts"], max_files)
    query = _start(rows.writeStream.foreachBatch(lambda batch, _: windows.merge_batch(batch)), checkpoint, once)
    return query, windows

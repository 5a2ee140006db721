"""Analytical marts beyond the modelling run.

Each function takes cleaned inputs (lines, the fact, or joined lines) and
returns a DataFrame; the ``run_*`` functions at the end load a landed
folder and compose them. Money is summed exactly as decimals and
converted to double only at the end. New figures get new names; the
modelling marts keep their historical definitions.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.window import Window

from martlet.functions import as_double, col, hash_unit_interval, line_revenue, month_label, month_start
from martlet.operators.cleaning import clean
from martlet.operators.cooccurrence import pair_counts
from martlet.operators.joins import measured_broadcast, merge
from martlet.operators.segments import kmeans_fixed_point, standardise
from martlet.operators.series import fill_gaps, trailing_sum, with_growth
from martlet.operators.similarity import best_new_items, cosine_similarity
from martlet.plans import modelling as m
from martlet.sources.tables import RawTables
from martlet.session import checkpointed

# ---------------------------------------------------------------- over lines


def daily_sales_gap_filled(lines: DataFrame) -> DataFrame:
    """Units and line counts per calendar day, empty days filled with zeros."""
    daily = lines.groupBy(F.to_date("created_at").alias("day")).agg(
        F.sum("amount").alias("total_sales"), F.count(F.lit(1)).alias("number_of_lines"))
    zero = F.lit(0).cast(T.LongType())
    return fill_gaps(daily, "day", "INTERVAL 1 DAY", {"total_sales": zero, "number_of_lines": zero}).orderBy("day")


def rolling_30_day_units(daily: DataFrame, days: int = 30) -> DataFrame:
    """Units per day and the total of the trailing ``days`` calendar days."""
    return trailing_sum(daily.select("day", "total_sales"), "total_sales", "day", days, "units_30d").orderBy("day")


def approx_top_products(lines: DataFrame, share: float = 0.0075) -> DataFrame:
    """Products holding at least ``share`` of all units, with their units.

    One pass over the lines: units per product are summed map-side (partial
    aggregation keeps one counter per product per task, and the catalogue
    bounds the products) and checkpointed; the grand total is summed from
    those sums and compared as a scalar. Counting is
    exact, which is within any error bound a heavy-hitter sketch would
    give; the threshold sits between the must-report and must-not-report
    shares (1% and 0.5% of units).
    """
    units = lines.groupBy("product_id").agg(F.sum("amount").alias("units_estimate"))
    units = checkpointed(units)
    total = units.agg(F.sum("units_estimate")).first()[0] or 0
    return (units.filter(F.col("units_estimate") >= F.lit(share) * F.lit(total))
            .orderBy(F.desc("units_estimate"), "product_id"))


def sample_rows(df: DataFrame, fraction: float, seed: int) -> DataFrame:
    """Keep each row independently with probability ``fraction``.

    The draw hashes the seed with the row's values, so the same seed and
    rows give the same sample at any partitioning and on any rerun.
    Rows must be distinct (clean tables are).
    """
    draw = hash_unit_interval(seed, *[col(c) for c in df.columns])
    return df.filter(draw < F.lit(fraction))


# ---------------------------------------------------------------- over the fact


def approx_distinct_customers_by_month(fact: DataFrame, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate of distinct customers per month (relative sd ``rsd``)."""
    return (fact.groupBy(month_label("created_at").alias("order_month"))
            .agg(F.approx_count_distinct("customer_id", rsd).cast(T.LongType()).alias("customers_estimate"))
            .orderBy("order_month"))


def coupon_usage(fact: DataFrame) -> DataFrame:
    """Lines, orders, units, gross revenue and granted discount per coupon."""
    rev = line_revenue()
    return (fact.groupBy(col("id_coupons").alias("coupon_id"), "discount_percent").agg(
        F.count(F.lit(1)).alias("lines"),
        F.count_distinct("order_id").alias("orders"),
        F.sum("amount").alias("units"),
        F.sum(rev).alias("_gross"),
        F.sum(rev * col("discount_percent")).alias("_disc100"),
    ).select(
        "coupon_id", "discount_percent", "lines", "orders", "units",
        as_double(col("_gross")).alias("gross_revenue"),
        as_double(col("_disc100").cast(T.DecimalType(38, 2)) / F.lit(100)).alias("discount_value"),
    ).orderBy("coupon_id"))


def customer_lifetime_summary(fact: DataFrame) -> DataFrame:
    """First and last order, orders, lines, units, revenue and active months per customer id.

    Months are gathered as a set, which the time span bounds. That leaves one
    distinct count, so the fact is read once and no row of it is expanded.
    """
    return fact.groupBy("customer_id").agg(
        F.min("created_at").alias("first_order_at"),
        F.max("created_at").alias("last_order_at"),
        F.count_distinct("order_id").alias("orders"),
        F.count(F.lit(1)).alias("lines"),
        F.sum("amount").alias("units"),
        as_double(F.sum(line_revenue())).alias("revenue"),
        F.size(F.collect_set(month_label("created_at"))).cast(T.LongType()).alias("active_months"),
    ).orderBy("customer_id")


def customer_rfm(fact: DataFrame, as_of: dt.date | None = None) -> DataFrame:
    """Recency (days to ``as_of``), frequency and monetary value per customer id.

    ``as_of`` defaults to the day after the latest order date in the fact.
    """
    per = fact.groupBy("customer_id").agg(
        F.max(F.to_date("created_at")).alias("_last"),
        F.count_distinct("order_id").alias("frequency"),
        as_double(F.sum(line_revenue())).alias("monetary"),
    )
    if as_of is None:
        per = checkpointed(per)
        latest = per.agg(F.max("_last")).first()[0]
        as_of = latest + dt.timedelta(days=1) if latest is not None else dt.date.today()
    return (per.select("customer_id",
                       F.datediff(F.lit(as_of).cast(T.DateType()), "_last").cast(T.IntegerType()).alias("recency_days"),
                       "frequency", "monetary")
            .orderBy("customer_id"))


def cohort_retention(fact: DataFrame) -> DataFrame:
    """Share of each first-order month's customers active in each later month.

    One pass over the fact: distinct (customer, month) pairs, the cohort
    as the minimum month per customer (a window over at most one row per
    month of the span), then counts per (cohort, month); the cohort size
    is the count at month 0.
    """
    active = fact.select("customer_id", month_start("created_at").alias("month")).distinct()
    with_cohort = active.withColumn("cohort", F.min("month").over(Window.partitionBy("customer_id")))
    counts = with_cohort.groupBy("cohort", "month").agg(F.count(F.lit(1)).alias("active_customers"))
    size = F.max(F.when(col("month") == col("cohort"), col("active_customers"))).over(Window.partitionBy("cohort"))
    return (counts.withColumn("cohort_size", size).select(
        F.date_format("cohort", "yyyy-MM").alias("cohort_month"),
        F.months_between("month", "cohort").cast(T.IntegerType()).alias("months_since"),
        "active_customers", "cohort_size",
        (as_double(col("active_customers")) / as_double(col("cohort_size"))).alias("retention"),
    ).orderBy("cohort_month", "months_since"))


def order_totals(fact: DataFrame) -> DataFrame:
    """Lines, units, revenue and distinct products per (order, customer, time)."""
    return fact.groupBy("order_id", "customer_id", "created_at").agg(
        F.count(F.lit(1)).alias("line_count"),
        F.sum("amount").alias("units"),
        as_double(F.sum(line_revenue())).alias("revenue"),
        F.count_distinct("product_id").alias("distinct_products"),
    )


def order_size_distribution(fact: DataFrame) -> DataFrame:
    """How many orders have each number of fact rows."""
    sizes = fact.groupBy("order_id").agg(F.count(F.lit(1)).alias("line_count"))
    return sizes.groupBy("line_count").agg(F.count(F.lit(1)).alias("orders")).orderBy("line_count")


def revenue_per_order_by_month(fact: DataFrame) -> DataFrame:
    """Distinct orders, revenue and true revenue per order for each month."""
    return (fact.groupBy(month_label("created_at").alias("order_month")).agg(
        F.count_distinct("order_id").alias("number_of_orders"),
        as_double(F.sum(line_revenue())).alias("total_revenue"),
    ).withColumn("revenue_per_order", col("total_revenue") / as_double(col("number_of_orders")))
        .orderBy("order_month"))


def net_revenue_by_month(fact: DataFrame) -> DataFrame:
    """Gross revenue, revenue net of coupon discounts, and their difference, per month."""
    rev = line_revenue()
    agg = fact.groupBy(month_label("created_at").alias("order_month")).agg(
        F.sum(rev).alias("_gross"),
        F.sum(rev * (F.lit(100) - col("discount_percent"))).alias("_net100"),
    )
    net = col("_net100").cast(T.DecimalType(38, 2)) / F.lit(100)
    return agg.select(
        "order_month",
        as_double(col("_gross")).alias("gross_revenue"),
        as_double(net).alias("net_revenue"),
        as_double(col("_gross") - net).alias("discount_value"),
    ).orderBy("order_month")


def top_customers_by_spending(fact: DataFrame, n: int = 100) -> DataFrame:
    """The ``n`` customers with the highest exact spend; ties to the smaller id.

    A top-n over a distributed sort: each task keeps its own best ``n``
    before the final merge, so no task sees all customers.
    """
    spend = fact.groupBy("customer_id").agg(
        F.sum(line_revenue()).alias("_spend"), F.count_distinct("order_id").alias("purchase_count"))
    top = spend.orderBy(F.desc("_spend"), F.asc("customer_id")).limit(n)
    ranked = Window.orderBy(F.desc("_spend"), F.asc("customer_id"))
    return top.select(F.row_number().over(ranked).cast(T.IntegerType()).alias("rank"), "customer_id",
                      as_double(col("_spend")).alias("total_spending"), "purchase_count")


def customer_segments(behaviour: DataFrame, k: int = 4, seed: int = 7) -> DataFrame:
    """Segment customers by standardised purchase count and spending with k-means."""
    features = ["purchase_count", "total_spending"]
    points = standardise(behaviour.select("customer_id", *features), features)
    segmented, _ = kmeans_fixed_point(points, features, k, seed)
    return segmented.select("customer_id", col("segment").cast(T.IntegerType()).alias("segment"))


def customer_order_status_by_status(lines: DataFrame, product: DataFrame, customers: DataFrame) -> DataFrame:
    """Joined lines per known customer and order status, where ``customer_order_status`` has one count for all.

    Statuses compare exactly. A customer id with two clean rows counts each
    line twice, as in that mart.
    """
    joined = merge(m.with_product(lines, product), customers, "customer_id", "id", ("", "_customers"))
    return (joined.groupBy("customer_id", "status").agg(F.count(F.lit(1)).alias("number_of_lines"))
            .orderBy("customer_id", "status"))


def product_copurchase_pairs(fact: DataFrame) -> DataFrame:
    """Pairs of product names bought in the same order and how many orders hold both."""
    pairs = pair_counts(fact, "order_id", "name")
    return pairs.select(col("item_a").alias("product_a"), col("item_b").alias("product_b"),
                        col("baskets").alias("orders")).orderBy(F.desc("orders"), "product_a", "product_b")


def product_recommendations(fact: DataFrame, most: int = 10) -> DataFrame:
    """Up to ``most`` product names per customer, not bought yet, that best match what they bought.

    Names get numbers in their own order, since some are thousands of
    characters long and equal scores rank by name.
    """
    names = checkpointed(fact.select("name").distinct().orderBy("name")
                         .withColumn("item", F.monotonically_increasing_id()))
    numbered = measured_broadcast(names, names.count())
    bought = checkpointed(fact.select("customer_id", "order_id", "name").join(numbered, "name").drop("name"))
    best = best_new_items(bought, "customer_id", "item", cosine_similarity(bought, "order_id", "item"), most)
    return best.join(numbered, "item").select("customer_id", "rank", "name", "score").orderBy("customer_id", "rank")


def frequent_product_sets(fact: DataFrame, min_support: float = 0.01) -> DataFrame:
    """Every set of product names in at least ``min_support`` of orders (parallel FP-growth).

    Baskets are the distinct names per order; FP-growth mines frequent sets
    from conditional pattern bases without enumerating all subsets of each
    basket.
    """
    from pyspark.ml.fpm import FPGrowth

    baskets = checkpointed(fact.groupBy("order_id").agg(F.array_sort(F.collect_set("name")).alias("items")))
    n = baskets.count()
    if n == 0:
        return fact.sparkSession.createDataFrame([], "items array<string>, orders bigint, support double")
    # Mine slightly below the threshold and apply the exact test afterwards.
    model = FPGrowth(itemsCol="items", minSupport=max(min_support - 1e-9, 0.0), minConfidence=1.0).fit(baskets)
    sets = model.freqItemsets
    return (sets.filter(col("freq") >= F.lit(min_support) * F.lit(n)).select(
        F.array_sort("items").alias("items"),
        col("freq").cast(T.LongType()).alias("orders"),
        (col("freq") / F.lit(float(n))).alias("support"),
    ).orderBy(F.desc("orders"), "items"))


def monthly_units_forecast(trend: DataFrame, horizon: int = 6, season: int = 12) -> DataFrame:
    """Forecast units for the ``horizon`` months after the trend's last month.

    Model: least-squares linear trend over the gap-filled monthly units
    plus, from two full seasons on, a seasonal index per calendar month (mean
    residual for that month of year), fitted with aggregates over the monthly
    series; only the handful of fitted parameters reach the driver. The
    interval is +/- two standard errors, with the fitted parameters taken off
    the number of months. One or two months give their mean and its spread.
    Months without sales stay in the fit as zeros, as they are real zero
    months.
    """
    monthly = checkpointed(trend.select(F.to_date("created_at").alias("month_end"), "total_sales").withColumn(
        "x", (F.year("month_end") * 12 + F.month("month_end")).cast("double")))
    y = col("total_sales").cast("double")
    fit = monthly.agg(F.avg("x").alias("mx"), F.avg(y).alias("my"), F.covar_pop("x", y).alias("cxy"),
                      F.var_pop("x").alias("vx"), F.max("x").alias("last_x"), F.count("x").alias("months")).first()
    spark = trend.sparkSession
    schema = "order_month string, months_ahead int, units_forecast double, units_low double, units_high double"
    if fit["last_x"] is None:
        return spark.createDataFrame([], schema)
    slope = fit["cxy"] / fit["vx"] if fit["months"] > 2 else 0.0
    seasons = fit["months"] >= 2 * season
    base = F.lit(fit["my"]) + F.lit(slope) * (col("x") - F.lit(fit["mx"]))
    moy = F.pmod(col("x").cast("long") - 1, F.lit(season))
    fitted = monthly.withColumn("resid", y - base).withColumn("moy", moy)
    seasonal = {r["moy"]: r["s"] for r in fitted.groupBy("moy").agg(F.avg("resid").alias("s")).collect()} if seasons else {}
    season_of = F.element_at(F.create_map(*[F.lit(v) for kv in seasonal.items() for v in kv]), moy) \
        if seasonal else F.lit(0.0)
    missed = fitted.agg(F.sum((col("resid") - F.coalesce(season_of, F.lit(0.0))) ** 2)).first()[0]
    parameters = (2 if fit["months"] > 2 else 1) + (season - 1 if seasons else 0)
    sd = (missed / max(1, fit["months"] - parameters)) ** 0.5
    ahead = spark.range(1, horizon + 1).select(col("id").cast("int").alias("h")).withColumn(
        "x", F.lit(fit["last_x"]) + col("h"))
    units = base + F.coalesce(season_of, F.lit(0.0))
    year = F.floor((col("x") - 1) / 12).cast("int")
    month = (F.pmod(col("x").cast("long") - 1, F.lit(12)) + 1).cast("int")
    return ahead.select(
        F.date_format(F.make_date(year, month, F.lit(1)), "yyyy-MM").alias("order_month"),
        col("h").alias("months_ahead"),
        F.greatest(units, F.lit(0.0)).alias("units_forecast"),
        F.greatest(units - F.lit(2 * sd), F.lit(0.0)).alias("units_low"),
        (units + F.lit(2 * sd)).alias("units_high"),
    ).orderBy("months_ahead")


# ---------------------------------------------------------------- joined lines


def category_lines(tables) -> DataFrame:
    """The matching lines of ``sales_by_category``, with ``name_category``."""
    return m.with_category(m.lines_of(tables), m.clean_dimension(tables, "product"),
                           m.clean_dimension(tables, "product_category"))


def country_lines(tables) -> DataFrame:
    """The matching lines of ``sales_by_country``, with supplier columns."""
    return merge(m.with_product(m.lines_of(tables), m.clean_dimension(tables, "product")),
                 m.clean_dimension(tables, "supplier"), "supplier_id", "id", ("", "_supplier"))


def monthly_sales_by(joined: DataFrame, dimension: str) -> DataFrame:
    """Units and revenue per (month, ``dimension``)."""
    return (joined.groupBy(month_label("created_at").alias("order_month"), dimension).agg(
        F.sum("amount").alias("amount"), as_double(F.sum(line_revenue())).alias("revenue"))
        .orderBy("order_month", dimension))


def category_growth_rates(joined: DataFrame) -> DataFrame:
    """Month-over-month unit growth per category, each from its first to last month."""
    monthly = joined.groupBy("name_category", month_start("created_at").alias("month")).agg(
        F.sum("amount").alias("total_sales"))
    filled = fill_gaps(monthly, "month", "INTERVAL 1 MONTH", {"total_sales": F.lit(0).cast(T.LongType())},
                       keys=["name_category"])
    grown = with_growth(filled, "total_sales", "month", keys=["name_category"])
    return grown.select("name_category", F.date_format("month", "yyyy-MM").alias("order_month"),
                        "total_sales", "growth_rate").orderBy("name_category", "order_month")


def category_year_pivot(joined: DataFrame) -> DataFrame:
    """Units per category with one column per calendar year (``y2022``, ...).

    The lines are summed first; the years are then found, and turned into
    columns, from that short table.
    """
    years = F.concat(F.lit("y"), F.year("created_at").cast("string"))
    yearly = checkpointed(joined.groupBy("name_category", years.alias("_year")).agg(F.sum("amount").alias("amount")))
    return yearly.groupBy("name_category").pivot("_year").agg(F.sum("amount")).orderBy("name_category")


def top_products_per_category(joined: DataFrame, n: int = 3) -> DataFrame:
    """The ``n`` best-selling product names per category; ties to the smaller name."""
    per = joined.groupBy("name_category", "name").agg(F.sum("amount").alias("amount"))
    w = Window.partitionBy("name_category").orderBy(F.desc("amount"), F.asc("name"))
    return (per.withColumn("rank", F.row_number().over(w).cast(T.IntegerType()))
            .filter(col("rank") <= n).select("name_category", "rank", "name", "amount")
            .orderBy("name_category", "rank"))


def approx_line_revenue_quantiles(joined: DataFrame, accuracy: int = 1000) -> DataFrame:
    """Approximate p50, p90 and p99 of line revenue per category (rank error 1/accuracy)."""
    rev = as_double(line_revenue())
    q = F.percentile_approx(rev, [0.5, 0.9, 0.99], accuracy)
    return (joined.groupBy("name_category").agg(q.alias("_q")).select(
        "name_category", col("_q")[0].alias("p50"), col("_q")[1].alias("p90"), col("_q")[2].alias("p99"))
        .orderBy("name_category"))


def supplier_revenue(joined: DataFrame) -> DataFrame:
    """Units, revenue and share of its country's revenue per supplier."""
    per = joined.groupBy(col("id_supplier").alias("supplier_id"), col("name_supplier").alias("supplier_name"),
                         "country").agg(F.sum("amount").alias("amount"), F.sum(line_revenue()).alias("_rev"))
    total = F.sum("_rev").over(Window.partitionBy("country"))
    share = F.when(total != 0, as_double(col("_rev")) / as_double(total))
    return per.select("supplier_id", "supplier_name", "country", "amount",
                      as_double(col("_rev")).alias("revenue"), share.alias("revenue_share")).orderBy("supplier_id")


def sales_cube_country_category(tables) -> DataFrame:
    """Units by country and category with every subtotal and the grand total, each summed from the pairs' units."""
    joined = merge(country_lines(tables), m.clean_dimension(tables, "product_category"),
                   "category_id", "id", ("", "_category"))
    pairs = joined.groupBy("country", "name_category").agg(F.sum("amount").alias("amount"))
    return (pairs.cube("country", "name_category").agg(F.sum("amount").alias("amount"))
            .orderBy(F.asc_nulls_last("country"), F.asc_nulls_last("name_category")))


# ---------------------------------------------------------------- over clean orders and customers


def order_status_by_month(orders: DataFrame) -> DataFrame:
    """Clean orders per (month, status); status compares exactly."""
    return (clean(orders).groupBy(month_label("created_at").alias("order_month"), "status")
            .agg(F.count(F.lit(1)).alias("orders")).orderBy("order_month", "status"))


def customers_without_orders(customers: DataFrame, orders: DataFrame) -> DataFrame:
    """Clean customer rows whose id has no clean order.

    The order side is reduced to distinct customer ids first, which
    removes the skew of a customer with very many orders before the
    anti-join shuffles.
    """
    buyers = clean(orders).select(col("customer_id").alias("_cid")).distinct()
    return clean(customers).join(buyers, col("id") == col("_cid"), "left_anti")


def products_never_sold(product: DataFrame, lines: DataFrame) -> DataFrame:
    """Clean product rows whose id is on no clean line."""
    sold = lines.select(col("product_id").alias("_pid")).distinct()
    return clean(product).join(sold, col("id") == col("_pid"), "left_anti")


def order_lateness_histogram(orders: DataFrame, block: int = 1 << 16) -> DataFrame:
    """Orders per whole day of lateness behind earlier-arrived orders.

    A row's lateness is the latest ``created_at`` among rows with a smaller
    id minus its own (0 when negative or first). The running maximum is
    computed in two levels: within blocks of ``block`` consecutive ids, and
    across blocks from one summary row per block, so no task holds the
    whole table. Copies of a row are counted first and weigh in at the end,
    so a row repeated many times adds one row to its block.
    """
    rows = (orders.filter(col("id").isNotNull() & col("created_at").isNotNull())
            .groupBy("id", "created_at").agg(F.count(F.lit(1)).alias("_copies"))  # copies collapse map-side
            .withColumn("_b", F.floor(col("id") / block)))
    per_block = rows.groupBy("_b").agg(F.max("created_at").alias("_bmax"))
    earlier_blocks = Window.orderBy("_b").rowsBetween(Window.unboundedPreceding, -1)
    carry = per_block.select("_b", F.max("_bmax").over(earlier_blocks).alias("_carry"))
    within = Window.partitionBy("_b").orderBy("id").rangeBetween(Window.unboundedPreceding, -1)
    prior = (rows.withColumn("_in", F.max("created_at").over(within))
             .join(carry, "_b")
             .withColumn("_prev", F.greatest(col("_in"), col("_carry"))))
    micros = F.timestamp_diff("MICROSECOND", col("created_at"), col("_prev"))
    late = F.when(col("_prev").isNull() | (micros <= 0), F.lit(0)).otherwise(F.floor(micros / 86_400_000_000))
    return (prior.select(late.cast(T.LongType()).alias("lateness_days"), "_copies")
            .groupBy("lateness_days").agg(F.sum("_copies").cast(T.LongType()).alias("orders"))
            .orderBy("lateness_days"))


# ---------------------------------------------------------------- runners over a landed folder


def _t(spark: SparkSession, folder: str) -> RawTables:
    return RawTables(spark, folder)


def run_daily_sales_gap_filled(spark, folder):
    return daily_sales_gap_filled(m.lines_of(_t(spark, folder)))


def run_rolling_30_day_units(spark, folder):
    return rolling_30_day_units(daily_sales_gap_filled(m.lines_of(_t(spark, folder))))


def run_approx_top_products(spark, folder):
    return approx_top_products(m.lines_of(_t(spark, folder)))


def run_sample_order_lines(spark, folder, fraction: float = 0.01, seed: int = 42):
    return sample_rows(clean(_t(spark, folder)["order_item"]), fraction, seed)


def run_approx_distinct_customers_by_month(spark, folder):
    return approx_distinct_customers_by_month(m.fact_of(_t(spark, folder)))


def run_coupon_usage(spark, folder):
    return coupon_usage(m.fact_by_order(_t(spark, folder)))


def run_customer_lifetime_summary(spark, folder):
    return customer_lifetime_summary(m.fact_by_order(_t(spark, folder)))


def run_customer_rfm(spark, folder, as_of: dt.date | None = None):
    return customer_rfm(m.fact_by_order(_t(spark, folder)), as_of)


def run_cohort_retention(spark, folder):
    return cohort_retention(m.fact_of(_t(spark, folder)))


def run_order_totals(spark, folder):
    return order_totals(m.fact_by_order(_t(spark, folder)))


def run_order_size_distribution(spark, folder):
    return order_size_distribution(m.fact_by_order(_t(spark, folder)))


def run_revenue_per_order_by_month(spark, folder):
    return revenue_per_order_by_month(m.fact_by_order(_t(spark, folder)))


def run_net_revenue_by_month(spark, folder):
    return net_revenue_by_month(m.fact_of(_t(spark, folder)))


def run_top_customers_by_spending(spark, folder):
    return top_customers_by_spending(m.fact_by_order(_t(spark, folder)))


def run_customer_segments(spark, folder):
    return customer_segments(m.customer_purchase_behavior(m.fact_by_order(_t(spark, folder))))


def run_customer_order_status_by_status(spark, folder):
    t = _t(spark, folder)
    return customer_order_status_by_status(m.lines_of(t), m.clean_dimension(t, "product"),
                                           m.clean_dimension(t, "customers"))


def run_product_copurchase_pairs(spark, folder):
    return product_copurchase_pairs(m.fact_of(_t(spark, folder)))


def run_product_recommendations(spark, folder):
    return product_recommendations(m.fact_of(_t(spark, folder)))


def run_frequent_product_sets(spark, folder, min_support: float = 0.01):
    return frequent_product_sets(m.fact_of(_t(spark, folder)), min_support)


def run_monthly_units_forecast(spark, folder, horizon: int = 6):
    return monthly_units_forecast(m.sales_trend_analysis(m.fact_of(_t(spark, folder))), horizon)


def run_monthly_sales_by_category(spark, folder):
    return monthly_sales_by(category_lines(_t(spark, folder)), "name_category")


def run_monthly_sales_by_country(spark, folder):
    return monthly_sales_by(country_lines(_t(spark, folder)), "country")


def run_category_growth_rates(spark, folder):
    return category_growth_rates(category_lines(_t(spark, folder)))


def run_category_year_pivot(spark, folder):
    return category_year_pivot(category_lines(_t(spark, folder)))


def run_top_products_per_category(spark, folder):
    return top_products_per_category(category_lines(_t(spark, folder)))


def run_approx_line_revenue_quantiles(spark, folder):
    return approx_line_revenue_quantiles(category_lines(_t(spark, folder)))


def run_supplier_revenue(spark, folder):
    return supplier_revenue(country_lines(_t(spark, folder)))


def run_sales_cube_country_category(spark, folder):
    return sales_cube_country_category(_t(spark, folder))


def run_order_status_by_month(spark, folder):
    return order_status_by_month(_t(spark, folder)["order"])


def run_customers_without_orders(spark, folder):
    t = _t(spark, folder)
    return customers_without_orders(t["customers"], t["order"])


def run_products_never_sold(spark, folder):
    t = _t(spark, folder)
    return products_never_sold(t["product"], m.lines_of(t))


def run_order_lateness_histogram(spark, folder):
    return order_lateness_histogram(_t(spark, folder)["order"])

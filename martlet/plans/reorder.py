"""The chance that a customer orders again soon, learnt from how earlier customers did.

What a customer did up to some date says how likely another order is in the
time after it. The model learns that at several earlier dates, whose outcomes
are known by the date it predicts from, so nothing later than that date can
reach a prediction.
"""

from __future__ import annotations

import logging
from datetime import datetime, timedelta

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from martlet.operators.cleaning import clean
from martlet.session import checkpointed
from martlet.sources.tables import RawTables

log = logging.getLogger(__name__)

# Earlier dates to learn from, each a horizon before the next.
PAST_DATES = 4
FEATURES = ("orders", "recent", "latest", "quiet", "known", "pace")


def _at(moment: datetime) -> Column:
    return F.lit(moment.isoformat(sep=" ")).cast("timestamp_ntz")


def _histories(orders: DataFrame, dates: list[datetime], horizon: timedelta) -> DataFrame:
    """One row per customer and date with an order by then: ``FEATURES``, and whether one follows within ``horizon``."""
    days = horizon.total_seconds() / 86400
    dated = orders.select("customer_id", "created_at", F.explode(F.array(*map(_at, dates))).alias("date"))
    age = F.timestamp_diff("SECOND", F.col("created_at"), F.col("date")) / 86400
    before = F.col("created_at") <= F.col("date")

    def orders_within(horizons: int) -> Column:
        return F.log1p(F.count(F.when(before & (age < horizons * days), 1)))

    first, last = F.max(F.when(before, age)), F.min(F.when(before, age))
    every = F.count(F.when(before, 1))
    return (dated.filter(age > -days).groupBy("date", "customer_id").agg(
        F.log1p(every).alias("orders"), orders_within(4).alias("recent"), orders_within(1).alias("latest"),
        F.log1p(last).alias("quiet"), F.log1p(first).alias("known"), F.log(every / (first + days)).alias("pace"),
        F.max(F.when(before, 0.0).otherwise(1.0)).alias("label")).filter("quiet is not null"))


def reorder_probabilities(orders: DataFrame, cutoff: datetime, horizon: timedelta) -> DataFrame:
    """Rows (customer_id, reorder_probability) for customers with an order by ``cutoff``; later orders play no part.

    ``orders`` is clean. Where the past has no outcome to learn from, or only
    one kind, everyone gets the share seen so far.
    """
    known = checkpointed(orders.filter(F.col("created_at") <= _at(cutoff)).select("customer_id", "created_at"))
    now = _histories(known, [cutoff], horizon)
    past = checkpointed(_histories(known, [cutoff - k * horizon for k in range(1, PAST_DATES + 1)], horizon))
    seen, again = past.agg(F.count("label"), F.coalesce(F.sum("label"), F.lit(0.0))).first()
    if again in (0, seen):
        return now.select("customer_id", F.lit((again + 1) / (seen + 2)).alias("reorder_probability"))
    assembler = VectorAssembler(inputCols=list(FEATURES), outputCol="features")
    model = LogisticRegression(regParam=1e-4).fit(assembler.transform(past))
    chance = vector_to_array("probability")[1]
    return model.transform(assembler.transform(now)).select(
        "customer_id", F.least(F.greatest(chance, F.lit(1e-6)), F.lit(1 - 1e-6)).alias("reorder_probability"))


def log_loss(predicted: DataFrame, orders: DataFrame, cutoff: datetime) -> Row:
    """Mean log loss against the orders after ``cutoff``: of the predictions, and of the true share for everyone."""
    later = orders.filter(F.col("created_at") > _at(cutoff)).select("customer_id").distinct()
    judged = predicted.join(later.withColumn("again", F.lit(True)), "customer_id", "left")
    chance, again = F.col("reorder_probability"), F.col("again").isNotNull()
    share = F.avg(again.cast("double"))
    constant = -(share * F.log(share) + (1 - share) * F.log(1 - share))
    return judged.agg(F.avg(-F.log(F.when(again, chance).otherwise(1 - chance))).alias("predicted"),
                      F.coalesce(constant, F.lit(0.0)).alias("constant")).first()


def customer_reorder_prediction(orders: DataFrame, days: int = 90) -> DataFrame:
    """Each customer's chance of another order within the last ``days`` of the data, judged by what came."""
    orders, horizon = clean(orders), timedelta(days=days)
    latest = orders.agg(F.max("created_at")).first()[0]
    cutoff = (latest or datetime(1970, 1, 1)) - horizon
    predicted = checkpointed(reorder_probabilities(orders, cutoff, horizon))
    losses = log_loss(predicted, orders, cutoff)
    log.info("log loss after %s: %s, with the true share for everyone: %s", cutoff, losses.predicted, losses.constant)
    return predicted


def run_customer_reorder_prediction(spark, folder):
    return customer_reorder_prediction(RawTables(spark, folder)["order"])

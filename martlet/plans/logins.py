"""Sign-in analytics over clean login attempts."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from martlet.functions import as_double, col
from martlet.operators.asof import latest_event_at_or_before
from martlet.operators.cleaning import clean
from martlet.operators.streaks import failures_before_successes, longest_failure_streaks
from martlet.sources.tables import RawTables


def login_summary_by_customer(logins: DataFrame) -> DataFrame:
    """Attempts, successes, failures, first and last attempt and success rate per customer id."""
    return (clean(logins).groupBy("customer_id").agg(
        F.count(F.lit(1)).alias("attempts"),
        F.count(F.when(col("succeeded"), 1)).alias("successes"),
        F.count(F.when(~col("succeeded"), 1)).alias("failures"),
        F.min("attempted_at").alias("first_attempt_at"),
        F.max("attempted_at").alias("last_attempt_at"),
    ).withColumn("success_rate", as_double(col("successes")) / as_double(col("attempts")))
        .orderBy("customer_id"))


def login_attempts_daily(logins: DataFrame) -> DataFrame:
    """Attempts, failures and distinct customers per calendar day."""
    return (clean(logins).groupBy(F.to_date("attempted_at").alias("day")).agg(
        F.count(F.lit(1)).alias("attempts"),
        F.count(F.when(~col("succeeded"), 1)).alias("failures"),
        F.count_distinct("customer_id").alias("distinct_customers"),
    ).orderBy("day"))


def login_failure_streaks(logins: DataFrame) -> DataFrame:
    """Longest run of consecutive failed sign-ins per customer and when it began."""
    return longest_failure_streaks(clean(logins), "customer_id", "attempted_at", "id", "succeeded") \
        .orderBy("customer_id")


def orders_with_last_login(orders: DataFrame, logins: DataFrame) -> DataFrame:
    """Each clean order with the customer's last successful sign-in at or before it."""
    probes = clean(orders).select(col("id").alias("order_id"), "customer_id", "created_at", "status")
    successes = clean(logins).filter(col("succeeded"))
    matched = latest_event_at_or_before(probes, "customer_id", "created_at",
                                        successes, "customer_id", "attempted_at", "id")
    return matched.select("order_id", "customer_id", "created_at", "status",
                          col("_event_tie").cast(T.LongType()).alias("login_id"),
                          col("_event_ts").alias("last_login_at"))


def orders_after_suspicious_login(orders: DataFrame, logins: DataFrame, min_failures: int = 5,
                                  days: int = 30) -> DataFrame:
    """Clean orders placed within ``days`` after a sign-in that looks like a break-in.

    A sign-in is suspicious when it succeeded directly after at least
    ``min_failures`` failed ones. Each order is shown with the latest such
    sign-in of its customer, for review.
    """
    probes = clean(orders).select(col("id").alias("order_id"), "customer_id", "created_at", "status")
    suspicious = (failures_before_successes(clean(logins), "customer_id", "attempted_at", "id", "succeeded")
                  .filter(col("failures") >= min_failures)
                  .withColumn("sign_in", F.struct("id", "failures")))
    matched = latest_event_at_or_before(probes, "customer_id", "created_at",
                                        suspicious, "customer_id", "attempted_at", "sign_in")
    within = col("created_at") <= F.timestamp_add("DAY", F.lit(days), col("_event_ts"))
    return matched.filter(within).select(
        "order_id", "customer_id", "created_at", "status", col("_event_tie")["id"].alias("login_id"),
        col("_event_ts").alias("signed_in_at"), col("_event_tie")["failures"].alias("failures"))


def run_login_summary_by_customer(spark, folder):
    return login_summary_by_customer(RawTables(spark, folder)["login_attempts"])


def run_login_attempts_daily(spark, folder):
    return login_attempts_daily(RawTables(spark, folder)["login_attempts"])


def run_login_failure_streaks(spark, folder):
    return login_failure_streaks(RawTables(spark, folder)["login_attempts"])


def run_orders_with_last_login(spark, folder):
    t = RawTables(spark, folder)
    return orders_with_last_login(t["order"], t["login_attempts"])


def run_orders_after_suspicious_login(spark, folder):
    t = RawTables(spark, folder)
    return orders_after_suspicious_login(t["order"], t["login_attempts"])

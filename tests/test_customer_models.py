"""Recommendations against their reference SQL, reordering by its log loss, and runs of failed sign-ins."""

from __future__ import annotations

import datetime as dt
import random

import pytest
from pyspark.sql import functions as F

from martlet.operators.cleaning import clean
from martlet.operators.similarity import best_new_items
from martlet.operators.streaks import failures_before_successes
from martlet.plans import analytics, reorder
from martlet.sources.tables import read_raw
from tests.conftest import data_dir, oracle_rows, sql_text


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_recommendations_match_reference_sql(spark, scale):
    folder = data_dir(scale)
    got = [tuple(r) for r in analytics.run_product_recommendations(spark, folder).collect()]
    want = sorted(oracle_rows(folder, sql_text("product_recommendations"))[1])
    assert [r[:2] for r in got] == [r[:2] for r in want] and got
    assert all(abs(a[3] - b[3]) <= 1e-9 * b[3] for a, b in zip(got, want))
    # Names with nearly equal scores may swap places.
    swapped = [(a, b) for a, b in zip(got, want) if a[2] != b[2]]
    near = {}
    for customer, _, name, score in want:
        near.setdefault(customer, []).append((score, name))
    last = {customer: min(names)[0] for customer, names in near.items()}
    assert all(any(n == a[2] and abs(s - a[3]) <= 1e-9 * s for s, n in near[a[0]]) or a[3] <= last[a[0]] * (1 + 1e-9)
               for a, _ in swapped)


def test_owners_of_very_many_items_are_split_without_a_change(spark, monkeypatch):
    rng = random.Random(1)
    owned = spark.createDataFrame([(o, i) for o in range(3) for i in range(40) if rng.random() < 0.6], "o long, i long")
    alike = spark.createDataFrame([(a, b, rng.random()) for a in range(40) for b in range(40) if a != b and rng.random() < 0.3],
                                  "item long, other long, similarity double")
    whole = best_new_items(owned, "o", "i", alike, 5).orderBy("o", "rank").collect()
    monkeypatch.setattr("martlet.operators.similarity.ITEMS_AT_ONCE", 3)
    split = best_new_items(owned, "o", "i", alike, 5).orderBy("o", "rank").collect()
    assert [r[:3] for r in whole] == [r[:3] for r in split] and len(whole) == 15


def test_similarities_in_several_parts_give_each_owner_the_best_of_all(spark, monkeypatch):
    rng = random.Random(2)
    owned = {o: {i for i in range(60) if rng.random() < 0.2} for o in range(20)}
    alike = {(a, b): rng.random() for a in range(60) for b in range(60) if a != b and rng.random() < 0.4}
    monkeypatch.setattr("martlet.operators.similarity.SIMILAR_AT_ONCE", 200)
    got = best_new_items(spark.createDataFrame([(o, i) for o, items in owned.items() for i in items], "o long, i long"),
                         "o", "i", spark.createDataFrame([(*k, v) for k, v in alike.items()],
                                                         "item long, other long, similarity double"), 5).collect()
    want = {}
    for o, items in owned.items():
        scores = sorted((-sum(alike.get((a, b), 0) for a in items), b) for b in range(60) if b not in items)
        want |= {(o, k + 1): (b, pytest.approx(-s)) for k, (s, b) in enumerate(scores[:5]) if s < 0}
    assert {(r["o"], r["rank"]): (r["i"], r["score"]) for r in got} == want


def test_reordering_is_predicted_better_than_by_the_true_share(spark):
    orders, horizon = clean(read_raw(spark, data_dir("sf0.01"), "order")), dt.timedelta(days=90)
    cutoff = orders.agg(F.max("created_at")).first()[0] - horizon
    predicted = reorder.reorder_probabilities(orders, cutoff, horizon)
    losses = reorder.log_loss(predicted, orders, cutoff)
    assert losses.predicted < losses.constant
    assert predicted.filter("reorder_probability <= 0 or reorder_probability >= 1").count() == 0
    # Other orders after the cutoff change nothing.
    other = orders.filter(F.col("created_at") <= F.lit(str(cutoff)).cast("timestamp_ntz"))
    assert sorted(reorder.reorder_probabilities(other, cutoff, horizon).collect()) == sorted(predicted.collect())


def test_without_outcomes_everyone_gets_the_same_chance(spark):
    """One order each, too late to learn from; made up for the test."""
    orders = spark.createDataFrame([(i, i, "done", dt.datetime(2024, 1, 1)) for i in range(5)],
                                   "id long, customer_id long, status string, created_at timestamp_ntz")
    got = reorder.reorder_probabilities(orders, dt.datetime(2024, 1, 2), dt.timedelta(days=90)).collect()
    assert len(got) == 5 and {r.reorder_probability for r in got} == {0.5}
    assert reorder.customer_reorder_prediction(orders.limit(0)).count() == 0


def test_runs_of_failures_equal_a_plain_count(spark):
    """Sign-ins with equal times, days without success and runs over several midnights; made up for the test."""
    rng = random.Random(3)
    start = dt.datetime(2024, 1, 1)
    events = [(i, k, rng.random() < 0.25, start + dt.timedelta(hours=rng.randrange(200)))
              for k in range(6) for i in range(100 * k, 100 * k + 80)]
    want, run = {}, {}
    for i, k, ok, at in sorted(events, key=lambda e: (e[3], e[0])):
        if ok:
            want[i] = run.get(k, 0)
        run[k] = 0 if ok else run.get(k, 0) + 1
    df = spark.createDataFrame(events, "id long, customer_id long, succeeded boolean, attempted_at timestamp_ntz")
    got = failures_before_successes(df, "customer_id", "attempted_at", "id", "succeeded")
    assert got.columns == [*df.columns, "failures"]
    assert {r.id: r.failures for r in got.collect()} == want and max(want.values()) > 8

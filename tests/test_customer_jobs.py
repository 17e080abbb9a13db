"""Customer segments against plain k-means from many starts, over made-up customers."""

import numpy as np

from landfall.plans import customer_jobs as C
from landfall.schemas import RETAIL_LANDED


def _scaled(rows):
    x = np.array([[np.log1p(r.recency_days), np.log(r.orders), np.log1p(r.spend)] for r in rows])
    deviation = x.std(axis=0)
    return (x - x.mean(axis=0)) / np.where(deviation > 0, deviation, 1)


def _lowest_cost(x, k, rng):
    best = np.inf
    for _ in range(60):
        centres = x[rng.choice(len(x), k, replace=False)]
        for _ in range(60):
            near = ((x[:, None] - centres) ** 2).sum(axis=2).argmin(axis=1)
            centres = np.array([x[near == i].mean(axis=0) if (near == i).any() else centres[i] for i in range(k)])
        best = min(best, ((x - centres[near]) ** 2).sum())
    return best


def test_segments_are_close_to_the_best(spark):
    rng = np.random.default_rng(2)
    rows = [(f"c{i}", int(rng.integers(0, 300)), int(rng.integers(1, 40)), float(rng.lognormal(4, 2))) for i in range(400)]
    found = C.segment_customers(spark.createDataFrame(rows, "customer_id string, recency_days long, orders long, spend double"), 5).collect()
    x, segment = _scaled(found), np.array([r.segment for r in found])
    means = np.array([x[segment == i].mean(axis=0) for i in range(1, 6)])
    distance = np.sqrt(((x[:, None] - means) ** 2).sum(axis=2))
    own = distance[np.arange(len(x)), segment - 1]
    assert len(found) == 400 and (own <= 1.01 * distance.min(axis=1) + 1e-9).all() and (own ** 2).sum() <= 1.1 * _lowest_cost(x, 5, rng)
    spend = [np.mean([r.spend for r in found if r.segment == i]) for i in range(1, 6)]
    assert spend == sorted(spend, reverse=True)


def test_few_or_no_customers(spark):
    schema = "customer_id string, recency_days long, orders long, spend double"
    rows = [("a", 1, 2, 5.0), ("b", 1, 2, 5.0), ("c", 1, 2, 50.0)]
    assert {r.customer_id: r.segment for r in C.segment_customers(spark.createDataFrame(rows, schema), 5).collect()} == {"a": 2, "b": 2, "c": 1}
    assert C.segment_customers(spark.createDataFrame([], schema), 5).count() == 0


def test_measures(spark):
    day = C.DAY_MS
    rows = [("1", "a", None, 2, 5 * day + 9, 1.5, "x", "UK"), ("1", "b", None, 1, 5 * day, 1.0, "x", "UK"), ("2", "a", None, 1, 9 * day, 1.0, "y", "UK")]
    found = {r.customer_id: tuple(r)[1:] for r in C.customer_measures(spark.createDataFrame(rows, RETAIL_LANDED)).collect()}
    assert found == {"x": (3, 1, 4.0), "y": (0, 1, 1.0)}


def test_few_customers_take_few_tasks(spark):
    """Each task reports to the driver in every step of the clustering."""
    customers = spark.range(0, 200, 1, 40).selectExpr("CAST(id AS string) AS customer_id", "id % 50 AS recency_days", "1 + id % 7 AS orders", "CAST(id * id AS double) AS spend")
    assert C.segment_customers(customers, 3).rdd.getNumPartitions() == 1

"""Customers grouped by how recently, how often and for how much they bought."""

from __future__ import annotations

import logging

from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import DataFrame, SparkSession, functions as F

from landfall.plans.sales_jobs import DAY_MS, committed_lines

log = logging.getLogger(__name__)

MEASURES = ("recency_days", "orders", "spend")
#: Starts that are tried; the best one counts.
STARTS = 8
#: Customers in a task of the clustering. Each task reports to the driver in every step of every start.
TASK_CUSTOMERS = 250_000


def customer_measures(lines: DataFrame) -> DataFrame:
    """Days since each customer's last purchase, their orders and what they spent."""
    newest = lines.agg(F.max("invoiceDate").alias("newest"))  # one row
    own = lines.groupBy("customerId").agg(F.max("invoiceDate").alias("last"), F.sum(F.col("quantity") * F.col("unitPrice")).alias("spend"))
    orders = lines.select("customerId", "invoiceNo").distinct().groupBy("customerId").agg(F.count("*").alias("orders"))
    return (own.join(orders, "customerId").join(F.broadcast(newest))
            .select(F.col("customerId").alias("customer_id"), F.floor((F.col("newest") - F.col("last")) / DAY_MS).alias("recency_days"), "orders", "spend"))


def segment_customers(customers: DataFrame, segments: int) -> DataFrame:
    """``customers`` with ``segment``: 1 for those who spend most on average, and so on.

    The measures count by their logarithms, scaled to the same spread. Distinct points are
    clustered by k-means from several starts, each run until no centre moves; with fewer
    distinct points than segments, each point is a segment. The size and means of each
    segment are logged."""
    logs = [F.log(1 + F.col("recency_days")), F.log("orders"), F.log(1 + F.col("spend"))]
    *spread, count = customers.agg(*(f(x) for x in logs for f in (F.avg, F.stddev_pop)), F.count("*")).first()
    if spread[0] is None:
        return customers.withColumn("segment", F.lit(1))
    scaled = [(x - mean) / deviation if deviation else F.lit(0.0) for x, mean, deviation in zip(logs, spread[::2], spread[1::2])]
    names = [f"x{i}" for i in range(len(scaled))]
    placed = customers.select("*", *(x.alias(n) for x, n in zip(scaled, names))).repartition(-(-count // TASK_CUSTOMERS))
    points = VectorAssembler(inputCols=names, outputCol="point").transform(placed).cache()
    if points.select(*names).distinct().limit(segments + 1).count() <= segments:
        grouped = points.withColumn("group", F.xxhash64(*names))
    else:
        models = [KMeans(k=segments, seed=seed, maxIter=300, tol=1e-9, featuresCol="point", predictionCol="group").fit(points) for seed in range(STARTS)]
        grouped = min(models, key=lambda m: m.summary.trainingCost).transform(points)
    # A row for each segment.
    means = grouped.groupBy("group").agg(F.count("*").alias("customers"), *(F.avg(c).alias(c) for c in MEASURES)).orderBy(F.desc("spend"), "group").collect()
    for i, m in enumerate(means, 1):
        log.info("segment %d: %d customers, on average %.1f days since the last order, %.1f orders, %.2f spent", i, *m[1:])
    numbers = customers.sparkSession.createDataFrame([(m["group"], i) for i, m in enumerate(means, 1)], "group long, segment int")
    return grouped.join(F.broadcast(numbers), "group").select(*customers.columns, "segment")


def customer_segments(spark: SparkSession, tables_dir: str, segments: int = 5) -> DataFrame:
    """Customers in groups of similar buying behaviour; rows that landed twice count once."""
    bought = (F.col("quantity") > 0) & (F.col("unitPrice") > 0) & (F.col("unitPrice") < float("inf"))
    whole = " AND ".join(f"{c} IS NOT NULL" for c in ("customerId", "invoiceNo", "invoiceDate"))
    return segment_customers(customer_measures(committed_lines(spark, tables_dir).where(bought).where(whole).distinct()), segments)

"""Connected components of a graph whose edges lie in a DataFrame."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from landfall.llm.links import roots as connected
from landfall.llm.tables import saved

#: So few edges that are left after a round are connected in one task, instead of in many more rounds.
FEW = 20_000


def _connect(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Each node of the edges, and one node that stands for its component."""
    edges = list(batches)
    if not edges:
        return
    nodes = pa.concat_arrays([b.column(c) for c in (0, 1) for b in edges])
    known: dict[str, int] = {}
    at = np.array([known.setdefault(repr(n), i) for i, n in enumerate(nodes.to_pylist())], np.int64)
    label = connected(len(at), *np.split(at, 2))
    once = np.flatnonzero(at == np.arange(len(at)))
    yield pa.RecordBatch.from_arrays([nodes.take(pa.array(i)) for i in (once, label[once])], names=["node", "parent"])


def connected_components(edges: DataFrame) -> DataFrame:
    """``node``, ``component`` for each node of ``edges(a, b)``; a component is
    named by its smallest node. Edges may repeat, point either way or join a node
    to itself. Null ends are ignored.

    The nodes have a fixed random order, and in each round every node joins its first
    neighbour. The neighbours of one node so meet after two rounds, and long chains
    end after a logarithmic number of rounds. Only one number per round reaches the
    driver, and a node with very many edges is combined before the shuffle. Small sides of
    joins are not broadcast, since the driver would build a table for each of them."""
    left = saved(edges.select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b"))
                 .where("a IS NOT NULL AND b IS NOT NULL").distinct())
    place = lambda c: F.struct(F.xxhash64(c).alias("h"), F.col(c).alias("n"))
    count = left.count()
    if not count:
        return left.select(F.col("a").alias("node"), F.col("b").alias("component"))
    roots, rounds = None, 0
    while count:
        if rounds and count <= FEW:
            pair = T.StructType([T.StructField(c, left.schema["a"].dataType) for c in ("node", "parent")])
            step, count = saved(left.coalesce(1).mapInArrow(_connect, pair)), 0
        else:
            both = left.select("a", "b").union(left.select("b", "a"))
            step = saved(both.groupBy(F.col("a").alias("node"))
                         .agg(F.least(F.min(place("b")), F.min(place("a")))["n"].alias("parent")))
            of = lambda c: step.select(F.col("node").alias(c), F.col("parent").alias(f"{c}_parent"))
            left = saved(left.where("a <> b").join(of("a").hint("merge"), "a").join(of("b").hint("merge"), "b")
                         .select(F.least("a_parent", "b_parent").alias("a"),
                                 F.greatest("a_parent", "b_parent").alias("b"))
                         .where("a <> b").distinct())
            count = left.count()
        later = step.select(F.col("node").alias("parent"), F.col("parent").alias("root"))
        roots = step if roots is None else (roots.join(later.hint("merge"), "parent", "left")
                                            .select("node", F.coalesce("root", "parent").alias("parent")))
        rounds += 1
        if rounds % 3 == 0:  # else the plan grows with the rounds
            roots = saved(roots)
    smallest = roots.groupBy("parent").agg(F.min("node").alias("component"))
    return roots.join(smallest.hint("merge"), "parent").select("node", "component")

"""A Merkle manifest of a dataset: one digest for all rows, and for each row a proof that
it belongs to them.

Rows are the leaves of a tree for each of their groups, and the roots of these trees are
the leaves of one more tree. Eight neighbouring nodes share a parent. Each node holds the
digests of its siblings and points to its parent. A self-join then lets each node point to
the ancestor of its ancestor and joins their segments, so that the distance doubles each
time, until all nodes point to the root. All steps are built-in DataFrame functions."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from landfall.llm.tables import saved

FANOUT = 8
#: A node above more than one in so many nodes is looked up in a broadcast table.
SHARE = 1000
_SEGMENT = "array<struct<left:string,right:string>>"


def digest(*parts: Column) -> Column:
    """Lowercase hex SHA-256 of the texts, joined."""
    return F.sha2(F.concat(*parts), 256)


def framed(value: Column) -> Column:
    """A value as text with its length before it, so that joined values stay apart; ``-`` is null."""
    text = value.cast("string")
    return F.coalesce(F.concat(F.octet_length(text).cast("string"), F.lit(":"), text), F.lit("-"))


def numbered(rows: DataFrame, tree: str, *order: str) -> DataFrame:
    """``rows`` with ``at``, their place within their ``tree`` from 0, and ``n``, its rows.
    ``tree`` must not be null. Tasks sort ranges of rows, so a tree may span many tasks."""
    ranged = saved(rows.repartitionByRange(tree, *order).sortWithinPartitions(tree, *order)
                   .withColumns({"_part": F.spark_partition_id(), "_row": F.monotonically_increasing_id()}))
    whole, before = Window.partitionBy(tree), Window.partitionBy(tree).orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    starts = (ranged.groupBy(tree, "_part").agg(F.min("_row").alias("_first"), F.count("*").alias("_rows"))
              .select(tree, "_part", (F.coalesce(F.sum("_rows").over(before), F.lit(0)) - F.col("_first")).alias("_shift"),
                      F.sum("_rows").over(whole).alias("n")))
    return (ranged.join(starts, [tree, "_part"]).withColumn("at", F.col("_row") + F.col("_shift"))
            .select(*rows.columns, "at", "n"))


def _siblings(nodes: Column, i: Column) -> Column:
    """The digests before and after the i-th of ``nodes``."""
    joined = lambda part: F.array_join(F.transform(part, lambda x: x["digest"]), "")
    return F.struct(joined(F.slice(nodes, F.lit(1), i)).alias("left"),
                    joined(F.slice(nodes, i + 2, F.lit(FANOUT))).alias("right"))


def _runs(nodes: DataFrame, *columns: str) -> DataFrame:
    """Each run of neighbouring nodes as ``nodes``, with the run's place and number of runs."""
    return (nodes.groupBy("tree", F.floor(F.col("at") / FANOUT).alias("run"), "n")
            .agg(F.array_sort(F.collect_list(F.struct("at", "digest", *columns))).alias("nodes"))
            .select("tree", F.col("run").alias("at"), F.ceil(F.col("n") / FANOUT).alias("n"), "nodes"))


def _node(tree: str, level: int) -> Column:
    return F.concat_ws("/", F.lit(tree), F.lit(level), F.hex("tree"), F.col("at"))


def _climb(nodes: DataFrame, kind: str) -> tuple[list[DataFrame], DataFrame]:
    """The links of all ``nodes(tree, at, n, digest, node, below)`` below the top of their
    trees to their parents, a table for each level, and the top nodes."""
    links, tops, level = [], [], 0
    while True:
        tops.append(nodes.where("n = 1"))
        nodes = nodes.where("n > 1")
        if nodes.isEmpty():
            break
        level += 1
        runs = saved(_runs(nodes, "node", "below").withColumn("node", _node(kind, level))
                     .withColumn("below", F.aggregate("nodes", F.lit(1).cast("long"), lambda s, x: s + x["below"])))
        links.append(runs.select(F.posexplode("nodes").alias("i", "x"), "nodes", "node", "below")
                     .select("x.node", F.col("node").alias("up"), F.col("below").alias("up_below"), F.col("x.below").alias("below"),
                             F.array(_siblings(F.col("nodes"), F.col("i"))).alias("segment")))
        nodes = runs.select("tree", "at", "n", digest(F.array_join(F.transform("nodes", lambda x: x["digest"]), "")).alias("digest"), "node", "below")
    top = tops[0]
    for more in tops[1:]:
        top = top.union(more)
    return links, top


def _jump(links: DataFrame, root: str, height: int) -> DataFrame:
    """``links`` with all pointers moved on to the root. Nodes with many others below them
    are few, so they are broadcast; the others are looked up in a shuffled join."""
    total = links.count()
    heavy = lambda c: F.col(c) * SHARE >= total
    distance = 1
    while distance < height:
        above = links.select(F.col("node").alias("up"), F.col("up").alias("_up"), F.col("up_below").alias("_below"),
                             F.col("segment").alias("_segment"), F.col("subroot").alias("_subroot"), "below")
        step = lambda some, table: some.join(table.drop("below"), "up").select(
            "node", F.col("_up").alias("up"), F.col("_below").alias("up_below"), "below",
            F.concat("segment", "_segment").alias("segment"), F.coalesce("subroot", "_subroot").alias("subroot"))
        open_ = links.where(F.col("up") != root)
        links = saved(links.where(F.col("up") == root)
                      .unionByName(step(open_.where(heavy("up_below")), F.broadcast(above.where(heavy("below")))))
                      .unionByName(step(open_.where(~heavy("up_below")), above.where(~heavy("below")))))
        distance *= 2
    return links


def merkle_manifest(rows: DataFrame, leaf: str, group: str, *order: str) -> DataFrame:
    """``rows`` with ``subroot`` (the digest of all rows of their group), ``root`` (of the
    whole table) and ``proof``, an array of the digests to the ``left`` and ``right`` of the
    row's way to the root, from the bottom up.

    ``leaf`` names the column with each row's digest, a text, and ``group`` a text column;
    null is the first group, the others follow in the order of their bytes. Within a group,
    rows are in the order of ``order`` and then of their digest, so repeated rows are
    neighbours. A single row, or a single group, is its own root and adds nothing to a
    proof. An empty table gives an empty result. The names ``at``, ``n``, ``tree``, ``row``,
    ``digest`` and the three results must be free."""
    named = rows.select(F.concat(F.when(F.col(group).isNull(), "").otherwise("="), F.coalesce(F.col(group), F.lit(""))).alias("tree"),
                        F.col(leaf).alias("digest"), *(F.col(c).alias(f"_{i}") for i, c in enumerate(order)), F.struct(*rows.columns).alias("row"))
    leaves = numbered(named, "tree", *(f"_{i}" for i in range(len(order))), "digest").select("tree", "at", "n", "digest", "row")
    alone = F.col("size") == 1
    base = saved(leaves.groupBy("tree", F.floor(F.col("at") / FANOUT).alias("run"), "n")
                 .agg(F.array_sort(F.collect_list(F.struct("at", "digest", "row"))).alias("nodes"))
                 .select("tree", F.col("run").alias("at"), F.ceil(F.col("n") / FANOUT).alias("n"), F.col("n").alias("size"), "nodes")
                 .withColumn("node", _node("run", 0)))
    own = F.array_join(F.transform("nodes", lambda x: x["digest"]), "")
    low, groups = _climb(base.select("tree", "at", "n", F.when(alone, own).otherwise(digest(own)).alias("digest"), "node", F.lit(1).cast("long").alias("below")), "group")
    # The groups' roots are the leaves of the last tree.
    tops = saved(numbered(groups.select(F.col("tree").alias("of"), F.lit("").alias("tree"), "digest", "node", "below"), "tree", "of"))
    high, root = _climb(tops.select("tree", "at", "n", "digest", "node", "below"), "table")
    top = root.select("node", "digest").first()
    if top is None:
        return rows.where("false").withColumns({"subroot": F.lit(""), "root": F.lit(""), "proof": F.array().cast(_SEGMENT)})
    subroots = tops.select("node", F.col("digest").alias("subroot"))
    links = None
    for level in [*low, *high]:
        links = level if links is None else links.union(level)
    found = base.select("nodes", "size", "node")
    if links is None:
        found = found.withColumns({"segment": F.array().cast(_SEGMENT), "subroot": F.lit(None).cast("string")})
    else:
        links = saved(links.join(subroots, "node", "left"))
        found = found.join(_jump(links, top["node"], len(low) + len(high)).select("node", "segment", "subroot"), "node", "left")
    step = F.when(alone, F.array().cast(_SEGMENT)).otherwise(F.array(_siblings(F.col("nodes"), F.col("i"))))
    return (found.select("*", F.posexplode("nodes").alias("i", "x"))
            .select("x.row.*", F.coalesce("subroot", F.lit(top["digest"])).alias("subroot"), F.lit(top["digest"]).alias("root"),
                    F.concat(step, F.coalesce("segment", F.array().cast(_SEGMENT))).alias("proof")))


def folded(leaf: Column, proof: Column) -> Column:
    """The root that a leaf's digest and its proof give."""
    return F.aggregate(proof, leaf, lambda found, step: digest(step["left"], found, step["right"]))

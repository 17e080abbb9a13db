"""Near-duplicate embeddings by tiled comparison in the order of principal components.

Unit vectors are turned so that their first coordinates carry most of their length.
Vectors at a cosine of ``threshold`` are at most ``reach`` apart in every coordinate, so
bands of that width on the first one limit what is compared. Within a band, tasks compare
blocks tile by tile: they sum the products of the leading coordinates, bound the rest by
the product of the suffix norms, and go on only with pairs that can still reach the
threshold. The remaining pairs are decided by the plain cosine in double precision."""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from landfall.llm.components import connected_components
from landfall.llm.links import roots
from landfall.llm.tables import saved

#: Vectors from which the axes are computed. They change the speed, not the result.
AXES_SAMPLE = 20_000
BLOCK = 4096
TILE = 1024
LEADING = (8, 16, 32)


def principal_axes(vectors: np.ndarray) -> np.ndarray:
    """Orthonormal axes as columns, the one with the largest spread first."""
    unit = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    return np.linalg.eigh(unit.T @ unit)[1][:, ::-1].copy()


def tile_links(a: np.ndarray, b: np.ndarray, threshold: float, axes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Index pairs of the rows of ``a`` and ``b`` whose cosine is at least ``threshold``."""
    length_a, length_b = np.linalg.norm(a, axis=1), np.linalg.norm(b, axis=1)
    turned_a, turned_b = a @ axes / length_a[:, None], b @ axes / length_b[:, None]
    low, done, i, j, dot = threshold - 1e-9, 0, None, None, None
    for end in [k for k in LEADING if k < a.shape[1]]:
        head_a, head_b = turned_a[:, done:end], turned_b[:, done:end]
        rest_a, rest_b = np.linalg.norm(turned_a[:, end:], axis=1), np.linalg.norm(turned_b[:, end:], axis=1)
        if i is None:
            dot = head_a @ head_b.T
            i, j = np.nonzero(dot + rest_a[:, None] * rest_b[None, :] >= low)
            dot = dot[i, j]
        else:
            dot = dot + np.einsum("ij,ij->i", head_a[i], head_b[j])
            still = dot + rest_a[i] * rest_b[j] >= low
            i, j, dot = i[still], j[still], dot[still]
        done = end
    if i is None:
        i, j = (x.ravel() for x in np.indices((len(a), len(b))))
    parts = [np.zeros(0, bool)]
    for at in range(0, len(i), 1 << 16):
        x, y = i[at:at + (1 << 16)], j[at:at + (1 << 16)]
        parts.append(np.einsum("ij,ij->i", a[x], b[y]) / (length_a[x] * length_b[y]) >= threshold)
    good = np.concatenate(parts)
    return i[good], j[good]


def _compare(threshold: float, axes: np.ndarray):
    def compare(block: pa.Table) -> pa.Table:
        block = block.sort_by([("own", "ascending"), ("first", "ascending")])
        ids, copies = block.column("vec_id").to_numpy(), block.column("copies").to_numpy()
        own, home = block.column("own").to_numpy(), block.column("home").to_numpy(zero_copy_only=False)
        values = np.concatenate([x.flatten().to_numpy() for x in block.column("embedding").chunks]).reshape(len(ids), -1)
        turn = axes if values.shape[1] == len(axes) else np.eye(values.shape[1])
        same = block.column("i")[0].as_py() == block.column("j")[0].as_py()
        links, pairs = np.zeros(len(ids), np.int64), [np.zeros((2, 0), np.int64)]
        for x in range(0, len(ids), TILE):
            for y in range(x, len(ids), TILE):
                if not same and own[x] == own[min(y + TILE, len(ids)) - 1]:
                    continue
                i, j = tile_links(values[x:x + TILE], values[y:y + TILE], threshold, turn)
                i, j = i + x, j + y
                # Visitors are compared with the band's own vectors only.
                good = (i < j) & (home[i] | home[j]) & (same | (own[i] != own[j]))
                i, j = i[good], j[good]
                np.add.at(links, i, copies[j])
                np.add.at(links, j, copies[i])
                pairs.append(np.stack((i, j)))
        a, b = np.concatenate(pairs, axis=1)
        label = roots(len(ids), a, b)
        smallest = np.full(len(ids), np.iinfo(np.int64).max)
        np.minimum.at(smallest, label, ids)
        some = links > 0
        return pa.table({"vec_id": ids[some], "links": links[some], "hub": smallest[label][some]})
    return compare


def vector_links(vectors: DataFrame, threshold: float = 0.98, id_col: str = "vec_id", label_col: str = "label",
                 vector_col: str = "embedding") -> DataFrame:
    """One row per row of ``vectors``: ``vec_id``, ``n_links`` (other vectors of the same
    label at or above the threshold), ``component_id`` (smallest id that links reach),
    ``kept`` (whether that is its own id).

    Vectors that are null, empty, zero or hold null or non-finite numbers, and rows
    without a label, link with nothing; nor do vectors of different lengths. Equal
    vectors are compared once. Ids are expected to be unique and not null. Other columns are not read."""
    bad = lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf"))
    rows = vectors.select(F.col(id_col).cast("long").alias("vec_id"), F.col(label_col).alias("label"),
                          F.col(vector_col).cast("array<double>").alias("embedding"))
    sound = rows.where("vec_id IS NOT NULL AND label IS NOT NULL AND size(embedding) > 0").where(
        ~F.exists("embedding", bad) & F.exists("embedding", lambda x: x != 0))
    classes = saved(sound.groupBy("label", "embedding").agg(F.min("vec_id").alias("first"), F.count("*").alias("copies")))

    sample = classes.orderBy(F.xxhash64("first")).limit(AXES_SAMPLE).select("embedding").toArrow().column(0).to_pylist()
    sizes = [len(x) for x in sample]
    usual = max(set(sizes), key=sizes.count) if sizes else 1
    axes = principal_axes(np.array([x for x in sample if len(x) == usual])) if sizes else np.eye(1)

    reach = math.sqrt(max(0.0, 2 - 2 * threshold)) + 1e-6
    first_axis = F.lit(axes[:, 0].tolist())
    total = lambda products: F.aggregate(products, F.lit(0.0), lambda s, x: s + x)
    lead = F.when(F.size("embedding") == usual, total(F.zip_with("embedding", first_axis, lambda x, y: x * y))).otherwise(
        F.element_at("embedding", 1)) / F.sqrt(total(F.transform("embedding", lambda x: x * x)))
    banded = (classes.withColumn("band", F.floor(lead / reach))
              .select("*", F.explode(F.array(F.lit(True), F.lit(False))).alias("home"))
              .withColumn("band", F.col("band") + F.when(F.col("home"), 0).otherwise(1)))
    where = ["label", F.size("embedding").alias("dims"), "band"]
    banded = saved(banded.select(F.col("first").alias("vec_id"), "first", "copies", "embedding", "home", *where))
    key = ["label", "dims", "band"]
    blocks = banded.groupBy(*key).agg(F.ceil(F.count("*") / BLOCK).cast("int").alias("blocks"))
    found = saved(banded.join(blocks, key)
                  .withColumn("own", F.pmod(F.xxhash64("vec_id"), "blocks").cast("int"))
                  .select("*", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)).alias("other"))
                  .withColumns({"i": F.least("own", "other"), "j": F.greatest("own", "other")}).drop("other", "blocks")
                  .groupBy(*key, "i", "j")
                  .applyInArrow(_compare(threshold, axes), "vec_id long, links long, hub long"))

    components = connected_components(found.select(F.col("vec_id").alias("a"), F.col("hub").alias("b")))
    linked = (found.groupBy(F.col("vec_id").alias("first")).agg(F.sum("links").alias("links"))
              .join(components.withColumnRenamed("node", "first"), "first"))
    known = sound.join(classes.join(linked, "first", "left"), ["label", "embedding"]).select(
        "vec_id", "first", "copies", "links", "component").dropDuplicates(["vec_id"])
    component = F.coalesce("component", "first", "vec_id")
    return (rows.select("vec_id").join(known, "vec_id", "left")
            .select("vec_id", F.coalesce(F.coalesce("links", F.lit(0)) + F.col("copies") - 1, F.lit(0)).alias("n_links"),
                    component.alias("component_id"), F.col("vec_id").eqNullSafe(component).alias("kept")))

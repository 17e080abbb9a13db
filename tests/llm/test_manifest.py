"""The Merkle manifest against a tree built row by row. All texts are made up for the tests."""

import hashlib
import zlib

import pytest
from pyspark.sql import functions as F

from landfall.llm import manifest, queries


def _h(*parts):
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def _tree(leaves):
    """The root of a list of digests and each leaf's siblings as (left, right) on its way up."""
    proofs, owners = [[] for _ in leaves], [[i] for i in range(len(leaves))]
    while len(leaves) > 1:
        above, over = [], []
        for at in range(0, len(leaves), 8):
            run = leaves[at:at + 8]
            for k in range(len(run)):
                for leaf in owners[at + k]:
                    proofs[leaf].append(("".join(run[:k]), "".join(run[k + 1:])))
            above.append(_h(*run))
            over.append([i for o in owners[at:at + 8] for i in o])
        leaves, owners = above, over
    return (leaves or [None])[0], proofs


def _expected(rows):
    groups = {}
    for r in sorted(rows, key=lambda r: (r["lang"] is not None, (r["lang"] or "").encode(), r["doc_id"])):
        groups.setdefault(r["lang"], []).append(r)
    trees = {lang: _tree([r["leaf"] for r in rs]) for lang, rs in groups.items()}
    root, top = _tree([t[0] for t in trees.values()])
    return {r["doc_id"]: (trees[lang][0], root, trees[lang][1][i] + top[g])
            for g, (lang, rs) in enumerate(groups.items()) for i, r in enumerate(rs)}


@pytest.mark.parametrize("sizes", [{"b": 1}, {"b": 8}, {None: 1, "": 2}, {None: 3, "a": 700, "ä": 65, "b": 1, "": 9},
                                   {f"g{i:02}": 1 + i % 3 for i in range(70)}])
def test_proofs_match_a_tree_built_row_by_row(spark, sizes):
    rows, i = [], 0
    for lang, n in sizes.items():
        for _ in range(n):
            i += 1
            rows.append((i * 7919 % 100_003, lang, _h(str(i)), "kept"))
    df = spark.createDataFrame(rows, "doc_id long, lang string, leaf string, segment string").repartition(5)
    found = manifest.merkle_manifest(df, "leaf", "lang", "doc_id").withColumn("again", manifest.folded(F.col("leaf"), F.col("proof"))).collect()
    expected = _expected([dict(zip(("doc_id", "lang", "leaf"), r)) for r in rows])
    assert {r.doc_id: (r.subroot, r.root, [tuple(s) for s in r.proof]) for r in found} == expected
    assert all(r.again == r.root and r.segment == "kept" for r in found)


def test_repeated_rows_and_no_rows(spark):
    df = spark.createDataFrame([(1, "a", _h("x"))] * 20 + [(None, None, _h("y"))], "doc_id long, lang string, leaf string")
    found = manifest.merkle_manifest(df, "leaf", "lang", "doc_id").withColumn("again", manifest.folded(F.col("leaf"), F.col("proof"))).collect()
    assert len(found) == 21 and {r.again for r in found} == {found[0].root}
    assert manifest.merkle_manifest(df.where("false"), "leaf", "lang", "doc_id").count() == 0


def test_a_changed_text_fails_its_proof(spark, tmp_path):
    docs = [(i, t, lang, "web" if i % 4 else None, len(t or "")) for i, (t, lang) in enumerate(
        [("Hello River", "en"), ("no capitals", "en"), (None, None), ("", "de"), ("É Café", "fr"), ("AB" * 5000, "en")] * 30)]
    spark.createDataFrame(docs, "doc_id long, text string, lang string, source string, n_chars int").write.parquet(f"{tmp_path}/documents.parquet")
    framed = lambda v: "-" if v is None else f"{len(str(v).encode())}:{v}"
    leaf = lambda d, text: _h(*map(framed, (d[0], d[3], d[2], d[4], text)))
    expected = _expected([{"doc_id": d[0], "lang": d[2], "leaf": leaf(d, d[1])} for d in docs])
    found = {r.doc_id: r for r in queries.document_proofs(spark, str(tmp_path)).collect()}
    assert len(found) == len(docs)
    for d in docs:
        r, (subroot, root, proof) = found[d[0]], expected[d[0]]
        lower = (d[1] or "").translate({c: c + 32 for c in range(65, 91)})
        changed = zlib.crc32(str(d[0]).encode()) % 3 == 0 and lower != (d[1] or "")
        assert (r.leaf, r.subroot, r.root, r.proof_sha256) == (leaf(d, d[1]), subroot, root, _h(*(a + b for a, b in proof)))
        assert r.verified == (not changed) and (r.folded_root == root) == r.verified

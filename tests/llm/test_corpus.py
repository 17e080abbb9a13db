"""The corpus operators against brute force, exact round trips and held-out labels.
All texts, addresses and numbers here are made up for the tests."""

import collections
import os
import random
import re

import numpy as np
import pytest
from landfall.llm import bpe, components, exact_dedup, jaccard_join, language, line_dedup, mixing, pseudonyms, quality, queries, sharding, vector_links

WORDS = "river stone cloud amber north quiet lamp garden copper winter silver harbor meadow candle orchard".split()


def _text(rng, n):
    return " ".join(rng.choice(WORDS) + str(rng.integers(40)) for _ in range(n))


@pytest.fixture(scope="module")
def docs(spark):
    """Copies, near copies, a null, empty and odd texts, and a column named as an operator's own."""
    rng = np.random.default_rng(5)
    base = [_text(rng, 60) for _ in range(30)]
    near = [" ".join(w if i != 7 + k else "changed" for i, w in enumerate(t.split())) for k, t in enumerate(base[:8])]
    texts = [*base, *near, *base[:5], *[base[0]] * 40, None, "", "", "...", "two words", "Two  words!", "x" * 30_000]
    return spark.createDataFrame([(i, t, "z") for i, t in enumerate(texts)], "doc_id long, text string, component string")


def _shingles(text):
    words = re.findall(r"[a-z0-9\x80-\U0010ffff]+", (text or "").lower())
    return {tuple(words[i:i + 5]) for i in range(max(1, len(words) - 4))} if words else set()


def test_jaccard_links_match_brute_force(docs):
    sets = {r.doc_id: _shingles(r.text) for r in docs.collect()}
    expected = {i: sum(bool(a) and i != j and len(a & b) / len(a | b) >= 0.8 for j, b in sets.items()) for i, a in sets.items()}
    found = jaccard_join.jaccard_links(docs).collect()
    assert {r.doc_id: r.n_links for r in found} == expected
    assert all(r.kept == (r.doc_id == r.class_id) for r in found)
    assert jaccard_join.jaccard_links(docs.where("false")).count() == 0


def test_exact_copies_match_brute_force(docs):
    groups = collections.defaultdict(list)
    for r in docs.collect():
        groups[r.text or ""].append(r.doc_id)
    expected = {i: (max(g), len(g)) for g in groups.values() for i in g}
    assert {r.doc_id: (r.keep_id, r.group_size) for r in exact_dedup.exact_copies(docs).collect()} == expected
    assert exact_dedup.exact_copies(docs.where("false")).count() == 0


def test_shards_are_even_whole_and_gapless(spark):
    rows = spark.range(5000).selectExpr("id AS doc_id", "1 + id % 97 AS size", "CASE WHEN id % 3 = 0 THEN 1 ELSE id DIV 2 END AS `group`")
    found = sharding.shard_by_size(rows, 8).toPandas()
    sizes = found.groupby("shard")["size"].sum()
    assert len(found) == 5000 and len(sizes) == 8 and sizes.max() - sizes.min() < 0.03 * sizes.mean() + 2 * 97
    assert all(sorted(s) == list(range(len(s))) for _, s in found.groupby("shard").slot)
    assert found[found.group != 1].groupby("group").shard.nunique().max() == 1
    assert sharding.shard_by_size(rows.where("false"), 8).count() == 0


def test_vector_links_match_brute_force(spark):
    rng = np.random.default_rng(3)
    centre = rng.normal(size=(40, 16))
    vectors = np.concatenate([centre[i % 40] + rng.normal(size=(1, 16)) * 0.12 for i in range(300)])
    rows = [(i, v.tolist(), i % 3) for i, v in enumerate(vectors)]
    odd = [(300, None, 1), (301, [0.0] * 16, 1), (302, [float("nan")] * 16, 1), (303, vectors[0].tolist(), None), (304, vectors[0].tolist(), 0)]
    frame = spark.createDataFrame(rows + odd, "vec_id long, embedding array<double>, label int")
    sound = {i: (np.array(v) / np.linalg.norm(v), k) for i, v, k in [*rows, odd[4]]}
    expected = {i: sum(i != j and k == m and a @ b >= 0.98 for j, (b, m) in sound.items()) for i, (a, k) in sound.items()}
    found = {r.vec_id: r for r in vector_links.vector_links(frame).collect()}
    assert {i: r.n_links for i, r in found.items()} == expected | {i: 0 for i in range(300, 304)}
    assert found[304].component_id == 0 and found[303].kept


@pytest.mark.parametrize("text", ["", "I'll've  two   gaps \n\n x", "<|endoftext|> a<|endoftext|>", "½ 中文 é́ 🎉", "ab" * 3000, " " * 70 + "\tz"])
def test_bpe_equals_the_tokenizers_library(text):
    from tokenizers import Tokenizer
    path = queries.tokenizer_path()
    with open(path, encoding="utf-8") as f:
        own = bpe.Bpe(f.read())
    ids = next(own.encode([text]))
    assert ids == Tokenizer.from_file(path).encode(text, add_special_tokens=False).ids
    assert own.decode(ids) == text


def test_encoded_texts_decode_to_themselves(docs):
    path = queries.tokenizer_path()
    back = bpe.decode_tokens(bpe.encode_texts(docs, path).drop("text"), path)
    assert {r.doc_id: r.text for r in back.collect()} == {r.doc_id: r.text or "" for r in docs.collect()}


def test_edit_distance_by_table():
    rng = np.random.default_rng(1)
    for _ in range(300):
        a, b = ("".join(rng.choice(list("abc"), rng.integers(12))) for _ in range(2))
        row = list(range(len(b) + 1))
        for i, x in enumerate(a, 1):
            last, row = row, [i]
            for j, y in enumerate(b, 1):
                row.append(min(last[j] + 1, row[-1] + 1, last[j - 1] + (x != y)))
        assert line_dedup.edit_distance(a, b) == row[-1]
        for most in range(8):
            assert (line_dedup.edit_distance(a, b, most) <= most) == (row[-1] <= most)


def test_simhash_takes_the_majority_of_each_bit():
    words = np.random.default_rng(5).integers(0, 1 << 63, 2000).astype(np.uint64)
    starts = np.array([0, 1, 3, 258, 513, 769])
    bits = (words[:, None] >> np.arange(64, dtype=np.uint64)) & np.uint64(1)
    for at, end, got in zip(starts, [*starts[1:], len(words)], line_dedup.simhash(words, starts)):
        assert int(got) == sum(1 << k for k in range(64) if 2 * bits[at:end, k].sum() > end - at)


def test_edit_distances_of_many_pairs():
    draw = random.Random(5)
    texts = ["".join(draw.choice("abя𝄞 ") for _ in range(size)) for size in (1, 2, 63, 64, 65, 130) for _ in range(6)]
    texts += [t[:len(t) // 3] + "xyz" + t[len(t) // 2:] for t in texts]
    a, b = np.triu_indices(len(texts), 1)
    exact = np.array([line_dedup.edit_distance(texts[i], texts[j]) for i, j in zip(a, b)])
    assert (line_dedup.edit_distances([texts[i] for i in a], [texts[i] for i in b]) == exact).all()

    codes, _, _, size = line_dedup._letters(texts)
    quick = line_dedup.one_gap_distances(codes, np.cumsum(size) - size, size, a, b)
    for i, j, found in zip(a, b, quick):
        short, long = sorted((texts[i], texts[j]), key=len)
        gap = len(long) - len(short)
        assert found == gap + min(sum(map(str.__ne__, short, long[:at] + long[at + gap:])) for at in range(len(short) + 1))
    assert (quick >= exact).all()


def test_edit_distances_are_exact_up_to_a_limit():
    draw = random.Random(7)
    a = ["".join(draw.choice("abcdefgh ") for _ in range(draw.choice((5, 64, 200, 700)))) for _ in range(200)]
    b = [t[:k] + "".join(draw.choice("abcdefgh ") for _ in range(draw.randrange(1, 90))) + t[k + draw.randrange(90):]
         for t in a for k in [draw.randrange(len(t))]]
    exact = np.array([line_dedup.edit_distance(x, y) for x, y in zip(a, b)])
    most = np.array([0.1 * max(len(x), len(y)) for x, y in zip(a, b)])
    found = line_dedup.edit_distances(a, b, most)
    assert 20 < (exact <= most).sum() < 180 and (found > most)[exact > most].all()
    assert (found == exact)[exact <= most].all()

    codes, _, _, size = line_dedup._letters(a + b)
    at = np.arange(len(a))
    least = line_dedup.fewest_edits(line_dedup.letter_counts(codes, size), size, at, at + len(a))
    assert (least <= exact).all() and (least > most).any()


def test_each_line_stays_once(spark):
    long = "the old mill by the river was sold to a baker from the next town who wanted more room for his ovens and his carts"
    rows = [(1, f"{long}\nonly here"), (2, f"{long.upper()}!\n***\nsecond"), (3, long.replace("baker", "bakers") + "\nthird"), (4, None), (5, ""), (None, "second")]
    found = {r.doc_id: (r.text, r.lines_removed) for r in line_dedup.dedup_lines(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert found[1] == (rows[0][1], 0) and found[2] == ("***\nsecond", 1)
    assert found[4] == (None, 0) and found[5] == ("", 0) and found[None] == ("second", 0)
    assert found[3] == ("third", 1)


def test_lines_of_wide_spaces_count_as_equal(spark):
    rows = [(1, "\u3000" * 5 + "\nfirst"), (2, "\u3000" * 6 + "\nsecond")]
    found = line_dedup.dedup_lines(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert {r.doc_id: (r.text, r.lines_removed) for r in found} == {1: (rows[0][1], 0), 2: ("second", 1)}


def test_nearly_equal_lines_go(spark):
    """Lines with changed words and an edit similarity of 0.8 at least, among others that have nothing in common."""
    rng = np.random.default_rng(8)
    rows, near = [], 0
    for i in range(300):
        words = ["".join(rng.choice(list("abcdefghijklmnoprstuvw"), 6)) for _ in range(rng.integers(8, 40))]
        changed = set(rng.choice(len(words), max(1, len(words) // 8), replace=False))
        other = ["changed" if k in changed else w for k, w in enumerate(words)]
        a, b = " ".join(words), " ".join(other)
        if line_dedup.edit_distance(a, b) <= 0.2 * max(len(a), len(b)):
            near += 1
            rows += [(i, a), (1000 + i, b)]
    found = line_dedup.dedup_lines(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert not any(r.lines_removed for r in found if r.doc_id < 1000)
    assert sum(r.lines_removed for r in found) >= 0.98 * near > 200


def test_large_groups_of_lines_are_compared_in_blocks(spark, monkeypatch):
    monkeypatch.setattr(line_dedup, "GROUP_LINES", 5)
    line = "the old mill by the river was sold to a baker from the next town who wanted more room for his ovens and his carts"
    rows = [(i, f"{line} {w}") for i, w in enumerate(WORDS)]
    found = line_dedup.dedup_lines(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert {r.doc_id for r in found if not r.lines_removed} == {0} and len(found) == len(WORDS)


def test_sketches_move_once_to_their_groups(spark, monkeypatch):
    """Groups are found by SimHash alone, and only then joined to the lines with their sketches."""
    plans = []

    def saved(df):
        if "sketch" in df.columns:
            plans.append(df._jdf.queryExecution().executedPlan().toString())
        return df.checkpoint()

    monkeypatch.setattr(line_dedup, "saved", saved)
    line_dedup.dedup_lines(spark.createDataFrame([(i, f"one line\nand {w}") for i, w in enumerate(WORDS)], "doc_id long, text string"))
    (plan,) = plans
    assert "[simhash#" in next(row for row in plan.splitlines() if "Join" in row)


def test_components_need_no_tables_on_the_driver(spark):
    edges = [(i, i + 2) for i in range(40)] + [(50, 51), (51, 50), (60, 60), (None, 1)]
    found = components.connected_components(spark.createDataFrame(edges, "a long, b long"))
    assert {r.node: r.component for r in found.collect()} == {i: i % 2 for i in range(42)} | {50: 50, 51: 50, 60: 60}
    assert "Broadcast" not in found._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("few", [0, components.FEW])
def test_long_chains_take_few_rounds(spark, monkeypatch, few):
    """Each round is several shuffles, and the driver keeps memory for all of them."""
    tables = []
    monkeypatch.setattr(components, "FEW", few)
    monkeypatch.setattr(components, "saved", lambda df: tables.append(df) or df.checkpoint())
    edges = spark.range(600).where("id % 200 < 199").selectExpr(
        *(f"struct(string(id + {k}) AS name, id + {k} AS place) AS {c}" for k, c in enumerate("ab")))
    found = components.connected_components(edges).selectExpr("node.place AS node", "component.name AS component").collect()
    first = [min(map(str, range(i, i + 200))) for i in (0, 200, 400)]
    assert {r.node: r.component for r in found} == {i: first[i // 200] for i in range(600)}
    assert few == 0 or len(tables) <= 4


def test_groups_compared_whole_are_not_connected_again(spark, monkeypatch):
    links = []

    def connected_components(edges):
        links.append(edges.count())
        return components.connected_components(edges)

    monkeypatch.setattr(line_dedup, "connected_components", connected_components)
    line = "the old mill by the river was sold to a baker from the next town who wanted more room for his ovens and his carts"
    found = line_dedup.dedup_lines(spark.createDataFrame([(i, f"{line} {w}") for i, w in enumerate(WORDS)], "doc_id long, text string")).collect()
    assert {r.doc_id for r in found if not r.lines_removed} == {0}
    assert links[0] > 0 and links[1:] == [0]


def test_pseudonyms_keep_format_and_links(spark):
    text = "card 4111 1111 1111 1111, 4111111111111111; not a card 4111111111111112; ann@example.org +1 (212) 555-0100 1984-02-29 1.2.3.4 v2.0"
    one, two, none = pseudonyms.pseudonymize(spark.createDataFrame([(text,), (text,), (None,)], "text string"), "k").collect()
    assert one == two and one.n_private == 6 and none.text is None
    for private in ("4111 1111", "4111111111111111", "ann@", "555-0100", "1984-02-29", " 1.2.3.4 "):
        assert private not in one.text
    assert "4111111111111112" in one.text and one.text.endswith("v2.0")
    spaced, plain = re.search(r"card ([\d ]{19}), (\d{16})", one.text).groups()
    assert spaced.replace(" ", "") == plain and re.search(r" \d{4}-\d\d-\d\d ", one.text)


def test_held_out_languages_and_quality(spark, tables_root):
    folder = os.path.join(tables_root, "sf0.1")
    known = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "lang")
    languages = queries.document_languages(spark, folder).where("held_out").join(known, "doc_id").toPandas()
    assert (languages.lang == languages.lang_pred).mean() > 0.98
    labels = spark.read.parquet(f"{folder}/labels.parquet")
    scores = queries.document_quality(spark, folder).where("held_out").join(labels, "doc_id").toPandas()
    assert (scores.quality == scores.predicted).mean() > 0.93


def test_models_learn_from_long_texts(spark):
    rng = np.random.default_rng(2)
    other = "fluss stein wolke nord still lampe garten kupfer".split()
    rows = [(i, " ".join(rng.choice(WORDS if i % 2 else other) for _ in range(6000)), "en" if i % 2 else "de") for i in range(12)]
    long = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    found = language.identify(long, language.fit_languages(long), "lang").collect()
    assert [r.lang_pred for r in found] == [r.lang for r in found]
    scored = quality.score_quality(long, quality.fit_quality(long, long.selectExpr("doc_id", "doc_id % 2")), "doc_id").collect()
    assert min(r.score for r in scored if r.doc_id % 2) > max(r.score for r in scored if r.doc_id % 2 == 0)


def test_models_without_samples():
    import pyarrow as pa
    assert language.LanguageModel([]).predict(pa.array(["a", None]))[0] == ["und", "und"]
    assert quality.QualityModel([], [], 0.5).score(None) == 0.5


def test_mixing_reaches_the_weights(spark):
    member = [(i, 10, [0.97, 0.03] if i % 2 else [0.02, 0.98]) for i in range(2000)]
    frame = spark.createDataFrame(member, "doc_id long, n_words long, member array<double>")
    steps = mixing.fit_rates(frame, {"a": 0.8, "b": 0.2}, ["a", "b"])
    rate = {r.odd: r.rate for r in frame.groupBy((frame.doc_id % 2).alias("odd")).agg({"n_words": "sum"}).join(
        frame.withColumn("rate", mixing._rate(steps, 1.0)).selectExpr("doc_id % 2 AS odd", "rate").distinct(), "odd").collect()}
    a, b = (rate[1] * x + rate[0] * y for x, y in ((0.97, 0.02), (0.03, 0.98)))
    assert abs(a / (a + b) - 0.8) < 0.03 and rate[1] > 0.95


def test_capped_domains_are_thinned_to_their_caps():
    share, capped = np.array([0.9, 0.08, 0.02]), np.array([False, True, True])
    clean, poor, toxic = mixing._targets(np.array([900.0, 500.0, 1.0]), share, capped, 1.0)
    assert clean == 900 and toxic == 1 and abs(poor / (clean + poor + toxic) - 0.08) < 1e-6

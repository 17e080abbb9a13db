"""Alignment of two tokenizations against plain loops. All texts are made up for the tests."""

import collections
import hashlib
import os

import numpy as np
import sentencepiece
from tokenizers import Tokenizer

from landfall.llm import queries, token_links

TEXTS = ["The river runs north.", "the the the", None, "", "tab\tand  gaps ", "Ünïcode 日本語 😀 ﬁ", "a piece mark ▁ in it", "<|endoftext|></s>",
         "=" * 700, "é combining", "x" * 3000, "The river runs north.", "1234567 89!?", " lead"]


def _spans(sizes):
    ends = np.cumsum(sizes)
    return list(zip((ends - sizes).tolist(), ends.tolist()))


def _tokens(text):
    """Both tokenizations with the bytes of each token, by the libraries alone."""
    a = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    a.encode_special_tokens = True
    b = sentencepiece.SentencePieceProcessor(model_file=os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
    plain = {*range(33, 127), *range(161, 173), *range(174, 256)}
    rest = [x for x in range(256) if x not in plain]
    byte = lambda c: ord(c) if ord(c) in plain else rest[ord(c) - 256]
    first = a.encode(" " + text, add_special_tokens=False)
    second = b.encode(text)
    bytes_of = lambda i: bytes([int(b.id_to_piece(i)[3:5], 16)]) if b.is_byte(i) else b.id_to_piece(i).replace("▁", " ").encode()
    return (first.ids, [bytes(map(byte, t)) for t in first.tokens]), (second, [bytes_of(i) for i in second])


def _expected(texts):
    links, shapes, counts = [], [], collections.Counter()
    for text in texts:
        (a, a_bytes), (b, b_bytes) = _tokens(text) if text else (([], []), ([], []))
        if not text or b"".join(a_bytes) != f" {text}".encode() or b"".join(b_bytes) != f" {text}".encode():
            a, a_bytes, b, b_bytes = [], [], [], []
        sa, sb = _spans(list(map(len, a_bytes))), _spans(list(map(len, b_bytes)))
        own = {(i, j): min(x[1], y[1]) - max(x[0], y[0]) for i, x in enumerate(sa) for j, y in enumerate(sb) if x[0] < y[1] and y[0] < x[1]}
        cuts = sorted({e for _, e in sa} & {e for _, e in sb})
        groups = [([i for i, s in enumerate(sa) if lo < s[1] <= hi], [j for j, s in enumerate(sb) if lo < s[1] <= hi])
                  for lo, hi in zip([0, *cuts], cuts)]
        counts.update((a[i], b[j]) for i, j in own)
        links.append((a, b, own))
        shapes.append(groups)
    most = collections.Counter()
    for (_, second), n in counts.items():
        most[second] = max(most[second], n)
    rows = []
    for (a, b, own), groups in zip(links, shapes):
        text = ";".join(",".join(str(a[i]) for i in x) + "|" + ",".join(str(b[j]) for j in y) for x, y in groups)
        pairs = [(a[i], b[j]) for i, j in own]
        rows.append((len(a), len(b), len(groups), len(own), sum(counts[p] == most[p[1]] for p in pairs), sum(counts[p] for p in pairs),
                     hashlib.sha256(text.encode()).hexdigest() if text else "", sum(len(x) * len(y) for x, y in groups)))
    return rows, links, shapes


def test_links_match_plain_loops(spark, tmp_path):
    rows, links, shapes = _expected(TEXTS)
    docs = spark.createDataFrame([(i, t, i) for i, t in enumerate(TEXTS)], "doc_id long, text string, slice long").repartition(3)
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    found = {r[0]: tuple(r[1:]) for r in queries.document_token_links(spark, str(tmp_path)).collect()}
    assert found == dict(enumerate(rows))
    assert rows[6][0] == 0 and rows[7][0] > 0  # a piece mark can't be given back
    files = queries.ranks_path(), os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    real = {(r.doc_id, r.a, r.b): (r.a_id, r.b_id, r.n_bytes) for r in token_links.align_tokens(docs, *files).collect()}
    assert real == {(d, i, j): (a[i], b[j], n) for d, (a, b, own) in enumerate(links) for (i, j), n in own.items()}
    grouped = {(r.doc_id, r.a, r.b) for r in token_links.align_tokens(docs, *files, by_group=True).collect()}
    assert grouped == {(d, i, j) for d, groups in enumerate(shapes) for x, y in groups for i in x for j in y}
    assert token_links.link_statistics(docs.where("false"), *files).count() == 0


def test_products_in_blocks_equal_dense_ones(monkeypatch):
    rng = np.random.default_rng(3)
    dense = [rng.integers(0, 3, (9, 12)) * rng.integers(0, 2, (9, 12)), rng.integers(0, 3, (12, 7)) * rng.integers(0, 2, (12, 7))]

    def sparse(m):
        row, column = np.nonzero(m)
        return token_links.Rows(np.searchsorted(row, np.arange(len(m) + 1)), column, m[row, column])

    for most in (1, 10, 1000):
        monkeypatch.setattr(token_links, "ENTRIES", most)
        out = np.zeros((9, 7), int)
        for row, column, value in token_links.product(*map(sparse, dense)):
            out[row, column] += value
        assert (out == dense[0] @ dense[1]).all()
    assert (np.diff(token_links.transposed(sparse(dense[0]), 12).start) == (dense[0] > 0).sum(axis=0)).all()

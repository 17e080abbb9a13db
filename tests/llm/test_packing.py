"""Packing against the tokenizers library. All texts are made up for the tests."""

import collections
import os
import zlib

import numpy as np
import pytest
from tokenizers import Tokenizer

from landfall.llm import packing, queries

TEXTS = ["short text", None, "", "word " * 5000, "Ünïcode ​ 日本語 😀", "<|endoftext|> inside", "a" * 9000, "x y z " * 341] * 9


@pytest.mark.parametrize("length, windows, parts", [(2048, 64, 3), (64, 2, 1), (16, 1, 7)])
def test_sequences_hold_every_token_once(spark, length, windows, parts):
    coder = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    ids = [coder.encode(t or "", add_special_tokens=False).ids + [1] for t in TEXTS]
    docs = spark.createDataFrame([(i, t, "z") for i, t in enumerate(TEXTS)], "doc_id long, text string, rest string").repartition(parts)
    found = packing.pack_documents(docs, queries.ranks_path(), 1, length, windows, with_ids=True).collect()
    pieces, sequences = collections.defaultdict(list), collections.defaultdict(list)
    for r in found:
        assert r.ids == ids[r.doc_id][r.start:r.start + r.length] and r.doc_tokens == len(ids[r.doc_id])
        assert r.ids_crc32 == zlib.crc32(np.array(r.ids, "<u4").tobytes())
        pieces[r.doc_id].append((r.start, r.length))
        sequences[r.sequence_id].append((r.offset, r.length))
    for parts_of, whole in ((pieces, {i: len(x) for i, x in enumerate(ids)}), (sequences, None)):
        for key, spans in parts_of.items():
            end = 0
            for start, size in sorted(spans):
                assert start == end and size > 0
                end += size
            assert end == whole[key] if whole else end <= length and end & (end - 1) == 0
    assert len(pieces) == len(TEXTS)
    short = [s for s in sequences.values() if sum(n for _, n in s) < length]
    assert len(short) <= length.bit_length() - 1


def test_null_ids_and_no_rows(spark):
    docs = spark.createDataFrame([(None, "a b"), ("k", "c"), ("k", "c")], "name string, body string")
    found = packing.pack_documents(docs, queries.ranks_path(), 1, id_col="name", text_col="body")
    assert "ids" not in found.columns and found.groupBy().sum("length").first()[0] == 7
    assert packing.pack_documents(docs.where("false"), queries.ranks_path(), 1, id_col="name", text_col="body").count() == 0

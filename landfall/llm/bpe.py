"""Byte-level BPE encoding and decoding with a published vocabulary.

A text is split into pieces, and a piece's bytes are merged pair by pair. A segment tree
over the ranks of adjacent pairs gives the leftmost pair of lowest rank at its root.
Merging it changes three leaves, so each merge costs a logarithmic number of updates,
until the root holds no mergeable pair. Pieces that a task has not met yet are merged
side by side, one tree per row of an array."""

from __future__ import annotations

import hashlib
import json
import re
from collections.abc import Iterable, Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from landfall.llm.words import pieces as slices

#: Chunks whose tokens a task remembers; longer ones are merged each time.
REMEMBERED = 700_000
REMEMBERED_LENGTH = 64
_WIDE_GAP = re.compile(r" \s")
_NONE = np.uint64(0xFFFFFFFFFFFFFFFF)
_SPLIT = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"


def _byte_letters() -> list[str]:
    """The letter that stands for each byte in the vocabulary file: printable Latin-1
    characters stand for themselves, the others follow from U+0100 on."""
    plain = {*range(33, 127), *range(161, 173), *range(174, 256)}
    rest = iter(range(256, 512))
    return [chr(b if b in plain else next(rest)) for b in range(256)]


class Bpe:
    """A tokenizer read from a ``tokenizer.json`` file with a byte-level BPE model."""

    def __init__(self, definition: str):
        data = json.loads(definition)
        ids = data["model"]["vocab"]
        letters = _byte_letters()
        byte_of = {c: b for b, c in enumerate(letters)}
        self.special = {t["content"]: t["id"] for t in data.get("added_tokens", [])}
        size = max([*ids.values(), *self.special.values()]) + 1
        self.token_bytes = [b""] * size
        for token, i in ids.items():
            self.token_bytes[i] = bytes(byte_of[c] for c in token)
        for token, i in self.special.items():
            self.token_bytes[i] = token.encode()
        self.byte_ids = np.array([ids[c] for c in letters], np.int64)
        pairs = [m if isinstance(m, list) else m.split(" ") for m in data["model"]["merges"]]
        keys = np.array([ids[a] * size + ids[b] for a, b in pairs], np.int64)
        order = np.argsort(keys)
        self.size, self.pair_keys, self.pair_ranks = size, keys[order], order.astype(np.uint64)
        self.merged = np.array([ids[a + b] for a, b in pairs], np.int64)
        self.known: dict[str, tuple[int, ...]] = {}
        self.numbers = list(range(size))  # remembered tokens share these objects
        self.split = regex.compile(_SPLIT)
        self.specials = regex.compile("|".join(map(regex.escape, sorted(self.special, key=len, reverse=True)))) if self.special else None

    def _leaves(self, left: np.ndarray, right: np.ndarray, place: np.ndarray) -> np.ndarray:
        """Rank and place of each pair as one number; ``_NONE`` if it can't be merged."""
        key = left * self.size + right
        at = np.minimum(np.searchsorted(self.pair_keys, key), len(self.pair_keys) - 1)
        fits = (self.pair_keys[at] == key) & (left >= 0) & (right >= 0)
        return np.where(fits, self.pair_ranks[at] << np.uint64(32) | place.astype(np.uint64), _NONE)

    def _merge(self, rows: list[bytes], width: int) -> list[tuple[int, ...]]:
        """The tokens of pieces of at most ``width`` bytes, a power of two."""
        n = len(rows)
        length = np.fromiter(map(len, rows), np.int64, n)
        inside = np.arange(width) < length[:, None]
        token = np.full((n, width + 1), -1, np.int64)
        token[:, :width][inside] = self.byte_ids[np.frombuffer(b"".join(rows), np.uint8)]
        after = np.tile(np.arange(1, width + 2), (n, 1))
        after[:, :width][~inside] = width
        after[np.arange(n), length - 1] = width
        before = np.tile(np.arange(-1, width), (n, 1))
        tree = np.full((n, 2 * width), _NONE)
        tree[:, width:] = self._leaves(token[:, :-1], token[:, 1:], np.broadcast_to(np.arange(width), (n, width)))
        for level in range(width.bit_length() - 2, -1, -1):
            lo = 1 << level
            tree[:, lo:2 * lo] = np.minimum(tree[:, 2 * lo:4 * lo:2], tree[:, 2 * lo + 1:4 * lo:2])
        flat = tree.ravel()
        row = np.arange(n)
        while True:
            best = tree[row, 1]
            row, best = row[best != _NONE], best[best != _NONE]
            if not len(row):
                break
            here = (best & np.uint64(0xFFFFFFFF)).astype(np.int64)
            gone = after[row, here]
            then = after[row, gone]
            last = before[row, here]
            token[row, here] = self.merged[(best >> np.uint64(32)).astype(np.int64)]
            token[row, gone] = -1
            after[row, here] = then
            before[row, then] = here
            base = row * (2 * width)
            flat[base + width + gone] = _NONE
            flat[base + width + here] = self._leaves(token[row, here], token[row, then], here)
            some = last >= 0
            flat[(base + width + last)[some]] = self._leaves(token[row[some], last[some]], token[row[some], here[some]], last[some])
            for leaf, of in ((gone, base), (here, base), (last[some], base[some])):
                node = leaf + width
                for _ in range(width.bit_length() - 1):
                    node = node >> 1
                    flat[of + node] = np.minimum(flat[of + 2 * node], flat[of + 2 * node + 1])
        tokens = token[:, :width]
        kept = tokens >= 0
        ids = list(map(self.numbers.__getitem__, tokens[kept].tolist()))
        ends = np.cumsum(kept.sum(axis=1)).tolist()
        return [tuple(ids[a:b]) for a, b in zip([0, *ends], ends)]

    def _learn(self, new: set[str]) -> dict[str, tuple[int, ...]]:
        """The tokens of chunks and of the pieces that these consist of."""
        found: dict[str, tuple[int, ...]] = {p: (i,) for p, i in self.special.items()}
        split = {chunk: self._pieces(chunk) for chunk in new}
        by_width: dict[int, list[str]] = {}
        for piece in set(chain.from_iterable(split.values())).difference(self.known, found):
            by_width.setdefault(max(2, 1 << (len(piece.encode()) - 1).bit_length()), []).append(piece)
        for width, rows in by_width.items():
            step = max(1, (1 << 18) // width)
            for at in range(0, len(rows), step):
                part = rows[at:at + step]
                found.update(zip(part, self._merge([p.encode() for p in part], width)))
        for chunk, parts in split.items():
            if len(parts) != 1:
                found[chunk] = tuple(chain.from_iterable(found.get(p) or self.known[p] for p in parts))
        return found

    def _pieces(self, text: str) -> list[str]:
        """The text's pieces; special tokens are pieces of their own."""
        if self.specials is None or not self.specials.search(text):
            return self.split.findall(text)
        parts, at = [], 0
        for m in self.specials.finditer(text):
            parts += [*self.split.findall(text[at:m.start()]), m[0]]
            at = m.end()
        return parts + self.split.findall(text[at:])

    def _chunks(self, text: str) -> list[str]:
        """Parts of the text that can be split into pieces on their own. A space starts a
        new piece unless white space follows it."""
        if "\0" in text or _WIDE_GAP.search(text) or self.specials and self.specials.search(text):
            return self._pieces(text)
        return text.replace(" ", "\0 ").split("\0")

    def encode(self, texts: Iterable[str | None]) -> Iterator[list[int]]:
        """Token ids of each text; null counts as empty."""
        parts = [self._chunks(t or "") for t in texts]
        all_parts = set(chain.from_iterable(parts))
        new = all_parts.difference(self.known)
        if len(self.known) + len(new) > REMEMBERED:
            self.known.clear()
            new = all_parts
        found = self._learn(new)
        long = [p for p in found if len(p) > REMEMBERED_LENGTH]
        self.known.update(found)
        for own in parts:
            yield list(chain.from_iterable(map(self.known.__getitem__, own)))
        for p in long:
            del self.known[p]

    def encode_slices(self, batches: Iterator[pa.RecordBatch], column: int) -> Iterator[tuple[pa.RecordBatch, Iterator[list[int]]]]:
        """Slices of the batches, each with the token ids of its texts in ``column``. What was
        remembered is dropped at the end, as the worker process lives on for other jobs."""
        try:
            for batch in batches:
                for at, texts in slices(batch.column(column)):
                    yield batch.slice(at, len(texts)), self.encode(texts.to_pylist())
        finally:
            self.known.clear()

    def decode(self, ids: Iterable[int]) -> str:
        """The text that the ids stand for; bytes that are not UTF-8 become U+FFFD."""
        return b"".join(map(self.token_bytes.__getitem__, ids)).decode("utf-8", "replace")


_LOADED: dict[str, Bpe] = {}


def _tokenizer(definition: str) -> Bpe:
    """One tokenizer for each worker process."""
    key = hashlib.sha256(definition.encode()).hexdigest()
    if key not in _LOADED:
        _LOADED.clear()
        _LOADED[key] = Bpe(definition)
    return _LOADED[key]


def _definition(path: str) -> str:
    with open(path, encoding="utf-8") as f:
        return f.read()


def encode_texts(docs: DataFrame, tokenizer_path: str, text_col: str = "text", to: str = "tokens") -> DataFrame:
    """``docs`` with the token ids of ``text_col`` as ``to`` (array<int>), which replaces
    a column of that name. Null and empty texts have no tokens. The file is read where
    the job is started."""
    plan = docs.sparkSession.sparkContext.broadcast(_definition(tokenizer_path))
    kept = [c for c in docs.columns if c.lower() != to.lower()]

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bpe = _tokenizer(plan.value)
        for part, ids in bpe.encode_slices(batches, len(kept)):
            yield pa.RecordBatch.from_arrays([*part.columns[:-1], pa.array(list(ids), pa.list_(pa.int32()))],
                                             names=[*part.schema.names[:-1], to])

    schema = docs.select(*kept).schema.add(to, T.ArrayType(T.IntegerType()))
    return docs.select(*kept, F.col(text_col).cast("string").alias("_text")).mapInArrow(encode, schema)


def decode_tokens(docs: DataFrame, tokenizer_path: str, tokens_col: str = "tokens", to: str = "text") -> DataFrame:
    """``docs`` with the text of the token ids in ``tokens_col`` as ``to``; null gives an
    empty text."""
    plan = docs.sparkSession.sparkContext.broadcast(_definition(tokenizer_path))
    kept = [c for c in docs.columns if c.lower() != to.lower()]

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bpe = _tokenizer(plan.value)
        for batch in batches:
            texts = [bpe.decode(ids or ()) for ids in batch.column(batch.num_columns - 1).to_pylist()]
            yield pa.RecordBatch.from_arrays(
                [*batch.columns[:-1], pa.array(texts, pa.string())], names=[*batch.schema.names[:-1], to])

    schema = docs.select(*kept).schema.add(to, "string")
    return docs.select(*kept, F.col(tokens_col).alias("_tokens")).mapInArrow(decode, schema)


def round_trip_digests(docs: DataFrame, tokenizer_path: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """For each row, ``n_tokens``, the SHA-256 of its token ids joined by commas and that
    of the decoded text: a check that two tokenizations agree, without keeping either.
    Null counts as empty."""
    plan = docs.sparkSession.sparkContext.broadcast(_definition(tokenizer_path))

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bpe = _tokenizer(plan.value)
        names = [str(i) for i in range(bpe.size)]
        sha = lambda text: hashlib.sha256(text.encode("utf-8")).hexdigest()
        for part, encoded in bpe.encode_slices(batches, 1):
            rows = [(len(ids), sha(",".join(map(names.__getitem__, ids))), sha(bpe.decode(ids))) for ids in encoded]
            yield pa.RecordBatch.from_arrays([part.column(0), *map(pa.array, zip(*rows))],
                                             names=["doc_id", "n_tokens", "ids_sha256", "decoded_sha256"])

    rows = docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).cast("string").alias("text"))
    schema = rows.select("doc_id").schema.add("n_tokens", "long").add("ids_sha256", "string").add("decoded_sha256", "string")
    return rows.mapInArrow(digest, schema)

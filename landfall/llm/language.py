"""Language identification by prediction with partial matching.

For each language, a tree of the contexts that precede a byte holds how often each byte
followed. A byte seen after the longest known context costs its share there. A new byte
costs an escape and is looked up after the next shorter context. The language whose tree
gives the whole text the shortest code is the prediction. The counts are frozen after
training, so the trees are flattened into one table with the exact code length of each
byte after each context, and whole columns of text are scored by lookup."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from landfall.llm.sampling import labelled_sample
from landfall.llm.words import pieces

#: Bytes of context at most.
ORDER = 3
#: Texts of each language from which the trees are grown, the bytes taken of each, and the
#: deepest contexts that are kept, the most frequent first.
SAMPLE, SAMPLE_BYTES, CONTEXTS = 300, 10_000, 6_000

#: Bytes in lower case as symbols: separators 0, letters 1-26, digits 0, bytes of non-ASCII characters from 27 on.
_SYMBOL = np.zeros(256, np.int64)
_SYMBOL[97:123] = np.arange(1, 27)
_SYMBOL[128:] = np.arange(27, 155)
SYMBOLS = 155


def _symbols(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The symbols of all texts, ``ORDER`` separators after each, and where each text starts."""
    large = pa.large_string()
    lower = pc.utf8_lower(pc.fill_null(texts.cast(large), ""))
    joined = pc.binary_join_element_wise(lower, pa.scalar("", large), pa.scalar(" " * ORDER, large))
    offset = np.frombuffer(joined.buffers()[1], np.int64)[joined.offset:joined.offset + len(joined) + 1]
    return _SYMBOL[np.frombuffer(joined.buffers()[2], np.uint8)[offset[0]:offset[-1]]], offset - offset[0]


def _contexts(symbols: np.ndarray) -> np.ndarray:
    """For each symbol, the ``ORDER`` symbols before it as one number, the nearest one first."""
    before = np.concatenate((np.zeros(ORDER, np.int64), symbols))
    code = np.zeros(len(symbols), np.int64)
    for back in range(1, ORDER + 1):
        code = code * SYMBOLS + before[ORDER - back:len(before) - back]
    return code


class LanguageModel:
    """The flattened context trees of some languages."""

    def __init__(self, samples: Iterable[tuple[str, str]]):
        by_language: dict[str, list[str]] = {}
        for language, text in samples:
            by_language.setdefault(language, []).append(text)
        self.languages = sorted(by_language)
        n = len(self.languages)
        seen = []
        for language in self.languages:
            symbols, _ = _symbols(pa.array(by_language[language]))
            seen.append((_contexts(symbols), symbols))
        # Costs of the shortest context, then of ever longer ones; a node's row starts as its parent's.
        cost = np.full((1, n, SYMBOLS), 1.0 / SYMBOLS)
        node = np.zeros(SYMBOLS ** ORDER, np.int32) if n else np.zeros(1, np.int32)
        for order in range(ORDER + 1 if n else 0):
            cut = SYMBOLS ** (ORDER - order)
            found, counts = np.unique(np.concatenate([c // cut for c, _ in seen]), return_counts=True)
            kept = np.sort(found[np.argsort(-counts, kind="stable")][:CONTEXTS])
            parent = node.reshape(-1, cut)[kept, 0]
            table = np.zeros((len(kept), n, SYMBOLS))
            for k, (context, symbols) in enumerate(seen):
                at = np.minimum(np.searchsorted(kept, context // cut), len(kept) - 1)
                own = kept[at] == context // cut
                table[:, k] = np.bincount(at[own] * SYMBOLS + symbols[own], minlength=len(kept) * SYMBOLS).reshape(-1, SYMBOLS)
            total, kinds = table.sum(axis=2, keepdims=True), (table > 0).sum(axis=2, keepdims=True)
            shorter = cost[parent]
            escape = np.where(total > 0, kinds / np.maximum(total + kinds, 1), 1.0)
            longer = np.where(table > 0, table / np.maximum(total + kinds, 1), escape * shorter)
            node.reshape(-1, cut)[kept] = (len(cost) + np.arange(len(kept), dtype=np.int32))[:, None]
            cost = np.concatenate((cost, longer))
        self.node = node
        #: Bits for each symbol after each node, a column for each language.
        self.bits = -np.log2(cost).transpose(0, 2, 1).reshape(len(cost) * SYMBOLS, n).astype(np.float32)

    def code_lengths(self, texts: pa.Array) -> np.ndarray:
        """Bits for each text (rows) in each language (columns)."""
        symbols, offset = _symbols(texts)
        bits = self.bits[self.node[_contexts(symbols)].astype(np.int64) * SYMBOLS + symbols]
        return np.add.reduceat(bits, offset[:-1], axis=0, dtype=np.float64) if len(texts) else np.zeros((0, len(self.languages)))

    def predict(self, texts: pa.Array) -> tuple[list[str], np.ndarray]:
        """The likeliest language of each text and its probability; ``und`` and 0 for
        null texts and texts without a letter, and for all if no language was learned."""
        if not self.languages:
            return ["und"] * len(texts), np.zeros(len(texts))
        bits = self.code_lengths(texts)
        best = bits.argmin(axis=1)
        share = 1 / np.exp2(np.maximum(bits.min(axis=1, keepdims=True) - bits, -1000)).sum(axis=1)
        letters = pc.fill_null(pc.match_substring_regex(texts, r"\pL"), False).to_numpy(zero_copy_only=False)
        return [self.languages[b] if ok else "und" for b, ok in zip(best, letters)], np.where(letters, share, 0.0)


def fit_languages(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", lang_col: str = "lang") -> LanguageModel:
    """A model of the languages that ``lang_col`` names, from a bounded sample of the
    rows. Rows with a null id, text or language are passed over."""
    rows = docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text"), F.col(lang_col).alias("label"))
    return LanguageModel(labelled_sample(rows, SAMPLE, SAMPLE_BYTES))


def identify(docs: DataFrame, model: LanguageModel, *keep: str | Column, text_col: str = "text") -> DataFrame:
    """The columns ``keep`` of each row with ``lang_pred`` and ``score`` (0 to 1)."""
    plan = docs.sparkSession.sparkContext.broadcast(model)

    def label(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at, texts in pieces(batch.column(batch.num_columns - 1)):
                languages, share = plan.value.predict(texts)
                rest = [c.slice(at, len(texts)) for c in batch.columns[:-1]]
                yield pa.RecordBatch.from_arrays([*rest, pa.array(languages, pa.string()), pa.array(share)],
                                                 names=[*batch.schema.names[:-1], "lang_pred", "score"])

    kept = docs.select(*keep)
    schema = kept.schema.add("lang_pred", "string").add("score", "double")
    return docs.select(*keep, F.col(text_col).cast("string").alias("_text")).mapInArrow(label, schema)

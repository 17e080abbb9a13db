"""Text quality from compression with two dictionaries.

One zstandard dictionary is built from good labelled texts and one from bad ones. A text
is compressed block by block with both. The difference of the two sizes, as a share of
the larger, says which kind of text it resembles, and the compressed share of its own
size tells repetitive texts apart. A logistic curve, fitted on labelled texts that the
dictionaries have not seen, turns both into the probability of a good text."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from landfall.llm.sampling import labelled_sample
from landfall.llm.words import pieces

#: Labelled texts of each kind that are fetched, and the bytes taken of each. Half of them go
#: into the dictionaries, half into the calibration.
SAMPLE, SAMPLE_BYTES = 1600, 20_000
#: Dictionary bytes, and the bytes compressed at a time, so that the dictionary counts throughout a long text.
DICTIONARY, BLOCK = 65_536, 1000


def _blocks(text: str) -> list[bytes]:
    data = text.encode("utf-8", "replace")
    return [data[at:at + BLOCK] for at in range(0, len(data), BLOCK)] or [b""]


class QualityModel:
    """Both dictionaries and the calibration curve."""

    def __init__(self, good: list[str], bad: list[str], good_share: float):
        """``good_share`` is the share of good texts among all labelled ones."""
        self.weights, self.good_share = None, good_share
        self.dictionaries = [self._dictionary(texts[::2]) for texts in (good, bad)]
        self._open = None
        rows = np.array([self.features(t) for t in [*good[1::2], *bad[1::2]]])
        label = np.repeat([1.0, 0.0], [len(good[1::2]), len(bad[1::2])])
        if 0 < label.sum() < len(label):
            share = np.where(label == 1, good_share / label.mean(), (1 - good_share) / (1 - label.mean()))
            self.weights = _logistic(rows, label, share)
        self._open = None

    @staticmethod
    def _dictionary(texts: list[str]) -> bytes:
        blocks = [b for t in texts for b in _blocks(t)]
        try:
            return zstandard.train_dictionary(DICTIONARY, blocks).as_bytes()
        except zstandard.ZstdError:  # too few samples to select from: take them as they are
            return b"".join(blocks)[-DICTIONARY:]

    def features(self, text: str) -> tuple[float, ...]:
        if self._open is None:
            plain = {"level": 3, "write_content_size": False, "write_dict_id": False}
            self._open = [zstandard.ZstdCompressor(**plain, **({"dict_data": zstandard.ZstdCompressionDict(d)} if d else {}))
                          for d in self.dictionaries]
        blocks = _blocks(text)
        good, bad = (sum(len(c.compress(b)) for b in blocks) for c in self._open)
        size = np.log(good / (sum(map(len, blocks)) + 10))
        return (bad - good) / max(good, bad), size, min(0.0, size + 2), 1.0

    def score(self, text: str | None) -> float:
        """Probability that a text is good; the share of good labels if none could be learned."""
        if self.weights is None:
            return self.good_share
        return float(1 / (1 + np.exp(-np.clip(np.dot(self.features(text or ""), self.weights), -30, 30))))

    def __getstate__(self):
        return self.__dict__ | {"_open": None}


def _logistic(rows: np.ndarray, label: np.ndarray, share: np.ndarray) -> np.ndarray:
    """Weighted logistic regression with a small penalty, by Newton's method."""
    weights = np.zeros(rows.shape[1])
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(rows @ weights, -30, 30)))
        slope = rows.T @ (share * (label - p)) - 0.1 * weights
        bend = (rows * (share * p * (1 - p))[:, None]).T @ rows + 0.1 * np.eye(rows.shape[1])
        step = np.linalg.solve(bend, slope)
        weights = weights + step
        if np.abs(step).max() < 1e-8:
            break
    return weights


def fit_quality(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> QualityModel:
    """A model from a bounded sample of the ``docs`` that the table ``labels(id, label)``
    marks as good (1) or bad (0). Other labels are passed over."""
    rows = docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text"))
    known = labels.select(F.col(labels.columns[0]).alias("doc_id"), F.col(labels.columns[1]).cast("int").alias("label")).where("label IN (0, 1)")
    counts = {r["label"]: r["count"] for r in rows.select("doc_id").join(known, "doc_id").groupBy("label").count().collect()}
    sample = labelled_sample(rows, SAMPLE, SAMPLE_BYTES, known)
    good, bad = ([t for k, t in sample if k == label] for label in (1, 0))
    return QualityModel(good, bad, counts.get(1, 0) / sum(counts.values()) if counts else 0.5)


def score_quality(docs: DataFrame, model: QualityModel, *keep: str | Column, text_col: str = "text") -> DataFrame:
    """The columns ``keep`` of each row with its ``score`` from 0 to 1. Null counts as empty."""
    plan = docs.sparkSession.sparkContext.broadcast(model)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at, texts in pieces(batch.column(batch.num_columns - 1)):
                scores = pa.array([plan.value.score(t) for t in texts.to_pylist()], pa.float64())
                yield pa.RecordBatch.from_arrays([*(c.slice(at, len(texts)) for c in batch.columns[:-1]), scores],
                                                 names=[*batch.schema.names[:-1], "score"])

    schema = docs.select(*keep).schema.add("score", "double")
    return docs.select(*keep, F.col(text_col).cast("string").alias("_text")).mapInArrow(score, schema)

"""Mixing documents so that domains reach target weights, with soft membership.

Most documents carry no domain label. A classifier learned from a table of labelled ones
gives each document the probabilities of the domains, and its tokens count towards each
domain in these proportions. Every document gets a rate, the expected number of times it
is taken. Projected gradient steps fit the rates by least squares: all documents move
along their own probabilities, are projected back to the allowed rates, and the domains'
new totals decide the next step. Only these totals reach the driver. A document's rate
follows from the list of steps, so nothing is stored between them."""

from __future__ import annotations

from collections.abc import Collection, Iterator, Mapping

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from landfall.llm.sampling import labelled_sample
from landfall.llm.tables import saved
from landfall.llm.words import Words, mix, pieces, text_words

#: How much more often than elsewhere a telling word is found.
LIFT = 4
#: Labelled texts of each domain from which the classifier learns, and the bytes taken of each.
SAMPLE, SAMPLE_BYTES = 1500, 20_000
#: A word, or the first bytes of words, tells of a domain if it is in this many more of its texts, in standard deviations,
#: and in this share of them at least, so that a group of near copies has no say.
TELLING, SEEN = 6.0, 0.02
STEPS = 40


def _signs(words: Words) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all words and of their first four bytes, and the text that holds each."""
    data = np.concatenate((words.data, np.zeros(4, np.uint8)))
    begin = sum((data[words.start + k].astype(np.uint64) << np.uint64(8 * k) for k in range(4)), np.zeros(len(words.start), np.uint64))
    return np.concatenate((words.hash, mix(begin + np.uint64(1)))), np.concatenate((words.text, words.text))


def _texts_with_sign(texts: pa.Array, label: np.ndarray, labels: int) -> tuple[np.ndarray, np.ndarray]:
    """All signs of the texts, and for each label (rows) how many of its texts hold each sign."""
    found = [[np.zeros(0, np.uint64)] for _ in range(labels)]
    for at, part in pieces(texts):
        signs, of = _signs(text_words(part))
        order = np.lexsort((signs, of))
        signs, of = signs[order], of[order]
        new = np.append(True, (signs[1:] != signs[:-1]) | (of[1:] != of[:-1]))[:len(signs)]
        for k in range(labels):
            found[k].append(signs[new & (label[at + of] == k)])
    counts = [np.unique(np.concatenate(parts), return_counts=True) for parts in found]
    sign = np.unique(np.concatenate([s for s, _ in counts]))
    held = np.zeros((labels, len(sign)), np.int64)
    for k, (some, count) in enumerate(counts):
        held[k, np.searchsorted(sign, some)] = count
    return sign, held


class DomainModel:
    """Softmax regression on words and word beginnings that tell of a domain and on the look of a text."""

    def __init__(self, samples: list[tuple[str, str]], domains: list[str]):
        self.domains = domains
        samples = sorted(set(samples))  # copies would make all their words telling
        label = np.array([domains.index(d) for d, _ in samples], np.int64)
        texts = pa.array([t for _, t in samples], pa.string())
        n = np.bincount(label, minlength=len(domains))
        sign, held = _texts_with_sign(texts, label, len(domains))
        self.telling = []
        for k in range(len(domains)):
            share = (held.sum(axis=0) - held[k] + 1) / (n.sum() - n[k] + 2)
            surplus = (held[k] - n[k] * share) / np.sqrt(n[k] * share + 1)
            self.telling.append(sign[(surplus > TELLING) & (held[k] >= np.maximum(5, SEEN * n[k])) & (held[k] > LIFT * n[k] * share)])
        rows = np.concatenate([self.features(texts[:0]), *(self.features(part) for _, part in pieces(texts))])
        self.weights = np.zeros((rows.shape[1], len(domains)))
        share = (1 / np.maximum(n, 1))[label] * len(label) / max(1, (n > 0).sum())
        for _ in range(60 if len(samples) else 0):  # Newton steps, damped by a small penalty
            p = self._softmax(rows)
            slope = rows.T @ (share[:, None] * (np.eye(len(domains))[label] - p)) - self.weights
            bend = -np.einsum("n,ni,nj,nk,nl->ikjl", share, rows, rows, p, p, optimize=True)
            for k in range(len(domains)):
                bend[:, k, :, k] += (rows * (share * p[:, k])[:, None]).T @ rows
            bend = bend.reshape(slope.size, slope.size) + np.eye(slope.size)
            step = np.linalg.solve(bend, slope.ravel()).reshape(slope.shape)
            self.weights += step * min(1.0, 5 / np.abs(step).max())
            if np.abs(step).max() < 1e-6:
                break
        self.prior = np.zeros(len(domains))

    def features(self, texts: pa.Array) -> np.ndarray:
        """Length, telling words of each domain, words that repeat the one before, characters between words, and capitals."""
        words, n = text_words(texts), len(texts)
        count = np.maximum(np.bincount(words.text, minlength=n), 1)
        signs, of = _signs(words)
        told = [np.bincount(of[np.isin(signs, s)], minlength=n) for s in self.telling]
        again = (words.hash[1:] == words.hash[:-1]) & (words.text[1:] == words.text[:-1])
        repeated = np.bincount(words.text[1:][again], minlength=n) / count
        plain = pc.fill_null(texts.cast(pa.large_string()), "")
        marks = pc.count_substring_regex(plain, r"[^\sA-Za-z0-9\x80-\x{10FFFF}]").to_numpy(zero_copy_only=False) / count
        capitals = pc.count_substring_regex(plain, "[A-Z]").to_numpy(zero_copy_only=False) / count
        return np.column_stack([np.ones(n), np.log(count), *(np.log1p(t) for t in told), repeated, np.minimum(marks, 4), np.minimum(capitals, 8)])

    def _softmax(self, rows: np.ndarray, prior: np.ndarray | float = 0.0) -> np.ndarray:
        z = rows @ self.weights + prior
        z = np.exp(z - z.max(axis=1, keepdims=True))
        return z / z.sum(axis=1, keepdims=True)

    def posteriors(self, texts: pa.Array) -> np.ndarray:
        """The probability of each domain (columns) for each text (rows); 0 for all if none has a labelled text."""
        if np.isneginf(self.prior).all():
            return np.zeros((len(texts), len(self.domains)))
        return self._softmax(self.features(texts), self.prior)


def fit_domains(docs: DataFrame, labelled: DataFrame, domains: list[str], id_col: str = "doc_id", text_col: str = "text") -> DomainModel:
    """A classifier from the ``docs`` that the table ``labelled(id, domain)`` names; a
    bounded sample of them is fetched. Other domains and null ids are passed over. A
    domain without a labelled document has probability 0."""
    known = labelled.select(F.col(labelled.columns[0]).alias("doc_id"), F.col(labelled.columns[1]).alias("label")).where(F.col("label").isin(domains))
    rows = docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text"))
    counts = {r["label"]: r["count"] for r in rows.select("doc_id").join(known, "doc_id").groupBy("label").count().collect()}
    model = DomainModel(labelled_sample(rows, SAMPLE, SAMPLE_BYTES, known), domains)
    model.prior = np.array([np.log((counts[d] + 1) / (sum(counts.values()) + len(domains))) if d in counts else -np.inf for d in domains])
    return model


def memberships(docs: DataFrame, model: DomainModel, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``doc_id``, ``n_words`` and ``member`` (a probability for each domain)."""
    plan = docs.sparkSession.sparkContext.broadcast(model)

    def member(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at, texts in pieces(batch.column("text")):
                share = plan.value.posteriors(texts)
                words = np.bincount(text_words(texts).text, minlength=len(texts))
                offset = np.arange(0, share.size + 1, share.shape[1], dtype=np.int32)
                yield pa.RecordBatch.from_arrays(
                    [batch.column("doc_id").slice(at, len(texts)), pa.array(words), pa.ListArray.from_arrays(offset, pa.array(share.ravel()))],
                    names=["doc_id", "n_words", "member"])

    rows = docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).cast("string").alias("text"))
    schema = rows.select("doc_id").schema.add("n_words", "long").add("member", T.ArrayType(T.DoubleType()))
    return rows.mapInArrow(member, schema)


def _rate(steps: list[list[float]], most: float) -> Column:
    """The rate after all steps: each moves it along ``member`` and cuts it to 0 and ``most``."""
    def move(rate: Column, step: Column) -> Column:
        along = F.aggregate(F.zip_with("member", step, lambda p, s: p * s), F.lit(0.0), lambda total, x: total + x)
        return F.greatest(F.lit(0.0), F.least(F.lit(float(most)), rate + along))
    if not steps:
        return F.lit(min(1.0, float(most)))
    return F.aggregate(F.array(*(F.lit(s) for s in steps)), F.lit(min(1.0, float(most))), move)


def _targets(now: np.ndarray, share: np.ndarray, capped: np.ndarray, most: float) -> np.ndarray:
    """The words wanted of each domain, if there are ``now`` words at a rate of 1."""
    fixed = (share > 0) & ~capped
    target = np.where(capped, 0.0, share * (most * now[fixed] / share[fixed]).min())
    kept = target.sum()
    total = kept / share[fixed].sum()
    for _ in range(100):  # a capped domain with few words lowers the total, and so the others' caps
        target = np.where(capped, np.minimum(now, share * total), target)
        total = target.sum()
    return target


def fit_rates(members: DataFrame, weights: Mapping[str, float], domains: list[str], most: float = 1.0,
              at_most: Collection[str] = ()) -> list[list[float]]:
    """Steps that lead the rates from 1 to those whose expected words in each domain are
    in proportion to ``weights``, with as many words as the scarcest domain allows. For
    the domains ``at_most`` the weight is a cap: they may have less and take no words from the others."""
    k = len(domains)
    share = np.array([weights.get(d, 0.0) for d in domains], float)
    share = share / share.sum()

    def totals(steps: list[list[float]]) -> tuple[np.ndarray, np.ndarray]:
        rate = members.withColumn("rate", _rate(steps, most))
        member = [F.col("member")[i] for i in range(k)]
        row = rate.agg(*(F.coalesce(F.sum(F.col("rate") * F.col("n_words") * m), F.lit(0.0)) for m in member),
                       *(F.coalesce(F.sum(F.col("n_words") * a * b), F.lit(0.0)) for a in member for b in member)).first()
        return np.array(row[:k], float), np.array(row[k:], float).reshape(k, k)

    steps: list[list[float]] = []
    now, bend = totals(steps)
    capped = np.isin(domains, list(at_most))
    asked = (share > 0) & ~capped
    if not asked.any() or not now[asked].all():
        return steps
    target = _targets(now, share, capped, most)
    unit = np.maximum(target, 1e-3 * target.sum())
    error, size = np.abs((target - now) / unit).max(), 1.0
    while len(steps) < STEPS and error > 1e-3 and size > 1e-3:
        step = size * np.linalg.solve(bend + 1e-9 * np.trace(bend) * np.eye(k), target - now)
        step = np.clip(step, -2 * most, 2 * most)
        then, new_bend = totals([*steps, step.tolist()])
        new_error = np.abs((target - then) / unit).max()
        if new_error < error:
            steps.append(step.tolist())
            if new_error > 0.98 * error:  # the bounds of the rates leave no more to gain
                break
            now, bend, error, size = then, new_bend, new_error, min(1.0, 2 * size)
        else:
            size /= 4
    return steps


def mix_domains(docs: DataFrame, labelled: DataFrame, weights: Mapping[str, float], most: float = 1.0,
        id_col: str = "doc_id", text_col: str = "text", at_most: Collection[str] = ()) -> DataFrame:
    """One row per row of ``docs``: ``doc_id``, ``n_words``, ``member`` (domain -> share),
    ``rate`` and ``copies``, how often the document is taken.

    A rate between two whole numbers is rounded up or down by a hash of the id, so a
    domain's total is met on average and the choice is the same in every run. Texts
    without words have no weight and the rate of their look. The weights of the
    domains ``at_most`` are caps. If another wanted domain has no labelled documents, or
    there are no rows, all rates are 1."""
    domains = sorted(weights)
    members = saved(memberships(docs, fit_domains(docs, labelled, domains, id_col, text_col), id_col, text_col))
    steps = fit_rates(members, weights, domains, most, at_most)
    chance = F.shiftrightunsigned(F.xxhash64("doc_id", F.lit("copies")), 11) / F.lit(float(1 << 53))
    return (members.withColumn("rate", _rate(steps, most))
            .select("doc_id", "n_words", F.map_from_arrays(F.lit(domains), "member").alias("member"), "rate",
                    F.floor(F.col("rate") + chance).cast("int").alias("copies")))

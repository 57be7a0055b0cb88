"""Toxicity as an ordered severity: cumulative-link regression on words.

One weight for each word is shared by all severity thresholds: the chance
that a document is worse than grade k is ``sigmoid(score - threshold[k])``,
where the score adds up its words' weights.  The expected severity is the sum
of those chances.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from widecell.llm.common import stored, texts, widened

_WORD = re.compile(r"[^\W_]+")


@dataclass(frozen=True)
class SeverityModel:
    """Word weights and ascending thresholds, one for each grade above the lowest."""

    weights: dict[str, float]
    thresholds: tuple[float, ...]

    def chances(self, text: str) -> np.ndarray:
        """The chance of being worse than each grade but the highest."""
        words = _WORD.findall(text.lower())
        if not words:
            return np.zeros(len(self.thresholds))
        weight = self.weights.get
        score = sum(weight(w, 0.0) for w in words) / len(words) ** 0.5
        return _sigmoid(score - np.array(self.thresholds))


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


def split_toxic(x: np.ndarray, doc: np.ndarray, word: np.ndarray, toxic: np.ndarray) -> np.ndarray:
    """Grades 0 (not toxic), 1 and 2 from yes-or-no labels.

    Words more common in toxic documents than elsewhere mark toxicity; toxic
    documents in which they are denser than in the median one are grade 2.
    """
    share = [np.bincount(word[toxic[doc] == t], minlength=word.max() + 1) / (toxic == t).sum() for t in (0, 1)]
    density = np.bincount(doc, x * (share[1] > share[0])[word], minlength=len(toxic))
    return toxic + (toxic & (density > np.median(density[toxic == 1])))


def _word_values(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """A row for each word of a document, its value the word's count over the root of the text's length."""
    for batch in batches:
        for doc_id, toxic, text in zip(batch.column("doc_id").to_pylist(), batch.column("toxic").to_pylist(), texts(batch)):
            counts = Counter(_WORD.findall(text.lower()))
            scale = max(1, counts.total()) ** -0.5
            yield pa.RecordBatch.from_pydict({
                "doc_id": pa.array([str(doc_id)] * len(counts), pa.string()),
                "toxic": pa.array([toxic] * len(counts), pa.int32()),
                "word": pa.array(counts, pa.string()),
                "x": pa.array([n * scale for n in counts.values()], pa.float64()),
            })


def labelled_sample(docs: DataFrame, labels: DataFrame, samples: int) -> DataFrame:
    """``doc_id``, ``text`` and ``toxic`` of up to ``samples`` different texts for each label.

    Only ids and hashes meet the labels; the few chosen ids then fetch their texts.
    """
    hashed = docs.where(F.col("text").isNotNull()).select("doc_id", "text", F.xxhash64("text").alias("hash"))
    known = labels.select("doc_id", F.col("toxic").cast("int").alias("toxic")).where(F.col("toxic").isNotNull())
    slots = hashed.drop("text").join(known, "doc_id").groupBy("toxic", F.pmod("hash", F.lit(samples)))
    chosen = slots.agg(F.min(F.struct("hash", "doc_id")).alias("first")).select("toxic", "first.*")
    found = hashed.join(F.broadcast(chosen), ["doc_id", "hash"]).dropDuplicates(["toxic", "hash"])
    return found.select("doc_id", "text", "toxic")


def fit_severity(
    docs: DataFrame, labels: DataFrame, samples: int = 4000, evidence: float = 5.0, steps: int = 500
) -> SeverityModel:
    """Learn word weights and thresholds from ``docs`` (``doc_id``, ``text``) and ``labels`` (``doc_id``, ``toxic`` 0 or 1).

    Training uses a bounded sample: ``samples`` different texts for each
    label, whole, chosen by a hash.  A word gets a weight only if the number of toxic
    documents that have it is ``evidence`` standard deviations from what chance
    would give; all others would add noise to long texts.  Rows without text
    or label teach nothing; without both labels every document gets severity 0.
    """
    sample = stored(labelled_sample(docs, labels, samples), "toxicity-sample")
    size = {r["toxic"]: r["count"] for r in sample.groupBy("toxic").count().collect()}
    if set(size) != {0, 1}:
        return SeverityModel({}, (30.0, 30.0))
    share = size[1] / (size[0] + size[1])
    counts = sample.mapInArrow(_word_values, "doc_id string, toxic int, word string, x double")
    docs, toxic_docs = F.count(F.lit(1)), F.sum("toxic")
    surprise = F.abs(toxic_docs - docs * share) / F.sqrt(docs * share * (1 - share))
    telling = counts.groupBy("word").agg(docs.alias("docs"), surprise.alias("surprise"))
    telling = telling.where((F.col("docs") >= 5) & (F.col("surprise") >= evidence)).select("word")
    rows = counts.join(telling, "word").toPandas().sort_values(["toxic", "doc_id", "word"])
    if not len(rows):
        return SeverityModel({}, (30.0, 30.0))
    doc, _ = rows["doc_id"].factorize()
    word, vocabulary = rows["word"].factorize()
    with_words = np.zeros(doc.max() + 1, np.int64)
    with_words[doc] = rows["toxic"]
    without = [np.full(size[t] - (with_words == t).sum(), t) for t in (0, 1)]  # documents with no telling word
    toxic = np.concatenate([with_words, *without])
    x = rows["x"].to_numpy()
    weights, thresholds = fit_ordinal(x, doc, word, split_toxic(x, doc, word, toxic), steps)
    return SeverityModel(dict(zip(vocabulary, weights.tolist())), tuple(thresholds.tolist()))


def fit_ordinal(
    x: np.ndarray, doc: np.ndarray, word: np.ndarray, grade: np.ndarray, steps: int, penalty: float = 1e-5
) -> tuple[np.ndarray, np.ndarray]:
    """Maximum likelihood of the cumulative-link model by Adam steps.

    ``x[i]`` is the value of feature ``word[i]`` in document ``doc[i]``.  Each
    grade counts equally.  Thresholds stay in order because they are the first
    one plus positive gaps.
    """
    grades = grade.max() + 1
    share = len(grade) / (np.bincount(grade, minlength=grades)[grade] * grades)
    n_words = word.max() + 1
    p = np.concatenate([np.zeros(n_words + 1), np.zeros(grades - 2)])  # weights, first threshold, log gaps
    mean, square = np.zeros_like(p), np.zeros_like(p)
    for step in range(1, steps + 1):
        w, gaps = p[:n_words], np.exp(p[n_words + 1 :])
        thresholds = p[n_words] + np.concatenate([[0], np.cumsum(gaps)])
        score = np.bincount(doc, x * w[word], minlength=len(grade))
        above = _sigmoid(score[:, None] - thresholds)
        edges = np.column_stack([np.ones(len(grade)), above, np.zeros(len(grade))])
        slope = edges * (1 - edges)
        rows = np.arange(len(grade))
        chance = np.maximum(edges[rows, grade] - edges[rows, grade + 1], 1e-12)
        up, down = share * slope[rows, grade] / chance, share * slope[rows, grade + 1] / chance
        by_score = (down - up) / len(grade)  # of the mean loss
        by_threshold = np.array([up[grade == k + 1].sum() - down[grade == k].sum() for k in range(grades - 1)]) / len(grade)
        tail = np.cumsum(by_threshold[::-1])[::-1]
        gradient = np.concatenate([np.bincount(word, x * by_score[doc], n_words) + penalty * w, [tail[0]], tail[1:] * gaps])
        mean, square = 0.9 * mean + 0.1 * gradient, 0.99 * square + 0.01 * gradient**2
        p -= 0.1 * (mean / (1 - 0.9**step)) / (np.sqrt(square / (1 - 0.99**step)) + 1e-8)
    return p[:n_words], p[n_words] + np.concatenate([[0], np.cumsum(np.exp(p[n_words + 1 :]))])


def predict_severity(docs: DataFrame, model: SeverityModel) -> DataFrame:
    """Add ``severity`` (expected, from 0 to the highest grade), ``grade`` and ``toxic``.

    Whole texts are scored.  ``grade`` is the highest one that is more likely
    reached than not, ``toxic`` whether it is above 0.  A text that is null or
    has no word has severity 0.  Columns of those names are replaced.
    """
    kept = docs.drop("severity", "grade", "toxic")

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            chances = np.array([model.chances(t) for t in texts(batch)]).reshape(-1, len(model.thresholds))
            grade = (chances >= 0.5).sum(axis=1).astype(np.int32)
            added = [pa.array(chances.sum(axis=1)), pa.array(grade), pa.array(grade > 0)]
            yield pa.RecordBatch.from_arrays([*batch.columns, *added], [*batch.schema.names, "severity", "grade", "toxic"])

    return kept.mapInArrow(score, widened(kept, "severity double, grade int, toxic boolean"))

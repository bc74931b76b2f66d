"""A quality classifier learnt from trusted positives and unlabelled texts.

Style features of every text are computed in one pass.  A logistic model then
minimises the non-negative unbiased risk of positive-unlabelled learning: the
unlabelled texts stand for a mixture of good and bad ones in which good ones have
an estimated share, and the risk of the bad part may not fall below zero.
"""

from __future__ import annotations

import string
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tresorium.llm.text_blocks import blocks, map_texts, span_hashes, word_spans
from tresorium.session import checkpointed

FEATURES = ("length", "word_length", "symbols", "exclamations", "capitals", "digits", "stutter", "repetition", "lines", "sentence_ends")
#: Rows of each kind that a model is fitted on at most.
SAMPLE_ROWS = 20_000

_CLASSES = {
    "symbols": [ord(c) for c in string.punctuation if c not in ".,;:!?'-\"()"],
    "exclamations": [ord("!")],
    "capitals": list(range(0x41, 0x5B)),
    "digits": list(range(0x30, 0x3A)),
    "lines": [0x0A],
    "sentence_ends": [ord(c) for c in ".?"],
}


def _features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for ids, data, offsets in blocks(batches):
        n = len(ids)
        starts, ends, text = word_spans(data, offsets)
        words = np.bincount(text, minlength=n)
        size = np.maximum(words, 1)
        letters = np.bincount(text, ends - starts, minlength=n)
        hashes = span_hashes(data, starts, ends)
        again = (hashes[1:] == hashes[:-1]) & (text[1:] == text[:-1])
        order = np.lexsort((hashes, text))
        known = (hashes[order][1:] == hashes[order][:-1]) & (text[order][1:] == text[order][:-1])
        values = {
            "length": np.log1p(words) / 5,
            "word_length": letters / size / 10,
            "stutter": np.bincount(text[1:][again], minlength=n) / size,
            "repetition": np.bincount(text[order][1:][known], minlength=n) / size / np.log1p(size),
        }
        for name, members in _CLASSES.items():
            chosen = np.zeros(256, bool)
            chosen[members] = True
            sums = np.concatenate([[0], np.cumsum(chosen[data])])
            values[name] = (sums[offsets[1:]] - sums[offsets[:-1]]) / size
        # Shares per word, compressed so that a tenth already counts.
        columns = [values[f] if f in ("length", "word_length") else np.log1p(20 * values[f]) for f in FEATURES]
        yield pa.RecordBatch.from_arrays([ids, *map(pa.array, columns)], names=["id", *FEATURES])


def style_features(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``id`` and the style features of each text; null texts count as empty."""
    kind = docs.schema[id_col].dataType.simpleString()
    return map_texts(docs, id_col, text_col, _features, f"id {kind}, " + ", ".join(f"{f} double" for f in FEATURES))


@dataclass(frozen=True)
class QualityModel:
    """A logistic model over the style features."""

    weights: tuple[float, ...]
    bias: float

    def score(self) -> Column:
        total = F.lit(self.bias)
        for name, weight in zip(FEATURES, self.weights):
            total = total + F.col(name) * weight
        return 1 / (1 + F.exp(-total))


def fit_positive_unlabelled(positive: np.ndarray, unlabelled: np.ndarray, prior: float,
                            steps: int = 1500, rate: float = 0.05, penalty: float = 1e-4) -> QualityModel:
    """Minimises the non-negative unbiased risk with logistic loss by full-batch Adam steps.

    Where the estimated risk of the bad texts is below zero, the step goes against
    that part alone, which keeps the model from fitting single unlabelled texts.
    """
    mean, spread = unlabelled.mean(axis=0), unlabelled.std(axis=0) + 1e-6
    p, u = (np.hstack([(x - mean) / spread, np.ones((len(x), 1))]) for x in (positive, unlabelled))
    w, m, v = np.zeros(p.shape[1]), np.zeros(p.shape[1]), np.zeros(p.shape[1])
    for step in range(1, steps + 1):
        sp, su = 1 / (1 + np.exp(-p @ w)), 1 / (1 + np.exp(-u @ w))
        good = prior * (p.T @ (sp - 1)) / len(p)
        bad = (u.T @ su) / len(u) - prior * (p.T @ sp) / len(p)
        bad_risk = -np.log1p(-su + 1e-12).mean() + prior * np.log1p(-sp + 1e-12).mean()
        gradient = (good + bad if bad_risk >= 0 else -bad) + penalty * np.append(w[:-1], 0)
        m, v = 0.9 * m + 0.1 * gradient, 0.999 * v + 0.001 * gradient**2
        w = w - rate * (m / (1 - 0.9**step)) / (np.sqrt(v / (1 - 0.999**step)) + 1e-8)
    weights = w[:-1] / spread
    return QualityModel(tuple(map(float, weights)), float(w[-1] - mean @ weights))


def _sample(features: DataFrame, rows: int) -> np.ndarray:
    """At most ``rows`` rows, the same ones each time: those whose ids hash lowest.

    Higher hashes are left out before sorting, so that the driver gets little more than
    ``rows`` rows in all, not as many from every partition.
    """
    place = F.xxhash64(F.col("id").cast("string"))
    share = 1.25 * rows / max(features.count(), 1)
    low = features.where(place <= min(int((share - 0.5) * 2**64), 2**63 - 1))
    return low.orderBy(place, "id").limit(rows).select(*FEATURES).toPandas().to_numpy(float)


def score_quality(docs: DataFrame, labels: DataFrame, trainable: Column, id_col: str = "doc_id", text_col: str = "text",
                  label_col: str = "quality", sample_rows: int = SAMPLE_ROWS) -> DataFrame:
    """The id and ``score`` (0 to 1, higher for good texts) of every document.

    Only documents for which ``trainable`` (over the id column) holds are learnt
    from.  The positives are those labelled 1.  The share of 1 among their labels
    estimates the class prior.  Without positives every score is 0.5.
    """
    kinds = labels.where(trainable).select(F.col(id_col).alias("id"), F.col(label_col).alias("label")).where("label is not null").distinct()
    features = checkpointed(style_features(docs, id_col, text_col))
    prior = kinds.agg(F.avg("label")).first()[0] or 0.0
    positive = _sample(features.join(kinds.where("label = 1").select("id").distinct(), "id", "left_semi"), sample_rows)
    unlabelled = _sample(features.withColumn(id_col, F.col("id")).where(trainable), sample_rows)
    model = (fit_positive_unlabelled(positive, unlabelled, min(float(prior), 0.99)) if len(positive) and len(unlabelled)
             else QualityModel((0.0,) * len(FEATURES), 0.0))
    return features.select(F.col("id").alias(id_col), model.score().alias("score"))

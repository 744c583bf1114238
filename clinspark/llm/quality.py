"""Text quality from trusted good texts and unlabelled web text.

Positive-unlabelled learning: only good texts are trusted as labelled, everything else is a mixture
of both kinds with an estimated share of good ones, the class prior. A linear model minimises the
non-negative unbiased risk, which takes the good texts' part out of the mixture and never lets the
remaining risk of bad texts fall below zero. Features describe the form of the whole text: the share
of each byte and of each pair of neighbouring character classes, and how often a word follows itself.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clinspark.llm.arrow_text import NOT_SPACE, id_and, text_slices, words

# Character classes: other, lower case, upper case, digit, space, line break, end of sentence,
# other punctuation, bytes beyond ASCII.
CLASSES = 9
CLASS_OF = np.zeros(256, np.int64)
CLASS_OF[97:123], CLASS_OF[65:91], CLASS_OF[48:58], CLASS_OF[32], CLASS_OF[10] = 1, 2, 3, 4, 5
CLASS_OF[[ord(c) for c in ".?!,"]] = 6
CLASS_OF[[ord(c) for c in "\"#$%&'()*+-/:;<=>@[\\]^_`{|}~"]] = 7
CLASS_OF[128:] = 8
FEATURES = 128 + CLASSES * CLASSES + 2

# Bytes added to a text's length, so that chance doesn't rule the shares of short texts.
PADDING = 60


def features(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """One row for each text: square roots of the shares of ASCII bytes and of class pairs, share of repeated neighbours among words, log length."""
    n, size = len(offsets) - 1, np.diff(offsets)
    out = np.zeros((n, FEATURES))
    text = np.repeat(np.arange(n), size)
    share = 1 / (size + PADDING)[:, None]
    out[:, :128] = np.sqrt(np.bincount(text * 256 + data, minlength=n * 256).reshape(n, 256)[:, :128] * share)
    kind = CLASS_OF[data]
    pair = (text * CLASSES * CLASSES)[:-1] + kind[:-1] * CLASSES + kind[1:]
    pair = pair[text[1:] == text[:-1]]
    out[:, 128:-2] = np.sqrt(np.bincount(pair, minlength=n * CLASSES * CLASSES).reshape(n, -1) * share)
    _, _, word, owner = words(data, offsets, NOT_SPACE)
    again = owner[1:][(word[1:] == word[:-1]) & (owner[1:] == owner[:-1])]
    out[:, -2] = np.sqrt(np.bincount(again, minlength=n) / (np.bincount(owner, minlength=n) + PADDING / 6))
    out[:, -1] = np.log1p(size + PADDING)
    return out


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -40, 40)))


@dataclass
class QualityModel:
    """Weights on standardised features; the score is the probability that a text is good."""

    mean: np.ndarray
    scale: np.ndarray
    weights: np.ndarray
    bias: float
    slope: float = 1.0
    shift: float = 0.0

    def margin(self, x: np.ndarray) -> np.ndarray:
        return np.clip((x - self.mean) / self.scale, -8, 8) @ self.weights + self.bias

    def score(self, x: np.ndarray) -> np.ndarray:
        return _sigmoid(self.slope * self.margin(x) + self.shift)


def fit_positive_unlabelled(good: np.ndarray, mixed: np.ndarray, prior: float, steps: int = 600, rate: float = 0.02, decay: float = 1e-3) -> QualityModel:
    """Minimise the non-negative unbiased risk with the sigmoid loss.

    The risk of bad texts is that of the mixture less the good texts' share of it. Where it would
    fall below zero, the step is taken against it instead, so that the model can't overfit the mixture.
    """
    mean, scale = mixed.mean(axis=0), mixed.std(axis=0) + 1e-3
    p, u = (np.clip((x - mean) / scale, -8, 8) for x in (good, mixed))
    w, b = np.zeros(p.shape[1]), 0.0
    first, second = np.zeros(len(w) + 1), np.zeros(len(w) + 1)
    for step in range(1, steps + 1):
        at_p, at_u = _sigmoid(p @ w + b), _sigmoid(u @ w + b)
        slope_p, slope_u = at_p * (1 - at_p) / len(p), at_u * (1 - at_u) / len(u)
        bad_risk = at_u.mean() - prior * at_p.mean()
        towards_p, of_u = np.append(slope_p @ p, slope_p.sum()), np.append(slope_u @ u, slope_u.sum())
        bad = of_u - prior * towards_p
        gradient = -prior * towards_p + bad if bad_risk >= 0 else -bad
        gradient[:-1] += decay * w
        first = 0.9 * first + 0.1 * gradient
        second = 0.999 * second + 0.001 * gradient**2
        move = rate * (first / (1 - 0.9**step)) / (np.sqrt(second / (1 - 0.999**step)) + 1e-8)
        w, b = w - move[:-1], b - move[-1]
    return QualityModel(mean, scale, w, float(b))


def calibrate(model: QualityModel, x: np.ndarray, good: np.ndarray, steps: int = 60) -> QualityModel:
    """Turn margins into probabilities: a logistic curve through judged texts, by Newton steps."""
    margin = model.margin(x)
    design = np.stack([margin, np.ones_like(margin)], axis=1)
    # Smoothed targets keep the curve finite where both kinds are apart.
    high, low = (good.sum() + 1) / (good.sum() + 2), 1 / ((~good).sum() + 2)
    target, at = np.where(good, high, low), np.array([1.0, 0.0])
    for _ in range(steps):
        p = _sigmoid(design @ at)
        curve = (design * (p * (1 - p))[:, None]).T @ design + 1e-6 * np.eye(2)
        at = at - np.clip(np.linalg.solve(curve, design.T @ (p - target)), -1, 1)
    model.slope, model.shift = (float(at[0]), float(at[1])) if at[0] > 0 else (1.0, 0.0)
    return model


def text_features(texts: DataFrame, keep: list[str]) -> DataFrame:
    """``features`` of every whole text beside the columns in ``keep``."""

    def compute(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, data, offsets in text_slices(batches):
            x = pa.array(list(features(data, offsets).astype(np.float32)), pa.list_(pa.float32()))
            yield pa.RecordBatch.from_arrays([*(rows.column(c) for c in keep), x], [*keep, "x"])

    schema = ", ".join(f"`{c}` {texts.schema[c].dataType.simpleString()}" for c in keep)
    return texts.select(*keep, "text").mapInArrow(compute, f"{schema}, x array<float>")


def train(documents: DataFrame, labels: DataFrame, sample: int = 6_000, id_column: str = "doc_id") -> QualityModel | None:
    """Fit on at most ``sample`` judged and ``sample`` unjudged texts, those with the smallest id hashes.

    ``labels`` has the id and ``quality`` (1 good, 0 bad) and may hold only judgements that the model
    is allowed to learn from. The good ones are the trusted positives; their share among all
    judgements, not only the sampled ones, is the class prior. None if nothing good is sampled.
    """
    order = F.xxhash64(id_column)
    judgements = labels.where(F.col("quality").isNotNull()).groupBy(id_column).agg(F.min("quality").alias("quality"))
    prior = judgements.agg(F.avg((F.col("quality") == 1).cast("double"))).first()[0]
    judged = judgements.orderBy(order, id_column).limit(sample)
    mixed = documents.select(id_column).orderBy(order, id_column).limit(sample).withColumn("mixed", F.lit(True))
    chosen = judged.join(mixed, id_column, "full")
    rows = text_features(documents.select(id_column, "text").join(F.broadcast(chosen), id_column), [id_column, "quality", "mixed"]).toPandas()
    if not len(rows) or not (rows["quality"] == 1).any():
        return None
    rows = rows.sort_values([id_column])
    x = np.stack(rows.pop("x")).astype(float)
    good, known, unlabelled = (rows["quality"] == 1).to_numpy(), rows["quality"].notna().to_numpy(), rows["mixed"].notna().to_numpy()
    model = fit_positive_unlabelled(x[good], x[unlabelled] if unlabelled.any() else x, min(prior, 0.99))
    return calibrate(model, x[known], good[known])


def score_quality(documents: DataFrame, model: QualityModel | None, threshold: float = 0.7, id_column: str = "doc_id") -> DataFrame:
    """Score every whole text from 0 to 1; ``predicted`` is 1 from ``threshold`` on.

    Null texts are scored as empty ones. Without a model all texts score 0.5. Repeated rows stay
    repeated; other columns are ignored.
    """
    shared = documents.sparkSession.sparkContext.broadcast(model)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, data, offsets in text_slices(batches):
            value = shared.value.score(features(data, offsets)) if shared.value else np.full(rows.num_rows, 0.5)
            yield pa.RecordBatch.from_arrays([rows.column("id"), pa.array(value), pa.array((value >= threshold).astype(np.int32))], [id_column, "score", "predicted"])

    return documents.select(documents[id_column].alias("id"), documents["text"]).mapInArrow(score, id_and(documents, id_column, "score double, predicted int"))

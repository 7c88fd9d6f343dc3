"""Toxic documents, scored by a classifier that learns from positive and unlabelled text.

Only confirmed toxic documents count as labelled; everything else may be either.
The risk of calling unlabelled text clean is corrected by the share of toxic text
it holds, and is never driven below zero (non-negative PU learning).
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .words import ALPHANUMERIC, filter_texts, find_words, slices, span_hashes, text_bytes

#: Beginnings of words that are features besides whole words, in bytes: inflected
#: and compound forms of a toxic word share them.
PREFIXES = (4, 5, 6)


class Model(NamedTuple):
    """Weights of the chosen features, in ascending order of their hashes."""

    features: np.ndarray
    weights: np.ndarray
    bias: float


def text_features(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """32-bit hashes of the words and word beginnings of all texts, and the text of each."""
    words = find_words(data, offsets, ALPHANUMERIC)
    text = np.repeat(np.arange(len(offsets) - 1), np.diff(words.first))
    out, owner = [words.hash], [text]
    lower = data | np.where((data >= 65) & (data <= 90), 32, 0).astype(np.uint8)
    for size in PREFIXES:
        long = words.end - words.start > size
        out.append(span_hashes(lower, words.start[long], words.start[long] + size) + np.uint64(size))
        owner.append(text[long])
    return (np.concatenate(out) >> np.uint64(32)).astype(np.uint32), np.concatenate(owner)


def _featured(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for part in slices(batch, "text"):
            features, owner = text_features(*text_bytes(part.column("text")))
            own = np.unique((owner.astype(np.uint64) << np.uint64(32)) | features)
            cut = np.searchsorted(own >> np.uint64(32), np.arange(part.num_rows + 1, dtype=np.uint64))
            values = (own & np.uint64(0xFFFFFFFF)).astype(np.uint32)
            found = pa.array([values[a:b].tobytes() for a, b in zip(cut[:-1], cut[1:], strict=True)], pa.binary())
            yield pa.RecordBatch.from_arrays([part.column("toxic"), found], ["toxic", "features"])


def fit(positive: list[np.ndarray], unlabelled: list[np.ndarray], prior: float, size: int = 4096, steps: int = 400, rate: float = 0.1, penalty: float = 1e-4) -> Model:
    """Logistic classifier over distinct features, trained on the non-negative PU risk.

    Features are the ``size`` ones whose share among the positives exceeds that among
    the unlabelled the most, measured in standard errors.
    """
    texts = positive + unlabelled
    empty = Model(np.zeros(0, np.uint32), np.zeros(0), float(np.log(max(prior, 1e-6) / (1 - min(prior, 1 - 1e-6)))))
    if not positive or not unlabelled:
        return empty
    of_text = np.repeat(np.arange(len(texts)), [len(t) for t in texts])
    names, which = np.unique(np.concatenate(texts), return_inverse=True)
    n_p, n_u = len(positive), len(unlabelled)
    in_p = np.bincount(which[of_text < n_p], minlength=len(names))
    in_u = np.bincount(which[of_text >= n_p], minlength=len(names))
    share = (in_p + in_u + 1) / (n_p + n_u + 2)
    excess = (in_p / n_p - in_u / n_u) / np.sqrt(share * (1 - share) * (1 / n_p + 1 / n_u))
    chosen = np.sort(np.argsort(-excess, kind="stable")[:size])
    chosen = chosen[(excess[chosen] > 2) & (in_p[chosen] > 1)]
    if not len(chosen):
        return empty
    column = np.full(len(names), -1)
    column[chosen] = np.arange(len(chosen))
    on = column[which] >= 0
    row, col = of_text[on], column[which[on]]

    is_p = np.arange(len(texts)) < n_p
    weights = np.append(np.zeros(len(chosen)), empty.bias)
    first, second = np.zeros_like(weights), np.zeros_like(weights)
    for step in range(1, steps + 1):
        score = np.bincount(row, weights[col], len(texts)) + weights[-1]
        p = 1 / (1 + np.exp(-np.clip(score, -30, 30)))
        clean_loss = np.logaddexp(0, score)
        negative_risk = clean_loss[~is_p].mean() - prior * clean_loss[is_p].mean()
        pull = np.where(is_p, -prior * p / n_p, p / n_u)
        pull = np.where(is_p, prior * (p - 1) / n_p, 0) + pull if negative_risk >= 0 else -pull
        slope = np.append(np.bincount(col, pull[row], len(chosen)), pull.sum()) + penalty * np.append(weights[:-1], 0)
        first, second = 0.9 * first + 0.1 * slope, 0.999 * second + 0.001 * slope**2
        weights -= rate * (first / (1 - 0.9**step)) / (np.sqrt(second / (1 - 0.999**step)) + 1e-8)
    return Model(names[chosen], weights[:-1], float(weights[-1]))


def score_texts(data: np.ndarray, offsets: np.ndarray, model: Model) -> np.ndarray:
    """Probability that each text is toxic."""
    total = np.full(len(offsets) - 1, model.bias)
    if len(model.features):
        features, owner = text_features(data, offsets)
        known = np.zeros(1 << 16, dtype=bool)
        known[model.features & 0xFFFF] = True
        maybe = known[features & 0xFFFF]
        features, owner = features[maybe], owner[maybe]
        at = np.minimum(np.searchsorted(model.features, features), len(model.features) - 1)
        hit = model.features[at] == features
        found = np.unique((owner[hit] << 32) | at[hit])
        total += np.bincount(found >> 32, model.weights[found & 0xFFFFFFFF], len(total))
    return 1 / (1 + np.exp(-np.clip(total, -500, 500)))


def _scored(model: Model) -> Callable:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "text"):
                score = score_texts(*text_bytes(part.column("text")), model)
                yield pa.RecordBatch.from_arrays([part.column("doc_id"), pa.array(score)], ["doc_id", "score"])

    return run


def held_out(doc_id: str = "doc_id") -> F.Column:
    """Whether a document's label is kept for testing: one in five, by the CRC of its id."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string").cast("binary")) % 5 == 0, F.lit(False))


def train_toxicity(documents: DataFrame, labels: DataFrame, positives: int = 2000, unlabelled: int = 6000) -> Model:
    """Fit the classifier on at most so many confirmed toxic and unlabelled texts.

    ``labels`` needs ``doc_id`` and ``toxic`` (0 or 1; nulls are ignored, and one 1 is
    enough if a document has several). The prior is the toxic share of its documents.
    Held-out documents take no part, not even as unlabelled text. The texts are those
    whose ids have the smallest hashes. Without any toxic text, every score is the prior.
    """
    known = labels.where(~held_out() & F.col("toxic").isNotNull() & F.col("doc_id").isNotNull()).groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
    prior = known.agg(F.avg("toxic")).first()[0] or 0.0
    by_hash = F.xxhash64("doc_id")
    toxic = known.where("toxic = 1").select("doc_id").orderBy(by_hash, "doc_id").limit(positives)
    other = documents.select("doc_id").where(~held_out() & F.col("doc_id").isNotNull()).distinct().orderBy(by_hash, "doc_id").limit(unlabelled)
    chosen = toxic.withColumn("toxic", F.lit(True)).unionByName(other.withColumn("toxic", F.lit(False)))
    sample = documents.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").select("toxic", "text")
    found = sample.mapInArrow(_featured, "toxic boolean, features binary").toArrow()
    texts = [np.frombuffer(x.as_buffer(), dtype=np.uint32) for x in found.column("features")]
    is_toxic = found.column("toxic").to_pylist()
    return fit([t for t, y in zip(texts, is_toxic, strict=True) if y], [t for t, y in zip(texts, is_toxic, strict=True) if not y], prior)


def score_toxicity(documents: DataFrame, model: Model) -> DataFrame:
    """``doc_id`` and ``score`` (0 to 1, higher for toxic text) of each row.

    A null or empty text gets the score of a text without known features. Repeated
    rows get equal scores; other columns are ignored.
    """
    kind = documents.schema["doc_id"].dataType.simpleString()
    return documents.select("doc_id", "text").mapInArrow(_scored(model), f"doc_id {kind}, score double")


def without_toxic(documents: DataFrame, model: Model, threshold: float = 0.5) -> DataFrame:
    """The rows, with all their columns, whose text scores below the threshold."""
    return documents.mapInArrow(filter_texts(lambda data, offsets: score_texts(data, offsets, model) < threshold), documents.schema)

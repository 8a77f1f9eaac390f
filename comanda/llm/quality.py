"""A quality classifier that learns from trusted good documents and unlabelled text.

No bad examples are needed. The risk of calling unlabelled text bad, less the part of it that good text explains (its
share of all text is the class prior), estimates the risk on bad text. That estimate can't truly be negative, so where
it becomes so, training lets it be instead of overfitting. The features tell how often each byte, letter triple and word
occurs, and how much a text repeats itself. Part of the unlabelled text takes part a second time with its characters in
random order, so that letters in the right shares don't make a good text.
"""

from __future__ import annotations

import zlib
from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from comanda.llm.rules import repeated_window_words

#: About so many trusted documents, and as many unlabelled ones, are used for training.
SAMPLE_ROWS = 5_000
#: One in so many unlabelled documents also takes part scrambled.
SCRAMBLED = 4
#: Numbers of hashed features.
TRIPLE_BITS, WORD_BINS = 10, 256
#: Texts whose features are held at a time when texts are scored.
SCORED_AT_ONCE = 256
STEPS, RATE, DECAY = 600, 0.05, 1e-3
#: Documents with this score or more are predicted to be good.
THRESHOLD = 0.7


def features(text: str | None) -> np.ndarray:
    """Square roots of the shares of bytes, letter triples and words, and shares of repeated words.

    All are 0 for a null or empty text.
    """
    data = (text or "").encode()
    words = data.split()
    codes = np.frombuffer(data, np.uint8)
    wide = codes.astype(np.uint32)
    triples = ((wide[:-2] << 16 | wide[1:-1] << 8 | wide[2:]) * np.uint32(0x9E3779B1)) >> np.uint32(32 - TRIPLE_BITS)
    hashes = np.fromiter((zlib.crc32(w) % WORD_BINS for w in words), np.int64, len(words))
    shares = [np.bincount(x, minlength=n) / max(1, len(x)) for x, n in ((codes, 256), (triples, 1 << TRIPLE_BITS), (hashes, WORD_BINS))]
    n = max(1, len(words))
    again = sum(a == b for a, b in zip(words, words[1:], strict=False))
    return np.concatenate([*map(np.sqrt, shares), [again / n, repeated_window_words(words) / n]]).astype(np.float32)


def scrambled(text: str | None) -> str:
    """The characters of a text in random order, the same one each time."""
    codes = np.frombuffer((text or "").encode("utf-32-le"), "<u4")
    return codes[np.random.default_rng(len(codes)).permutation(len(codes))].tobytes().decode("utf-32-le")


@dataclass(frozen=True)
class Model:
    """Weights of the features, the last one being the constant."""

    weights: np.ndarray

    def score(self, rows: np.ndarray) -> np.ndarray:
        """Probability that each row of features belongs to a good document."""
        return 1 / (1 + np.exp(-np.clip(rows @ self.weights[:-1] + self.weights[-1], -30, 30)))


def fit(good: np.ndarray, unlabelled: np.ndarray, prior: float) -> Model:
    """Minimise the non-negative unbiased risk of the logistic loss by gradient steps with adaptive rates."""
    good, unlabelled = (np.column_stack([x, np.ones(len(x), x.dtype)]) for x in (good, unlabelled))
    spread = np.vstack([good, unlabelled]).std(axis=0)
    scale = 1 / np.maximum(spread, np.float32(0.01))
    scale[-1] = 1
    good, unlabelled = good * scale, unlabelled * scale
    w, mean, square, total = np.zeros((4, good.shape[1]))
    for step in range(1, STEPS + 1):
        p, u = (1 / (1 + np.exp(-np.clip(x @ w, -30, 30))) for x in (good, unlabelled))
        as_bad = lambda score: -np.log1p(-np.minimum(score, 1 - 1e-12)).mean()
        slope = prior * ((p - 1) @ good) / len(p) + DECAY * w
        if as_bad(u) > prior * as_bad(p):
            slope += u @ unlabelled / len(u) - prior * (p @ good) / len(p)
        mean, square = 0.9 * mean + 0.1 * slope, 0.999 * square + 0.001 * slope**2
        w = w - RATE * (mean / (1 - 0.9**step)) / (np.sqrt(square / (1 - 0.999**step)) + 1e-8)
        total += w * (step > STEPS // 2)
    return Model(total / (STEPS - STEPS // 2) * scale)  # single steps may overshoot


def held_out(doc_id: str | Column = "doc_id") -> Column:
    """Whether a document is kept from training: the checksum of its id leaves 2 when divided by 4. A null id isn't."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string")) % 4 == 2, F.lit(False))


def train(docs: DataFrame, labels: DataFrame, sample_rows: int = SAMPLE_ROWS) -> Model:
    """Learn from the documents that ``labels`` (``doc_id``, ``quality``) marks 1, and from unlabelled text.

    Labels of held-out documents are never read. The class prior is the share of good ones among labelled documents.
    Both samples are chosen by a hash of the id and hold about ``sample_rows`` documents, so what reaches the driver
    is bounded. Without good or without other documents, every text gets the prior as its score (0.5 without labels).
    """
    known = labels.where(~held_out()).where("doc_id IS NOT NULL AND quality IS NOT NULL")
    known = known.groupBy(F.col("doc_id").alias("of")).agg(F.min("quality").alias("quality"))
    n_known, n_good = known.agg(F.count("*"), F.count_if(F.col("quality") == 1)).first()
    prior = n_good / n_known if n_known else 0.5
    place = lambda key, seed, n: F.pmod(F.xxhash64(key, F.lit(seed)), F.lit(max(1, n)))
    good_ids = known.where((F.col("quality") == 1) & (place("of", 1, n_good) < sample_rows)).select("of")
    rows = docs.select("doc_id", "text").where(~held_out())

    def collect(some: DataFrame, change: Callable[[str | None], str | None] = lambda text: text) -> np.ndarray:
        form = F.arrow_udf(lambda texts: pa.array([features(change(x.as_py())).tobytes() for x in texts], pa.binary()), "binary")
        return np.array([np.frombuffer(r[0], np.float32) for r in some.select(form("text")).toLocalIterator()])

    good = collect(rows.join(F.broadcast(good_ids), F.col("doc_id") == F.col("of"), "left_semi"))  # about sample_rows ids
    n_docs = docs.count()
    unlabelled = collect(rows.where(place("doc_id", 2, n_docs) < sample_rows))
    if not len(good) or not len(unlabelled):
        logit = np.log((prior + 1e-6) / (1 - prior + 1e-6))
        return Model(np.append(np.zeros(len(features(""))), logit))
    bad = collect(rows.where(place("doc_id", 3, SCRAMBLED * n_docs) < sample_rows), scrambled)
    share = len(unlabelled) / (len(unlabelled) + len(bad))
    return fit(good, np.vstack([unlabelled, bad]) if len(bad) else unlabelled, prior * share)


def score(text: str | Column, model: Model) -> Column:
    """Probability that a text is good. Null and empty texts have a score too."""

    def scored(texts: pa.Array) -> pa.Array:
        parts = (texts[k : k + SCORED_AT_ONCE] for k in range(0, len(texts), SCORED_AT_ONCE))
        scores = [model.score(np.array([features(x.as_py()) for x in part])) for part in parts]
        return pa.array(np.concatenate(scores) if scores else [], pa.float64())

    return F.arrow_udf(scored, "double")(text)

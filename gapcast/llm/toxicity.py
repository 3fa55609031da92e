"""Toxicity scores from a logistic regression trained with FTRL-proximal.

Features are hashed words, word pairs and pairs with one word between them, each
counted once per text.  Every coordinate has its own learning rate, and the L1
term leaves most weights at exactly zero, so the model is a short list that is
sent to every task.
"""

from __future__ import annotations

import re
import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

FEATURE_BITS = 22
TRAINING_DOCUMENTS = 12_000

# Signs outside ASCII that part words: Latin-1 signs, general and CJK punctuation.
FOREIGN_SIGNS = re.compile(r"[\u00a0-\u00a9\u00ab-\u00b4\u00b6-\u00b9\u00bb-\u00bf\u2000-\u206f\u3000-\u303f]")
SIGNS_TO_SPACES = bytes(b if b >= 0x80 or chr(b).isalnum() else 0x20 for b in range(256))

# Odd factors that keep a word, a pair and a pair with a gap apart.
WORD_FACTOR, NEXT_FACTOR, GAP_FACTOR = np.uint32(0x9E3779B1), np.uint32(0x85EBCA77), np.uint32(0xC2B2AE3D)


def features(text: str | None) -> np.ndarray:
    """Hashed features of a text in order, repeats included."""
    if not text:
        return np.array([], np.uint32)
    lowered = text.lower()
    if not lowered.isascii():
        lowered = FOREIGN_SIGNS.sub(" ", lowered)
    words = lowered.encode("utf-8", "replace").translate(SIGNS_TO_SPACES).split()
    hashes = np.fromiter(map(zlib.crc32, words), np.uint32, len(words)) * WORD_FACTOR
    pairs = (hashes[:-1] ^ hashes[1:] >> np.uint32(7)) * NEXT_FACTOR + hashes[1:]
    gaps = (hashes[:-2] ^ hashes[2:] >> np.uint32(7)) * GAP_FACTOR + hashes[2:]
    return np.concatenate((hashes, pairs, gaps)) >> np.uint32(32 - FEATURE_BITS)


class Weights:
    """The non-zero weights of a fitted model and its intercept."""

    def __init__(self, index: np.ndarray, weight: np.ndarray, intercept: float):
        self.index, self.weight, self.intercept = index, weight, intercept

    def table(self) -> np.ndarray:
        dense = np.zeros(1 << FEATURE_BITS, np.float32)
        dense[self.index] = self.weight
        return dense


def fit_ftrl(
    examples: list[np.ndarray],
    labels: list[int],
    alpha: float = 1.0,
    beta: float = 1.0,
    l1: float = 16.0,
    l2: float = 0.1,
    passes: int = 10,
) -> Weights:
    """Fit on feature lists without repeats, in the given order.

    Without examples the intercept is minus infinity, so every score is 0.
    """
    if not examples:
        return Weights(np.array([], np.int64), np.array([], np.float32), -np.inf)
    bias = 1 << FEATURE_BITS
    z, n = np.zeros(bias + 1), np.zeros(bias + 1)

    def weights(i: np.ndarray) -> np.ndarray:
        limit = np.where(i == bias, 0.0, l1)
        shrunk = np.sign(z[i]) * np.maximum(np.abs(z[i]) - limit, 0)
        return -shrunk / ((beta + np.sqrt(n[i])) / alpha + l2)

    examples = [np.append(x.astype(np.int64), bias) for x in examples]
    for _ in range(passes):
        for i, label in zip(examples, labels):
            w = weights(i)
            gradient = 1 / (1 + np.exp(-np.clip(w.sum(), -35, 35))) - label
            z[i] += gradient - (np.sqrt(n[i] + gradient**2) - np.sqrt(n[i])) / alpha * w
            n[i] += gradient**2
    everything = weights(np.arange(bias + 1))
    index = np.flatnonzero(everything[:bias])
    return Weights(index, everything[index].astype(np.float32), float(everything[bias]))


def learn_toxicity(docs: DataFrame, labels: DataFrame, max_documents: int = TRAINING_DOCUMENTS) -> Weights:
    """A model of ``labels.toxic`` for the texts of ``docs``.

    At most about ``max_documents`` labelled documents, drawn by a hash of their
    ids, are used; all of them where there are fewer.  Null labels teach nothing
    and null texts count as empty; other columns are not read.  The fit runs in one task on this bounded set.
    """
    known = labels.where("toxic is not null and doc_id is not null").select(
        F.col("doc_id").alias("labelled"), F.col("toxic").cast("int").alias("toxic")
    )
    rows = max(1, known.count())
    draw = F.pmod(F.xxhash64("labelled"), F.lit(1 << 30)) / F.lit(float(1 << 30))
    chosen = F.broadcast(known.where(draw * rows < max_documents))

    @F.pandas_udf("array<int>")
    def distinct_features(texts: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for batch in texts:
            yield pd.Series([np.unique(features(t)).astype(np.int32) for t in batch], dtype=object)

    def fit(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values(["turn", "toxic"], kind="stable")
        model = fit_ftrl(list(rows["features"]), rows["toxic"].tolist())
        return pd.DataFrame(
            {"index": [model.index.tolist()], "weight": [model.weight.tolist()], "intercept": [model.intercept]}
        )

    texts = docs.select("doc_id", "text").join(chosen, F.col("doc_id") == F.col("labelled"))
    examples = texts.select(F.xxhash64("labelled").alias("turn"), "toxic", distinct_features("text").alias("features"))
    fitted = examples.groupBy().applyInPandas(fit, "index array<int>, weight array<float>, intercept double").collect()
    if not fitted:
        return fit_ftrl([], [])
    model = fitted[0]
    return Weights(np.array(model["index"], np.int64), np.array(model["weight"], np.float32), model["intercept"])


def toxicity(text: Column, model: Weights) -> Column:
    """Probability that a text is toxic; a null text scores like an empty one."""

    @F.pandas_udf("double")
    def score(texts: Iterator[pd.Series]) -> Iterator[pd.Series]:
        table = model.table()
        for batch in texts:
            sums = []
            for text in batch:
                found = features(text)
                found = np.unique(found[table[found] != 0])
                sums.append(float(table[found].sum()) + model.intercept)
            with np.errstate(over="ignore"):
                yield pd.Series(1 / (1 + np.exp(-np.array(sums, np.float64))))

    return score(text)

"""Language identification by rank-order profiles of character n-grams.

A language's profile is the list of its most frequent n-grams.  A document's own
list is compared with each profile by the out-of-place distance: how many ranks
every n-gram lies from its place in the profile, or the longest possible way
where the profile lacks it.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

UNKNOWN = "und"
PROFILE_SIZE = 400
DOCUMENTS_PER_LANGUAGE = 2_000
LANGUAGE_LIMIT = 1_000

# An n-gram of up to three characters is one number: 21 bits hold a code point.
POINT_BITS = 21
SPACE = ord(" ")
NOT_LETTERS = re.compile(r"[\W\d_]+")

LANGUAGE_SCHEMA = "lang string, score double"


def ngrams(text: str | None) -> np.ndarray:
    """Every n-gram of one to three characters in a text, as numbers.

    Letters are lower-cased and words are set between single spaces; n-grams do
    not reach over a word's end, and a space alone is none.
    """
    letters = NOT_LETTERS.sub(" ", text.lower()) if text else ""
    if not letters.strip():
        return np.array([], np.int64)
    points = np.frombuffer(f" {letters.strip()} ".encode("utf-32-le", "replace"), "<u4").astype(np.int64)
    pairs = points[:-1] << POINT_BITS | points[1:]
    triples = pairs[:-1] << POINT_BITS | points[2:]
    return np.concatenate((points[points != SPACE], pairs, triples[points[1:-1] != SPACE]))


def ranked(grams: np.ndarray, size: int) -> np.ndarray:
    """The ``size`` most frequent n-grams in order; ties go to the smaller number."""
    values, counts = np.unique(grams, return_counts=True)
    return values[np.argsort(-counts, kind="stable")[:size]]


class Profiles:
    """Rank tables of all learned languages over their joint n-grams."""

    def __init__(self, profiles: dict[str, list[int]], size: int):
        self.size = size
        self.names = sorted(profiles)
        self.grams = np.unique(np.concatenate([np.array(p, np.int64) for p in profiles.values()] or [np.array([], np.int64)]))
        # The last row stands for n-grams that no profile has.
        self.ranks = np.full((len(self.grams) + 1, len(self.names)), -1, np.int64)
        for column, name in enumerate(self.names):
            self.ranks[np.searchsorted(self.grams, profiles[name]), column] = np.arange(len(profiles[name]))

    def closest(self, text: str | None) -> tuple[str, float]:
        """The language at the smallest distance and how near it is, from 0 to 1."""
        own = ranked(ngrams(text), self.size)
        if not len(own) or not self.names or not any(map(str.isalpha, text)):
            return UNKNOWN, 0.0
        at = np.searchsorted(self.grams, own)
        known = self.grams[np.minimum(at, len(self.grams) - 1)] == own
        ranks = self.ranks[np.where(known, at, len(self.grams))]
        distance = np.where(ranks < 0, self.size, np.abs(ranks - np.arange(len(own))[:, None])).sum(0)
        best = int(np.argmin(distance))
        return self.names[best], 1 - float(distance[best]) / (self.size * len(own))


def learn_profiles(
    docs: DataFrame, size: int = PROFILE_SIZE, documents_per_language: int = DOCUMENTS_PER_LANGUAGE
) -> Profiles:
    """Profiles of the languages that ``lang`` names in ``docs``.

    About ``documents_per_language`` documents of each language, drawn by a hash
    of their ids, are counted; all of them where there are fewer.  Rows without
    text or language teach nothing.
    """
    labelled = docs.where("lang is not null and text is not null")
    totals = labelled.groupBy("lang").count().limit(LANGUAGE_LIMIT + 1).collect()
    if len(totals) > LANGUAGE_LIMIT:
        raise ValueError(f"more than {LANGUAGE_LIMIT} languages in the column lang")
    if not totals:
        return Profiles({}, size)
    share = F.create_map(*[F.lit(x) for r in totals for x in (r["lang"], documents_per_language / r["count"])])
    draw = F.pmod(F.xxhash64("doc_id"), F.lit(1 << 30)) / F.lit(float(1 << 30))
    chosen = labelled.where(draw < share[F.col("lang")])

    def count_grams(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for lang, texts in batch.groupby("lang")["text"]:
                values, counts = np.unique(np.concatenate([ngrams(t) for t in texts]), return_counts=True)
                yield pd.DataFrame({"lang": lang, "gram": values, "n": counts})

    counts = chosen.select("lang", "text").mapInPandas(count_grams, "lang string, gram long, n long")
    # One list per language, cut to its length while rows are merged.
    first = F.slice(F.sort_array(F.collect_list(F.struct(-F.col("n"), "gram"))), 1, size)
    summed = counts.groupBy("lang", "gram").agg(F.sum("n").alias("n"))
    part = F.pmod("gram", F.lit(64)).alias("part")
    shortened = summed.groupBy("lang", part).agg(first.alias("best")).select("lang", F.explode("best").alias("best"))
    rows = shortened.groupBy("lang").agg(F.slice(F.sort_array(F.collect_list("best")), 1, size).alias("best")).collect()
    return Profiles({r["lang"]: [g["gram"] for g in r["best"]] for r in rows}, size)


def language(text: Column, profiles: Profiles) -> Column:
    """``lang`` and ``score`` of a text column, as a struct.

    ``lang`` is ``und`` with score 0 where the text is null or has no letter, or
    where no language was learned.
    """

    @F.pandas_udf(LANGUAGE_SCHEMA)
    def closest(texts: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for batch in texts:
            yield pd.DataFrame([profiles.closest(t) for t in batch], columns=["lang", "score"])

    return closest(text)


def drop_unidentified(docs: DataFrame, profiles: Profiles, min_score: float = 0.05) -> DataFrame:
    """``docs`` whose language is known: not ``und`` and a score of ``min_score`` or more.

    Rows are judged by their text alone; all columns are returned as they are.
    """
    found = language(docs["text"], profiles)
    return docs.where((found["lang"] != UNKNOWN) & (found["score"] >= min_score))

"""Spelling variants: words that are one edit apart from a more frequent word.

The vocabulary of a corpus is too large for one sorted list, so it is cut into many.
Two words at one edit agree outside the third of the word that holds the edit.  Each
word goes to the lists of all words that agree with it outside one third, and every list
is sorted and scanned on its own.  In a scan the rows of the edit matrix are kept for
the prefix that a word shares with its neighbour, and a whole range of words is passed
over once their common prefix is more than one edit away.
"""

from __future__ import annotations

from bisect import bisect_left
from collections.abc import Iterator
from itertools import groupby
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gapcast.llm.text import ascii_lower, staged

LETTERS = r"[A-Za-zÀ-ÿ]+"
PARTS = 3
LAST_CHARACTER = "\U0010ffff"
NEAR = "word string, n_near long, form_n long, form string"
ROWS_PER_BATCH = 10_000


def vocabulary(docs: DataFrame, least_length: int, least_count: int) -> DataFrame:
    """``word, n``: runs of letters with A-Z in lower case, and how often they occur."""
    runs = F.regexp_extract_all(ascii_lower(F.col("text")), F.lit(LETTERS), F.lit(0))
    return (
        docs.select(F.explode(runs).alias("word"))
        .where(F.char_length("word") >= least_length)
        .groupBy("word")
        .agg(F.count(F.lit(1)).alias("n"))
        .where(F.col("n") >= least_count)
    )


def borders(size: int, part: int) -> tuple[int, int]:
    """Letters before and after part ``part`` of a word of ``size`` letters."""
    return size * part // PARTS, size - size * (part + 1) // PARTS


def lists_of(word: Column, least_length: int) -> Column:
    """The lists that ``word`` belongs to: ``size, part, start, end``.

    ``size`` is the length of the shorter word of a pair: the word's own or one less.
    """
    own = F.char_length(word)
    found = []
    for size in (own, own - 1):
        for part in range(PARTS):
            before = F.floor(size * part / PARTS).cast("int")
            after = (size - F.floor(size * (part + 1) / PARTS)).cast("int")
            found.append(
                F.when(
                    size >= least_length,
                    F.struct(
                        size.alias("size"),
                        F.lit(part).alias("part"),
                        F.substring(word, F.lit(1), before).alias("start"),
                        F.substring(word, own - after + 1, after).alias("end"),
                    ),
                )
            )
    return F.array_compact(F.array(*found))


def shared_prefix(a: str, b: str) -> int:
    return next((i for i, (x, y) in enumerate(zip(a, b)) if x != y), min(len(a), len(b)))


def one_edit_pairs(words: list[str], shared: int = 0) -> Iterator[tuple[int, int]]:
    """Positions ``i < j`` of the words in a sorted list that are exactly one edit apart.

    All words share their first ``shared`` letters.  ``rows[d]`` holds the distances of
    the first d letters of the word being read to the first d - 1, d and d + 1 letters
    of word i; other cells of the edit matrix are over one edit anyway.
    """
    common = [0, *map(shared_prefix, words, words[1:])]
    for i, word in enumerate(words):
        letters = f"{word}\0\0"
        rows = [(1, 0, 1)] * (shared + 1)
        if not shared:
            rows = [(2, 0, 1)]
        j = i + 1
        while j < len(words):
            other = words[j]
            del rows[common[j] + 1 :]
            for depth in range(len(rows) - 1, len(other)):
                letter, (low, same, high) = other[depth], rows[depth]
                low = min(low + (depth == 0 or letters[depth - 1] != letter), same + 1)
                same = min(same + (letters[depth] != letter), high + 1, low + 1)
                high = min(high + (letters[depth + 1 : depth + 2] != letter), same + 1)
                if low > 1 and same > 1 and high > 1:
                    j = bisect_left(words, other[: depth + 1] + LAST_CHARACTER, j + 1)
                    break
                rows.append((low, same, high))
            else:
                longer = len(word) - len(other)
                if -1 <= longer <= 1 and rows[-1][1 + longer] == 1:
                    yield i, j
                j += 1


def found_before(a: str, b: str, size: int, part: int) -> bool:
    """Whether two words also meet in a list of an earlier part."""
    for start, end in (borders(size, p) for p in range(part)):
        if a[:start] == b[:start] and a[len(a) - end :] == b[len(b) - end :]:
            return True
    return False


def scan_lists(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """For each word of each list, how many near words it has there and the most frequent one."""
    rows = (row for batch in batches for row in zip(*(c.to_pylist() for c in batch.columns)))
    out: list[tuple] = []
    for (size, part, *_), group in groupby(rows, itemgetter(0, 1, 2, 3)):
        words, counts = zip(*(row[4:] for row in group))
        if len(words) == 1:
            continue
        near: dict[int, list[int]] = {}
        for i, j in one_edit_pairs(words, borders(size, part)[0]):
            a, b = words[i], words[j]
            if min(len(a), len(b)) == size and not found_before(a, b, size, part):
                near.setdefault(i, []).append(j)
                near.setdefault(j, []).append(i)
        for i, others in near.items():
            best = min(others, key=lambda j: (-counts[j], words[j]))
            out.append((words[i], len(others), counts[best], words[best]))
        if len(out) >= ROWS_PER_BATCH:
            yield near_batch(out)
            out = []
    if out:
        yield near_batch(out)


def near_batch(rows: list[tuple]) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array(c) for c in zip(*rows)], ["word", "n_near", "form_n", "form"])


def near_words(words: DataFrame, least_length: int) -> DataFrame:
    """``word, n_near, form, form_n`` of every word that has others at one edit."""
    tasks = int(words.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    keys = ["size", "part", "start", "end"]
    lists = (
        words.select(F.explode(lists_of(F.col("word"), least_length)).alias("list"), "word", "n")
        .select("list.*", "word", "n")
        .repartition(tasks, *keys)
        .sortWithinPartitions(*keys, "word")
    )
    best = F.min(F.struct((-F.col("form_n")).alias("order"), "form"))
    return (
        lists.mapInArrow(scan_lists, NEAR)
        .groupBy("word")
        .agg(F.sum("n_near").alias("n_near"), best.alias("best"))
        .select("word", "n_near", F.col("best.form").alias("form"), (-F.col("best.order")).alias("form_n"))
    )


def last_forms(forms: DataFrame) -> DataFrame:
    """``word, root``: where following ``form`` from each word ends.

    Every turn doubles the steps taken, and a form is always more frequent than its
    word, so a few turns are enough.
    """
    roots = staged(forms.select("word", F.col("form").alias("root")), "roots")
    while True:
        onward = roots.select(F.col("word").alias("root"), F.col("root").alias("next"))
        longer = roots.join(onward, "root", "left")
        roots = staged(longer.select("word", F.coalesce("next", "root").alias("root"), "next"), "roots")
        if roots.where("next IS NOT NULL").isEmpty():
            return roots.select("word", "root")
        roots = roots.drop("next")


def spelling_variants(
    docs: DataFrame, least_length: int = 5, least_count: int = 3, ratio: float = 2.0
) -> DataFrame:
    """The words of ``docs`` with the more common spelling that each may stand for.

    Returns ``word, form, root, n, n_near, form_n``.  Words are runs of letters with at
    least ``least_length`` letters and ``least_count`` occurrences.  ``n_near`` counts
    the words at one inserted, deleted or replaced letter.  ``form`` is the most
    frequent of them (of equals the first in code-point order), if it occurs at least
    ``ratio`` times (over 1) as often as the word, else null.  ``root`` is reached by following
    forms to the last; a word without form is its own root.  Null and empty texts have
    no words.  Only the column ``text`` is read.
    """
    if ratio <= 1:
        raise ValueError("ratio must be over 1, so that forms lead to ever more frequent words")
    words = staged(vocabulary(docs, least_length, least_count), "vocabulary")
    near = words.join(near_words(words, least_length), "word", "left")
    common = F.col("form_n") >= F.col("n") * ratio
    forms = staged(
        near.select(
            "word",
            "n",
            F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"),
            F.when(common, F.col("form")).alias("form"),
            F.when(common, F.col("form_n")).alias("form_n"),
        ),
        "forms",
    )
    roots = last_forms(forms.where("form IS NOT NULL"))
    return forms.join(roots, "word", "left").select(
        "word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n"
    )

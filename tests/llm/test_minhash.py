"""Near duplicates by shingles against comparisons of all texts with each other."""

import random

import numpy as np
import pytest

from gapcast.llm import minhash

SCHEMA = "doc_id long, text string, set string, bands int, family string, group string, n int"


def plain_set(text, size):
    words = (text or "").encode().lower().split()
    return {tuple(words[i : i + size]) for i in range(max(len(words) - size + 1, 1))} if words else set()


def plain_groups(rows, size):
    sets = [plain_set(t, size) for _, t in rows]
    group = list(range(len(rows)))
    for i, a in enumerate(sets):
        for j, b in enumerate(sets[:i]):
            if a and b and 100 * len(a & b) >= 80 * len(a | b) and group[i] != group[j]:
                old = group[i]
                group = [group[j] if g == old else g for g in group]
    ids = {}
    for (i, _), g in zip(rows, group):
        ids[g] = min(ids.get(g, i), i)
    return sorted((i, len(s), ids[g]) for (i, _), s, g in zip(rows, sets, group))


def copies(rng, words, n, share):
    """Copies of a made-up text with some words replaced."""
    return [" ".join(rng.choice("pqrst") * 3 if rng.random() < share else w for w in words) for _ in range(n)]


def found(spark, rows, size):
    table = spark.createDataFrame([(*r, "x", 1, "y", "z", 2) for r in rows], SCHEMA)
    return sorted(map(tuple, minhash.near_duplicates(table.repartition(3), size).collect()))


@pytest.fixture(scope="module")
def rows():
    rng = random.Random(3)
    word = lambda: "".join(rng.choices("abcdefgh", k=4))
    # Made-up texts: groups of copies that are more or less alike, short texts, odd texts.
    texts = [t for n, share in ((60, 0.05), (40, 0.09), (3, 0.02)) for t in copies(rng, [word() for _ in range(90)], n, share)]
    texts += [" ".join(word() for _ in range(k % 5)) for k in range(30)]
    texts += [None, "", " \n", "One two", "ONE  two", "É é", "é é", "one", "one", "word " * 20_000, "word " * 30_000]
    rng.shuffle(texts)
    return [(i * 7 % 1009, t) for i, t in enumerate(texts)]


@pytest.mark.parametrize("size", [2, 5])
def test_groups_equal_a_plain_comparison(spark, rows, size):
    assert found(spark, rows, size) == plain_groups(rows, size)


def test_small_blocks_give_the_same_groups(spark, rows, monkeypatch):
    monkeypatch.setattr(minhash, "COMPARED_AT_ONCE", 700)
    assert found(spark, rows, 2) == plain_groups(rows, 2)


def test_signatures_estimate_the_similarity_with_less_variance():
    rng = np.random.default_rng(1)
    guesses = []
    for _ in range(400):
        union = rng.integers(0, 2**63, 40).astype(np.uint64)
        a, b = minhash.signatures([union[:30], union[10:]])
        guesses.append((a == b).mean())
    assert np.mean(guesses) == pytest.approx(0.5, abs=0.01)
    assert np.var(guesses) < 0.8 * 0.25 / minhash.SLOTS


def test_ranking_in_parts_gives_the_same_signature(monkeypatch):
    sets = [np.arange(n, dtype=np.uint64) for n in (1, 5, 400, 3000)]
    whole = minhash.signatures(sets)
    monkeypatch.setattr(minhash, "RANKED_AT_ONCE", 64)
    assert (minhash.signatures(sets) == whole).all() and (whole < minhash.UNSET).all()


def test_rows_without_ids_and_empty_tables(spark):
    assert found(spark, [], 2) == []
    table = spark.createDataFrame([(None, "a b c"), (None, "a b c"), (5, "d e f"), (5, "a b c"), (5, "d e f")], "doc_id long, text string")
    groups = minhash.near_duplicates(table, 2).collect()
    assert len(groups) == 5 and {r["component_id"] for r in groups} == {5}

"""Spelling variants against comparisons of all words with each other."""

import random
import re
from collections import Counter

import pytest

from gapcast.llm import spelling

SCHEMA = "doc_id long, text string, word string, n int, form string"


def one_edit(a, b):
    if len(a) > len(b):
        a, b = b, a
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    return len(b) == len(a) + 1 and any(b[:i] + b[i + 1 :] == a for i in range(len(b)))


def plain_variants(texts, least_length=5, least_count=3):
    lower = {i: i + 32 for i in range(65, 91)}
    runs = Counter(w for t in texts if t for w in re.findall(spelling.LETTERS, t.translate(lower)))
    n = {w: c for w, c in runs.items() if len(w) >= least_length and c >= least_count}
    near = {w: [x for x in n if one_edit(w, x)] for w in n}
    best = {w: min(near[w], key=lambda x: (-n[x], x)) for w in n if near[w]}
    form = {w: b for w, b in best.items() if n[b] >= 2 * n[w]}
    rows = []
    for w in n:
        root = w
        while root in form:
            root = form[root]
        rows.append((w, form.get(w), root, n[w], len(near[w]), n.get(form.get(w))))
    return sorted(rows)


@pytest.mark.parametrize("alphabet,shared", [("ab", 0), ("abcé", 0), ("ab", 2)])
def test_a_scan_finds_all_pairs_at_one_edit(alphabet, shared):
    rng = random.Random(5)
    words = sorted({"xy"[:shared] + "".join(rng.choices(alphabet, k=rng.randint(0, 7))) for _ in range(150)})
    expected = {(i, j) for j, b in enumerate(words) for i, a in enumerate(words[:j]) if one_edit(a, b)}
    found = list(spelling.one_edit_pairs(words, shared))
    assert len(found) == len(set(found)) and set(found) == expected


def test_variants_equal_a_plain_comparison(spark):
    rng = random.Random(7)
    words = ["".join(rng.choices("abÀÿc", k=rng.randint(3, 8))) for _ in range(500)]
    texts = [" ".join(rng.choices(words, weights=range(1, 501), k=200)) for _ in range(40)]
    # Made-up odd texts: no text, no letters, capitals inside and outside ASCII, a long run, letters that are no words.
    texts += [None, "", "12 --", "HELLO hello Hello hallo", "ÉCOLE école ÉCOLE ÉCOLE", "x" * 50_000, "naïve,naïve;naïve naive × ÷"]
    rows = [(i, t, "w", 1, "f") for i, t in enumerate(texts)]
    found = spelling.spelling_variants(spark.createDataFrame(rows, SCHEMA).repartition(3))
    assert found.columns == ["word", "form", "root", "n", "n_near", "form_n"]
    assert sorted(map(tuple, found.collect())) == plain_variants(texts)


def test_forms_lead_to_the_last_one(spark):
    texts = [" ".join(["aaaaa"] * 3 + ["aaaab"] * 6 + ["aaabb"] * 12 + ["aabbb"] * 24 + ["abbbb"] * 48)]
    found = spelling.spelling_variants(spark.createDataFrame([(1, texts[0])], "doc_id long, text string"))
    assert {r["root"] for r in found.collect()} == {"abbbb"}


def test_empty_table(spark):
    assert spelling.spelling_variants(spark.createDataFrame([], SCHEMA)).count() == 0

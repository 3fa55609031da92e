"""The dataset manifest against a tree built in plain Python."""

import hashlib
from collections import defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from gapcast.llm import merkle

SCHEMA = "doc_id long, source string, lang string, n_chars int, text string, tree string, rank int, arrived string"


def plain_hash(text):
    return hashlib.sha256(text.encode()).hexdigest()


def plain_leaf(values):
    return plain_hash("".join("-" if v is None else f"{len(str(v).encode())}:{v}" for v in values))


def plain_tree(nodes):
    """Root of ``nodes`` and, for each, its siblings on the way up."""
    paths, places = [[] for _ in nodes], list(range(len(nodes)))
    while len(nodes) > 1:
        for path, at in zip(paths, places):
            start = at // 8 * 8
            path.append((nodes[start:at], nodes[at + 1 : start + 8]))
        nodes = [plain_hash("".join(nodes[i : i + 8])) for i in range(0, len(nodes), 8)]
        places = [at // 8 for at in places]
    return nodes[0], paths


def plain_proofs(rows):
    """(doc_id, leaf, subroot, root, sibling text) of every row."""
    trees = defaultdict(list)
    for r in rows:
        trees[r[2]].append((r[0] is not None, r[0] or 0, plain_leaf(r[:5])))
    langs = sorted(trees, key=lambda x: (x is not None, (x or "").encode()))
    built = {lang: plain_tree([leaf for *_, leaf in sorted(trees[lang])]) for lang in langs}
    root, above = plain_tree([built[lang][0] for lang in langs])
    out = []
    for lang, upper in zip(langs, above):
        for (known, doc_id, leaf), path in zip(sorted(trees[lang]), built[lang][1]):
            text = "".join("".join(a) + "".join(b) for a, b in path + upper)
            out.append((doc_id if known else None, leaf, built[lang][0], root, plain_hash(text)))
    return sorted(out, key=str)


def made_up(n, lang):
    return [(i, "src", lang, i % 7, f"Text {i}", "x", 1, f"text {i}" if i % 3 else f"Text {i}") for i in range(n)]


def proofs(df):
    found = df.withColumn("siblings", merkle.proof_digest(F.col("proof")))
    return sorted(map(tuple, found.select("doc_id", "leaf", "subroot", "root", "siblings").collect()), key=str)


def test_order_in_memory_is_van_emde_boas():
    top, middle, leaves = merkle.addresses(3)
    assert top.tolist() == [0] and middle.tolist() == [1 + 9 * i for i in range(8)]
    assert leaves[:8].tolist() == list(range(2, 10)) and leaves[-1] == 72
    every = np.concatenate(merkle.addresses(5))
    assert sorted(every.tolist()) == list(range(4681))


@pytest.mark.parametrize("sizes", [{"en": 1}, {"en": 9, None: 8, "é": 1, "de": 65, "": 2}])
def test_proofs_equal_a_plain_tree(spark, sizes):
    rows = [r for lang, n in sizes.items() for r in made_up(n, lang)]
    rows += [(None, None, "en", None, None, None, None, None), (3, "src", "en", 3, "Text 3", "x", 1, "Text 3")]
    found = merkle.prove_documents(spark.createDataFrame(rows, SCHEMA))
    assert proofs(found) == plain_proofs(rows)
    assert found.where("verified").count() == len(rows)


def test_trees_of_several_subtrees_with_a_lone_last_leaf(spark):
    rows = made_up(merkle.SUBTREE_LEAVES * 2 + 1, "en") + made_up(5, "fr")
    assert proofs(merkle.prove_documents(spark.createDataFrame(rows, SCHEMA))) == plain_proofs(rows)


def test_a_changed_text_is_not_verified(spark):
    rows = made_up(100, "en")
    found = merkle.prove_documents(spark.createDataFrame(rows, SCHEMA), "arrived").collect()
    assert {r["doc_id"] for r in found if r["verified"]} == set(range(0, 100, 3))
    assert all((r["folded_root"] == r["root"]) == r["verified"] for r in found)


def test_many_languages_make_a_tree_of_their_own(spark):
    rows = [r for i in range(100) for r in made_up(2, f"l{i}")]
    assert proofs(merkle.prove_documents(spark.createDataFrame(rows, SCHEMA))) == plain_proofs(rows)


def test_an_empty_table_has_no_rows(spark):
    assert merkle.prove_documents(spark.createDataFrame([], SCHEMA)).count() == 0

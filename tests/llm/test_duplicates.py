"""Exact and near deduplication and line deduplication against plain Python."""

import hashlib
import re
from collections import defaultdict

import pytest
import xxhash
from pyspark.sql import functions as F

from gapcast.llm import exact_dedup, line_dedup, queries, simhash
from gapcast.llm.components import connected_components
from gapcast.llm.perfect_hash import PerfectHash
from gapcast.sources.tables import read_table

LOWER = {i: i + 32 for i in range(65, 91)}
DOCS = "doc_id long, text string, lang string, source string, hash string, fingerprint string, line int, high string"

# Texts made up for these tests: nulls, blanks, copies in other case, letters outside ASCII.
TEXTS = [
    None, "", " \n ", "One two three four five", "ONE two three four five", "one two three four  five",
    "É one", "é one", "one", "word " * 30_000, "word " * 30_000, "a shared line of text\nown", "A SHARED line of text \nother\n\n",
    "a shared line of text\na shared line of text", "short\nshort", "short", "K one", "k one",
]


@pytest.fixture(scope="module")
def small(spark):
    rows = [(i, t, "en", None, "x", "y", 1, "z") for i, t in enumerate(TEXTS)]
    return spark.createDataFrame(rows, DOCS)


def texts(df):
    return {r["doc_id"]: r["text"] for r in df.select("doc_id", "text").collect()}


def plain_groups(docs):
    groups = defaultdict(list)
    for i, t in docs.items():
        groups[(t or "").translate(LOWER)].append(i)
    return {
        i: (max(ids), len(ids), i == max(ids), hashlib.sha256(t.encode()).hexdigest())
        for t, ids in groups.items() for i in ids
    }


def plain_lines(docs, least=10):
    key = lambda line: line.strip(" \t\n\r\x0b\x0c").translate(LOWER)
    owners = defaultdict(set)
    for i, t in docs.items():
        for line in (t or "").split("\n"):
            owners[key(line)].add(i)
    out = {}
    for i, t in docs.items():
        lines = (t or "").split("\n")
        kept = [x for x in lines if len(key(x)) < least or min(owners[key(x)]) == i]
        out[i] = (len(lines), len(lines) - len(kept), "\n".join(kept))
    return out


def plain_fingerprint(text, size=3):
    words = re.findall(r"[^\x20\x09-\x0D]+", (text or "").translate(LOWER))
    if not words:
        return 0
    size = min(size, len(words))
    hashes = [xxhash.xxh64_intdigest(" ".join(words[i : i + size]), 42) for i in range(len(words) - size + 1)]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def plain_components(prints, distance=2):
    """Smallest reachable id for every id, by comparing all pairs."""
    root = {i: i for i in prints}

    def find(i):
        while root[i] != i:
            i = root[i]
        return i

    ids = sorted(prints)
    for a in ids:
        for b in ids:
            if a < b and (prints[a] ^ prints[b]).bit_count() <= distance:
                x, y = sorted((find(a), find(b)))
                root[y] = x
    return {i: find(i) for i in ids}


@pytest.mark.parametrize("weak", [False, True])
def test_exact_groups_of_odd_texts(small, weak):
    options = {"hash_text": lambda text: F.lit(b"same")} if weak else {}
    found = exact_dedup.duplicate_groups(small, **options).collect()
    assert {r["doc_id"]: tuple(r)[1:] for r in found} == plain_groups(texts(small))
    kept = exact_dedup.drop_duplicates(small, **options)
    assert kept.columns == small.columns
    assert sorted(r["doc_id"] for r in kept.collect()) == sorted(i for i, g in plain_groups(texts(small)).items() if g[2])


def test_exact_dedup_without_ids_and_with_repeated_rows(spark):
    rows = spark.createDataFrame([(None, "a"), (None, "a"), (3, "b"), (3, "b"), (None, "b")], "doc_id long, text string")
    found = exact_dedup.duplicate_groups(rows).collect()
    assert sorted(((r["doc_id"], r["keep_id"], r["group_size"], r["kept"]) for r in found), key=str) == [
        (3, 3, 3, True), (3, 3, 3, True), (None, 3, 3, False), (None, None, 2, True), (None, None, 2, True)]
    assert sorted(map(tuple, exact_dedup.drop_duplicates(rows).collect()), key=str) == [(3, "b"), (None, "a")]


def test_exact_groups_of_the_documents(spark, odd_dir):
    docs = texts(read_table(spark, odd_dir, "documents"))
    found = queries.duplicate_documents(spark, odd_dir).collect()
    assert {r["doc_id"]: tuple(r)[1:] for r in found} == plain_groups(docs)


@pytest.mark.parametrize("shard, common", [(50_000, 10_000), (2, 1)])
def test_repeated_lines(spark, small, odd_dir, monkeypatch, shard, common):
    monkeypatch.setattr(line_dedup, "SHARD_LINES", shard)
    monkeypatch.setattr(line_dedup, "COMMON_LINES", common)
    for docs in (small, read_table(spark, odd_dir, "documents")):
        found = line_dedup.drop_repeated_lines(docs).collect()
        assert {r["doc_id"]: (r["n_lines"], r["n_dropped"], r["text"]) for r in found} == plain_lines(texts(docs))


def test_perfect_hash_numbers_every_key_once():
    import numpy as np

    keys = np.random.default_rng(1).integers(0, 2**63, (2, 20_000)).astype(np.uint64)
    keys[0, :100] = keys[0, 0]  # equal first halves are still distinct keys
    built = PerfectHash.build(*keys)
    assert sorted(built.lookup(*keys)) == list(range(20_000))
    assert sum(map(len, built.levels)) * 8 / 20_000 < 4
    assert (PerfectHash.build(*keys[:, :0]).lookup(*keys) == -1).all()


def test_fingerprints_and_groups(spark, small, odd_dir):
    for docs in (small, read_table(spark, odd_dir, "documents").where("doc_id < 400")):
        expected = {i: plain_fingerprint(t) for i, t in texts(docs).items()}
        found = simhash.near_duplicates(docs).collect()
        assert {r["doc_id"]: r["fingerprint"] % 2**64 for r in found} == expected
        assert {r["doc_id"]: r["component_id"] for r in found} == plain_components(expected)


def test_near_duplicates_go(spark, small):
    kept = simhash.drop_near_duplicates(small)
    assert kept.columns == small.columns
    groups = plain_components({i: plain_fingerprint(t) for i, t in texts(small).items()})
    assert sorted(r["doc_id"] for r in kept.collect()) == sorted(set(groups.values()))


def test_links_reach_over_chains_of_single_bits(spark):
    prints = {i: (1 << i) - 1 for i in range(0, 41, 2)} | {100: (1 << 60) | (1 << 55) | (1 << 50)}
    points = spark.createDataFrame([(p,) for p in prints.values()], "fingerprint long")
    roots = {r["node"]: r["root"] for r in connected_components(simhash.fingerprint_links(points, 2)).collect()}
    assert len({roots[prints[i]] for i in range(0, 41, 2)}) == 1 and prints[100] not in roots


def test_components_of_a_long_chain(spark):
    links = spark.createDataFrame([(i, i + 1) for i in range(300)] + [(1000, 1001), (5, 5)], "a long, b long")
    roots = {r["node"]: r["root"] for r in connected_components(links).collect()}
    assert len(roots) == 303 and len({roots[i] for i in range(301)}) == 1 and roots[1000] == roots[1001] != roots[0]


def test_empty_tables(small):
    none = small.limit(0)
    for df in (exact_dedup.duplicate_groups(none), exact_dedup.drop_duplicates(none), line_dedup.drop_repeated_lines(none),
               simhash.near_duplicates(none), simhash.drop_near_duplicates(none)):
        assert df.count() == 0

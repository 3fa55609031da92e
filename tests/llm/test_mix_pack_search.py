"""Source mixing, packing and vector search against their exact definitions."""

import os
import random
import re
import zlib
from collections import defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

import corpus_pipeline
from gapcast.llm import mixing, packing, queries, vector_search
from gapcast.sources.tables import read_table


def test_targets_are_shared_by_weight_up_to_twice_the_source():
    sizes = {"a": 100, "b": 100, "c": 100, None: 100}
    targets = mixing.source_targets(sizes, (3, 1, 2), 1.5, 2)
    assert sum(targets.values()) == pytest.approx(600)
    assert targets["a"] == targets[None] == 200 and targets["b"] * 2 == pytest.approx(targets["c"])


def test_flight_keeps_both_totals():
    rng = random.Random(3)
    sizes = [rng.randrange(1, 4000) for _ in range(500)] + [7] * 50
    chances = [0.3] * len(sizes)
    flown = mixing.flight(sizes, chances, rng)
    assert sum(0 < p < 1 for p in flown) <= 2
    assert sum(flown) == pytest.approx(sum(chances))
    assert sum(p * s for p, s in zip(flown, sizes)) == pytest.approx(sum(0.3 * s for s in sizes))


@pytest.mark.parametrize("block", [5_000, 40])
def test_mix_meets_its_targets(spark, odd_dir, sf_medium, monkeypatch, block):
    monkeypatch.setattr(mixing, "BLOCK_DOCUMENTS", block)
    for folder in (odd_dir, sf_medium):
        docs = {r["doc_id"]: r for r in read_table(spark, folder, "documents").collect()}
        rows = queries.source_mix(spark, folder).collect()
        assert sorted(r["doc_id"] for r in rows) == sorted(docs)
        taken, size, target = defaultdict(int), defaultdict(int), {}
        for r in rows:
            source = docs[r["doc_id"]]["source"]
            assert r["size"] == len(re.findall(r"[^\x20\x09-\x0D]+", docs[r["doc_id"]]["text"] or ""))
            assert r["taken"] in (0, r["size"], 2 * r["size"])
            taken[source] += r["taken"]
            size[source] += r["size"]
            target[source] = r["target"]
        assert all(r["source_size"] == size[docs[r["doc_id"]]["source"]] for r in rows)
        assert sum(target.values()) == pytest.approx(1.5 * sum(size.values()))
        assert all(abs(taken[s] - target[s]) <= 0.02 * target[s] + 5 for s in target)
        assert sorted(rows) == sorted(queries.source_mix(spark, folder).collect())


def test_mix_of_odd_rows(spark):
    rows = [(1, None, None), (2, "", "a"), (3, "one two", "b"), (3, "one two", "b"), (None, "three", "b")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string").withColumn("copies", F.lit("x"))
    assert mixing.mix_sources(docs).count() == 5
    assert mixing.mix_sources(docs.limit(0)).count() == 0
    mixed = mixing.mixed_documents(docs)
    assert mixed.columns == docs.columns and mixed.where("doc_id is null").count() == 1


def check_packing(pieces, texts, size=2048):
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    documents, sequences = defaultdict(list), defaultdict(list)
    for p in pieces:
        documents[p["doc_id"]].append(p)
        sequences[p["sequence_id"]].append(p)
    assert set(documents) == set(texts)
    for doc_id, text in texts.items():
        ids = np.array(tokenizer.encode(text or "", add_special_tokens=False).ids + [1], "<u4")
        at = 0
        for p in sorted(documents[doc_id], key=lambda p: p["start"]):
            part = ids[at : at + p["length"]]
            assert (p["start"], p["doc_tokens"], p["ids_crc32"]) == (at, len(ids), zlib.crc32(part.tobytes()))
            at += p["length"]
        assert at == len(ids)
    for parts in sequences.values():
        at = 0
        for p in sorted(parts, key=lambda p: p["offset"]):
            assert p["offset"] == at
            at += p["length"]
        assert at <= size and at.bit_count() == 1


def test_packed_documents(spark, odd_dir):
    texts = {r["doc_id"]: r["text"] for r in read_table(spark, odd_dir, "documents").collect()}
    check_packing(queries.packed_documents(spark, odd_dir).collect(), texts)


def test_packing_with_few_open_windows_and_odd_texts(spark):
    # Made-up texts, some of them naming a special token.
    texts = dict(enumerate([None, "", "<|endoftext|>", "one  <|endoftext|><|endoftext|> two <|endoftext|", "a b c " * 40_000, "é ñ 漢字 \u0000 x", *["word " * n for n in range(1, 300, 7)]]))
    docs = spark.createDataFrame(list(texts.items()), "doc_id long, text string").withColumn("ids", F.lit(1)).coalesce(1)
    pieces = packing.pack_documents(docs, size=128, open_limit=5)
    check_packing(pieces.collect(), texts, 128)
    assert packing.pack_documents(docs.limit(0)).count() == 0


def test_wide_space_needs_no_slow_split(monkeypatch):
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    load = packing.load_encoding
    monkeypatch.setattr(packing, "load_encoding", lambda vocabulary, split=None: load(vocabulary, split or pytest.fail("slow split")))
    # Made-up texts with all sorts of white space, and separators that are none.
    for text in ("", "one two", "a  b\n\n c \t", "  x\r\n\r\ny  ", "\x1c\x1c b\x1f \x1f", "é\u3000\u3000漢 \xa0'll"):
        ids = packing.token_ids(text, tokenizer.to_str())
        assert ids.tolist() == tokenizer.encode(text, add_special_tokens=False).ids


def test_place_prefers_the_smallest_sum_of_squares():
    packer = packing.Packer(10, 100)
    ids = np.zeros(4, "<u4")
    assert packer.place((1, 0, ids, 4), 4) == []
    assert packer.place((2, 0, ids, 4), 4) == [] and packer.counts[8] == 1 and packer.counts[4] == 0
    assert len(packer.place((3, 0, ids[:2], 2), 2)) == 1 and packer.counts.sum() == 0


@pytest.mark.parametrize("block", [8_192, 60])
def test_best_inner_products(spark, odd_dir, monkeypatch, block):
    monkeypatch.setattr(vector_search.top_inner_products, "__defaults__", (10, block))
    rows = read_table(spark, odd_dir, "embeddings").collect()
    vectors = {
        r["vec_id"]: np.floor(1024 * np.array(r["embedding"], float))
        for r in rows if r["embedding"] is not None and None not in r["embedding"] and np.isfinite(r["embedding"]).all()
    }
    expected = {
        (q, rank, v, int(score))
        for q in vectors if q % 100 == 0
        for rank, (score, v) in enumerate(sorted(((vectors[q] @ x, i) for i, x in vectors.items() if i != q), key=lambda p: (-p[0], p[1]))[:10], 1)
    }
    assert {tuple(r) for r in queries.nearest_vectors(spark, odd_dir).collect()} == expected


def test_search_with_ties_and_odd_vectors(spark):
    nan, inf = float("nan"), float("inf")
    rows = [(i, [1.0, float(i % 2)], 0) for i in range(30)] + [(40, None, 0), (41, [None, 1.0], 0), (42, [nan, 1.0], 0), (43, [inf, 1.0], 0), (44, [], 0), (None, [9.0, 9.0], 0)]
    table = spark.createDataFrame(rows, "vec_id long, vector array<double>, rank int")
    found = vector_search.top_inner_products(table.where("vec_id in (1, 40)"), table, 4, block_size=8).collect()
    assert sorted(map(tuple, found)) == [(1, 1, 3, 2.0), (1, 2, 5, 2.0), (1, 3, 7, 2.0), (1, 4, 9, 2.0)]
    few = table.where("vec_id < 3")
    assert vector_search.top_inner_products(few, few).count() == 6
    assert vector_search.top_inner_products(table.limit(0), table).count() == 0


def test_pipeline(spark, sf_small):
    docs = read_table(spark, sf_small, "documents")
    kept = docs
    for _, stage in corpus_pipeline.STAGES[:-1]:
        kept = stage(spark, kept, sf_small)
        assert kept.columns == docs.columns
    packed = corpus_pipeline.run(spark, sf_small)
    assert 0 < packed.select("doc_id").distinct().count() <= docs.count()

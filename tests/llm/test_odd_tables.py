"""Operators on tables whose extra columns share names with theirs, and on very long white space."""

import os
import zlib

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from gapcast.llm import exact_dedup, language_id, line_dedup, merkle, minhash, mixing, packing, simhash, spelling, toxicity

# Names that the operators use themselves, and names that need quoting.
CLASHES = ["toxic", "repeat", "labelled", "row", "hash", "copies", "blocks", "bands", "id", "tree", "rank", "a.b", "c`d"]


@pytest.fixture(scope="module")
def docs(spark):
    # Made-up texts.
    texts = ["good words here", "BAD words here", "bad words here", None, "five more good words again", ""] * 3
    table = spark.createDataFrame([(i, t, "en", f"s{i % 2}", 3) for i, t in enumerate(texts)], "doc_id long, text string, lang string, source string, n_chars long")
    return table.select("*", *[F.lit("x").alias(name) for name in CLASHES])


@pytest.mark.parametrize("operator", [exact_dedup.drop_duplicates, simhash.drop_near_duplicates, mixing.mixed_documents])
def test_all_columns_come_back(docs, operator):
    found = operator(docs)
    assert found.columns == docs.columns and found.count() > 0
    assert {tuple(r)[5:] for r in found.collect()} == {("x",) * len(CLASHES)}


@pytest.mark.parametrize("operator", [
    exact_dedup.duplicate_groups, simhash.near_duplicates, minhash.near_duplicates, line_dedup.drop_repeated_lines,
    mixing.mix_sources, packing.pack_documents, merkle.prove_documents,
])
def test_every_row_has_a_result(docs, operator):
    assert operator(docs).select("doc_id").distinct().count() == docs.count()


def test_models_are_learned_beside_other_columns(spark, docs):
    labels = spark.createDataFrame([(i, int(i % 6 in (1, 2)), "x") for i in range(18)], "doc_id long, toxic int, text string")
    model = toxicity.learn_toxicity(docs, labels)
    assert docs.select(toxicity.toxicity(F.col("text"), model).alias("score")).where("score BETWEEN 0 AND 1").count() == 18
    found = language_id.language(F.col("text"), language_id.learn_profiles(docs))
    assert docs.select(found.alias("found")).count() == 18
    assert spelling.spelling_variants(docs).columns[0] == "word"


@pytest.mark.parametrize("text", [" " * 1_000_000 + "a", "b" + "\n" * 1_000_000 + "a b", "a\t" + " " * 600_000])
def test_very_long_white_space_gets_the_ids_of_the_tokenizer(spark, text):
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    ids = [*tokenizer.encode(text, add_special_tokens=False).ids, 1]
    pieces = packing.pack_documents(spark.createDataFrame([(7, text)], "doc_id long, text string")).orderBy("start").collect()
    assert sum(p["length"] for p in pieces) == len(ids) == pieces[0]["doc_tokens"]
    assert all(zlib.crc32(np.array(ids[p["start"] : p["start"] + p["length"]], "<u4").tobytes()) == p["ids_crc32"] for p in pieces)

"""The corpus operators applied to the tables of a data folder.

Each function takes a session and a folder with the tables ``documents``,
``labels``, ``pages`` and ``embeddings`` as Parquet and returns one result.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gapcast.llm import (
    exact_dedup,
    language_id,
    licences,
    line_dedup,
    minhash,
    mixing,
    packing,
    simhash,
    toxicity,
    url_filter,
    vector_search,
)
from gapcast.llm.text import remainder
from gapcast.sources.tables import read_table

URL_RULES = (
    url_filter.Rule("block", "net", "/"),
    url_filter.Rule("allow", "example.net", "/en/"),
    url_filter.Rule("block", "example.com", "/de/"),
    url_filter.Rule("allow", "org", "/fr/"),
)
VECTOR_SCALE = 1024


def near_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """SimHash fingerprint and near-duplicate group of every document."""
    groups = simhash.near_duplicates(read_table(spark, folder, "documents"))
    digits = F.lower(F.lpad(F.hex("fingerprint"), 16, "0"))
    return groups.select("doc_id", digits.alias("fingerprint"), "component_id")


def toxic_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity of every document, learned from four fifths of the labelled ones."""
    docs, labels = read_table(spark, folder, "documents"), read_table(spark, folder, "labels")
    held_out = remainder(F.col("doc_id"), 5) == 0
    model = toxicity.learn_toxicity(docs, labels.where(~held_out))
    score = toxicity.toxicity(F.col("text"), model)
    return docs.select("doc_id", held_out.alias("held_out"), score.alias("score")).withColumn(
        "predicted", (F.col("score") >= 0.5).cast("int")
    )


def documents_without_repeated_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Line counts of every document and a digest of what line deduplication keeps."""
    cut = line_dedup.drop_repeated_lines(read_table(spark, folder, "documents"))
    return cut.select("doc_id", "n_lines", "n_dropped", F.sha2("text", 256).alias("kept_sha256"))


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Language of every document, learned from two thirds of them."""
    docs = read_table(spark, folder, "documents")
    held_out = remainder(F.col("doc_id"), 3) == 1
    found = language_id.language(F.col("text"), language_id.learn_profiles(docs.where(~held_out)))
    return docs.select("doc_id", held_out.alias("held_out"), found.alias("found")).select(
        "doc_id", "held_out", F.col("found.lang").alias("lang_pred"), "found.score"
    )


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """How many words the training mix takes from every document."""
    return mixing.mix_sources(read_table(spark, folder, "documents"))


def page_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Allow or block every page by rules and by its host's share of bad pages.

    A page is bad if its text is junk or toxic, as a model of the labelled documents judges it.
    """
    pages = read_table(spark, folder, "pages")
    model = toxicity.learn_toxicity(read_table(spark, folder, "documents"), read_table(spark, folder, "labels"))
    toxic = toxicity.toxicity(url_filter.visible_text(F.col("html")), model) >= 0.5
    outcomes = pages.select("url", F.greatest(url_filter.is_junk(F.col("html")), toxic.cast("int")).alias("bad"))
    return url_filter.judge_urls(pages, outcomes, URL_RULES)


def packed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's place in the packed training sequences."""
    return packing.pack_documents(read_table(spark, folder, "documents")).drop("ids")


def duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The document that stays for every exact copy."""
    return exact_dedup.duplicate_groups(read_table(spark, folder, "documents"))


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The ten best matches of every hundredth embedding among all others."""
    whole = F.transform("embedding", lambda x: F.floor(x.cast("double") * VECTOR_SCALE).cast("double"))
    complete = vector_search.is_complete(F.col("embedding"))
    vectors = read_table(spark, folder, "embeddings").where(complete).select("vec_id", whole.alias("vector"))
    found = vector_search.top_inner_products(vectors.where("vec_id % 100 = 0"), vectors)
    return found.withColumn("score", F.col("score").cast("long"))


def licence_statements(spark: SparkSession, folder: str) -> DataFrame:
    """Every licence statement in the documents."""
    docs = read_table(spark, folder, "documents")
    windows = licences.template_windows(docs)
    return licences.find_licences(docs, licences.learn_licences(docs, windows), windows=windows)


def similar_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Near-duplicate group of every document by its pairs of neighbouring words."""
    groups = minhash.near_duplicates(read_table(spark, folder, "documents"), size=2)
    return groups.withColumn("kept", F.col("doc_id") == F.col("component_id"))

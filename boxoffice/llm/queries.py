"""Jobs over the stored tables: each applies one training-data operator to its whole table with production settings."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from boxoffice.llm import (
    byte_pairs,
    line_rules,
    mixing,
    packing,
    quality_classifier,
    sharding,
    simhash,
    url_filters,
    vector_groups,
)
from boxoffice.session import cut_lineage

ALLOWED_URLS = ("example.net/en/", "org/fr/")
BLOCKED_URLS = ("net/", "example.com/de/")
#: Names under which unwanted sites turn up, whatever their top-level domain.
BLOCKED_SITES = ("adult-x", "ads-track", "casino-win", "cheap-pills", "free-bets", "spam-farm")
TOP_LEVEL_DOMAINS = ("com", "net", "org")
SOURCE_WEIGHTS = (5.0, 2.0, 1.0)
SHARDS = 24


def read(spark: SparkSession, sf_dir: str, table: str) -> DataFrame:
    return spark.read.parquet(f"{sf_dir}/{table}.parquet")


def tokenizer_file(name: str = "word_bpe_49k.json") -> str:
    """A file in the folder that the environment variable TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def document_line_rules(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Quality counts and verdict of every document."""
    docs = read(spark, sf_dir, "documents").select("doc_id", "text", "source")
    return line_rules.judge_documents(docs).drop("source")


def page_url_verdicts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Rule and verdict for every page's url."""
    sites = [(f"{site}.example.{top}",) for site in BLOCKED_SITES for top in TOP_LEVEL_DOMAINS]
    domains = spark.createDataFrame(sites, "domain string")
    pages = read(spark, sf_dir, "pages").select("page_id", "url")
    return url_filters.judge_urls(pages, ALLOWED_URLS, BLOCKED_URLS, domains).drop("url")


def document_mix(spark: SparkSession, sf_dir: str) -> DataFrame:
    """How many words of every document a mix of all sources takes."""
    docs = read(spark, sf_dir, "documents").select("doc_id", "text", "source")
    drawn = cut_lineage(mixing.draw(docs).drop("text"))
    plan = mixing.plan_mix(drawn, mixing.cycle_weights(drawn, SOURCE_WEIGHTS))
    used = mixing.count_uses(drawn, cut_lineage(plan))
    return used.select("doc_id", "size", "source_size", "target", (F.col("size") * F.col("uses")).alias("taken"))


def document_shards(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Shard and slot of every document, ordered by source, language and size at once."""
    text = F.coalesce("text", F.lit(""))
    docs = read(spark, sf_dir, "documents").select(
        "doc_id", "source", "lang", (F.octet_length(text) + 8).cast("long").alias("size"), F.crc32(text).alias("text_crc32")
    )
    docs = cut_lineage(docs)
    dimensions = [sharding.text_position(docs, "source"), sharding.text_position(docs, "lang"), F.col("size")]
    sharded = sharding.assign_shards(docs, dimensions, "doc_id", SHARDS)
    law, grown = F.lit("rows").alias("law"), F.lit(None).cast("int").alias("grown_shard")
    return sharded.select("doc_id", "size", "text_crc32", law, "shard", "slot", grown)


def document_near_duplicates(spark: SparkSession, sf_dir: str) -> DataFrame:
    """SimHash fingerprint of every document, and the group of near-duplicates that it belongs to."""
    found = simhash.near_duplicates(read(spark, sf_dir, "documents").select("doc_id", "text"))
    return found.select("doc_id", F.lower(F.lpad(F.hex("code"), 16, "0")).alias("fingerprint"), "component_id")


def document_sequences(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Place of every piece of every document in training sequences."""
    return packing.pack_documents(read(spark, sf_dir, "documents"), tokenizer_file())


def document_quality_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Quality score of every document, from a model of the stored labels."""
    docs = read(spark, sf_dir, "documents").select("doc_id", "text")
    model = quality_classifier.train(docs, read(spark, sf_dir, "labels"))
    scored = docs.select(
        "doc_id",
        quality_classifier.held_out(F.col("doc_id")).alias("held_out"),
        quality_classifier.quality_score(F.col("text"), model).alias("score"),
    )
    return scored.withColumn("predicted", (F.col("score") >= quality_classifier.LEAST_SCORE).cast("int"))


def embedding_near_duplicates(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Links and group of every stored embedding."""
    return vector_groups.near_duplicate_vectors(read(spark, sf_dir, "embeddings"))


def document_token_round_trip(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Number and digest of every document's token ids, and of the text that they decode to."""
    docs = read(spark, sf_dir, "documents").select("doc_id", byte_pairs.encode(F.col("text"), tokenizer_file()).alias("ids"))
    docs = docs.withColumn("decoded", byte_pairs.decode(F.col("ids"), tokenizer_file()))
    return docs.select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), " "), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )

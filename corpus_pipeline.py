"""From raw documents to packed training sequences, stage by stage.

Each stage takes the documents that the one before kept.  All but the last return
the columns of `documents`, so any of them can be left out, repeated or run alone.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from boxoffice.llm import line_rules, mixing, packing, quality_classifier, queries, simhash
from boxoffice.session import new_run_dir


def classify_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drops documents that the classifier takes for bad ones."""
    return quality_classifier.keep_likely_good(docs, queries.read(spark, sf_dir, "labels"))


def apply_quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drops short and repetitive documents, lines that their source repeats, and documents made up of such lines."""
    return line_rules.keep_good_documents(docs, length="n_chars")


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keeps one document of each group of near-duplicates."""
    return simhash.drop_near_duplicates(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Repeats and samples documents until every source has its share of words."""
    return mixing.mix(docs, queries.SOURCE_WEIGHTS)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenizes the documents and places them in sequences."""
    return packing.pack_documents(docs, queries.tokenizer_file())


STAGES = [
    ("quality classifier", classify_quality),
    ("quality rules", apply_quality_rules),
    ("near duplicates", drop_near_duplicates),
    ("source mix", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Applies all stages to the stored documents; every stage's result stays as a table in the run's folder."""
    folder = new_run_dir(spark, "corpus_pipeline")
    docs = queries.read(spark, sf_dir, "documents")
    for name, stage in STAGES:
        path = f"{folder}/{name.replace(' ', '_')}"
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs

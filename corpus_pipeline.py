"""The corpus pipeline: from raw documents to token files, stage by stage.

Every stage takes the documents that its predecessor kept, read from a written
table, so a lost executor never sends the job back to an earlier stage.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ciflow.llm import decontaminate, language_id, mixing, near_duplicates, token_files
from ciflow.llm.common import read_table, settle_alone
from ciflow.session import delete_folders, fresh_dir, scratch

LEAST_LANGUAGE_SCORE = 0.3  # below, less than that share of the letters fits the language found


def identify_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sets each document's language to the one found; drops documents in none."""
    found = language_id.identify(docs, language_id.train(docs))
    kept = found.filter((F.col("lang_pred") != language_id.UNDETERMINED) & (F.col("lang_score") >= LEAST_LANGUAGE_SCORE))
    return kept.withColumn("lang", F.col("lang_pred")).select(*docs.columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keeps one document of each group of near duplicates, by shingles of five words."""

    def find() -> DataFrame:
        groups = near_duplicates.near_duplicate_groups(docs, size=5, threshold=0.8)
        return groups.filter(F.col("doc_id") != F.col("component_id")).select("doc_id")

    copies = settle_alone(spark, "copies", find)
    return docs.join(copies, "doc_id", "left_anti").select(*docs.columns)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drops documents that hold a passage of the benchmark."""

    def find() -> DataFrame:
        return decontaminate.find_passages(docs, read_table(spark, sf_dir, "benchmark")).select("doc_id").distinct()

    leaks = settle_alone(spark, "leaks", find)
    return docs.join(leaks, "doc_id", "left_anti").select(*docs.columns)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Samples documents so that sources, languages and topics get flatter shares of the tokens."""
    return mixing.with_sampling(docs).filter("sampled").select(*docs.columns)


def write_token_files(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Writes the token files and returns where each document lies in them."""
    tokenizer = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    return token_files.write_sequences(docs, tokenizer, fresh_dir(spark, "token-files"))


STAGES = [
    ("language_id", identify_languages),
    ("near_duplicates", drop_near_duplicates),
    ("decontamination", drop_benchmark_leaks),
    ("mixing", mix_sources),
    ("token_files", write_token_files),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Applies all stages to the ``documents`` table; returns the index of the token files.

    What a stage took in the shared folder is deleted once its result is written,
    and so is that result once the next stage is done with it.
    """
    docs, kept = read_table(spark, sf_dir, "documents"), []
    for name, stage in STAGES[:-1]:
        path = fresh_dir(spark, f"pipeline-{name}")
        with scratch(spark):
            result = stage(spark, docs, sf_dir)
            schema = result.schema
            result.write.parquet(path)
        delete_folders(spark, kept)
        docs, kept = spark.read.schema(schema).parquet(path), [path]
    index = STAGES[-1][1](spark, docs, sf_dir)  # its files are the result
    delete_folders(spark, kept)
    return index

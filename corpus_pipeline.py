"""From raw documents to token records: language, duplicates, benchmark leaks,
source mix, encoding. Each stage is written before the next one reads it."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.llm import decontamination, language_id, mixing, near_dedup, token_records
from tidemark.llm.pieces import tokenizer_file
from tidemark.llm.stages import written
from tidemark.sources.tables import join, new_workspace


def keep_known_languages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drops texts without letters and those whose language can't be told."""
    found = language_id.identify_languages(docs, language_id.fit_dictionaries(docs))
    return found.filter("accepted").select(docs.columns)


def keep_one_of_each(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keeps one document of each group of near duplicates."""
    return near_dedup.one_of_each(docs)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drops documents that hold an item of the benchmark."""
    benchmark = spark.read.parquet(join(folder, "benchmark.parquet"))
    return decontamination.with_leaks(docs, benchmark).filter(F.size("leaks") == 0).select(docs.columns)


def mix_to_weights(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Repeats or leaves out documents so that sources reach their weights."""
    return mixing.mixed_rows(docs)


def write_token_records(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Writes token records and returns their digests as read back."""
    out = new_workspace(spark, "training-records")
    index = token_records.write_records(docs, out, tokenizer_file("word_bpe_49k.json"), end_id=1)
    return token_records.record_digests(index, out)


STAGES = [
    ("language ID", keep_known_languages),
    ("near-duplicate removal", keep_one_of_each),
    ("benchmark decontamination", drop_benchmark_leaks),
    ("source mixing", mix_to_weights),
    ("token records", write_token_records),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Applies all stages to the documents in ``folder``."""
    docs = spark.read.parquet(join(folder, "documents.parquet"))
    for name, stage in STAGES:
        docs = written(stage(spark, docs, folder), name.replace(" ", "-"))
    return docs

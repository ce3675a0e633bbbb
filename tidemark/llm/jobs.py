"""Ready-to-run corpus jobs: (spark, folder of tables) -> DataFrame."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.llm import (
    decontamination,
    fill_in_middle,
    hard_negatives,
    language_id,
    license_scan,
    mixing,
    near_dedup,
    ngram_model,
    secret_scan,
    substring_dedup,
    token_counts,
    token_records,
    vector_search,
)
from tidemark.llm.pieces import tokenizer_file
from tidemark.sources.tables import join, new_workspace


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(join(folder, f"{name}.parquet"))


def documents_without_repeats(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of every document without passages of earlier ones."""
    cut = substring_dedup.remove_repeats(table(spark, folder, "documents"))
    return cut.select("doc_id", "n_words", "n_removed", F.sha2("kept_text", 256).alias("kept_sha256"))


def mixed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of each document a mix of all sources takes."""
    mix = mixing.mix_sources(table(spark, folder, "documents"))
    return mix.select("doc_id", "size", "source_size", "target", "taken", "source")


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's language, learned from three quarters of the labels."""
    docs = table(spark, folder, "documents")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 4 == 2
    dictionaries = language_id.fit_dictionaries(docs.filter(~held_out))
    found = language_id.identify_languages(docs.select("doc_id", "text"), dictionaries)
    return found.select("doc_id", held_out.alias("held_out"), "lang_pred", "score", "accepted")


def token_record_digests(spark: SparkSession, folder: str) -> DataFrame:
    """Writes all documents as token records and digests them as read back."""
    out = new_workspace(spark, "token-records")
    index = token_records.write_records(table(spark, folder, "documents"), out, tokenizer_file("word_bpe_49k.json"), end_id=1)
    return token_records.record_digests(index, out)


def best_vector_matches(spark: SparkSession, folder: str) -> DataFrame:
    """The five best matches of every fiftieth embedding."""
    return vector_search.top_matches(table(spark, folder, "embeddings"), F.col("vec_id") % 50 == 0)


def document_token_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Bytes and tokens of every document, and which exceed 512 tokens."""
    counts = token_counts.count_tokens(table(spark, folder, "documents"), tokenizer_file("byte_bpe_50k.json"))
    return counts.withColumn("over_limit", F.col("n_tokens") > 512)


def leaked_benchmark_items(spark: SparkSession, folder: str) -> DataFrame:
    """Documents that hold benchmark items, one row per document and item."""
    found = decontamination.with_leaks(table(spark, folder, "documents").select("doc_id", "text"), table(spark, folder, "benchmark"))
    return found.select("doc_id", F.explode("leaks").alias("leak")).select("doc_id", "leak.*")


def document_licenses(spark: SparkSession, folder: str) -> DataFrame:
    """Licence names and notices in every document."""
    found = license_scan.scan_licenses(table(spark, folder, "documents"))
    named = F.filter("places", lambda p: p["named"])

    def labels(places: Column) -> Column:
        return F.array_join(F.array_sort(F.array_distinct(F.transform(places, lambda p: p["label"]))), ",")

    return found.select(
        "doc_id",
        "n_words",
        F.size(named).cast("long").alias("n_base"),
        F.array_min(F.transform(named, lambda p: p["start"])).alias("first_word"),
        F.array_max(F.transform(named, lambda p: p["start"])).alias("last_word"),
        labels(named).alias("base_labels"),
        labels(F.col("places")).alias("labels"),
        F.coalesce(F.array_max(F.transform("places", lambda p: p["score"])), F.lit(0.0)).alias("score"),
    )


def near_duplicate_classes(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's class of near duplicates."""
    return near_dedup.near_duplicates(table(spark, folder, "documents"))


def document_secrets(spark: SparkSession, folder: str) -> DataFrame:
    """Secrets in every document: counts by kind, spans and their digest."""
    found = secret_scan.scan_secrets(table(spark, folder, "documents"))
    base = [rule.kind for rule in secret_scan.BASE_RULES]

    def listed(spans: Column) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    def number_of(kind: str) -> Column:
        return F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    return found.select(
        "doc_id",
        *map(number_of, base),
        F.sha2(listed(F.filter("spans", lambda s: s["kind"].isin(base))), 256).alias("base_sha256"),
        listed(F.col("spans")).alias("spans"),
    )


def fill_in_middle_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Every document as a fill-in-the-middle text: digests of the text to
    train on and of the document restored from it."""
    made = fill_in_middle.fill_in_middle(table(spark, folder, "documents"))
    restored = fill_in_middle.restored_text(F.col("output"), F.col("form"))
    digests = (F.sha2("output", 256).alias("output_sha256"), F.sha2(restored, 256).alias("restored_sha256"))
    return made.select("doc_id", "n", "form", "prefix_chars", "middle_chars", *digests)


def language_model_scores(spark: SparkSession, folder: str) -> DataFrame:
    """How likely every document is to a model of six sevenths of them."""
    docs = table(spark, folder, "documents")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 7 == 2
    model = ngram_model.fit_pair_model(docs.filter(~held_out))
    found = ngram_model.score_texts(docs, model)
    return found.select(
        "doc_id", held_out.alias("held_out"), "n_tokens", "n_known", F.lit(model.tokens).cast("long").alias("train_tokens"), "base_score", "score"
    )


def mined_hard_negatives(spark: SparkSession, folder: str) -> DataFrame:
    """Hard negatives of every hundredth embedding. Every seventh row gets the
    next label, so that near vectors of different labels occur."""
    vectors = table(spark, folder, "embeddings")
    moved = F.when(F.col("vec_id") % 7 == 0, (F.col("label") + 1) % 10).otherwise(F.col("label"))
    return hard_negatives.mine_hard_negatives(vectors.withColumn("label", moved), F.col("vec_id") % 100 == 0)

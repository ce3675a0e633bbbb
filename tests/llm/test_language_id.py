from pyspark.sql import functions as F

from tidemark.llm import jobs, language_id


def test_held_out_languages_are_found(spark, data_dir):
    folder = str(data_dir / "sf0.01")
    truth = spark.read.parquet(f"{folder}/documents.parquet").filter("lang is not null").select("doc_id", "lang")
    found = jobs.document_languages(spark, folder).filter("held_out and lang_pred <> 'und'").join(truth, "doc_id")
    right, n = found.agg(F.count_if(F.col("lang") == F.col("lang_pred")), F.count("*")).first()
    assert n > 100 and right >= 0.95 * n


def test_columns_with_clashing_names_are_replaced(spark):
    docs = spark.createDataFrame([(1, "the cat sat on the mat", "en", 5), (2, None, "en", 6)], "doc_id long, text string, lang string, Score int")
    found = language_id.identify_languages(docs, language_id.fit_dictionaries(docs))
    assert found.columns == ["doc_id", "text", "lang", "lang_pred", "score", "accepted"]
    assert {r["doc_id"]: r["accepted"] for r in found.filter("score >= 0").collect()} == {1: True, 2: False}

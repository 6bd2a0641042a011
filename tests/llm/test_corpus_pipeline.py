"""The corpus pipeline on files with odd columns; all texts are made up for the tests."""

from __future__ import annotations

import os

import corpus_pipeline
from pyspark.sql import functions as F

ENGLISH = "the old owl sat on the mossy branch and watched the quiet river {}"
GERMAN = "der alte Fuchs lief durch den dunklen Wald und suchte seinen Bau {}"


def _written(spark, folder):
    rows = [(i, (ENGLISH if i % 2 else GERMAN).format(f"word{i} " * 30), "en" if i % 2 else "de") for i in range(200)]
    rows += [(300, ENGLISH.format("alone " * 20), None), (301, GERMAN.format("allein " * 20), None), (302, "12 34", None), (303, None, "en")]
    rows += [(400 + i, rows[1][1], "en") for i in range(3)]
    documents = spark.createDataFrame(rows, "doc_id long, text string, lang string").withColumns(
        {"row_id": F.lit(1), "meta.size": F.lit("x"), "a`b": F.lit(2.0), "text_sha256": F.lit("y")}
    )
    documents.repartition(3).write.parquet(f"{folder}/documents.parquet")
    return spark.read.parquet(f"{folder}/documents.parquet")


def test_extra_columns_stay_and_numbers_need_no_copy(spark, scratch):
    docs = _written(spark, scratch)
    first = {(r[corpus_pipeline.ROW], r["doc_id"]) for r in corpus_pipeline._numbered(docs).collect()}
    again = {(r[corpus_pipeline.ROW], r["doc_id"]) for r in corpus_pipeline._numbered(docs).repartition(2).collect()}
    assert first == again and len({row for row, _ in first}) == docs.count()
    assert not any("numbered" in name for name in os.listdir(spark.conf.get("spark.checkpoint.dir")) if os.path.getmtime(
        os.path.join(spark.conf.get("spark.checkpoint.dir"), name)) > os.path.getmtime(f"{scratch}/documents.parquet"))
    columns = docs.columns
    for number, (name, stage) in enumerate(corpus_pipeline.STAGES):
        stage(spark, docs, scratch).write.parquet(f"{scratch}/{name}")
        docs = spark.read.parquet(f"{scratch}/{name}")
        if number < len(corpus_pipeline.STAGES) - 1:
            assert sorted(docs.columns) == sorted(columns)
        if name == "language_id":
            languages = {r["doc_id"]: r["lang"] for r in docs.collect()}
            assert languages[300] == "en" and languages[301] == "de" and 302 not in languages and 303 not in languages
        if name == "exact_dedup":
            assert {r["doc_id"] for r in docs.collect()} & {1, 400, 401, 402} == {402}
    assert docs.select("doc_id").distinct().count() == 202  # 199 unlike any other, two unlabelled, one of the copies

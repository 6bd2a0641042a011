"""From raw documents to packed training sequences.

Each stage reads what the one before it kept and has the say over its own
concern only; all but the last return the columns of ``documents``.  Decisions
are about rows, not ids, so rows that share an id or have none are judged each
by its own text; ids only choose which of several copies stays.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from clickmart.llm.bpe import tokenizer_file
from clickmart.llm.exact_duplicates import exact_duplicate_groups
from clickmart.llm.language_id import UNDETERMINED, held_out, predict_language, train_language_model
from clickmart.llm.near_duplicates import near_duplicate_groups
from clickmart.llm.packing import pack_documents
from clickmart.llm.private_data import replace_private_data
from clickmart.llm.queries import SURROGATE_KEY
from clickmart.llm.shared import quoted
from clickmart.operators.membership import rows_with_ids, rows_without_ids
from clickmart.sources.tables import read_table
from clickmart.sources.warehouse import cut_lineage, scratch_root


#: Helper columns; no column of ``documents`` may have these names.
ROW, FILE, FILE_NO = "_clickmart_row_number", "_clickmart_file", "_clickmart_file_number"
#: Rows a single file can hold before the numbers of two files meet.
FILE_ROWS = 1 << 40


def _numbered(documents: DataFrame) -> DataFrame:
    """``documents`` with a number for each row in ``ROW``, the same at every read.

    Rows read from files are numbered by file and place, so nothing but the list
    of files is written.  Any other table is written once with its numbers.
    """
    spark = documents.sparkSession
    columns = [quoted(c) for c in documents.columns]
    try:
        placed = documents.select("*", F.col("_metadata.file_path").alias(FILE), F.col("_metadata.row_index").alias(ROW))
    except AnalysisException:
        numbered = documents.select(F.monotonically_increasing_id().alias(ROW), *columns)
        return cut_lineage(numbered, scratch_root(spark, "numbered"))
    files = placed.select(FILE).distinct().withColumn(FILE_NO, F.row_number().over(Window.orderBy(FILE)))
    files = cut_lineage(files, scratch_root(spark, "files"))  # one row for each file
    number = F.col(FILE_NO) * F.lit(FILE_ROWS) + F.col(ROW)
    return placed.join(F.broadcast(files), FILE).select(number.alias(ROW), *columns)


def _by_row(rows: DataFrame) -> DataFrame:
    """The texts of numbered rows, each under its own number instead of its id."""
    return rows.select(F.col(ROW).alias("doc_id"), "text")


def _without(rows: DataFrame, dropped: DataFrame) -> DataFrame:
    """The numbered rows whose number is not in ``dropped``, without that column."""
    dropped = cut_lineage(dropped.select(ROW), scratch_root(rows.sparkSession, "dropped"))
    return rows_without_ids(rows, dropped, ROW).drop(ROW)


def _one_of_each(rows: DataFrame, groups: DataFrame, group: str, largest: bool) -> DataFrame:
    """Keep the row with the largest or smallest id of each group; one without an id only if no other has one.

    ``groups`` has ``doc_id`` (a row number), ``kept``, and in ``group`` the
    number of the row that stands for the group.
    """
    work = scratch_root(rows.sparkSession, "copies")
    copies = cut_lineage(groups.where("not kept").select(F.col("doc_id").alias(ROW), F.col(group).alias("group")), f"{work}/copies")
    members = copies.unionByName(copies.select(F.col("group").alias(ROW), "group").distinct())
    order = F.struct(F.col("doc_id").isNotNull() == F.lit(largest), "doc_id", ROW)
    named = rows_with_ids(rows.select(ROW, "doc_id"), members, ROW).join(members, ROW)
    best = named.groupBy("group").agg((F.max if largest else F.min)(order).alias("best"))
    return _without(rows, members.join(best.select(F.col(f"best.{ROW}").alias(ROW)), ROW, "left_anti"))


def keep_known_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents without a letter, and give those without a language the one that their text is in.

    If there is no document with a language to learn from, the others keep none.
    """
    rows = _numbered(docs)
    model = train_language_model(docs.where(~held_out()))
    found = cut_lineage(predict_language(_by_row(rows), model), scratch_root(spark, "languages")).withColumnRenamed("doc_id", ROW)
    unlabelled = rows.where(F.col("lang").isNull()).drop("lang").join(found.select(ROW, F.col("lang_pred").alias("lang")), ROW)
    labelled = rows.where(F.col("lang").isNotNull()).unionByName(unlabelled)
    return _without(labelled, found.where(F.col("lang_pred") == UNDETERMINED))


def drop_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one of all documents with the same text."""
    rows = _numbered(docs)
    return _one_of_each(rows, exact_duplicate_groups(_by_row(rows)), "keep_id", largest=True)


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one of each group of documents with nearly the same words."""
    rows = _numbered(docs)
    return _one_of_each(rows, near_duplicate_groups(_by_row(rows)), "component_id", largest=False)


def hide_private_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace personal data by surrogates."""
    return replace_private_data(docs, spark.conf.get(SURROGATE_KEY, "clickmart"))


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Place every document's tokens into training sequences."""
    return pack_documents(docs, tokenizer_file("byte_bpe_50k.json"))


STAGES = [
    ("language_id", keep_known_languages),
    ("exact_dedup", drop_exact_copies),
    ("near_dedup", drop_near_copies),
    ("private_data", hide_private_data),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents of a table folder; each result is written before the next stage reads it."""
    work = scratch_root(spark, "corpus")
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = cut_lineage(stage(spark, docs, sf_dir), f"{work}/{name}")
    return docs

"""Entry points of the corpus operators over a table folder: ``(spark, folder) -> DataFrame``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickmart.llm.bpe import encode_and_decode, tokenizer_file
from clickmart.llm.embedding_duplicates import embedding_duplicate_groups
from clickmart.llm.embedding_whitening import whiten_embeddings
from clickmart.llm.exact_duplicates import exact_duplicate_groups
from clickmart.llm.language_id import identify_languages
from clickmart.llm.licences import scan_licences
from clickmart.llm.near_duplicates import near_duplicate_groups
from clickmart.llm.packing import pack_documents
from clickmart.llm.private_data import replace_private_data
from clickmart.llm.repeated_passages import remove_repeated_passages
from clickmart.llm.text_scores import score_texts
from clickmart.llm.toxicity import rate_toxicity
from clickmart.sources.tables import read_table


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The language of every document."""
    return identify_languages(read_table(spark, folder, "documents"))

#: Session setting that holds the secret key of the surrogates.
SURROGATE_KEY = "spark.clickmart.surrogateKey"


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Documents without the passages of 50 or more words that earlier documents have."""
    return remove_repeated_passages(read_table(spark, folder, "documents")).drop("kept_text")


def near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents with nearly the same words, one kept from each."""
    return near_duplicate_groups(read_table(spark, folder, "documents"))


def exact_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents with the same text, one kept from each."""
    return exact_duplicate_groups(read_table(spark, folder, "documents"))


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's tokens in sequences of at most 1024."""
    return pack_documents(read_table(spark, folder, "documents"), tokenizer_file("byte_bpe_50k.json"))


def embedding_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of embeddings that point nearly the same way, one kept from each."""
    return embedding_duplicate_groups(read_table(spark, folder, "embeddings"))


def whitened_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """Every embedding on up to 32 uncorrelated components of variance one, a row for each."""
    whitened = whiten_embeddings(read_table(spark, folder, "embeddings"), scale=64, offset=1_000_000)
    return whitened.select(
        "vec_id",
        "n",
        F.col("deviation").try_cast("long").alias("deviation"),
        F.posexplode(F.arrays_zip("whitened", "explained")),
        "identity_error",
    ).select(
        "vec_id",
        (F.col("pos") + 1).alias("component"),
        "n",
        "deviation",
        "col.whitened",
        "col.explained",
        "identity_error",
    )


def encoded_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Token counts and digests of every document's ids and of the text decoded from them."""
    coded = encode_and_decode(read_table(spark, folder, "documents"), tokenizer_file("word_bpe_49k.json"))
    return coded.select(
        "doc_id",
        (F.octet_length("ids") / 4).cast("long").alias("n_tokens"),
        F.sha2("ids", 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def toxic_documents(spark: SparkSession, folder: str) -> DataFrame:
    """A toxicity score for every document."""
    return rate_toxicity(read_table(spark, folder, "documents"), read_table(spark, folder, "labels"))


def documents_without_private_data(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's text with personal data replaced by surrogates."""
    documents = read_table(spark, folder, "documents").select("doc_id", "text")
    return replace_private_data(documents, spark.conf.get(SURROGATE_KEY, "clickmart"))


def licence_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Every licence text inside a document, with how much of it is there and where."""
    return scan_licences(read_table(spark, folder, "documents"))


def text_likelihoods(spark: SparkSession, folder: str) -> DataFrame:
    """How likely every document is, by a model of the six in seven that are not held out."""
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 7 == 2, F.lit(False))
    scores = score_texts(read_table(spark, folder, "documents"), learnt=~held_out)
    return scores.select("doc_id", (~F.col("learnt")).alias("held_out"), *[c for c in scores.columns if c not in ("doc_id", "learnt")])

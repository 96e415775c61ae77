"""Queries that run each operator on a directory of corpus tables, using production settings.

The directory contains ``documents`` (doc_id, text, ...), ``labels`` (doc_id, quality, toxic), ``pages`` (page_id,
url, html) and ``embeddings`` (vec_id, embedding, label), each stored as ``<name>.parquet``. Large outputs are
returned as digests so that two runs can be compared cheaply.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starwright.llm.backoff import score_leave_one_out
from starwright.llm.chunked_bpe import encode_documents
from starwright.llm.embedding_dedup import near_duplicate_vectors
from starwright.llm.html_extraction import extract_main_text
from starwright.llm.jaccard_join import JaccardJoin, jaccard_components
from starwright.llm.packing import split_into_pieces, pack
from starwright.llm.quality import fit_quality
from starwright.llm.tokenizer import tokenizer_path
from starwright.llm.toxicity import fit_toxicity
from starwright.llm.training import Examples, LinearModel
from starwright.sources.tables import read_parquet_folder

PACKING_TOKENIZER = "byte_bpe_50k.json"
WORD_TOKENIZER = "word_bpe_49k.json"
TOXICITY_THRESHOLD = 0.3
QUALITY_THRESHOLD = 0.7


def packed_pieces(spark: SparkSession, corpus: str) -> DataFrame:
    """Return each document piece's position in the packed 2,048-token sequences and a checksum of its token IDs."""
    pieces_df = split_into_pieces(
        _read_documents(spark, corpus), tokenizer_path(PACKING_TOKENIZER)
    )
    return pack(pieces_df.withColumn("ids_crc32", F.crc32("ids")).drop("ids"))


def page_texts(spark: SparkSession, corpus: str) -> DataFrame:
    """Return the main text of each page and its length in code points."""
    texts_df = extract_main_text(read_parquet_folder(spark, corpus)["pages"])
    return texts_df.withColumn("n_chars", F.length("text").cast("long"))


def token_digests(spark: SparkSession, corpus: str) -> DataFrame:
    """Return each document's token count and SHA-256 digests of its token IDs and decoded text."""
    encoded_df = encode_documents(
        _read_documents(spark, corpus), tokenizer_path(WORD_TOKENIZER), decode=True
    )
    return encoded_df.select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), " "), 256).alias(
            "ids_sha256"
        ),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def near_duplicate_groups(spark: SparkSession, corpus: str) -> DataFrame:
    """Group near-duplicate documents using a Jaccard similarity threshold of 0.9 on three-word shingles."""
    return jaccard_components(
        _read_documents(spark, corpus), JaccardJoin(width=3, threshold=0.9)
    )


def backoff_scores(spark: SparkSession, corpus: str) -> DataFrame:
    """Score each document with a leave-one-out trigram language model."""
    return score_leave_one_out(_read_documents(spark, corpus))


def toxicity_scores(spark: SparkSession, corpus: str) -> DataFrame:
    """Return the toxicity score, predicted label and holdout flag for each document."""
    return _classify_documents(
        _read_documents(spark, corpus),
        toxicity_model(spark, corpus),
        TOXICITY_THRESHOLD,
    )


def quality_scores(spark: SparkSession, corpus: str) -> DataFrame:
    """Return the quality score, predicted label and holdout flag for each document."""
    return _classify_documents(
        _read_documents(spark, corpus), quality_model(spark, corpus), QUALITY_THRESHOLD
    )


def embedding_groups(spark: SparkSession, corpus: str) -> DataFrame:
    """Return each vector's links and group, using a cosine similarity threshold of 0.98 within each label."""
    return near_duplicate_vectors(read_parquet_folder(spark, corpus)["embeddings"])


def toxicity_model(spark: SparkSession, corpus: str) -> LinearModel:
    """Train the toxicity classifier on the corpus labels, excluding the holdout set."""
    return fit_toxicity(_sample_training_examples(spark, corpus, "toxic"))


def quality_model(spark: SparkSession, corpus: str) -> LinearModel:
    """Train the quality classifier on the corpus labels, excluding the holdout set."""
    return fit_quality(_sample_training_examples(spark, corpus, "quality"))


def is_held_out() -> Column:
    """Flag a deterministic 25% of document IDs as held out for evaluation. Null IDs evaluate to false."""
    return (F.crc32(F.col("doc_id").cast("string")) % 4).eqNullSafe(2)


def _read_documents(spark: SparkSession, corpus: str) -> DataFrame:
    return read_parquet_folder(spark, corpus)["documents"]


def _sample_training_examples(
    spark: SparkSession, corpus: str, label_col: str
) -> Examples:
    tables = read_parquet_folder(spark, corpus)
    return Examples.sample(
        tables["documents"], tables["labels"].filter(~is_held_out()), label_col
    )


def _classify_documents(
    docs_df: DataFrame, model: LinearModel, threshold: float
) -> DataFrame:
    scored_df = docs_df.select(
        "doc_id", is_held_out().alias("held_out"), model.score(docs_df).alias("score")
    )
    return scored_df.withColumn("predicted", (F.col("score") >= threshold).cast("int"))

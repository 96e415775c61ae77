"""Turn raw documents into packed training data: filter, deduplicate, redact and pack.

Each stage takes the Spark session, the output of the previous stage, and the corpus directory, which holds the
classifiers' training labels. Every stage except the last preserves its input columns.

Usage: spark-submit corpus_pipeline.py CORPUS_FOLDER OUTPUT_FOLDER
"""

from __future__ import annotations

import sys

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starwright.llm.jaccard_join import JaccardJoin, drop_near_duplicates
from starwright.llm.packing import assemble_sequences, split_into_pieces, pack
from starwright.llm.queries import (
    QUALITY_THRESHOLD,
    PACKING_TOKENIZER,
    TOXICITY_THRESHOLD,
    quality_model,
    toxicity_model,
)
from starwright.llm.secret_scan import redact_secrets
from starwright.llm.tokenizer import tokenizer_path
from starwright.session import create_session_builder, written
from starwright.sources.tables import read_parquet_folder


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep documents that score at or above the quality threshold. Null text is scored as an empty string."""
    return docs.filter(quality_model(spark, sf_dir).score(docs) >= QUALITY_THRESHOLD)


def drop_toxic_documents(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that score at or above the toxicity threshold. Null text is scored as an empty string."""
    return docs.filter(toxicity_model(spark, sf_dir).score(docs) < TOXICITY_THRESHOLD)


def keep_one_of_each_group(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the first document of each near-duplicate group (Jaccard similarity >= 0.8 on five-word shingles)."""
    return drop_near_duplicates(docs, JaccardJoin(width=5, threshold=0.8))


def hide_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace each secret with a redaction marker and recompute ``n_chars``. Null text stays null."""
    return redact_secrets(docs).withColumn(
        "n_chars", F.coalesce(F.length("text"), "n_chars")
    )


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return one row per document chunk, with its token IDs and its position in a 2,048-token sequence."""
    return pack(split_into_pieces(docs, tokenizer_path(PACKING_TOKENIZER)))


STAGES = [
    ("quality", keep_good_documents),
    ("toxicity", drop_toxic_documents),
    ("near_duplicates", keep_one_of_each_group),
    ("secrets", hide_secrets),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table, writing intermediate results to the shared directory as Parquet."""
    docs = read_parquet_folder(spark, sf_dir)["documents"]
    *cleaning_stages, (_, final_stage) = STAGES
    for _, stage in cleaning_stages:
        docs = written(stage(spark, docs, sf_dir))
    return final_stage(spark, docs, sf_dir)


if __name__ == "__main__":
    corpus, output = sys.argv[1:]
    assemble_sequences(
        run(create_session_builder("corpus pipeline").getOrCreate(), corpus)
    ).write.parquet(output)

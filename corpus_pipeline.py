"""From raw documents to packed training windows, one written table per step.

    python corpus_pipeline.py <folder with documents.parquet and labels.parquet>

Every step reads what the one before kept: repetitive texts go, then texts
that the quality classifier rejects, then passages that an earlier document
has, then near copies of whole documents; what is left is packed into windows
of 4096 tokens that all hold the corpus's mixture of sources.
"""

from __future__ import annotations

import sys

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rowscore.llm import cotraining, line_chunks, packing, repetition, simhash
from rowscore.llm.storage import stored
from rowscore.llm.tokens import tokenizer_file
from rowscore.sources.tables import read_table


def varied_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that mostly repeat themselves or hardly hold a word."""
    return repetition.keep_varied(docs)


def good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that the quality classifier, trained on the labelled ones, rejects."""
    return cotraining.keep_good(docs, read_table(spark, sf_dir, "labels"))


def fresh_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove passages that an earlier document already has."""
    return line_chunks.remove_repeated_chunks(docs).withColumn("n_chars", F.char_length("text").cast("long")).select(*docs.columns)


def distinct_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of every group of near copies."""
    return simhash.drop_near_duplicates(docs, shingle=4, radius=4)


def packed_windows(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack the token ids of all documents into training windows."""
    return packing.pack(docs, tokenizer_file("word_bpe_49k.json"), end_id=2)


STAGES = [
    ("quality rules", varied_documents),
    ("quality classifier", good_documents),
    ("line deduplication", fresh_passages),
    ("near duplicates", distinct_documents),
    ("packing", packed_windows),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents below ``sf_dir`` and return the pieces of the packed windows."""
    rows = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        rows = stored(stage(spark, rows, sf_dir), name.replace(" ", "-"))
    return rows


if __name__ == "__main__":
    from rowscore.session import build_session

    run(build_session("corpus"), sys.argv[1]).groupBy("sequence_id").agg(F.sum("length").alias("tokens")).summary().show()

"""Turn raw documents into packed training sequences, stage by stage.

Each stage reads what the one before it kept, so its decisions hold for all later ones.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shelfwise.llm import languages, near_duplicates, packing, repeated_spans
from shelfwise.llm.piece_tokens import tokenizer_file
from shelfwise.session import fresh_dir
from shelfwise.sources.tables import read_table


def known_languages(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents without letters or far from every language that the labelled ones teach."""
    return languages.documents_in_known_languages(docs, languages.fit_profiles(docs))


def one_of_each_copy(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep the first document of each group of near duplicates."""
    return near_duplicates.first_of_each_group(docs, near_duplicates.near_duplicate_groups(docs))


def without_repeated_passages(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Remove passages of 20 words or more that stand earlier in the corpus."""
    return repeated_spans.without_repeats(docs, repeated_spans.repeated_spans(docs))


def packed(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Place the documents' tokens in sequences of at most 2048, as few as possible."""
    pieces = packing.document_pieces(docs, tokenizer_file("byte_bpe_50k.json"), end_id=0, capacity=2048, remembered=100_000)
    return packing.pack_pieces(pieces, capacity=2048)


STAGES = [
    ("language", known_languages),
    ("near_duplicates", one_of_each_copy),
    ("repeated_passages", without_repeated_passages),
    ("packing", packed),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to `documents`; each result is written and read again by the next."""
    docs = read_table(spark, tables_dir, "documents")
    folder = fresh_dir(spark, "corpus-pipeline")
    for name, stage in STAGES:
        stage(spark, docs, tables_dir).write.parquet(f"{folder}/{name}")
        docs = spark.read.parquet(f"{folder}/{name}")
    return docs

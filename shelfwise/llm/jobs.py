"""Named corpus jobs `(spark, tables_dir) -> DataFrame` over whole tables, with production parameters."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfwise.llm import decontamination, languages, main_text, packing, pitman_yor, rank_tokens, token_table
from shelfwise.llm.near_duplicates import near_duplicate_groups
from shelfwise.llm.piece_tokens import tokenizer_file
from shelfwise.llm.quantised_search import nearest_by_product
from shelfwise.llm.repeated_spans import removal_summaries, repeated_spans
from shelfwise.llm.threshold_search import top_by_threshold
from shelfwise.session import fresh_dir
from shelfwise.sources.tables import read_table


def token_table_digests(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the corpus as token ids to an ORC table and report what each document's rows hold."""
    path = fresh_dir(spark, "token-table")
    token_table.write_token_table(read_table(spark, tables_dir, "documents"), path, tokenizer_file("word_bpe_49k.json"), end_id=1)
    return token_table.token_digests(token_table.read_token_table(spark, path))


def token_round_trips(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Encode every document with a multilingual byte vocabulary and decode the ids again."""
    return rank_tokens.round_trip_digests(read_table(spark, tables_dir, "documents"), tokenizer_file("byte_bpe_multi_50k.tiktoken"))


def packed_sequences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Place every document in training sequences of at most 2048 tokens, as few as possible."""
    pieces = packing.document_pieces(read_table(spark, tables_dir, "documents"), tokenizer_file("byte_bpe_50k.json"), end_id=0, capacity=2048)
    return packing.packed_digests(packing.pack_pieces(pieces, capacity=2048))


def near_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Give every document the smallest doc_id among its near copies."""
    groups = near_duplicate_groups(read_table(spark, tables_dir, "documents"))
    return groups.select("doc_id", "group_id")


def documents_without_repeats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Remove every passage of 20 words or more that stands earlier in the corpus."""
    docs = read_table(spark, tables_dir, "documents")
    return removal_summaries(docs, repeated_spans(docs))


def top_integer_products(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 5 largest integer inner products for every 50th vector, exactly."""
    return top_by_threshold(read_table(spark, tables_dir, "embeddings"), F.col("vec_id") % 50 == 0, k=5)


def nearest_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 20 nearest vectors by inner product for every 20th vector."""
    return nearest_by_product(read_table(spark, tables_dir, "embeddings"), F.col("vec_id") % 20 == 0, k=20)


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Predict every document's language with profiles learned from three quarters of them."""
    docs = read_table(spark, tables_dir, "documents")
    held_out = languages.held_out("doc_id")
    predicted = languages.identify_languages(docs, languages.fit_profiles(docs.where(~held_out)))
    return predicted.select("doc_id", held_out.alias("held_out"), "lang_pred", "score")


def page_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Extract the main text of every web page."""
    pages = read_table(spark, tables_dir, "pages")
    return main_text.extract_main_text(pages, main_text.fit_content_model(pages))


def document_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Score every document with a language model learned from nine tenths of them."""
    held_out = pitman_yor.held_out("doc_id")
    scores = pitman_yor.score_documents(read_table(spark, tables_dir, "documents"), ~held_out)
    return scores.select("doc_id", held_out.alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")


def benchmark_contamination(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which documents hold passages of benchmark items, how many of their words, and from which items."""
    hits = decontamination.benchmark_hits(read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "benchmark"))
    return hits.select(
        "doc_id", F.col("n_words").cast("long").alias("n_words"), F.col("n_hit").cast("long").alias("n_hit"),
        F.size("items").cast("long").alias("n_items"), F.sha2(F.array_join(F.array_sort("items"), ",").cast("binary"), 256).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"))

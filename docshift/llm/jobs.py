"""Text-preparation jobs over a folder of tables.

Every function takes the session and the folder that holds the Parquet tables
``documents``, ``embeddings``, ``pages``, ``labels`` and ``benchmark``, runs one operator over
the whole table it is meant for and returns one row per document, page or match.
Tokenizer files are looked for in the folder that TOKENIZER_DIR names.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from docshift.llm import (benchmark_items, domain_scores, main_text, near_duplicates, pieces, quality_model,
                          quality_rules, repeated_lines, token_alignment, token_counts, vector_duplicates)

GOOD_SCORE = 0.3
TOKEN_LIMIT = 512


def _table(spark: SparkSession, base: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{base}/{name}.parquet")


def _tokenizer_file(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def benchmark_leaks(spark: SparkSession, base: str) -> DataFrame:
    """Each document that contains a benchmark item, with the item."""
    return benchmark_items.contained_items(_table(spark, base, "documents"), _table(spark, base, "benchmark"))


def text_quality_verdicts(spark: SparkSession, base: str) -> DataFrame:
    """Measures of every document and whether the quality rules keep it."""
    docs = _table(spark, base, "documents").select("doc_id", "text", "lang", "source")
    return quality_rules.judge(docs, carry=["doc_id"]).select(
        "row.doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
        "base_failed", "kept", "symbols_per_word", "duplicate_line_share", "mean_word_length")


def texts_without_common_lines(spark: SparkSession, base: str) -> DataFrame:
    """Line counts of every document and the hash of its text without the lines
    that ten or more documents share."""
    docs = _table(spark, base, "documents").select("doc_id", "text")
    return repeated_lines.drop_common_lines(docs).select(
        "doc_id", "n_lines", "n_dropped", F.sha2(F.coalesce("text", F.lit("")), 256).alias("kept_sha256"))


def page_texts(spark: SparkSession, base: str) -> DataFrame:
    """The main text of every page."""
    return main_text.extract_main_text(_table(spark, base, "pages").select("page_id", "url", "html"))


def piece_encodings(spark: SparkSession, base: str) -> DataFrame:
    """Piece ids of every document, and whether they decode to its text."""
    docs = _table(spark, base, "documents").select("doc_id", "text")
    return pieces.encode_documents(docs, _tokenizer_file("piece_bpe_32k.model")).drop("text")


def held_out(doc_id: Column) -> Column:
    """Whether a document's label is kept for testing, by a checksum of its id."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % 5 == 0, F.lit(False))


def quality_scores(spark: SparkSession, base: str) -> DataFrame:
    """Quality scores of every document by a model of the labels not held out."""
    docs = _table(spark, base, "documents").select("doc_id", "text")
    labels = _table(spark, base, "labels").filter(~held_out(F.col("doc_id")))
    model = quality_model.fit_quality_model(docs, labels)
    return quality_model.score_quality(docs, model).select(
        "doc_id", held_out(F.col("doc_id")).alias("held_out"), "score",
        (F.col("score") >= GOOD_SCORE).cast("int").alias("predicted"))


def near_duplicate_groups(spark: SparkSession, base: str) -> DataFrame:
    """Groups of documents that share four fifths of their pairs of words."""
    return near_duplicates.near_duplicates(_table(spark, base, "documents"), shingle_words=2)


def domain_differences(spark: SparkSession, base: str) -> DataFrame:
    """How much closer every document is to the texts labelled good than to all."""
    target = _table(spark, base, "labels").filter("quality = 1 AND toxic = 0")
    return domain_scores.score_domain(_table(spark, base, "documents"), target)


def document_token_counts(spark: SparkSession, base: str) -> DataFrame:
    """Bytes and tokens of every document, and whether it exceeds the limit."""
    docs = _table(spark, base, "documents").select("doc_id", "text")
    return token_counts.with_token_counts(docs, _tokenizer_file("byte_bpe_50k.json")).select(
        "doc_id", F.octet_length(F.coalesce("text", F.lit(""))).cast("long").alias("n_bytes"), "n_tokens",
        (F.col("n_tokens") > TOKEN_LIMIT).alias("over_limit"))


def near_duplicate_vectors(spark: SparkSession, base: str) -> DataFrame:
    """Links and group of every embedding, by a cosine of at least 0.9."""
    return vector_duplicates.vector_groups(_table(spark, base, "embeddings").select("vec_id", "embedding"))


def token_alignments(spark: SparkSession, base: str) -> DataFrame:
    """How the tokens of a byte-level and a piece tokenizer line up in every document."""
    docs = _table(spark, base, "documents").select("doc_id", "text")
    return token_alignment.alignment_digests(
        docs, _tokenizer_file("byte_bpe_50k.json"), _tokenizer_file("piece_bpe_32k.model")).withColumnRenamed("groups", "groups_sha256")

"""The corpus jobs: each applies one operator to a whole table of ``data_dir``.

Tokenizer files are read from ``tokenizer_dir``, which defaults to the folder that the environment
variable ``TOKENIZER_DIR`` names.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.llm import (
    byte_bpe, grid_join, language_id, minhash, mixing, passages, perplexity, pii, token_counts, toxicity,
)
from quarry.sources.tables import read_table

MAX_TOKENS = 2048
TOXIC_FROM = 0.3


def _tokenizer_file(name: str, tokenizer_dir: str | None) -> str:
    return os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], name)


def document_token_counts(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Bytes and tokens of every document, and whether it exceeds a model's context of 2048 tokens."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    tokenizer = token_counts.read_tokenizer(_tokenizer_file("word_bpe_49k.json", tokenizer_dir))
    return token_counts.count_tokens(docs, tokenizer).select(
        "doc_id",
        F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes"),
        "n_tokens",
        (F.col("n_tokens") > MAX_TOKENS).alias("over_limit"),
    )


def document_byte_bpe(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Byte-level BPE ids of every document and the text decoded from them, as counts and digests."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    ranks = byte_bpe.read_ranks(_tokenizer_file("byte_bpe_50k.tiktoken", tokenizer_dir))
    return byte_bpe.encode(docs, ranks, bytes_col="decoded").select(
        "doc_id",
        (F.octet_length("token_ids") / 4).cast("long").alias("n_tokens"),
        F.sha2("token_ids", 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def _fold(folds: int) -> Column:
    """The fold of a document: the CRC-32 of its id as text, modulo ``folds``."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % folds


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The language of every document, learned from two thirds of the documents."""
    held_out = F.coalesce(_fold(3) == 1, F.lit(False))
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text", "lang")
    model = language_id.train(docs.filter(~held_out))
    return language_id.predict(docs.select("doc_id", "text"), model).select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score")


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Text features of every document and whether the quality rules keep it."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text", "lang")
    return perplexity.judge(docs, keep_cols=["doc_id"]).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "log_ppl",
        "base_failed", "kept")


def document_personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """The personal data of every document: counts and a digest of the pattern matches, and all spans."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    found = pii.find(docs, pii.train(docs))

    def count(kind: str) -> Column:
        return F.size(F.filter("pattern_spans", lambda span: span["kind"] == kind)).cast("long").alias(f"n_{kind}")

    def joined(spans: str) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    return found.select("doc_id", *map(count, ("email", "ip", "card", "phone")),
                        F.sha2(joined("pattern_spans"), 256).alias("base_sha256"), joined("spans").alias("spans"))


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """How likely every document is toxic, learned from three quarters of the labelled documents."""
    held_out = F.coalesce(_fold(4) == 2, F.lit(False))
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    labels = read_table(spark, data_dir, "labels").select("doc_id", "toxic").filter(~held_out)
    model = toxicity.train(docs, labels, perplexity.train(docs))
    return toxicity.score(docs, model).select(
        "doc_id", held_out.alias("held_out"), "score", (F.col("score") >= TOXIC_FROM).cast("int").alias("predicted"))


def document_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words of every document a mix of all sources takes, 1.5 times the corpus in size."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text", "source")
    taken = F.sum(F.when(F.col("slot").isNotNull(), F.col("to_word") - F.col("from_word")).otherwise(0))
    return (mixing.mix(docs).groupBy("doc_id", "start", "size", "source_size", "target")
            .agg(taken.alias("taken")).drop("start"))


def document_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of documents whose three-word shingles agree to 85% or more, one of each kept."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    return minhash.near_duplicates(docs, words=3, percent=85)


def embedding_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of embeddings with a cosine of 0.95 or more, one of each kept."""
    return grid_join.near_vectors(read_table(spark, data_dir, "embeddings"))


def document_shared_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Passages of 50 words or more that a document shares, nearly or exactly, with an earlier one."""
    return passages.shared_passages(read_table(spark, data_dir, "documents"))

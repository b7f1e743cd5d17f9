"""Prepare a corpus for training: filter, deduplicate, mask personal data, mix sources, tokenize.

``STAGES`` lists the steps in order. Each takes (spark, docs, data_dir) and works on every document that the
step before it kept. :func:`run` applies them to the ``documents`` table and stores each result.

``docs`` needs the columns doc_id, text, lang, source and n_chars; others pass through unchanged, whatever their
names. Every row is a document of its own, even where ids repeat or are null. Null and empty texts fail
the quality rules; the later steps let them pass, except that a mix has no use for them.
"""

from __future__ import annotations

import os
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.llm import byte_bpe, minhash, mixing, perplexity, pii
from quarry.llm.storage import concluded
from quarry.sources.tables import read_table


def _packed(docs: DataFrame) -> DataFrame:
    """The columns that operators read beside all others in one, so that no result of theirs replaces a column."""
    others = [F.col(f"`{name}`") for name in docs.columns if name != "text"]
    return docs.select("text", "lang", "source", F.struct(*others).alias("_others"))


def _unpacked(packed: DataFrame, docs: DataFrame) -> DataFrame:
    """The columns of ``docs`` again."""
    return packed.select("_others.*", "text").select(*[F.col(f"`{name}`") for name in docs.columns])


def _measured(docs: DataFrame) -> DataFrame:
    """``docs`` with the lengths of changed texts."""
    return docs.withColumn("n_chars", F.char_length("text").cast("long"))


def keep_good_texts(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that are too short, repeat themselves or lie outside their language's perplexities."""
    return _unpacked(perplexity.judge(_packed(docs), keep_cols=["text", "_others"]).filter("kept"), docs)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one document of each group whose five-word shingles agree to 80% or more."""
    return _unpacked(minhash.without_near_duplicates(_packed(docs)), docs)


def mask_personal_data(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Replace e-mail and IP addresses, card and phone numbers and secrets by their kinds."""
    return _measured(_unpacked(pii.mask(pii.find(_packed(docs), pii.train(docs))), docs))


def mix_sources(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Take documents so that each source supplies its target share, repeating small sources once."""
    return _measured(_unpacked(mixing.mixed_documents(_packed(docs)), docs))


def tokenize(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """The byte-level BPE ids of every document, and whether they decode to its text."""
    ranks = byte_bpe.read_ranks(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"))
    return byte_bpe.encode(docs, ranks, bytes_col="decoded").select(
        "doc_id", "lang", "source", (F.octet_length("token_ids") / 4).cast("long").alias("n_tokens"), "token_ids",
        (F.col("decoded") == F.coalesce("text", F.lit("")).cast("binary")).alias("decodes"))


STAGES = [
    ("quality rules", keep_good_texts),
    ("near-duplicates", drop_near_duplicates),
    ("personal data", mask_personal_data),
    ("source mix", mix_sources),
    ("tokens", tokenize),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the ``documents`` table of ``data_dir`` and return the tokenized mix.

    Of the tables that a stage stores, only its result stays.
    """
    docs = read_table(spark, data_dir, "documents")
    for name, stage in STAGES:
        docs = concluded(partial(stage, spark, docs, data_dir), name.replace(" ", "-"))
    return docs

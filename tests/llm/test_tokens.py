"""Token counts and byte-level BPE against the tokenizer libraries on the same whole texts."""

from __future__ import annotations

import os

import numpy as np
from corpus_texts import ODD_TEXTS, sentence
from pyspark.sql import functions as F

from quarry.llm import byte_bpe, token_counts


def _frame(spark, texts):
    return spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")


def test_counts_equal_the_library(spark, tokenizer_dir, rng):
    from tokenizers import Tokenizer

    path = os.path.join(tokenizer_dir, "word_bpe_49k.json")
    texts = [*ODD_TEXTS, "It's 42 <|endoftext|> and <|EndOfText|>, isn't it?", *(sentence(rng, 80) for _ in range(20))] * 2
    docs = _frame(spark, texts).withColumn("n_tokens", F.lit("replaced"))
    got = {r["doc_id"]: r["n_tokens"] for r in
           token_counts.count_tokens(docs, token_counts.read_tokenizer(path), frequent=50).collect()}
    library = Tokenizer.from_file(path)
    assert got == {i: len(library.encode(t or "", add_special_tokens=False).ids) for i, t in enumerate(texts)}


def test_no_rows_have_no_counts(spark, tokenizer_dir):
    definition = token_counts.read_tokenizer(os.path.join(tokenizer_dir, "word_bpe_49k.json"))
    assert token_counts.count_tokens(_frame(spark, []), definition).count() == 0


def test_chunked_ids_equal_the_library_and_decode(spark, tokenizer_dir, rng):
    ranks = byte_bpe.read_ranks(os.path.join(tokenizer_dir, "byte_bpe_50k.tiktoken"))
    blanks = "a" + " " * 300 + "\n\n b  c\n\n\nd"
    texts = [*ODD_TEXTS, blanks * 3, "it's we'll " * 60, sentence(rng, 400), "é" * 170 + " " + sentence(rng, 90)]
    docs = _frame(spark, texts).withColumn("row", F.lit(1)).withColumn("token_ids", F.lit(0))
    encoded = byte_bpe.encode(docs, ranks, chunk_chars=64, overlap_chars=24)
    got = {r["doc_id"]: r for r in byte_bpe.decode(encoded, ranks).collect()}
    library = byte_bpe._codec(ranks, byte_bpe.SPLIT_PATTERN)[0]
    assert len(got) == len(texts)
    for i, text in enumerate(texts):
        assert np.frombuffer(got[i]["token_ids"], "<u4").tolist() == library.encode_ordinary(text or "")
        assert bytes(got[i]["decoded"]).decode() == (text or "") and got[i]["row"] == 1

"""Token counts of whole texts without shuffling their words.

Tokenizers of this kind never join text across a blank, so the count of a text is the sum of the
counts of its blank-separated words. Two tiers answer for a word, both inside the task that reads
the text:

* a broadcast table with the token counts of the corpus's most frequent words. One pass over all texts
  finds them with a mergeable top-k sketch; only sketches are shuffled, never words;
* a cache in each Python worker. Words found in neither tier go to the tokenizer in one batch.

Both tiers have a fixed greatest size. They only save work: every count is the tokenizer's own.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

FREQUENT_WORDS = 20_000
WORKER_CACHE_WORDS = 600_000
# Characters that open special strings such as <|endoftext|>, whose letter case matters.
_SPECIAL_OPENING = b"<|"


def read_tokenizer(path: str) -> str:
    """The content of a tokenizer's JSON file."""
    with open(path, encoding="utf-8") as file:
        return file.read()


@lru_cache(maxsize=2)
def _tokenizer(definition: str):
    """The tokenizer and this worker's cache of word counts."""
    import os

    os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark already runs one task for each core
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_str(definition)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return tokenizer, {}


def _count(tokenizer, words: list[bytes]) -> list[int]:
    texts = [word.decode("utf-8", "replace") for word in words]
    return [len(found) for found in tokenizer.encode_batch_fast(texts, add_special_tokens=False)]


def _words(text: str) -> list[bytes]:
    """The words of a text, cut at ASCII blanks. The tokenizer ignores letter case, so A-Z are
    lower-cased to share entries, except where a special string may stand."""
    raw = text.encode("utf-8", "replace")
    return (raw if _SPECIAL_OPENING in raw else raw.lower()).split()


def frequent_words(docs: DataFrame, text_col: str = "text", limit: int = FREQUENT_WORDS) -> list[bytes]:
    """About ``limit`` of the most frequent lower-cased words of all texts, from one top-k sketch."""
    word = F.explode(F.split(F.lower(F.col(text_col)), r"[ \t\n\x0B\f\r]+")).alias("word")
    top = docs.select(word).agg(F.expr(f"approx_top_k(word, {limit}, {4 * limit})").alias("top")).first()["top"]
    return [row["item"].encode("utf-8", "replace") for row in top or [] if row["item"]]


def count_tokens(docs: DataFrame, tokenizer: str, text_col: str = "text", count_col: str = "n_tokens",
                 frequent: int = FREQUENT_WORDS) -> DataFrame:
    """``docs`` with ``count_col``: the tokens of each whole text, as the tokenizer gives them without
    added special tokens.

    ``tokenizer`` is the JSON definition of a tokenizer that lower-cases and never joins text across
    blanks. A null or empty text has 0 tokens. Special strings inside a text count as the tokenizer
    treats them by default. Repeated rows are counted each; all other columns stay, and a column
    already named ``count_col`` is replaced.
    """
    context = docs.sparkSession.sparkContext
    words = frequent_words(docs, text_col, frequent)
    counts = dict(zip(words, _count(_tokenizer(tokenizer)[0], words)))
    shared = context.broadcast((tokenizer, counts))

    @F.pandas_udf("long")
    def count(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        definition, table = shared.value
        model, cache = _tokenizer(definition)
        for texts in batches:
            totals = []
            for text in texts:
                total, misses = 0, []
                for word in _words(text) if text else ():
                    known = table.get(word) or cache.get(word)
                    if known is None:
                        misses.append(word)
                    else:
                        total += known
                if misses:
                    new = list(set(misses))
                    if len(cache) + len(new) > WORKER_CACHE_WORDS:
                        cache.clear()
                    cache.update(zip(new, _count(model, new)))
                    total += sum(map(cache.__getitem__, misses))
                totals.append(total)
            yield pd.Series(totals, dtype="int64")

    return docs.withColumn(count_col, count(F.col(text_col)))

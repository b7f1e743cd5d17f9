"""Language identification with one bit-sliced Bloom filter for all languages.

The filter is an array of bit masks, one bit for each language, in as many integers as they need. An n-gram of three characters has a few
places in the array; the AND of the masks at these places has the bits of every language that
knows the n-gram, so one look-up asks all languages at once. A text's language is the one that knows most
of its n-grams, after each count is corrected for the share of places its language would find
filled by chance.

Each task counts the n-grams of its texts and only those counts are shuffled. An n-gram belongs to a
language if it is common enough there and not far more common elsewhere.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quarry.llm.storage import stored

UNKNOWN = "und"
# An n-gram belongs to a language if it makes up this share of its n-grams, and its share is at least
# this part of the largest share in any language.
MIN_SHARE = 2e-6
MIN_OF_LARGEST = 0.2
HASHES = 3
BITS_PER_NGRAM = 24
MASK_BITS = 63
WORKER_CACHE_WORDS = 500_000
_FIRST_LETTER = re.compile(r"[^\W\d_]")


@dataclass
class LanguageFilter:
    """Masks of a power-of-two number of places, the languages of their bits, and each one's chance hits.

    Each row of ``masks`` has the bits of ``MASK_BITS`` languages for all places.
    """

    languages: list[str]
    masks: np.ndarray
    chance: np.ndarray

    def known(self, grams: np.ndarray) -> np.ndarray:
        """For every n-gram, the masks of the languages that know it."""
        found = np.full((len(self.masks), len(grams)), -1, np.int64)
        for places in _places(grams, self.masks.shape[1]):
            found &= self.masks[:, places]
        return found


def _bits(masks: np.ndarray, language: int) -> np.ndarray:
    """Whether each mask has the bit of a language, by its number."""
    return (masks[language // MASK_BITS] >> (language % MASK_BITS)) & 1


def _places(grams: np.ndarray, size: int) -> Iterator[np.ndarray]:
    mixed = grams.astype(np.uint64)
    for factor in (0x9E3779B97F4A7C15, 0xBF58476D1CE4E5B9, 0x94D049BB133111EB)[:HASHES]:
        mixed = (mixed ^ (mixed >> np.uint64(31))) * np.uint64(factor)
        yield (mixed >> np.uint64(20)) & np.uint64(size - 1)


def _ngrams(words: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """The three-character n-grams of all words, edges included, and the number of the word of each."""
    codes = np.frombuffer(("\n" + "\n".join(words) + "\n").encode("utf-32-le", "replace"), "<u4").astype(np.int64)
    word = np.cumsum(codes == 10) - 1
    grams = (codes[:-2] << 42) | (codes[1:-1] << 21) | codes[2:]
    inside = codes[1:-1] != 10  # the middle character belongs to a word
    return grams[inside], word[1:-1][inside]


def _letters_only(text: str) -> list[str]:
    """The lower-cased words of a text from their first letter on; words without a letter are left out."""
    words = text.lower().split()
    found = (_FIRST_LETTER.search(word) if not word[0].isalpha() else None for word in words)
    return [word[at.start():] if at else word for word, at in zip(words, found) if at or word[0].isalpha()]


def ngram_counts(docs: DataFrame, text_col: str, lang_col: str) -> DataFrame:
    """(lang, gram, n): the n-grams of all texts of each language."""

    def of(lang: str, words: Counter) -> pd.DataFrame:
        grams, word = _ngrams(list(words))
        weights = np.fromiter(words.values(), np.int64, len(words))[word]
        found, back = np.unique(grams, return_inverse=True)
        return pd.DataFrame({"lang": lang, "gram": found,
                             "n": np.bincount(back, weights, len(found)).astype(np.int64)})

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        words: dict[str, Counter] = {}
        for batch in batches:
            for text, lang in zip(batch["text"], batch["lang"]):
                words.setdefault(lang, Counter()).update(_letters_only(text))
            if sum(map(len, words.values())) > WORKER_CACHE_WORDS:
                yield from (of(*item) for item in words.items() if item[1])
                words = {}
        yield from (of(*item) for item in words.items() if item[1])

    texts = docs.select(F.col(text_col).alias("text"), F.col(lang_col).alias("lang")).dropna()
    return (texts.mapInPandas(count, "lang string, gram long, n long")
            .groupBy("lang", "gram").agg(F.sum("n").alias("n")))


def train(docs: DataFrame, text_col: str = "text", lang_col: str = "lang") -> LanguageFilter:
    """Build the filter from all texts with a language; rows with a null text or language are left out.

    A language's n-grams that each make up ``MIN_SHARE`` of it number 1 / ``MIN_SHARE`` at most, which
    bounds the filter whatever the size of the corpus.
    """
    counts = stored(ngram_counts(docs, text_col, lang_col), "language-ngrams")
    totals = {row["lang"]: row["total"] for row in
              counts.groupBy("lang").agg(F.sum("n").alias("total")).collect()}
    languages = sorted(totals)
    if not languages:
        return LanguageFilter([], np.zeros((1, 1), np.int64), np.zeros(0))
    total = F.create_map(*[F.lit(x) for lang in languages for x in (lang, float(totals[lang]))])
    shares = counts.withColumn("share", F.col("n") / total[F.col("lang")]).filter(F.col("share") >= MIN_SHARE)
    number = F.create_map(*[F.lit(x) for i, lang in enumerate(languages) for x in (lang, i)])
    # one row per n-gram: its largest share, then the languages whose share comes near it
    grams = (
        shares.groupBy("gram").agg(F.max("share").alias("top"),
                                   F.collect_list(F.struct("share", number[F.col("lang")].alias("number"))).alias("langs"))
        .select("gram", F.transform(F.filter("langs", lambda one: one["share"] >= MIN_OF_LARGEST * F.col("top")),
                                    lambda one: one["number"]).alias("numbers"))
        .toPandas()
    )
    size = 1 << int(np.ceil(np.log2(max(64, BITS_PER_NGRAM * len(grams)))))
    masks = np.zeros((-(-len(languages) // MASK_BITS), size), np.int64)
    lengths = grams["numbers"].map(len).to_numpy(np.int64)
    numbers = np.fromiter((i for own in grams["numbers"] for i in own), np.int64, lengths.sum())
    for places in _places(np.repeat(grams["gram"].to_numpy(np.int64), lengths), size):
        np.bitwise_or.at(masks, (numbers // MASK_BITS, places), np.int64(1) << (numbers % MASK_BITS))
    filled = np.array([_bits(masks, i).mean() for i in range(len(languages))])
    return LanguageFilter(languages, masks, filled ** HASHES)


class _Counter:
    """How many n-grams of a word each language knows; remembers the words it has met."""

    def __init__(self, model: LanguageFilter):
        self.model, self.cache = model, {}

    def hits(self, words: list[list[str]]) -> np.ndarray:
        """For each text, the n-grams known to each language, then all its n-grams."""
        new = {word for own in words for word in own if word not in self.cache}
        if len(self.cache) + len(new) > WORKER_CACHE_WORDS:
            self.cache.clear()
            new = {word for own in words for word in own}
        start = len(self.cache)
        if new:
            new = list(new)
            grams, word = _ngrams(new)
            known = self.model.known(grams)
            columns = [np.bincount(word, _bits(known, i), len(new)) for i in range(len(self.model.languages))]
            rows = np.stack([*columns, np.bincount(word, minlength=len(new))], axis=1).astype(np.float32)
            self.table = rows if not start else np.concatenate([self.table, rows])
            self.cache.update(zip(new, range(start, start + len(new))))
        lengths = [len(own) for own in words]
        at = np.fromiter((self.cache[word] for own in words for word in own), np.int64, sum(lengths))
        text = np.repeat(np.arange(len(words)), lengths)
        width = len(self.model.languages) + 1
        return np.stack([np.bincount(text, self.table[at, i], len(words)) for i in range(width)], axis=1) \
            if len(at) else np.zeros((len(words), width))


def predict(docs: DataFrame, model: LanguageFilter, text_col: str = "text") -> DataFrame:
    """``docs`` with ``lang_pred`` and ``score``, the share of a text's n-grams known to that language.

    Each whole text is read; texts that are null or have no letter get ``und`` and a score of 0, as
    do all texts if the filter has learned no language. Ties go to the language first in the alphabet.
    Columns already named like a result are replaced.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    @F.pandas_udf("lang_pred string, score double")
    def languages(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        counter = _Counter(shared.value)
        names = np.array([*shared.value.languages], dtype=object)
        for texts in batches:
            hits = counter.hits([_letters_only(text) for text in texts])
            total = np.maximum(hits[:, -1:], 1)
            share = np.clip((hits[:, :-1] / total - shared.value.chance) / (1 - shared.value.chance), 0, 1)
            best = share.argmax(axis=1)
            yield pd.DataFrame({"lang_pred": names[best], "score": share[np.arange(len(best)), best]})

    text = F.col(text_col)
    readable: Column = F.coalesce(text.rlike(r"\p{L}"), F.lit(False))
    docs = docs.drop("lang_pred", "score")
    if not model.languages:
        return docs.withColumns({"lang_pred": F.lit(UNKNOWN), "score": F.lit(0.0)})
    found = docs.withColumn("_found", languages(F.when(readable, text).otherwise("")))
    return found.withColumns({
        "lang_pred": F.when(readable, F.col("_found.lang_pred")).otherwise(UNKNOWN),
        "score": F.when(readable, F.col("_found.score")).otherwise(0.0),
    }).drop("_found")

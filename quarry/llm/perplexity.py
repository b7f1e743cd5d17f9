"""Quality rules: counted text features, and the perplexity of a character n-gram language model.

The model is an interpolated modified Kneser-Ney model of four characters, trained on every word of the
corpus. Characters are 16-bit symbols (anything beyond counts as one shared symbol), so four of them
fit into one 64-bit key without collisions. Each task counts the n-grams of its own texts and only
those counts are shuffled. The finished model is a set of sorted key arrays that every worker searches.

A document is rejected by rule if it is very short or repeats itself, and otherwise if its
perplexity lies outside the band of its language. The bands come from the perplexities of all
documents that pass the rules, where copies and near copies of a text count once.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from itertools import islice

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quarry.llm.slices import SLICE_BYTES, give_back
from quarry.llm.storage import stored
from quarry.llm.words import mixed, word_hashes

ORDER = 4
# n-grams and contexts rarer than this share are left to the shorter ones, so no array of the model
# ever holds more than 1 / MIN_SHARE entries.
MIN_SHARE = 5e-7
WORKER_CACHE_WORDS = 200_000
COUNTED_WORDS = 50_000

MIN_WORDS = 20
MAX_REPEATED_PERCENT = 30
WINDOW_WORDS = 8
# A band reaches this many times as far from its centre as the 10th and 90th percentiles.
BAND_WIDTH = 3.0
# If texts strayed only as far as their words vary, those percentiles would lie this many standard deviations out.
NORMAL_TENTH = 1.2816

_BLANKS = b" \t\n\x0b\f\r"
_NOT_COUNTED = _BLANKS + bytes(range(0x80, 0xC0))  # blanks and the later bytes of multi-byte characters
_SYMBOLS = b"#*$%&|<>"
_EDGE = 10  # the symbol before and after each word: no word holds a line break
FEATURES = "n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, log_ppl double"
# For the bands only: how much the words of a text vary, and a hash that near copies mostly share.
BAND_INPUTS = "_word_spread double, _sketch long"


def _keys(words: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """The n-gram that ends at every character and at the end of every word, and the word it is from."""
    pad = "\n" * (ORDER - 1)
    text = pad + pad.join(word.decode("utf-8", "replace") for word in words) + "\n"
    symbols = np.minimum(np.frombuffer(text.encode("utf-32-le", "replace"), "<u4"), 0xFFFF).astype(np.uint64)
    inside = symbols != _EDGE
    target = inside.copy()
    target[1:] |= inside[:-1]
    word = np.cumsum(~inside[1:] & inside[:-1])
    at = np.flatnonzero(target)
    keys = np.zeros(len(at), np.uint64)
    for back in range(ORDER - 1, -1, -1):
        keys = (keys << np.uint64(16)) | symbols[at - back]
    ended = np.concatenate(([0], word))[at]
    return keys, ended - ~inside[at]


def _count_ngrams(words: Counter) -> Iterator[pd.DataFrame]:
    """The n-grams of ``COUNTED_WORDS`` words at a time, as their arrays take far more room than the words."""
    rest = iter(words.items())
    while some := dict(islice(rest, COUNTED_WORDS)):
        yield _count_some(some)


def _count_some(words: dict[bytes, int]) -> pd.DataFrame:
    keys, word = _keys(list(words))
    weights = np.fromiter(words.values(), np.int64, len(words))[word]
    order = np.argsort(keys)
    keys, weights = keys[order], weights[order]
    first = np.flatnonzero(np.concatenate(([True], keys[1:] != keys[:-1])))
    return pd.DataFrame({"gram": keys[first].astype(np.int64), "n": np.add.reduceat(weights, first)})


def ngram_counts(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """(gram, n): how often every n-gram occurs in the words of all texts."""

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        words: Counter = Counter()
        for batch in batches:
            for text in batch["text"]:
                words.update(text.encode("utf-8", "replace").split())
                if len(words) > WORKER_CACHE_WORDS:
                    yield from _count_ngrams(words)
                    words = Counter()
        if words:
            yield from _count_ngrams(words)
        words = batch = text = None  # else the last texts stay in the worker's memory
        give_back()

    texts = docs.select(F.col(text_col).alias("text")).dropna()
    return texts.mapInPandas(count, "gram long, n long").groupBy("gram").agg(F.sum("n").alias("n"))


def train(docs: DataFrame, text_col: str = "text") -> list[tuple[np.ndarray, ...]]:
    """The model of all texts: for each order from 1, sorted n-gram keys with their discounted shares and
    sorted context keys with the weight that the next shorter order gets."""
    level = stored(ngram_counts(docs, text_col), "ngram-counts")
    levels = [level.select(F.lit(ORDER).alias("k"), "gram", "n")]
    for k in range(ORDER - 1, 0, -1):
        # how many different characters an n-gram follows, as Kneser-Ney counts shorter n-grams
        gram = F.col("gram").bitwiseAND((1 << 16 * k) - 1).alias("gram")
        level = level.groupBy(gram).agg(F.count(F.lit(1)).alias("n"))
        levels.append(level.select(F.lit(k).alias("k"), "gram", "n"))
    grams = levels[0]
    for other in levels[1:]:
        grams = grams.unionByName(other)
    grams = stored(grams, "ngram-levels")

    times = [F.count_if(F.col("n") == i).alias(f"n{i}") for i in range(1, 5)]
    discounts = {row["k"]: _discounts(row) + (row["total"],)
                 for row in grams.groupBy("k").agg(F.sum("n").alias("total"), *times).collect()}
    model = []
    for k in range(1, ORDER + 1):
        if k not in discounts:
            empty = np.zeros(0, np.uint64), np.zeros(0)
            model.append(empty + empty)
            continue
        *steps, total = discounts[k]
        least = MIN_SHARE * total
        discount: Column = (F.when(F.col("n") == 1, steps[0]).when(F.col("n") == 2, steps[1])
                            .otherwise(steps[2]))
        own = grams.filter(F.col("k") == k).withColumn("context", F.shiftrightunsigned("gram", 16))
        kept = own.filter(F.col("n") >= least).select("gram", (F.col("n") - discount).alias("left"))
        # shorter n-grams get the discounts, and all that the n-grams left out would have had
        taken = F.when(F.col("n") < least, F.col("n")).otherwise(discount)
        contexts = (own.groupBy("context").agg(F.sum("n").alias("total"), F.sum(taken).alias("taken"))
                    .filter(F.col("total") >= least))
        model.append(_arrays(kept.toPandas(), contexts.toPandas()))
    return model


def _discounts(row) -> tuple[float, float, float]:
    """The three discounts of one order from the numbers of n-grams seen one to four times."""
    n1, n2, n3, n4 = (max(1, row[f"n{i}"]) for i in range(1, 5))
    y = n1 / (n1 + 2 * n2)
    return tuple(min(max(i - (i + 1) * y * more / less, 0.1), i - 0.1)
                 for i, less, more in ((1, n1, n2), (2, n2, n3), (3, n3, n4)))


def _arrays(grams: pd.DataFrame, contexts: pd.DataFrame) -> tuple[np.ndarray, ...]:
    keys, totals = contexts["context"].to_numpy().astype(np.uint64), contexts["total"].to_numpy(float)
    order = np.argsort(keys)
    keys, totals = keys[order], totals[order]
    weight = contexts["taken"].to_numpy(float)[order] / totals
    gram = np.sort(grams["gram"].to_numpy().astype(np.uint64))
    left = grams["left"].to_numpy(float)[np.argsort(grams["gram"].to_numpy().astype(np.uint64))]
    return gram, left / totals[np.searchsorted(keys, gram >> np.uint64(16))], keys, weight


def _found(keys: np.ndarray, values: np.ndarray, wanted: np.ndarray, missing: float) -> np.ndarray:
    if not len(keys):
        return np.full(len(wanted), missing)
    at = np.minimum(np.searchsorted(keys, wanted), len(keys) - 1)
    return np.where(keys[at] == wanted, values[at], missing)


def log_probabilities(model: list[tuple[np.ndarray, ...]], keys: np.ndarray) -> np.ndarray:
    """The natural log of the probability of each n-gram's last character after the others."""
    p = np.full(len(keys), 1.0 / 0x10000)
    for k, (grams, shares, contexts, weights) in enumerate(model, start=1):
        own = keys & np.uint64((1 << 16 * k) - 1)
        p = _found(grams, shares, own, 0.0) + _found(contexts, weights, own >> np.uint64(16), 1.0) * p
    return np.log(p)


def _word_scores(model: list[tuple[np.ndarray, ...]], words: list[bytes]) -> list[float]:
    """The natural log of the model's probability of each word, its end included."""
    keys, word = _keys(words)
    distinct, back = np.unique(keys, return_inverse=True)
    return np.bincount(word, log_probabilities(model, distinct)[back], len(words)).tolist()


def _repeated_words(hashes: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """For each text of a batch, its words in windows of eight that occur twice or more in it."""
    text = np.repeat(np.arange(len(lengths)), lengths)
    n = len(hashes) - WINDOW_WORDS + 1
    if n < 2:
        return np.zeros(len(lengths), np.int64)
    window = text[:n].astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15)
    for at in range(WINDOW_WORDS):
        window = (window ^ (window >> np.uint64(29))) * np.uint64(0xBF58476D1CE4E5B9) + hashes[at:at + n]
    starts = np.flatnonzero(text[:n] == text[WINDOW_WORDS - 1:])
    starts = starts[np.argsort(window[starts])]
    same = window[starts][1:] == window[starts][:-1]
    twice = np.zeros(len(starts), bool)
    twice[1:] |= same
    twice[:-1] |= same
    change = np.zeros(len(hashes) + 1, np.int64)
    np.add.at(change, starts[twice], 1)
    np.add.at(change, starts[twice] + WINDOW_WORDS, -1)
    return np.bincount(text, np.cumsum(change[:-1]) > 0, len(lengths)).astype(np.int64)


def _sketches(hashes: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """For each text of a batch, the least hash of its runs of three words."""
    least = np.full(len(lengths), np.iinfo(np.uint64).max)
    if len(hashes) > 2:
        text = np.repeat(np.arange(len(lengths)), lengths)
        runs = mixed(mixed(mixed(hashes[:-2]) + hashes[1:-1]) + hashes[2:])
        inside = text[:-2] == text[2:]
        np.minimum.at(least, text[:-2][inside], runs[inside])
    return least.view(np.int64)


class _Scorer:
    """Features of texts; remembers the score, length and hash of words it has met."""

    def __init__(self, model: list[tuple[np.ndarray, ...]]):
        self.model, self.cache = model, {}

    def _learn(self, words: list[bytes]) -> None:
        sizes = [len(word.translate(None, _NOT_COUNTED)) + 1 for word in words]
        new = np.array(_word_scores(self.model, words)), np.array(sizes, float), word_hashes([b" ".join(words)])[0]
        start = len(self.cache)
        self.table = [np.concatenate(pair) for pair in zip(self.table, new)] if start else new
        self.cache.update(zip(words, range(start, start + len(words))))

    def features(self, texts: list[bytes]) -> pd.DataFrame:
        words = [text.split() for text in texts]
        lengths = np.array([len(own) for own in words], np.int64)
        hashes = np.fromiter((hash(word) for own in words for word in own), np.int64, lengths.sum())
        new = list({word for own in words for word in own if word not in self.cache})
        if len(self.cache) + len(new) > WORKER_CACHE_WORDS:
            self.cache.clear()
            new = list({word for own in words for word in own})
        if new or not self.cache:
            self._learn(new)
        at = np.fromiter((self.cache[word] for own in words for word in own), np.int64, lengths.sum())
        log_p, sizes, stable = (column[at] for column in self.table)
        text = np.repeat(np.arange(len(texts)), lengths)
        total = np.maximum(np.bincount(text, sizes, len(texts)), 1)
        log_ppl = -np.bincount(text, log_p, len(texts)) / total
        varied = np.bincount(text, (log_p + log_ppl[text] * sizes) ** 2, len(texts))
        return pd.DataFrame({
            "n_words": lengths,
            "word_chars": np.array([len(text.translate(None, _NOT_COUNTED)) for text in texts], np.int64),
            "n_symbols": [len(text) - len(text.translate(None, _SYMBOLS)) for text in texts],
            "n_dup_lines": [self._repeated_lines(text) for text in texts],
            "n_repeat_words": _repeated_words(hashes.view(np.uint64), lengths),
            "log_ppl": np.where(lengths > 0, log_ppl, np.nan),
            "_word_spread": np.sqrt(varied * lengths) / total,
            "_sketch": _sketches(stable, lengths),
        })

    @staticmethod
    def _repeated_lines(text: bytes) -> int:
        lines = [line for line in text.split(b"\n") if line and not line.isspace()]
        return len(lines) - len(set(lines))


def score(docs: DataFrame, model: list[tuple[np.ndarray, ...]], text_col: str = "text") -> DataFrame:
    """``docs`` with the counted features of each whole text, ``log_ppl``, the log perplexity per
    character (null without words), and the columns of ``BAND_INPUTS``."""
    shared = docs.sparkSession.sparkContext.broadcast(model)

    @F.pandas_udf(f"{FEATURES}, {BAND_INPUTS}")
    def features(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        scorer = _Scorer(shared.value)
        for texts in batches:
            cuts = np.flatnonzero(np.diff(np.cumsum([0, *map(len, texts)]) // SLICE_BYTES)).tolist()
            parts = [scorer.features([text.encode("utf-8", "replace") for text in texts.iloc[a:b]])
                     for a, b in zip([0, *cuts], [*cuts, len(texts)]) if b > a]
            yield pd.concat(parts, ignore_index=True) if parts else scorer.features([])
        scorer = texts = parts = None  # else the last texts stay in the worker's memory
        give_back()

    names = [part.split()[0] for part in f"{FEATURES}, {BAND_INPUTS}".split(", ")]
    found = docs.drop(*names).withColumn("_features", features(F.coalesce(F.col(text_col), F.lit(""))))
    return found.select("*", "_features.*").drop("_features").withColumn("log_ppl", F.nanvl("log_ppl", F.lit(None)))


def judge(docs: DataFrame, text_col: str = "text", lang_col: str = "lang",
          keep_cols: list[str] | None = None) -> DataFrame:
    """``docs`` with the features of :func:`score`, ``base_failed`` and ``kept``.

    ``base_failed`` marks texts of fewer than 20 words and texts with over 30% of their words in
    repeated windows of eight words. Other texts are kept if their perplexity lies within the band of
    their language, which is wider for short texts; a null language has a band of its own. Copies of a text
    don't narrow the band, which always leaves room for the variation between words. Null and empty texts have no words and fail.
    Repeated rows are judged alike. ``keep_cols`` names the columns to carry on, all by default;
    columns named like a result are replaced.
    """
    scored = score(docs, train(docs, text_col), text_col)
    failed = (F.col("n_words") < MIN_WORDS) | (
        100 * F.col("n_repeat_words") > MAX_REPEATED_PERCENT * F.col("n_words"))
    scored = scored.withColumn("base_failed", failed).withColumn("_lang", F.col(lang_col))
    if keep_cols is not None:
        names = [part.split()[0] for part in f"{FEATURES}, {BAND_INPUTS}".split(", ")]
        scored = scored.select(*keep_cols, *names, "base_failed", "_lang")
    scored = stored(scored.drop("kept"), "quality")
    # one text for each sketch, chosen by a hash so that no kind of text is preferred
    one = F.min(F.struct(F.xxhash64("log_ppl", "n_words"), "log_ppl", "n_words", "_word_spread")).alias("one")
    texts = stored(scored.filter(~F.col("base_failed")).groupBy("_lang", "_sketch").agg(one)
                   .select("_lang", "one.log_ppl", "one.n_words", "one._word_spread"), "distinct-texts")
    centres = texts.groupBy("_lang").agg(
        F.percentile_approx("log_ppl", 0.5, 10_000).alias("_centre"),
        (BAND_WIDTH * NORMAL_TENTH * F.percentile_approx("_word_spread", 0.5, 10_000)).alias("_least"))
    # the mean over n words strays from its language's centre by about 1 / sqrt(n)
    stray = (F.col("log_ppl") - F.col("_centre")) * F.sqrt("n_words")
    bands = (_with_lang(texts, centres).groupBy("_lang")
             .agg(F.percentile_approx(stray, [0.1, 0.9], 10_000).alias("q"), F.first("_least").alias("_least"))
             .select("_lang", F.least(BAND_WIDTH * F.col("q")[0], -F.col("_least")).alias("_low"),
                     F.greatest(BAND_WIDTH * F.col("q")[1], F.col("_least")).alias("_high")))
    inside = stray.between(F.col("_low"), F.col("_high"))
    return (_with_lang(scored, _with_lang(centres.drop("_least"), bands))
            .withColumn("kept", ~F.col("base_failed") & F.coalesce(inside, F.lit(False)))
            .drop("_lang", "_centre", "_low", "_high", "_word_spread", "_sketch"))


def _with_lang(rows: DataFrame, per_lang: DataFrame) -> DataFrame:
    """``rows`` with the columns of their language, where null is a language too."""
    other = per_lang.withColumnRenamed("_lang", "_other_lang")
    return rows.join(other, F.col("_lang").eqNullSafe(F.col("_other_lang")), "left").drop("_other_lang")

"""Toxicity of texts, scored after undoing leetspeak, spacing and repeated letters.

Disguised words are read as the output of a noisy channel: ``1d10t``, ``i d i o t`` and ``idiooot`` each
give a lattice of the letters that may have been meant. A Viterbi search under the character
language model of the corpus picks the likeliest reading. Plain words have only one reading and pass
through as they are.

The restored words are scored by a lexicon learned from labelled texts: words and word beginnings that
are far more frequent in toxic texts. A logistic curve fitted on the same texts turns the sum of
their weights into a probability.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass, field
from itertools import groupby
from operator import itemgetter

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quarry.llm import perplexity

# The labelled rows that the lexicon and the curve are fitted on.
TRAIN_ROWS = 12_000
WORKER_CACHE_WORDS = 600_000
PREFIXES = range(4, 9)
MIN_EVIDENCE = 25.0
MIN_RATIO = 6.0

# Letters that a sign may stand for.
LOOKALIKES = {"0": "o", "1": "il", "3": "e", "4": "a", "5": "s", "7": "t", "8": "b", "9": "g",
              "@": "a", "$": "s", "!": "i", "+": "t"}
_SEPARATORS = " .*_-"
_REPEAT_COST = 1.0
_LETTER = r"[^\W\d_]"
_SIGN = f"[{re.escape(''.join(LOOKALIKES))}]"
# A word with a letter and a look-alike, with a separator between letters, or with a letter three times in a row.
_DISGUISED = re.compile(rf"{_LETTER}.*{_SIGN}|{_SIGN}.*{_LETTER}|{_LETTER}[*._-]+{_LETTER}|({_LETTER})\1\1", re.DOTALL)
_SPACED = re.compile(r"(?<!\S)[\w@$!+](?:[ .*_-][\w@$!+]){3,}(?!\w)")
# Marks around a word; a look-alike other than an exclamation mark may belong to its end.
_TRIMMED = re.compile(r"^[^\w@$!+]+|[^\w@$+]+$|_+$")


def _value(keys: np.ndarray, values: np.ndarray, key: int, missing: float) -> float:
    """The value of one of the sorted ``keys``."""
    at = int(keys.searchsorted(np.uint64(key)))
    return float(values[at]) if at < len(keys) and keys[at] == key else missing


class Restorer:
    """The likeliest plain reading of disguised words under a character language model."""

    def __init__(self, model: list[tuple[np.ndarray, ...]]):
        self.model, self.known, self.logs = model, {}, {}

    def _p(self, gram: str) -> float:
        """The probability of the last character of ``gram`` after the others; shorter ends are looked up once."""
        if not gram:
            return 1.0 / 0x10000
        if gram not in self.known:
            key = 0
            for symbol in gram:
                key = key << 16 | min(ord(symbol), 0xFFFF)
            grams, shares, contexts, weights = self.model[len(gram) - 1]
            self.known[gram] = (_value(grams, shares, key, 0.0)
                                + _value(contexts, weights, key >> 16, 1.0) * self._p(gram[1:]))
        return self.known[gram]

    def _log_p(self, context: str, char: str) -> float:
        gram = context + char
        if gram not in self.logs:
            if len(self.logs) > WORKER_CACHE_WORDS:
                self.known, self.logs = {}, {}
            self.logs[gram] = math.log(self._p(gram))
        return self.logs[gram]

    def restore(self, word: str, breaks: bool = False) -> str:
        """Search the lattice; a state is the last characters of a reading, each with its best score.

        With ``breaks``, a separator may also end a word, and the reading has a blank there. A reading is kept as
        a chain of its pieces, so the time grows with the length of ``word`` alone.
        """
        start = "\n" * (perplexity.ORDER - 1)
        states: dict[str, tuple[float, tuple]] = {start: (0.0, ())}
        for sign, run in groupby(word):
            if sign in _SEPARATORS:
                if breaks:
                    ends = [(score + self._log_p(context, "\n"), (chain, " "))
                            for context, (score, chain) in states.items() if context != start]
                    if ends:
                        states[start] = max(ends, key=itemgetter(0))
                continue
            count = sum(1 for _ in run)
            following: dict[str, tuple[float, tuple]] = {}
            for letter in LOOKALIKES.get(sign, sign):
                for times in {min(count, 2), 1}:
                    for context, (score, chain) in states.items():
                        score -= _REPEAT_COST * (times != count)
                        for _ in range(times):
                            score += self._log_p(context, letter)
                            context = context[1:] + letter
                        if context not in following or score > following[context][0]:
                            following[context] = (score, (chain, letter * times))
            states = following
        chain = max(((score + self._log_p(context, "\n"), chain) for context, (score, chain) in states.items()),
                    key=itemgetter(0))[1]
        pieces = []
        while chain:
            chain, piece = chain
            pieces.append(piece)
        return "".join(reversed(pieces))

    def spaced_out(self, run: str) -> list[str]:
        """The readings of characters set apart: as one word, and as the words of a phrase."""
        return [self.restore(run), *self.restore(run, breaks=True).split()]


@dataclass
class ToxicityModel:
    """A character model for restoring words, the weights of toxic words and beginnings, and the curve."""

    characters: list[tuple[np.ndarray, ...]]
    weights: dict[str, float] = field(default_factory=dict)
    slope: float = 1.0
    bias: float = -3.0


def _plain_words(text: str, restorer: Restorer, cache: dict[str, str], wanted=bool) -> set[str]:
    """The distinct restored words of a text, those that are ``wanted``."""
    text = text.lower()
    tokens = set(text.split())
    new = tokens.difference(cache)
    if len(cache) + len(new) > WORKER_CACHE_WORDS:
        cache.clear()
        new = tokens
    for token in new:
        word = _TRIMMED.sub("", token)
        if _DISGUISED.search(word):
            word = restorer.restore(word)
        cache[token] = word if wanted(word) else ""
    words = set(map(cache.__getitem__, tokens))
    for match in _SPACED.finditer(text):
        if any(map(str.isalpha, match.group())):
            words.update(filter(wanted, restorer.spaced_out(match.group())))
    words.discard("")
    return words


def _features(word: str) -> list[str]:
    return [word, *(word[:n] + "*" for n in PREFIXES if len(word) > n)]


def train(docs: DataFrame, labels: DataFrame, characters: list[tuple[np.ndarray, ...]], id_col: str = "doc_id",
          text_col: str = "text", label_col: str = "toxic", max_rows: int = TRAIN_ROWS) -> ToxicityModel:
    """Learn the lexicon and the curve from up to ``max_rows`` labelled rows, those with the smallest hashes.

    Rows with a null id, label or text are left out.
    """
    chosen = (labels.select(F.col(id_col).alias("_id"), F.col(label_col).cast("int").alias("label")).dropna()
              .distinct().orderBy(F.xxhash64("_id"), "_id", "label").limit(max_rows))
    texts = (docs.select(F.col(id_col).alias("_id"), F.col(text_col).alias("text")).dropna()
             .join(F.broadcast(chosen), "_id").select("text", "label"))
    context = docs.sparkSession.sparkContext
    shared = context.broadcast(characters)

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        restorer, cache, found = Restorer(shared.value), {}, (Counter(), Counter())
        for batch in batches:
            for text, label in zip(batch["text"], batch["label"]):
                own = {feature for word in _plain_words(text, restorer, cache) for feature in _features(word)}
                found[label > 0].update([*own, ""])
            if max(map(len, found)) > WORKER_CACHE_WORDS:
                yield from map(_frame, (0, 1), found)
                found = (Counter(), Counter())
        yield from map(_frame, (0, 1), found)

    counts = (texts.mapInPandas(count, "feature string, clean long, toxic long")
              .groupBy("feature").agg(F.sum("clean").alias("clean"), F.sum("toxic").alias("toxic"))
              .filter((F.col("toxic") >= 4) | (F.col("feature") == "")).toPandas())
    model = ToxicityModel(characters)
    total = counts[counts["feature"] == ""]
    if total.empty or not total["toxic"].iloc[0] or not total["clean"].iloc[0]:
        return model
    toxic, clean = float(total["toxic"].iloc[0]), float(total["clean"].iloc[0])
    a, b = counts["toxic"].to_numpy(float), counts["clean"].to_numpy(float)
    ratio = (a / toxic) / ((b + 0.5) / clean)
    expected = (a + b) * toxic / (toxic + clean)
    evidence = 2 * (a * np.log(a.clip(0.5) / expected.clip(1e-9)))
    kept = (ratio >= MIN_RATIO) & (evidence >= MIN_EVIDENCE) & (counts["feature"] != "").to_numpy()
    model.weights = dict(zip(counts["feature"][kept], np.log(ratio[kept]).tolist()))
    sums = _with_sums(texts, model).select("sum", "label").toPandas()
    model.slope, model.bias = _logistic(sums["sum"].to_numpy(float), (sums["label"] > 0).to_numpy(float))
    return model


def _frame(label: int, found: Counter) -> pd.DataFrame:
    n = np.fromiter(found.values(), np.int64, len(found))
    return pd.DataFrame({"feature": pd.Series(list(found), dtype=object), "clean": n * (1 - label), "toxic": n * label})


def _logistic(x: np.ndarray, y: np.ndarray) -> tuple[float, float]:
    """Slope and bias of a logistic curve by Newton's method, slightly regularised."""
    rows, w = np.stack([x, np.ones_like(x)], axis=1), np.zeros(2)
    for _ in range(30):
        p = 1 / (1 + np.exp(-np.clip(rows @ w, -30, 30)))
        w += np.linalg.solve((rows * (p * (1 - p))[:, None]).T @ rows + 0.1 * np.eye(2), rows.T @ (y - p) - 0.1 * w)
    return float(w[0]), float(w[1])


def _with_sums(docs: DataFrame, model: ToxicityModel, text_col: str = "text") -> DataFrame:
    """``docs`` with ``sum``: the weights of a text's distinct toxic words, added up."""
    shared = docs.sparkSession.sparkContext.broadcast((model.characters, model.weights))

    @F.pandas_udf("double")
    def add_up(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        characters, weights = shared.value
        restorer, cache = Restorer(characters), {}

        def weight(word: str) -> float:
            return max(weights.get(feature, 0.0) for feature in _features(word))

        for texts in batches:
            yield pd.Series([math.fsum(map(weight, _plain_words(text, restorer, cache, weight))) for text in texts],
                            dtype=float)

    return docs.withColumn("sum", add_up(F.coalesce(F.col(text_col), F.lit(""))))


def score(docs: DataFrame, model: ToxicityModel, text_col: str = "text", score_col: str = "score") -> DataFrame:
    """``docs`` with ``score_col``: the probability from 0 to 1 that each whole text is toxic.

    Null and empty texts get the score of a text without toxic words. Repeated rows get the same
    score; all other columns stay, and a column already named ``score_col`` is replaced.
    """
    summed = _with_sums(docs.select(F.struct("*").alias("_row"), F.col(text_col).alias("_text")), model, "_text")
    p = 1 / (1 + F.exp(-(model.slope * F.col("sum") + model.bias)))
    return summed.select(*[F.col(f"_row.`{name}`") for name in docs.columns if name != score_col], p.alias(score_col))

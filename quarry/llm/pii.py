"""Personal data in texts: exact patterns, and a semi-Markov conditional random field for the rest.

The patterns find e-mail addresses, IP addresses, card numbers and phone numbers. The random field
reads each stretch of words with digits or an ``@`` and chooses the best way to cut it into segments,
each of which is ordinary text or an entity. It scores whole segments: how many digits and letters
they hold, how they are joined, what stands before them, whether check digits fit. A dynamic program over
segments of up to ``MAX_TOKENS`` tokens finds boundaries and kinds together, and its cost grows with the
length of the text alone. What it finds outside the patterns' spans is added to them.

The field is trained on a bounded sample of the corpus, labelled by the patterns and by assignments of
long keys (``token = "..."``), which it learns to find in other surroundings too.
"""

from __future__ import annotations

import math
import re
from collections import defaultdict
from functools import lru_cache

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

KINDS = ("email", "ip", "card", "phone", "secret")
SPANS = "array<struct<kind:string,start:int,end:int>>"

TRAIN_TEXTS = 1_500
TRAIN_MAX_CHARS = 8_000
TRAIN_STRETCHES = 600
EPOCHS = 8
MAX_TOKENS = 12

_LOCAL = r"[A-Za-z0-9._%+-]"
_EMAIL = re.compile(_LOCAL + r"+@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
_EMAIL_FROM_START = re.compile(f"(?<!{_LOCAL})" + _EMAIL.pattern)
_IP = re.compile(r"(?<![0-9])[0-9]+(?:\.[0-9]+){3}")
_CARD = re.compile(r"[0-9](?:[\x20-]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")
_KEY = re.compile(r"(?i)(?:key|token|secret|password)[\"']?\s*[=:]\s*[\"']?([A-Za-z0-9_-]{16,128})(?![A-Za-z0-9_-])")

_STRETCH = re.compile(r"(?<!\S)\S*[0-9@]\S*(?: \S*[0-9@]\S*)*")
_TOKEN = re.compile(r"[^\W_]+|[\W_]")
_LEFT = 16


def luhn(digits: str) -> bool:
    """Whether the last digit is the Luhn check digit of the others."""
    odd, even = digits[-1::-2], digits[-2::-2]
    return (sum(map(int, odd)) + sum(sum(divmod(2 * int(d), 10)) for d in even)) % 10 == 0


def _octets(text: str) -> bool:
    return all(len(part.lstrip("0")) <= 3 and int(part.lstrip("0") or 0) <= 255 for part in text.split("."))


def _emails(text: str):
    """Leftmost matches. Only the start of a run of address characters is tried, or where the last match
    ended, so a long run costs no more than its length."""
    at = 0
    while text.find("@", at) >= 0:
        match = _EMAIL.match(text, at) or _EMAIL_FROM_START.search(text, at)
        if not match:
            return
        yield match.span()
        at = match.end()


def _digits(text: str) -> str:
    return "".join(char for char in text if "0" <= char <= "9")


def pattern_spans(text: str) -> list[tuple[str, int, int]]:
    """(kind, start, end) of every pattern match, by kind and then by start."""
    spans = [("email", *span) for span in _emails(text)]
    spans += [("ip", *m.span()) for m in _IP.finditer(text) if _octets(m.group())]
    spans += [("card", *m.span()) for m in _CARD.finditer(text)
              if m.end() - m.start() >= 13 and 13 <= len(own := _digits(m.group())) <= 19 and luhn(own)]
    spans += [("phone", *m.span()) for m in _PHONE.finditer(text) if 9 <= len(_digits(m.group())) <= 15]
    return spans


@lru_cache(maxsize=100_000)
def _features(segment: str, left: str) -> tuple[str, ...]:
    """What is known of a whole segment, given the characters before it."""
    digits = _digits(segment)
    letters = sum(map(str.isalpha, segment))
    marks = "".join(sorted({char for char in segment if not char.isalnum()}))[:6]
    before = left[-1:]
    found = [
        f"digits {min(len(digits), 20)}", f"letters {letters.bit_length()}", f"marks {marks}",
        f"before {'a' if before.isalnum() else before}", f"ends {segment[0].isalnum()} {segment[-1].isalnum()}",
        f"long and mixed {len(segment) >= 16 and bool(digits) and bool(letters) and not marks}",
        f"assigned {'=' in left or ':' in left} {len(segment) >= 16}",
    ]
    if 13 <= len(digits) <= 19 and not letters:
        found.append(f"check digit {luhn(digits)}")
    if marks == "." and not letters and segment.count(".") == 3 and all(segment.split(".")):
        found.append(f"octets {_octets(segment)}")
    return tuple(found)


class SegmentField:
    """A semi-Markov conditional random field over the tokens of a stretch of text."""

    def __init__(self, weights: dict[tuple[str, str], float]):
        self.weights = weights

    def _score(self, kind: str, features: tuple[str, ...]) -> float:
        return sum(self.weights.get((kind, feature), 0.0) for feature in features)

    @staticmethod
    def _segments(text: str, start: int, end: int):
        """The places between the tokens, and for each place the segments that end there. A segment of
        several tokens begins with a letter, a digit or a plus sign and ends with a letter or digit."""
        cuts = [start, *(m.end() for m in _TOKEN.finditer(text, start, end))]
        ending = [[] for _ in cuts]
        for j in range(1, len(cuts)):
            last = text[cuts[j] - 1].isalnum()
            for i in range(max(0, j - MAX_TOKENS) if last else j - 1, j):
                if i == j - 1 or text[cuts[i]].isalnum() or text[cuts[i]] == "+":
                    left = text[max(0, cuts[i] - _LEFT):cuts[i]]
                    ending[j].append((i, _features(text[cuts[i]:cuts[j]], left)))
        return cuts, ending

    def find(self, text: str, start: int, end: int) -> list[tuple[str, int, int]]:
        """The entities of the best segmentation of ``text[start:end]``; the rest is ordinary text."""
        cuts, ending = self._segments(text, start, end)
        best, came = [0.0] * len(cuts), [None] * len(cuts)
        for j in range(1, len(cuts)):
            best[j] = best[j - 1]  # one ordinary token scores 0
            came[j] = (j - 1, None)
            for i, features in ending[j]:
                for kind in KINDS:
                    score = best[i] + self._score(kind, features)
                    if score > best[j]:
                        best[j], came[j] = score, (i, kind)
        found, j = [], len(cuts) - 1
        while j > 0:
            i, kind = came[j]
            if kind:
                found.append((kind, cuts[i], cuts[j]))
            j = i
        return found[::-1]

    def learn(self, text: str, start: int, end: int, spans: set[tuple[str, int, int]], rate: float) -> None:
        """One step up the gradient of the log-likelihood of the true segmentation."""
        cuts, ending = self._segments(text, start, end)
        scores = [[(i, f, [self._score(kind, f) for kind in KINDS]) for i, f in own] for own in ending]
        n = len(cuts)
        before, after = [0.0] + [-math.inf] * (n - 1), [-math.inf] * (n - 1) + [0.0]
        for j in range(1, n):
            before[j] = _log_sum([before[j - 1]] + [before[i] + s for i, _, own in scores[j] for s in own])
        for j in range(n - 1, 0, -1):
            after[j - 1] = _log_sum([after[j - 1], after[j]])
            for i, _, own in scores[j]:
                after[i] = _log_sum([after[i]] + [after[j] + s for s in own])
        for j in range(1, n):
            for i, features, own in scores[j]:
                for kind, score in zip(KINDS, own):
                    true = (kind, cuts[i], cuts[j]) in spans
                    step = true - math.exp(min(0.0, before[i] + score + after[j] - before[-1]))
                    if abs(step) > 1e-3:
                        for feature in features:
                            self.weights[kind, feature] = self.weights.get((kind, feature), 0.0) + rate * step


def _log_sum(values: list[float]) -> float:
    top = max(values)
    return top if top == -math.inf else top + math.log(sum(math.exp(v - top) for v in values))


def train(docs: DataFrame, text_col: str = "text") -> SegmentField:
    """Fit the field on up to ``TRAIN_TEXTS`` texts of up to ``TRAIN_MAX_CHARS`` characters with digits.

    The distinct texts with the smallest hashes are taken, so every run over the same corpus learns the same.
    """
    text = F.col("text")
    sample = (docs.select(F.xxhash64(text_col).alias("hash"), F.col(text_col).alias("text"))
              .filter(text.rlike("[0-9]{3}") & (F.char_length(text) <= TRAIN_MAX_CHARS)))
    # hashes alone settle which texts are taken, so no others are sent to the driver
    last = sample.select("hash").distinct().orderBy("hash").limit(TRAIN_TEXTS).agg(F.max("hash")).first()[0]
    texts = [row["text"] for row in sorted(sample.filter(F.col("hash") <= F.lit(last)).distinct().collect())]
    stretches, seen = [], defaultdict(int)
    for own in texts:
        spans = set(pattern_spans(own)) | {("secret", *m.span(1)) for m in _KEY.finditer(own)}
        for match in _STRETCH.finditer(own):
            start, end = match.span()
            inside = {span for span in spans if start <= span[1] and span[2] <= end}
            kinds = ",".join(sorted(kind for kind, *_ in inside))
            seen[kinds] += 1
            if end - start <= 200 and seen[kinds] <= TRAIN_STRETCHES // len(KINDS):
                stretches.append((own, start, end, inside))
    field = SegmentField({})
    for epoch in range(EPOCHS):
        for own, start, end, inside in stretches:
            field.learn(own, start, end, inside, 0.3 / (1 + epoch))
    return field


def _all_spans(text: str, field: SegmentField) -> tuple[list, list]:
    """The spans of the patterns, and with the spans that the field adds, by kind and then by start."""
    base = pattern_spans(text)
    taken = sorted((start, end) for _, start, end in base)
    added, at = [], 0
    for match in _STRETCH.finditer(text):
        for kind, start, end in field.find(text, *match.span()):
            while at < len(taken) and taken[at][1] <= start:
                at += 1
            if at == len(taken) or taken[at][0] >= end:
                added.append((kind, start, end))
    return base, sorted(base + added, key=lambda span: (KINDS.index(span[0]), span[1]))


def find(docs: DataFrame, field: SegmentField, text_col: str = "text") -> DataFrame:
    """``docs`` with ``pattern_spans`` and ``spans``, both arrays of (kind, start, end) in characters with
    the end outside, ordered by kind (as in ``KINDS``) and start.

    ``spans`` holds the spans of the patterns and those the field adds; these never overlap a pattern's.
    Null and empty texts have none. Every row is read by itself and keeps its other columns; columns
    already named like a result are replaced.
    """
    shared = docs.sparkSession.sparkContext.broadcast(field.weights)

    @F.pandas_udf(f"pattern_spans {SPANS}, spans {SPANS}")
    def search(texts: pd.Series) -> pd.DataFrame:
        own = SegmentField(shared.value)
        as_rows = [[[{"kind": k, "start": a, "end": b} for k, a, b in spans] for spans in _all_spans(text, own)]
                   for text in texts]
        return pd.DataFrame(as_rows, columns=["pattern_spans", "spans"])

    return (docs.drop("pattern_spans", "spans")
            .withColumn("_found", search(F.coalesce(F.col(text_col), F.lit(""))))
            .select("*", "_found.*").drop("_found"))


def mask(found: DataFrame, text_col: str = "text") -> DataFrame:
    """The result of :func:`find` with every span of the text replaced by its kind, as in ``[EMAIL]``.

    Overlapping spans become one, named after the first. Null texts stay null.
    """

    @F.pandas_udf("string")
    def replaced(texts: pd.Series, spans: pd.Series) -> pd.Series:
        return pd.Series([_masked(text, own) for text, own in zip(texts, spans)], dtype=object)

    hit = F.size("spans") > 0
    return found.withColumn(text_col, F.when(hit, replaced(F.when(hit, F.col(text_col)), "spans"))
                            .otherwise(F.col(text_col)))


def _masked(text: str | None, spans) -> str | None:
    if text is None:
        return None
    parts, at = [], 0
    for span in sorted(spans, key=lambda own: (own["start"], -own["end"])):
        if span["start"] >= at:
            parts += [text[at:span["start"]], f"[{span['kind'].upper()}]"]
        at = max(at, span["end"])
    return "".join([*parts, text[at:]])

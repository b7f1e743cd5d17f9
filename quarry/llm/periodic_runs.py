"""Stretches of a text that repeat a phrase over and over, and the text without the repeats.

A run is a stretch of words in which every word equals the one ``period`` places before it, and which no
neighbouring word extends. Runs are found from longest common extensions: how far the text goes on
alike from two places. The index that answers these (:class:`Extensions`) sorts only the suffixes
that start in a difference cover, about a fifth of all places. For any two places there is a short shift that takes both
into the cover, so a query compares the few words before it and reads the rest from the sorted suffixes.

For every period, places on a grid are compared with those one period later. The grid is no wider than the period, so
no long enough run slips through, and all grids together have n log n places. Many texts are
searched at once, longest first; a separator of its own between two texts keeps runs inside them.
"""

from __future__ import annotations

from collections import defaultdict
from fractions import Fraction
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from quarry.llm.slices import lists, map_slices

MIN_WORDS = 24
MIN_REPEATS = 3
# A perfect difference set: every distance modulo 31 is the difference of two of these places.
COVER_MODULUS = 31
COVER = (1, 5, 11, 24, 25, 27)
# Pairs of places that are compared at once.
MAX_WAITING = 1_000_000
RUN = pa.struct([("start", pa.int64()), ("length", pa.int64()), ("period", pa.int64())])


def _shifts() -> np.ndarray:
    """For two places modulo the cover's, the shortest shift that takes both into the cover."""
    inside = np.isin(np.arange(2 * COVER_MODULUS) % COVER_MODULUS, COVER)
    both = np.array([[inside[i:i + COVER_MODULUS] & inside[j:j + COVER_MODULUS] for j in range(COVER_MODULUS)]
                     for i in range(COVER_MODULUS)])
    return both.argmax(axis=2)


class Extensions:
    """Answers how many words from place i on equal those from place j on, for many pairs at once."""

    _shift = _shifts()

    def __init__(self, words: np.ndarray):
        """``words`` are positive integers; places past the end equal nothing, not even each other."""
        n, step = len(words), COVER_MODULUS
        self.words = np.concatenate([words, np.zeros(2 * step, words.dtype)]).astype(np.int32)
        places = np.flatnonzero(np.isin(np.arange(n + 1) % step, COVER))
        self._number = np.zeros(n + 2 * step, np.int32)
        self._number[places] = np.arange(len(places))
        blocks = np.lib.stride_tricks.sliding_window_view(self.words, step)[places]
        # big-endian bytes compare like the words themselves
        keys = np.ascontiguousarray(blocks.astype(">i4")).view(f"S{4 * step}").ravel()
        order = np.argsort(keys, kind="stable")
        fresh = np.concatenate(([True], keys[order][1:] != keys[order][:-1]))
        ranks, width = [self._ranked(order, fresh)], 1
        per_step = len(COVER)
        while not fresh.all():  # suffixes equal so far are told apart by the rank of what follows
            ahead = np.full(len(places), -1)
            ahead[:len(places) - width * per_step] = ranks[-1][width * per_step:]
            order = np.lexsort((ahead, ranks[-1]))
            a, b = order[1:], order[:-1]
            fresh = np.concatenate(([True], (ranks[-1][a] != ranks[-1][b]) | (ahead[a] != ahead[b])))
            ranks.append(self._ranked(order, fresh))
            width *= 2
        self._rank = ranks[-1]
        self._table = [self._neighbours(order, ranks, blocks)]
        while 2 ** len(self._table) <= len(order):  # least common prefix of 2, 4, 8... neighbours
            last, half = self._table[-1], 2 ** (len(self._table) - 1)
            self._table.append(np.minimum(last[:-half], last[half:]))

    @staticmethod
    def _ranked(order: np.ndarray, fresh: np.ndarray) -> np.ndarray:
        ranks = np.empty(len(order), np.int64)
        ranks[order] = np.cumsum(fresh) - 1
        return ranks

    @staticmethod
    def _neighbours(order: np.ndarray, ranks: list[np.ndarray], blocks: np.ndarray) -> np.ndarray:
        """Common prefix of each sorted suffix and the next."""
        a, b = order[:-1].copy(), order[1:].copy()
        found = np.zeros(len(a), np.int64)
        for level in range(len(ranks) - 2, -1, -1):
            same = np.flatnonzero(ranks[level][a] == ranks[level][b])
            found[same] += COVER_MODULUS << level
            a[same] += len(COVER) << level
            b[same] += len(COVER) << level
        differ = blocks[a] != blocks[b]
        return found + np.where(differ.any(axis=1), differ.argmax(axis=1), 0)

    def __call__(self, i: np.ndarray, j: np.ndarray) -> np.ndarray:
        """Lengths of the common extensions of places ``i`` and ``j``, with i < j throughout."""
        shift = self._shift[i % COVER_MODULUS, j % COVER_MODULUS]
        found = shift.copy()
        open_ = np.arange(len(i))
        for at in range(int(shift.max(initial=0))):
            open_ = open_[shift[open_] > at]
            same = self.words[i[open_] + at] == self.words[j[open_] + at]
            found[open_[~same]] = at
            shift[open_[~same]] = -1
            open_ = open_[same]
        synced = np.flatnonzero(shift >= 0)
        x, y = (self._rank[self._number[at[synced] + found[synced]]] for at in (i, j))
        low, high = np.minimum(x, y), np.maximum(x, y)
        level = np.frexp(high - low)[1] - 1
        for k in np.unique(level):
            own = np.flatnonzero(level == k)
            table = self._table[k]
            found[synced[own]] += np.minimum(table[low[own]], table[high[own] - (1 << int(k))])
        return found


def find_runs(words: np.ndarray, lengths: np.ndarray, min_words: int = MIN_WORDS,
              min_repeats: int = MIN_REPEATS) -> np.ndarray:
    """(start, length, smallest period) of all runs in texts that lie one after another in ``words``.

    ``lengths`` are those of the texts, longest first, their separators included. Runs have ``min_words``
    words and ``min_repeats`` periods or more.
    """
    extend, ends = Extensions(words), np.cumsum(lengths)

    def grid(period):
        """Half the places of the shortest run that equal the one a period later: the first half has a grid place."""
        return (np.maximum(min_words, min_repeats * period) - period + 1) // 2

    def long_enough(places: list[np.ndarray], periods: list[int]) -> np.ndarray:
        """(period, end, place): the first grid place of each run."""
        place, period = np.concatenate(places), np.repeat(periods, list(map(len, places)))
        common = extend(place, place + period)
        good = common >= grid(period)
        place, period, end = place[good], period[good], (place + period + common)[good]
        # places come in order, so the first of each run is the one next to its start
        first = np.unique(period * (len(words) + 1) + end, return_index=True)[1]
        return np.stack([period[first], end[first], place[first]], axis=1)

    waiting, periods, n, found = [], [], 0, [np.zeros((0, 3), np.int64)]
    for period in range(1, int(lengths.max() - 1) // min_repeats + 1):
        end = ends[np.searchsorted(-lengths, -min_repeats * period) - 1]  # shorter texts have no such run
        step = int(grid(period))
        waiting.append(np.flatnonzero(words[:end - period:step] == words[period:end:step]) * step)
        periods.append(period)
        n += len(waiting[-1])
        if n > MAX_WAITING:
            found.append(long_enough(waiting, periods))
            waiting, periods, n = [], [], 0
    if waiting:
        found.append(long_enough(waiting, periods))
    period, end, high = np.concatenate(found).T
    low = np.maximum(high - grid(period) + 1, 0)
    while (low < high).any():  # the start lies after the grid place before
        middle = (low + high) // 2
        inside = middle + period + extend(middle, middle + period) == end
        low, high = np.where(inside, low, middle + 1), np.where(inside, middle, high)
    runs = np.stack([high, end - high, period], axis=1)[end - high >= np.maximum(min_words, min_repeats * period)]
    runs = runs[np.lexsort(runs.T[::-1])]
    again = (runs[1:, :2] == runs[:-1, :2]).all(axis=1)  # a multiple of the smallest period
    return runs[np.concatenate(([True], ~again))[:len(runs)]]


def _search(texts: list[bytes], min_words: int, min_repeats: int) -> tuple[list[np.ndarray], list[bytes]]:
    """The runs of each text, by start and period, and its words without the repeats."""
    numbers = defaultdict(count(1).__next__)
    split = [text.split() for text in texts]
    order = sorted(range(len(texts)), key=lambda i: -len(split[i]))
    parts = []
    for i in order:
        parts.append(np.fromiter(map(numbers.__getitem__, split[i]), np.int32, len(split[i])))
        parts.append(np.array([numbers[i]], np.int32))  # a whole number is no word, so separators are unique
    lengths = np.array([len(split[i]) + 1 for i in order])
    starts = np.cumsum(lengths) - lengths
    found = find_runs(np.concatenate(parts), lengths, min_words, min_repeats)
    owner = np.searchsorted(starts, found[:, 0], side="right") - 1
    runs, kept = [np.zeros((0, 3), np.int64)] * len(texts), [b" ".join(words) for words in split]
    for text in np.unique(owner):
        i, own = order[text], found[owner == text] - [starts[text], 0, 0]
        runs[i] = own[np.lexsort((own[:, 2], own[:, 0]))]
        cover = np.zeros(len(split[i]) + 1, np.int64)
        np.add.at(cover, own[:, 0] + own[:, 2], 1)
        np.add.at(cover, own[:, 0] + own[:, 1], -1)
        words = split[i]
        kept[i] = b" ".join([words[at] for at in np.flatnonzero(np.cumsum(cover[:-1]) == 0)])
    return runs, kept


def _strongest(runs: np.ndarray) -> int | None:
    """Which run repeats most often; the first of several."""
    rows = runs.tolist()
    return min(range(len(rows)), key=lambda i: (-Fraction(rows[i][1], rows[i][2]), i)) if rows else None


def periodic_runs(docs: DataFrame, text_col: str = "text", keep_cols: list[str] | None = None,
                  min_words: int = MIN_WORDS, min_repeats: int = MIN_REPEATS) -> DataFrame:
    """The columns ``keep_cols`` of ``docs`` (all by default) with ``runs``, ``strongest`` and ``collapsed``.

    ``runs`` lists the runs of the whole text (start word, length and period in words) by start, then
    period. ``strongest`` is the place in that list, from 0, of the run with most repeats; null without runs.
    ``collapsed`` has the words, joined by single blanks, without those that a run repeats. Words are
    split at ASCII blanks and compared with upper and lower case apart. A null text counts as empty.
    Rows are searched by themselves, so repeated ones stay; columns already named so are replaced.
    """
    if min_repeats < 2 or min_words < min_repeats:
        raise ValueError("a run needs two repeats or more, and as many words")

    def search(texts: pa.Array) -> list[pa.Array]:
        runs, collapsed = _search([(text or "").encode("utf-8", "replace") for text in texts.to_pylist()],
                                  min_words, min_repeats)
        values = pa.StructArray.from_arrays([pa.array(part) for part in np.concatenate(runs).T.copy()], fields=list(RUN))
        return [lists(values, map(len, runs)), pa.array(map(_strongest, runs), pa.int32()),
                pa.array(collapsed, pa.binary()).cast(pa.string())]

    new = {"runs": pa.list_(RUN), "strongest": pa.int32(), "collapsed": pa.string()}
    return map_slices(docs, text_col, docs.columns if keep_cols is None else keep_cols, new, search)

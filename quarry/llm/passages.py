"""Passages that documents share, word for word or with small changes.

Every document gives seeds: runs of ``SEED_WORDS`` words with the smallest hash in their surroundings, so
that equal stretches give equal seeds. A seed that several documents share is matched with its first
occurrence only, which keeps the matches as many as the seeds however often a passage repeats. Each run of
``RUN_SEEDS`` seeds is matched with its own first occurrence too: parts of a passage may occur in earlier
documents, but the runs across these parts still lead to a document that holds all of it.

The matches of two documents are chained in order: each adds its words, less a cost for the gap since the one
before, and a Fenwick tree gives the best predecessor. Each chain, be it one seed long, is then aligned word by
word and extended at both ends as long as enough words agree; long and similar enough stretches are passages.
"""

from __future__ import annotations

from collections import deque
from difflib import SequenceMatcher

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quarry.llm.slices import lists, map_slices
from quarry.llm.storage import stored
from quarry.llm.words import mixed, word_hashes

SEED_WORDS = 5
SEED_WINDOW = 10
RUN_SEEDS = 4
GAP_COST = 0.1
MIN_WORDS = 50
MIN_SIMILARITY = 0.8
# Words read beyond the ends of a chain.
MARGIN = 80
# An extension gains 1 for an equal word, loses 2 for another one and ends where it has lost this much.
CHANGED_COST = 2
MOST_LOST = 15
CHAIN = pa.struct([("anchors", pa.list_(pa.int32())), *((name, pa.int32()) for name in ("start", "end", "other_start", "other_end"))])


def seeds(hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Places and hashes of a text's seeds: each run of words whose hash is the least of a window.

    A hash also tells how often the text had the same seed before, so that a line repeated many times
    matches the same lines of another text one by one; repeats are listed without that number too, as the other text may
    have fewer. Last come the runs of ``RUN_SEEDS`` seeds, at the places of their first ones.
    """
    n = len(hashes) - SEED_WORDS + 1
    if n < 1:
        return np.zeros(0, np.int32), np.zeros(0, np.uint64)
    rolled = np.zeros(n, np.uint64)
    for at in range(SEED_WORDS):
        rolled = mixed(rolled + np.uint64(at + 1)) + hashes[at:at + n]
    window = min(SEED_WINDOW, n)
    least = np.lib.stride_tricks.sliding_window_view(rolled, window).argmin(axis=1)
    places = np.unique(least + np.arange(len(least))).astype(np.int32)
    found = rolled[places]
    n = max(0, len(found) - RUN_SEEDS + 1)
    runs = np.zeros(n, np.uint64)
    for at in range(RUN_SEEDS):
        runs = mixed(runs + np.uint64(at + 1)) + found[at:at + n]
    # the smaller of any two neighbours is enough
    kept = np.unique(np.arange(n - 1) + (runs[1:] < runs[:-1])) if n > 1 else np.arange(n)
    order = np.argsort(found, kind="stable")
    earlier = np.empty(len(found), np.uint64)
    earlier[order] = np.arange(len(found)) - np.searchsorted(found[order], found[order])
    again = earlier > 0
    return np.concatenate([places, places[again], places[kept]]), np.concatenate(
        [mixed(found + earlier), mixed(found[again]), runs[kept]])


def chains(matches: list[tuple[int, int]]) -> list[list[tuple[int, int]]]:
    """Chains of (place, other place), each rising in both, best first and without shared matches.

    A chain's score is its words less ``GAP_COST`` for every word skipped in either text.
    """
    matches = sorted(set(matches))
    rank = {place: i for i, place in enumerate(sorted({other for _, other in matches}), start=1)}
    tree = [(0.0, -1)] * (len(rank) + 1)
    scores, before, waiting = [], [], deque()
    for i, (place, other) in enumerate(matches):
        while waiting and matches[waiting[0]][0] < place:  # matches at the same place don't follow each other
            j = waiting.popleft()
            value = (scores[j] + GAP_COST * sum(matches[j]), j)
            at = rank[matches[j][1]]
            while at < len(tree):
                tree[at] = max(tree[at], value)
                at += at & -at
        best, at = (0.0, -1), rank[other] - 1
        while at:
            best = max(best, tree[at])
            at -= at & -at
        gained = best[0] - GAP_COST * (place + other) if best[1] >= 0 else 0.0
        scores.append(SEED_WORDS + max(0.0, gained))
        before.append(best[1] if gained > 0 else -1)
        waiting.append(i)
    used, found = set(), []
    for i in sorted(range(len(matches)), key=lambda i: -scores[i]):
        chain = []
        while i >= 0 and i not in used:
            used.add(i)
            chain.append(matches[i])
            i = before[i]
        if chain:
            found.append(chain[::-1])
    return found


def align(a: np.ndarray, b: np.ndarray, anchors: list[tuple[int, int]]) -> tuple[int, int, int, int, int]:
    """Align two stretches of words along a chain: (start, end, other start, other end, equal words)."""

    def grow(own: np.ndarray, other: np.ndarray) -> tuple[int, int]:
        """How many words to go on for, and how many of them are equal."""
        n = min(len(own), len(other))
        same = own[:n] == other[:n]
        score = np.cumsum(np.where(same, 1, -CHANGED_COST))
        lost = np.maximum.accumulate(np.maximum(score, 0)) - score > MOST_LOST
        score = score[:lost.argmax()] if lost.any() else score
        n = int(score.argmax()) + 1 if score.max(initial=0) > 0 else 0
        return n, int(same[:n].sum())

    (i, j), equal = anchors[0], 0
    for p, q in anchors[1:]:
        own, other = a[i:p], b[j:q]
        if len(own) == len(other) and (own == other).all():
            equal += len(own)
        else:
            matcher = SequenceMatcher(None, own.tolist(), other.tolist(), autojunk=False)
            equal += sum(block.size for block in matcher.get_matching_blocks())
        i, j = p, q
    after, same_after = grow(a[i:], b[j:])
    start, other_start = anchors[0]
    before, same_before = grow(a[:start][::-1], b[:other_start][::-1])
    return start - before, i + after, other_start - before, j + after, equal + same_before + same_after


def shared_passages(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", min_words: int = MIN_WORDS,
                    min_similarity: float = MIN_SIMILARITY) -> DataFrame:
    """One row for each passage of a document that an earlier one (by id) has too.

    Columns: ``id_col``, ``start_word`` and ``end_word`` (the end outside), ``other_id``, ``other_start``,
    ``other_end``, and ``similarity``, the equal words' share of the longer side. Passages have ``min_words``
    words or more and reach ``min_similarity``. Null and empty texts share nothing, as do rows with a null
    id. Rows with one id are one document with several texts. Other columns are left out.
    """

    def read(texts: pa.Array) -> list[pa.Array]:
        hashes, lengths = word_hashes([text.encode("utf-8", "replace") for text in texts.to_pylist()])
        own = np.split(hashes, np.cumsum(lengths)[:-1])
        places, found = zip(*map(seeds, own))
        counts = list(map(len, places))
        return [pa.array([words.astype("<u2").tobytes() for words in own], pa.binary()),
                lists(np.concatenate(places), counts), lists(np.concatenate(found).view(np.int64), counts)]

    def chain(matches: pa.Array) -> list[pa.Array]:
        places, others = (matches.flatten().field(i).to_numpy() for i in range(2))
        ends = np.cumsum(pc.list_value_length(matches).to_numpy())[:-1]
        result = []
        for own, other in zip(np.split(places, ends), np.split(others, ends)):
            result.append([])
            covered = np.zeros(own.max(initial=0) + SEED_WORDS, bool)
            for one in chains(list(zip(own.tolist(), other.tolist()))):
                (start, other_start), (end, other_end) = one[0], one[-1]
                stretch = covered[start:end + SEED_WORDS]
                if stretch.all():  # a better chain of the same two documents has these words
                    continue
                stretch[:] = True
                left, other_left = max(0, start - MARGIN), max(0, other_start - MARGIN)
                result[-1].append({"anchors": [x for p, q in one for x in (p - left, q - other_left)],
                                   "start": left, "end": end + SEED_WORDS + MARGIN,
                                   "other_start": other_left, "other_end": other_end + SEED_WORDS + MARGIN})
        return [pa.array(result, pa.list_(CHAIN))]

    def aligned(pairs: pa.Array) -> list[pa.Array]:
        found = []
        for pair in pairs.to_pylist():
            own, other = np.frombuffer(pair["own"], "<u2"), np.frombuffer(pair["other"], "<u2")
            anchors = list(zip(pair["anchors"][::2], pair["anchors"][1::2]))
            # a seed that differs belongs to another text with the same id
            fits = all(np.array_equal(own[i:i + SEED_WORDS], other[j:j + SEED_WORDS]) for i, j in anchors)
            found.append(align(own, other, anchors) if fits else (0,) * 5)
        return [pa.array(column, pa.int32()) for column in zip(*found)]

    texts = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text")).dropna()
    seeded = stored(map_slices(texts, "text", ["id"], {
        "words": pa.binary(), "place": pa.list_(pa.int32()), "seed": pa.list_(pa.int64())}, read), "seeds")
    places = seeded.select("id", F.inline(F.arrays_zip("place", "seed")))
    first = (places.groupBy("seed").agg(F.min(F.struct("id", "place")).alias("first"), F.count(F.lit(1)).alias("n"))
             .filter("n > 1").select("seed", "first"))
    matches = places.join(stored(first, "shared-seeds"), "seed").filter(F.col("id") != F.col("first.id"))
    paired = matches.groupBy("id", F.col("first.id").alias("other_id")).agg(
        F.collect_list(F.struct("place", F.col("first.place").alias("other_place"))).alias("matches"))
    chained = stored(map_slices(paired, "matches", ["id", "other_id"], {"chains": pa.list_(CHAIN)}, chain)
                     .select("id", "other_id", F.explode("chains").alias("c")), "chains")
    words = seeded.select("id", "words")

    def cut(start: str, end: str):
        return F.substring("words", F.col(start) * 2 + 1, (F.col(end) - F.col(start)) * 2)

    # both joins read the words by the same key, so Spark shuffles them once
    own = chained.alias("x").join(words.alias("w"), F.col("x.id") == F.col("w.id")).select(
        "x.*", cut("c.start", "c.end").alias("own"))
    both = own.alias("x").join(words.alias("w"), F.col("other_id") == F.col("w.id")).select(
        "x.id", "other_id", "c", F.struct("own", cut("c.other_start", "c.other_end").alias("other"), "c.anchors").alias("pair"))
    ends = {name: pa.int32() for name in ("start", "end", "other_start", "other_end", "equal")}
    found = map_slices(both, "pair", ["id", "other_id", "c"], ends, aligned).select(
        "id", "other_id", "c", F.struct(*ends).alias("a"))
    longer = F.greatest(F.col("a.end") - F.col("a.start"), F.col("a.other_end") - F.col("a.other_start"))
    return (
        found.select(
            F.col("id").alias(id_col), (F.col("c.start") + F.col("a.start")).alias("start_word"),
            (F.col("c.start") + F.col("a.end")).alias("end_word"), "other_id",
            (F.col("c.other_start") + F.col("a.other_start")).alias("other_start"),
            (F.col("c.other_start") + F.col("a.other_end")).alias("other_end"),
            (F.col("a.equal") / longer).alias("similarity"))
        .filter((F.col("end_word") - F.col("start_word") >= min_words) & (F.col("similarity") >= min_similarity))
        .distinct()
    )

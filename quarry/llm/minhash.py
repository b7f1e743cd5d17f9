"""Near-duplicate documents by HyperMinHash sketches, confirmed on their full sets of word shingles.

A document's shingles fall into ``REGISTERS`` buckets by hash. Each bucket keeps its smallest hash in 16
bits: the number of leading zeros and the ten bits behind the first one. Documents that agree in a band of
registers become candidates; an estimate of their similarity, corrected for registers that agree by
chance, drops most of the wrong ones, and the rest are confirmed on the full sets.

Documents with the same set are one from the start, so a thousand copies cost as much as one. In a band
that many documents share, all of them are compared with one of them and not with each other: the one that
meets the most documents over all its bands, such as the original of many edited copies. Documents that are still
apart after that are compared among themselves only if they share enough of their differences from it.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quarry.llm.components import components
from quarry.llm.slices import map_slices
from quarry.llm.storage import concluded, stored
from quarry.llm.words import batches, mixed, word_hashes

SHINGLE_WORDS = 5
MIN_PERCENT = 80
REGISTERS = 128
BAND = 5
MANTISSA_BITS = 10
EMPTY = 0xFFFF
# The estimate strays from the true similarity by 0.035 at most on average; this is over four times that.
ESTIMATE_MARGIN = 0.15


def shingle_sets(texts: list[bytes], words: int) -> list[np.ndarray]:
    """For each text the sorted hashes of its distinct runs of ``words`` words. A shorter text has one
    shingle, all its words; a text without words has none."""
    sets = []
    for run in batches(texts):
        hashes, lengths = word_hashes(run)
        rolled = np.zeros(len(hashes), np.uint64)
        for back in range(words):
            rolled[:len(hashes) - back] = mixed(rolled[:len(hashes) - back] + np.uint64(back + 1)) + hashes[back:]
        for start, n in zip(np.cumsum(lengths) - lengths, lengths):
            if n >= words:
                sets.append(np.unique(rolled[start:start + n - words + 1]))
            else:
                whole = np.full(min(n, 1), n, np.uint64)
                for own in hashes[start:start + n]:
                    whole = mixed(whole + own)
                sets.append(whole)
    return sets


def registers(shingles: np.ndarray) -> np.ndarray:
    """The HyperMinHash sketch of a sorted set of hashes."""
    found = np.full(REGISTERS, EMPTY, np.uint16)
    if len(shingles):
        values = mixed(shingles)
        order = np.argsort(values)[::-1]
        bucket = (values & np.uint64(REGISTERS - 1)).astype(np.int64)[order]
        least = np.zeros(REGISTERS, np.uint64)
        least[bucket] = values[order]  # the last one written, the smallest, stays
        used = np.zeros(REGISTERS, bool)
        used[bucket] = True
        exponent = np.frexp(least.astype(np.float64))[1]
        shift = np.maximum(exponent - 1 - MANTISSA_BITS, 0).astype(np.uint64)
        mantissa = (least >> shift) & np.uint64((1 << MANTISSA_BITS) - 1)
        packed = ((64 - np.minimum(exponent, 64)).astype(np.uint64) << np.uint64(MANTISSA_BITS)) | mantissa
        found[used] = packed[used].astype(np.uint16)
    return found


def estimate(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Estimated Jaccard similarity of sketches, row by row. Registers of different sets agree by chance
    about once in 2 ** ``MANTISSA_BITS``, which is taken off."""
    used = (a != EMPTY) | (b != EMPTY)
    share = ((a == b) & used).sum(axis=1) / np.maximum(used.sum(axis=1), 1)
    chance = 2.0 ** -MANTISSA_BITS
    return (share - chance) / (1 - chance)


def sketches(docs: DataFrame, id_col: str, text_col: str, words: int) -> DataFrame:
    """(id, n_shingles, set_key, sketch): ``set_key`` is the same for equal sets alone."""

    def sketch(texts: pa.Array) -> list[pa.Array]:
        sets = shingle_sets([(text or "").encode("utf-8", "replace") for text in texts.to_pylist()], words)
        keys = [np.array([own.sum(), mixed(own + np.uint64(99)).sum(), len(own)], np.uint64).tobytes() for own in sets]
        return [pa.array(map(len, sets), pa.int64()), pa.array(keys, pa.binary()),
                pa.array([registers(own).tobytes() for own in sets], pa.binary())]

    new = {"n_shingles": pa.int64(), "set_key": pa.binary(), "sketch": pa.binary()}
    return map_slices(docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text")), "text", ["id"], new, sketch)


def _banded(sets: DataFrame) -> DataFrame:
    """(band, id): the bands of a sketch that hold a shingle at all."""

    def key(at: Column) -> Column:
        return F.substring("sketch", at * (2 * BAND) + 1, F.lit(2 * BAND))

    empty = F.lit(b"\xff" * (2 * BAND))
    at = F.explode(F.sequence(F.lit(0), F.lit(REGISTERS // BAND - 1))).alias("at")
    return (sets.select("id", "sketch", at).filter(key(F.col("at")) != empty)
            .select(F.xxhash64("at", key(F.col("at"))).alias("band"), "id"))


def _likely(pairs: DataFrame, sets: DataFrame, least: float) -> DataFrame:
    """(a, b, guess): the pairs whose estimated similarity reaches ``least``."""

    @F.pandas_udf("double")
    def guess(a: pd.Series, b: pd.Series) -> pd.Series:
        first, second = (np.frombuffer(b"".join(own), np.uint16).reshape(-1, REGISTERS) for own in (a, b))
        return pd.Series(estimate(first, second))

    a, b = (sets.select(F.col("id").alias(name), F.col("sketch").alias(f"{name}_sketch")) for name in "ab")
    return (pairs.join(a, "a").join(b, "b").select("a", "b", guess("a_sketch", "b_sketch").alias("guess"))
            .filter(F.col("guess") >= least))


def _confirmed(pairs: DataFrame, shingles: DataFrame, percent: int) -> DataFrame:
    """(a, b): the pairs whose full sets share ``percent`` of their union or more."""

    def linked(pairs: pa.Array) -> list[pa.Array]:
        result = []
        for pair in pairs.to_pylist():
            first, second = np.frombuffer(pair["a_set"], np.uint64), np.frombuffer(pair["b_set"], np.uint64)
            shared = len(np.intersect1d(first, second, assume_unique=True))
            result.append(bool(100 * shared >= percent * (len(first) + len(second) - shared)))
        return [pa.array(result, pa.bool_())]

    a, b = (shingles.select(F.col("id").alias(name), F.col("shingles").alias(f"{name}_set")) for name in "ab")
    both = pairs.select("a", "b").join(a, "a").join(b, "b").select("a", "b", F.struct("a_set", "b_set").alias("sets"))
    return map_slices(both, "sets", ["a", "b"], {"linked": pa.bool_()}, linked).filter("linked").select("a", "b")


def near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", words: int = SHINGLE_WORDS,
                    percent: int = MIN_PERCENT) -> DataFrame:
    """One row per document: its id, ``n_shingles``, ``component_id`` and ``kept``.

    Documents are linked if their sets of shingles share ``percent`` of their union or more, and a
    component holds all that links reach. ``component_id`` is its smallest id, whose document is
    kept. Null, empty and blank texts have no shingles, link with nothing and are kept. Repeated
    rows with one id count as one document to link but keep their rows; a null id is kept and links
    with nothing. Other columns are left out.
    """
    texts = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))
    sketched = stored(sketches(texts, "id", "text", words), "sketches")
    classes = concluded(lambda: _components(texts, sketched, words, percent), "classes")
    key = F.when((F.col("n_shingles") > 0) & F.col("id").isNotNull(), F.col("set_key"))
    found = (sketched.select("id", "n_shingles", key.alias("set_key")).join(classes, "set_key", "left")
             .withColumn("component", F.coalesce("component", "id")))
    return found.select(F.col("id").alias(id_col), "n_shingles", F.col("component").alias("component_id"),
                        F.coalesce(F.col("id") == F.col("component"), F.lit(True)).alias("kept"))


def _components(texts: DataFrame, sketched: DataFrame, words: int, percent: int) -> DataFrame:
    """(set_key, component): the smallest id that links reach from each set."""
    whole = sketched.filter((F.col("n_shingles") > 0) & F.col("id").isNotNull())
    # equal sets are one class, named after its smallest id
    sets = stored(whole.groupBy("set_key").agg(F.min("id").alias("id"), F.first("sketch").alias("sketch")), "sets")
    banded = stored(_banded(sets), "bands")

    shared = stored(banded.join(banded.groupBy("band").agg(F.count(F.lit(1)).alias("n")).filter("n > 1"), "band"), "bands")
    # the fraction orders documents that meet equally many others
    met = shared.groupBy("id").agg((F.sum("n") + F.pmod(F.xxhash64("id"), F.lit(1 << 20)) / (1 << 20)).alias("met"))
    pivots = stored(shared.join(met, "id").groupBy("band").agg(F.max_by("id", "met").alias("b")), "pivots")
    first = shared.join(pivots, "band").select(F.least("id", "b").alias("a"), F.greatest("id", "b").alias("b"))
    least = percent / 100 - ESTIMATE_MARGIN
    likely = stored(_likely(stored(first.filter("a < b").distinct(), "pairs"), sets, least), "likely")

    wanted = stored(likely.select(F.explode(F.array("a", "b")).alias("id")).distinct(), "wanted")
    shingles = stored(_with_shingles(texts, wanted, words), "shingles")
    # the likeliest partner of each document first; later only pairs that are still apart
    best = likely.groupBy("b").agg(F.max_by("a", "guess").alias("a"))
    links = stored(_confirmed(best, shingles, percent), "confirmed")
    labels = components(links)
    more = stored(_confirmed(_apart(likely, labels), shingles, percent), "confirmed")
    links = links.unionByName(more)
    labels = components(links)

    # bands that still hold several components: every document is compared with the one that has the fewest shingles
    # of its own, such as the original of many edited copies, and then with those that share its differences from that
    members = _members(shared.select("band", "id"), labels)
    if not members.isEmpty():
        full = stored(_with_shingles(texts, members.select("id").distinct(), words), "shingles")
        members = stored(members.join(_own_shingles(full), "id"), "members")
        centres = members.groupBy("band").agg(F.min_by("id", F.struct(F.col("own") / F.col("n"), "id")).alias("centre"))
        # what a document has alone is in no intersection and in every union
        around = (members.filter(100 * (F.col("n") - F.col("own")) >= percent * F.col("n"))
                  .join(stored(centres, "centres"), "band").select("centre", "id").filter("centre != id").distinct())
        differing = stored(_differences(around, full, percent), "differences")
        links = links.unionByName(differing.filter("not far").select(F.col("centre").alias("a"), F.col("id").alias("b")))
        labels = components(links)
        rest = _apart(stored(_sharing_differences(differing, percent).distinct(), "pairs"), labels)
        links = links.unionByName(_linked(rest, likely, sets, texts, words, percent))
        labels = components(links)

    return (sets.select("set_key", "id").join(labels, "id", "left")
            .select("set_key", F.coalesce("component", "id").alias("component")))


def _members(banded: DataFrame, labels: DataFrame) -> DataFrame:
    """(band, id, component) of the bands that hold more than one component."""
    labelled = stored(banded.join(labels, "id", "left")
                      .select("band", "id", F.coalesce("component", "id").alias("component")), "labelled")
    split = (labelled.groupBy("band").agg(F.min("component").alias("low"), F.max("component").alias("high"))
             .filter("low < high").select("band"))
    return stored(labelled.join(stored(split, "split"), "band"), "members")


def _own_shingles(shingles: DataFrame) -> DataFrame:
    """(id, n, own): the size of each set and how many of its shingles no other set has."""

    @F.pandas_udf("array<long>")
    def unpacked(sets: pd.Series) -> pd.Series:
        return sets.map(lambda own: np.frombuffer(own, np.int64))

    own = (shingles.select("id", F.explode(unpacked("shingles")).alias("shingle")).groupBy("shingle")
           .agg(F.count(F.lit(1)).alias("n"), F.min("id").alias("id")).filter("n = 1")
           .groupBy("id").agg(F.count(F.lit(1)).alias("own")))
    return (shingles.select("id", (F.octet_length("shingles") / 8).cast("long").alias("n")).join(own, "id", "left")
            .select("id", "n", F.coalesce("own", F.lit(0)).alias("own")))


def _differences(around: DataFrame, full: DataFrame, percent: int) -> DataFrame:
    """(centre, id, n, m, far, differing): the shingles that only one of ``id`` and ``centre`` has. ``n`` and ``m`` are
    the sizes of their sets, and ``far`` says that the two are not linked."""

    @F.pandas_udf("array<long>")
    def differing(own: pd.Series, centre: pd.Series) -> pd.Series:
        return pd.Series([np.setxor1d(np.frombuffer(a, np.int64), np.frombuffer(b, np.int64), assume_unique=True)
                          for a, b in zip(own, centre)], dtype=object)

    centres = full.select(F.col("id").alias("centre"), F.col("shingles").alias("centre_set"))
    n, m = ((F.octet_length(name) / 8).cast("long") for name in ("shingles", "centre_set"))
    return (around.join(full, "id").join(centres, "centre")
            .select("centre", "id", n.alias("n"), m.alias("m"), differing("shingles", "centre_set").alias("differing"))
            .withColumn("far", (100 + percent) * F.size("differing") > (100 - percent) * (F.col("n") + F.col("m"))))


def _sharing_differences(differing: DataFrame, percent: int) -> DataFrame:
    """(a, b): every pair around one centre that may be linked, but for pairs that are both linked to the centre.

    Let x and y differ from the centre c by the sets X and Y. They differ from each other by what only one of X and Y
    holds, so with k = (100 - percent) / (100 + percent) they are linked if and only if
    2 |X & Y| >= |X| + |Y| - k (|x| + |y|). If y is far from c, |Y| > k (|y| + |c|), so X and Y share over
    (|X| + k |c| - k |x|) / 2 elements. Any linked y also has at most 100 / percent times the size of x, so they share at
    least |X| - |x| (100 - percent) / percent. With the elements of X and Y in one order, the rarest first, such
    pairs meet in an element near the start of both, and enough of both must follow it.
    """
    more, less = 100 + percent, 100 - percent
    size = F.size("differing").cast("long")
    least = size - F.floor(less * F.col("n") / percent)
    to_far = F.floor((more * size + less * (F.col("m") - F.col("n"))) / (2 * more)) + 1
    to_near = F.when(F.col("far"), F.ceil((more * size - less * (F.col("n") + F.col("m"))) / (2 * more))).otherwise(to_far)
    each = differing.select(
        "centre", "id", "far", size.alias("size"), (more * size - less * F.col("n")).alias("excess"),
        (size - F.greatest(least, to_far) + 1).alias("to_far"),
        (size - F.greatest(least, to_near, F.lit(1)) + 1).alias("to_near"), F.explode("differing").alias("shingle"))
    common = each.groupBy("centre", "shingle").agg(F.count(F.lit(1)).alias("held_by")).filter("held_by > 1")
    own = Window.partitionBy("centre", "id")
    # elements that no other document shares come first in the order and are left out
    place = F.col("size") - F.count(F.lit(1)).over(own) + F.row_number().over(own.orderBy("held_by", "shingle"))
    placed = stored(each.join(common, ["centre", "shingle"]).withColumn("place", place).filter("place <= to_near"), "starts")
    a, b = (placed.select("centre", "shingle", *[F.col(name).alias(f"{side}_{name}") for name in
                          ("id", "far", "excess", "to_far", "place")], (F.col("size") - F.col("place") + 1).alias(f"{side}_left"))
            for side in "ab")
    meets = F.when(F.col("a_far"), (F.col("b_place") <= F.col("b_to_far")) & (F.col("a_id") < F.col("b_id"))).otherwise(True)
    enough = 2 * more * F.least("a_left", "b_left") >= F.col("a_excess") + F.col("b_excess")
    pairs = a.filter("a_place <= a_to_far").join(b.filter("b_far"), ["centre", "shingle"]).filter(meets & enough)
    return pairs.select(F.least("a_id", "b_id").alias("a"), F.greatest("a_id", "b_id").alias("b"))


def _linked(pairs: DataFrame, known: DataFrame, sets: DataFrame, texts: DataFrame, words: int, percent: int) -> DataFrame:
    """(a, b): the pairs, but for the ``known`` ones, that an estimate and then the full sets confirm."""
    new = stored(pairs.distinct().join(known, ["a", "b"], "left_anti"), "pairs")
    new = stored(_likely(new, sets, percent / 100 - ESTIMATE_MARGIN), "likely")
    wanted = new.select(F.explode(F.array("a", "b")).alias("id")).distinct()
    return stored(_confirmed(new, stored(_with_shingles(texts, wanted, words), "shingles"), percent), "confirmed")


def _with_shingles(texts: DataFrame, wanted: DataFrame, words: int) -> DataFrame:
    """(id, shingles): the full sets of the wanted documents, one for each id."""

    def packed(own: pa.Array) -> list[pa.Array]:
        sets = shingle_sets([text.encode("utf-8", "replace") for text in own.to_pylist()], words)
        return [pa.array([shingles.tobytes() for shingles in sets], pa.binary())]

    return (map_slices(texts.dropna().join(wanted, "id"), "text", ["id"], {"shingles": pa.binary()}, packed)
            .groupBy("id").agg(F.min("shingles").alias("shingles")))


def _apart(pairs: DataFrame, labels: DataFrame) -> DataFrame:
    """The pairs that no chain of links joins yet."""
    a, b = (labels.select(F.col("id").alias(name), F.col("component").alias(f"{name}_component")) for name in "ab")
    return (pairs.join(a, "a", "left").join(b, "b", "left")
            .filter(F.coalesce("a_component", "a") != F.coalesce("b_component", "b")).select("a", "b"))


def without_near_duplicates(docs: DataFrame, text_col: str = "text", words: int = SHINGLE_WORDS,
                            percent: int = MIN_PERCENT) -> DataFrame:
    """``docs`` with one row of each group of near-duplicates: the first one read.

    Rows are told apart by their place in ``docs``, which must read the same each time, as a stored table does; ids
    may repeat or be null. Null, empty and blank texts all stay, and so do all columns.
    """
    numbered = docs.withColumn("_row_no", F.monotonically_increasing_id())
    kept = near_duplicates(numbered, "_row_no", text_col, words, percent).filter("kept").select("_row_no")
    return numbered.join(kept, "_row_no", "left_semi").drop("_row_no")

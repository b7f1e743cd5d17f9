"""Near-duplicate vectors by an epsilon grid order join.

Unit vectors with a cosine of c are sqrt(2 - 2c) apart. Vectors are sorted by the grid cells, of that
width, that they fall into on the leading principal directions, and cut into blocks. Where the boxes around two
blocks are further apart than the cells are wide, no vector of one can match the other and the pair is
skipped. The other pairs are compared in single precision, and what may match in double precision.

Blocks are joined where they are stored: every task reads two stretches of the grid order and compares their
blocks, so no block is copied for each of its partners. Equal vectors are one class from the start. A pair of
blocks gives back the number of matches of each vector and a star of links for each group it finds, never all
matching pairs.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from quarry.llm.components import components
from quarry.llm.storage import concluded, stored

MIN_COSINE = 0.95
BLOCK_ROWS = 2_048
DIRECTIONS = 8
# The principal directions come from about this many vectors; any directions give right results.
SAMPLE_ROWS = 5_000
# A task compares two stretches of about this many vectors.
STRETCH_ROWS = 32_768
# Products of this many rows and columns stay in a processor's cache.
TILE_ROWS = 512


def principal_directions(vectors: np.ndarray, n: int = DIRECTIONS) -> np.ndarray:
    """The ``n`` orthonormal directions of greatest variance, as columns."""
    return np.linalg.eigh(np.cov(vectors, rowvar=False).reshape(vectors.shape[1], -1))[1][:, ::-1][:, :n]


def _usable(vector: Column) -> Column:
    """Whether a vector can match others: it has a component other than 0, and none is null or not finite."""
    finite = F.forall(vector, lambda x: F.coalesce(~F.isnan(x) & (F.abs(x) < float("inf")), F.lit(False)))
    return F.coalesce(finite & F.exists(vector, lambda x: x != 0), F.lit(False))


def _unit(vectors) -> np.ndarray:
    """Rows of length 1; scaling by the largest component first keeps tiny and huge vectors exact."""
    rows = (vectors if isinstance(vectors, np.ndarray) else np.stack(vectors)).astype(float)
    rows /= np.abs(rows).max(axis=1, keepdims=True)
    return rows / np.sqrt((rows * rows).sum(axis=1, keepdims=True))


def _blocks(rows: DataFrame, n_classes: int, width: float, block_rows: int) -> DataFrame:
    """(block, dim, low, high, ids, counts, rows): the distinct vectors in grid order, cut into blocks with their
    boxes. An id is the smallest one of the equal vectors that it stands for."""
    one_in = F.lit(math.ceil(max(n_classes, 1) / SAMPLE_ROWS))
    some = (rows.filter(F.pmod(F.xxhash64("vector"), one_in) == 0).limit(2 * SAMPLE_ROWS).select("vector").distinct()
            .toPandas()["vector"])
    directions = {dim: principal_directions(_unit([v for v in some if len(v) == dim]))
                  for dim in {len(v) for v in some} if sum(len(v) == dim for v in some) > 1}

    def place(vectors: np.ndarray) -> np.ndarray:
        dim = vectors.shape[1]
        axes = directions.get(dim, np.eye(dim)[:, :DIRECTIONS])
        found = np.zeros((len(vectors), DIRECTIONS))
        found[:, :axes.shape[1]] = vectors @ axes
        return found

    @F.pandas_udf("array<int>")
    def cells(vectors: pd.Series) -> pd.Series:
        return vectors.map(lambda v: np.floor(place(_unit([v]))[0] / width).astype(np.int32))

    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        number = 0
        waiting = None
        for batch in batches:
            waiting = batch if waiting is None else pd.concat([waiting, batch])
            full = len(waiting) // block_rows * block_rows
            for at in range(0, full, block_rows):
                yield from blocks(waiting.iloc[at:at + block_rows], number)
                number += 1
            waiting = waiting.iloc[full:]
        if waiting is not None and len(waiting):
            yield from blocks(waiting, number)

    def blocks(part: pd.DataFrame, number: int) -> Iterator[pd.DataFrame]:
        for dim, own in part.groupby(part["vector"].map(len)):
            where = place(_unit(own["vector"]))
            # neighbours differ by 1, also across tasks, which the choice between (a, b) and (b, a) relies on
            yield pd.DataFrame({
                "block": [int(own["part"].iloc[0]) * (2 ** 32 + 1) + number], "dim": [dim], "low": [where.min(axis=0)],
                "high": [where.max(axis=0)], "ids": [own["id"].to_numpy()], "counts": [own["n"].to_numpy()],
                "rows": [np.stack(own["vector"]).tobytes()]})

    classes = rows.groupBy("vector").agg(F.min("id").alias("id"), F.count(F.lit(1)).alias("n"))
    ordered = (classes.withColumn("cells", cells("vector")).repartitionByRange("cells", "id")
               .sortWithinPartitions("cells", "id").select("id", "n", "vector", F.spark_partition_id().alias("part")))
    return stored(ordered.mapInPandas(cut, "block long, dim int, low array<double>, high array<double>, ids array<long>, "
                                           "counts array<long>, rows binary"), "blocks")


def _near(width: float):
    """Whether the boxes of blocks a and b are at most ``width`` apart."""
    gap = F.zip_with(F.zip_with("a_low", "b_high", lambda x, y: x - y), F.zip_with("b_low", "a_high", lambda x, y: x - y),
                     lambda x, y: F.greatest(x, y, F.lit(0.0)))
    return F.aggregate(gap, F.lit(0.0), lambda total, x: total + x * x) <= (width + 1e-9) ** 2


def _matching(first: np.ndarray, second: np.ndarray, cosine: float) -> np.ndarray:
    """Which unit vectors of ``first`` (rows) and ``second`` (columns) have at least this cosine."""
    match = np.zeros((len(first), len(second)), bool)
    short_first, short_second = first.astype(np.float32), second.astype(np.float32)
    least = np.float32(cosine - (first.shape[1] + 4) * 2.0 ** -23)  # no rounding error is larger
    for i in range(0, len(first), TILE_ROWS):
        for j in range(0, len(second), TILE_ROWS):
            about = short_first[i:i + TILE_ROWS] @ short_second[j:j + TILE_ROWS].T
            if about.max() >= least:
                near = about >= least
                rows, columns = i + np.flatnonzero(near.any(axis=1)), j + np.flatnonzero(near.any(axis=0))
                match[np.ix_(rows, columns)] = first[rows] @ second[columns].T >= cosine
    return match


def _groups(match: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For the rows and columns of a table of matches, the smallest row reachable over matches."""
    n = len(match)
    row, column = np.arange(n), np.full(match.shape[1], n)
    while True:
        column = np.where(match, row[:, None], n).min(axis=0)
        closer = np.minimum(row, np.where(match, column[None, :], n).min(axis=1))
        if (closer == row).all():
            return row, column
        row = closer


def _matches(blocks: DataFrame, n_classes: int, width: float, cosine: float) -> DataFrame:
    """(id, other, n): rows without ``other`` count a vector's matches, the rest are links."""
    spark = blocks.sparkSession

    def compare(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for pair in batch.itertuples():
                if pair.a_dim != pair.b_dim:
                    continue
                first, second = (_unit(np.frombuffer(rows, f"f{len(rows) // len(ids) // pair.a_dim}").reshape(len(ids), -1))
                                 for rows, ids in ((pair.a_rows, pair.a_ids), (pair.b_rows, pair.b_ids)))
                match = _matching(first, second, cosine)
                same = pair.a == pair.b
                if same:
                    np.fill_diagonal(match, False)
                rows, columns = np.flatnonzero(match.any(axis=1)), np.flatnonzero(match.any(axis=0))
                if not len(rows):
                    continue
                match = match[np.ix_(rows, columns)]
                a_ids, b_ids = pair.a_ids[rows], pair.b_ids[columns]
                yield pd.DataFrame({"id": a_ids, "other": None, "n": match @ pair.b_counts[columns]})
                if not same:
                    yield pd.DataFrame({"id": b_ids, "other": None, "n": pair.a_counts[rows] @ match})
                row, column = _groups(match)
                yield pd.DataFrame({"id": np.concatenate([a_ids, b_ids]), "other": a_ids[np.concatenate([row, column])],
                                    "n": 0})

    # enough stretches for all cores, and no more than their vectors are worth
    stretches = max(math.ceil(n_classes / STRETCH_ROWS), math.ceil(math.sqrt(2 * spark.sparkContext.defaultParallelism)))
    a, b = (blocks.coalesce(stretches).select(*[F.col(name).alias(f"{side}_{name}" if name != "block" else side)
                                                for name in blocks.columns]) for side in "ab")
    # of (a, b) and (b, a) one is taken, by turns, so that every task has half of its pairs to compare
    once = F.when((F.col("a") + F.col("b")) % 2 == 0, F.col("a") >= F.col("b")).otherwise(F.col("a") < F.col("b"))
    pairs = a.hint("shuffle_replicate_nl").join(b, once & _near(width)).drop("a_low", "a_high", "b_low", "b_high")
    return pairs.mapInPandas(compare, "id long, other long, n long")


def near_vectors(vectors: DataFrame, id_col: str = "vec_id", vector_col: str = "embedding",
                 cosine: float = MIN_COSINE, block_rows: int = BLOCK_ROWS) -> DataFrame:
    """One row per vector: its id, ``n_links``, ``component_id`` and ``kept``.

    Two vectors are linked if their cosine is ``cosine`` or more. ``n_links`` counts the other rows linked
    directly, copies included; ``component_id`` is the smallest id that links reach, whose row is
    kept. Vectors that are null, empty, all zero or hold a null or non-finite component link with nothing,
    as do rows with a null id and vectors of different lengths. Other columns are left out.
    """
    kind = vectors.schema[vector_col].dataType
    if kind.simpleString() not in ("array<float>", "array<double>"):
        kind = T.ArrayType(T.DoubleType())
    rows = vectors.select(F.col(id_col).alias("_id"), F.col(vector_col).cast(kind).alias("vector"))
    usable = F.col("_id").cast("long").isNotNull() & _usable(F.col("vector"))
    # two hashes stand for a vector wherever only its equality counts
    keyed = rows.select("_id", *[F.when(usable, F.xxhash64(F.lit(i), "vector")).alias(f"_key{i}") for i in range(2)])
    known = concluded(lambda: _linked(
        keyed.dropna().groupBy("_key0", "_key1").agg(F.min(F.col("_id").cast("long")).alias("id"), F.count(F.lit(1)).alias("n")),
        rows.filter(usable).select(F.col("_id").cast("long").alias("id"), "vector"), cosine, block_rows), "vector-classes")
    found = keyed.join(known, ["_key0", "_key1"], "left")
    component = F.coalesce("component_id", "_id")
    return found.select(F.col("_id").alias(id_col), F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"),
                        component.alias("component_id"),
                        F.coalesce(F.col("_id") == component, F.lit(True)).alias("kept"))


def _linked(classes: DataFrame, rows: DataFrame, cosine: float, block_rows: int) -> DataFrame:
    """(_key0, _key1, n_links, component_id) of every class of equal vectors."""
    width = math.sqrt(max(0.0, 2 - 2 * cosine))
    classes = stored(classes, "vector-classes")
    n_classes = classes.count()
    matches = concluded(lambda: _matches(_blocks(rows, n_classes, width, block_rows), n_classes, width, cosine), "matches")
    links = matches.filter("other IS NOT NULL AND id != other").select(F.col("id").alias("a"), F.col("other").alias("b"))
    counts = matches.filter("other IS NULL").groupBy("id").agg(F.sum("n").alias("found"))
    return (classes.join(counts, "id", "left").join(components(links), "id", "left")
            .select("_key0", "_key1", (F.coalesce("found", F.lit(0)) + F.col("n") - 1).alias("n_links"),
                    F.coalesce("component", "id").alias("component_id")))

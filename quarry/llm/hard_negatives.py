"""Hard negatives: rows of another label that score nearly as high as an anchor's own positives.

The vectors are packed into R-trees by sort-tile-recursive packing: sorted by the coordinate that varies
most and cut into trees of ``TREE_ROWS``, then inside each tree cut into slabs, sorted by the next
coordinates and cut into leaves. Each tree is one row of a stored table, so the trees are spread over the
tasks and searched where they lie; only the anchors travel, in portions of at most ``ANCHORS_AT_ONCE``.

Every node has a box around its vectors. A coordinate of the anchor times the box's side is an interval, and the
sum of these intervals bounds every inner product inside. Each anchor takes nodes from a queue, highest
bound first, and leaves out those outside all its score windows and those that cannot beat the k-th
row found so far, ids included. Scores are integers, so all comparisons are exact.
"""

from __future__ import annotations

import heapq
import math
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from quarry.llm.storage import stored

SCALE = 256
POSITIVES = 5
NEGATIVES = 10
# A negative scores between these percentages of the positive.
LOWEST, HIGHEST = 30, 90
TREE_ROWS = 4_096
LEAF_ROWS = 128
FANOUT = 8
ANCHORS_AT_ONCE = 10_000


def pack(vectors: np.ndarray, axes: np.ndarray, leaf_rows: int = LEAF_ROWS) -> np.ndarray:
    """The order of ``vectors`` in which each ``leaf_rows`` make one leaf: slabs by one axis, cut by the next."""

    def cut(rows: np.ndarray, axes: np.ndarray) -> list[np.ndarray]:
        leaves = math.ceil(len(rows) / leaf_rows)
        rows = rows[np.argsort(vectors[rows, axes[0]], kind="stable")]
        if leaves <= 1 or len(axes) == 1:
            return [rows]
        slabs = math.ceil(leaves ** (1 / len(axes)))
        size = math.ceil(leaves / slabs) * leaf_rows
        return [part for at in range(0, len(rows), size) for part in cut(rows[at:at + size], axes[1:])]

    return np.concatenate(cut(np.arange(len(vectors)), axes))


class Tree:
    """The boxes above packed vectors; level 0 has the leaves, the last level one root."""

    def __init__(self, ids: np.ndarray, labels: np.ndarray, vectors: np.ndarray, leaf_rows: int = LEAF_ROWS):
        self.ids, self.labels, self.vectors, self.leaf_rows = ids, labels, vectors, leaf_rows
        at = np.arange(0, len(vectors), leaf_rows)
        self.levels = [(np.minimum.reduceat(vectors, at), np.maximum.reduceat(vectors, at), np.minimum.reduceat(ids, at))]
        while len(at) > 1:
            low, high, least = self.levels[-1]
            at = np.arange(0, len(low), FANOUT)
            self.levels.append((np.minimum.reduceat(low, at), np.maximum.reduceat(high, at), np.minimum.reduceat(least, at)))

    def bounds(self, anchors: np.ndarray) -> list[tuple[np.ndarray, np.ndarray]]:
        """For each level, the least and greatest score that each anchor can have in each box."""
        plus, minus = np.maximum(anchors, 0), np.minimum(anchors, 0)
        return [(plus @ low.T + minus @ high.T, plus @ high.T + minus @ low.T) for low, high, _ in self.levels]


class Best:
    """The ``k`` best rows of a score window: higher scores first, then smaller ids."""

    def __init__(self, k: int, low: float = -math.inf, high: float = math.inf):
        self.k, self.low, self.high = k, low, high
        self.rows: list[tuple[int, int]] = []  # (score, -id), the worst first

    def may_take(self, low: int, high: int, least_id: int) -> bool:
        """Whether a box with scores from ``low`` to ``high`` may hold a row that belongs here."""
        if low > self.high or high < self.low:
            return False
        return len(self.rows) < self.k or (min(high, self.high), -least_id) > self.rows[0]

    def offer(self, scores: np.ndarray, ids: np.ndarray) -> None:
        inside = (scores >= self.low) & (scores <= self.high)
        if len(self.rows) == self.k:
            inside &= scores >= self.rows[0][0]
        scores, ids = scores[inside], ids[inside]
        if len(scores) > self.k:
            best = np.lexsort((ids, -scores))[:self.k]
            scores, ids = scores[best], ids[best]
        for row in zip(scores.tolist(), (-ids).tolist()):
            if len(self.rows) < self.k:
                heapq.heappush(self.rows, row)
            elif row > self.rows[0]:
                heapq.heapreplace(self.rows, row)


def search(tree: Tree, anchors: np.ndarray, ids: np.ndarray, labels: np.ndarray, wanted: list[list[Best]],
           same_label: bool) -> None:
    """Offer each anchor's windows the rows of ``tree`` with its own label, or with another one."""
    bounds, top = tree.bounds(anchors), len(tree.levels) - 1
    for a, windows in enumerate(wanted):
        queue = [(-bounds[top][1][a, 0], top, 0)]
        while queue:
            high, level, node = heapq.heappop(queue)
            low, least = bounds[level][0][a, node], tree.levels[level][2][node]
            still = [best for best in windows if best.may_take(low, -high, least)]
            if not still:
                continue
            if level:
                for child in range(node * FANOUT, min((node + 1) * FANOUT, len(tree.levels[level - 1][2]))):
                    heapq.heappush(queue, (-bounds[level - 1][1][a, child], level - 1, child))
                continue
            rows = slice(node * tree.leaf_rows, (node + 1) * tree.leaf_rows)
            usable = (tree.labels[rows] == labels[a]) == same_label
            usable &= tree.ids[rows] != ids[a]
            scores, found = (tree.vectors[rows] @ anchors[a])[usable], tree.ids[rows][usable]
            for best in still:
                best.offer(scores, found)


def _prepared(vectors: DataFrame, id_col: str, vector_col: str, label_col: str, anchor: Column, scale: int) -> DataFrame:
    """(id, anchor, label, vector): the usable rows with integer components, one for each id."""
    usable = F.forall("vector", lambda x: F.coalesce(~F.isnan(x) & (F.abs(x) < float("inf")), F.lit(False)))
    rows = vectors.select(F.col(id_col).cast("long").alias("id"), F.coalesce(anchor, F.lit(False)).alias("anchor"),
                          F.col(label_col).alias("label"), F.col(vector_col).cast("array<double>").alias("vector"))
    rows = rows.dropna(subset=["id", "label"]).filter(usable & (F.size("vector") > 0))
    whole = F.transform("vector", lambda x: F.floor(x * scale).cast("long"))
    return rows.groupBy("id").agg(F.min(F.struct("label", whole.alias("vector"))).alias("row"), F.max("anchor").alias("anchor")).select(
        "id", "anchor", F.xxhash64("row.label").alias("label"), "row.vector")


def _trees(rows: DataFrame, tree_rows: int) -> DataFrame:
    """(dim, ids, labels, vectors): packed vectors of one length each, as little-endian 64-bit integers."""
    spread = (rows.select(F.size("vector").alias("dim"), F.posexplode("vector").alias("axis", "x"))
              .groupBy("dim", "axis").agg(F.var_pop("x").alias("spread")))
    axes = {row["dim"]: [axis["axis"] for axis in row["axes"]] for row in spread.groupBy("dim").agg(
        F.sort_array(F.collect_list(F.struct((-F.col("spread")).alias("spread"), "axis"))).alias("axes")).collect()}
    first = F.coalesce(*[F.when(F.size("vector") == dim, F.col("vector")[own[0]]) for dim, own in axes.items()], F.lit(0))

    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        def tree(part: pd.DataFrame) -> pd.DataFrame:
            vectors = np.stack(part["vector"]).astype("<i8")
            order = pack(vectors, np.array(axes[vectors.shape[1]][1:4] or [0]))
            return pd.DataFrame({"dim": [vectors.shape[1]], "ids": [part["id"].to_numpy("<i8")[order].tobytes()],
                                 "labels": [part["label"].to_numpy("<i8")[order].tobytes()],
                                 "vectors": [vectors[order].tobytes()]})

        waiting = None
        for batch in batches:
            waiting = batch if waiting is None else pd.concat([waiting, batch])
            while len(waiting) and (len(waiting) >= tree_rows or waiting["dim"].iloc[0] != waiting["dim"].iloc[-1]):
                n = min(tree_rows, int((waiting["dim"] == waiting["dim"].iloc[0]).sum()))
                yield tree(waiting.iloc[:n])
                waiting = waiting.iloc[n:]
        if waiting is not None and len(waiting):
            yield tree(waiting)

    # equal coordinates are ordered by a hash of the id, so a vector with very many copies fills several trees
    keys = [F.size("vector").alias("dim"), first.alias("first"), F.xxhash64("id").alias("tie")]
    parts = min(math.ceil(max(rows.count(), 1) / tree_rows), int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions")))
    ordered = (rows.select(*keys, "id", "label", "vector").repartitionByRange(parts, "dim", "first", "tie")
               .sortWithinPartitions("dim", "first", "tie").select("dim", "id", "label", "vector"))
    return stored(ordered.mapInPandas(cut, "dim int, ids binary, labels binary, vectors binary"), "trees")


def _found(trees: DataFrame, anchors: pd.DataFrame, k: int, same_label: bool) -> DataFrame:
    """(anchor, window, id, score): the best ``k`` rows that each task finds for each anchor and score window."""
    shared = trees.sparkSession.sparkContext.broadcast(dict(list(anchors.groupby(anchors["vector"].map(len)))))

    def look(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        anchors = shared.value
        wanted = {dim: [[Best(k, *limits) for limits in windows] for windows in own["windows"]] for dim, own in anchors.items()}
        stacked = {dim: np.stack(own["vector"]) for dim, own in anchors.items()}
        for row in (row for batch in batches for row in batch.itertuples() if row.dim in wanted):
            ids, labels, vectors = (np.frombuffer(packed, "<i8") for packed in (row.ids, row.labels, row.vectors))
            vectors, queries = vectors.reshape(-1, row.dim), stacked[row.dim]
            if float(np.abs(vectors).max()) * float(np.abs(queries).max()) * row.dim < 2 ** 53:
                vectors, queries = vectors.astype(float), queries.astype(float)  # faster, and still exact
            own = anchors[row.dim]
            search(Tree(ids, labels, vectors), queries, own["id"].to_numpy(), own["label"].to_numpy(), wanted[row.dim], same_label)
        for dim, own in anchors.items():
            yield pd.DataFrame([(anchor, number, -minus_id, int(score)) for anchor, bests in zip(own["id"], wanted[dim])
                                for number, best in enumerate(bests) for score, minus_id in best.rows],
                               columns=["anchor", "window", "id", "score"])

    return trees.mapInPandas(look, "anchor long, window int, id long, score long")


def _top(found: DataFrame, k: int, *keys: str) -> DataFrame:
    place = F.row_number().over(W.partitionBy(*keys).orderBy(F.desc("score"), "id"))
    return found.withColumn("rank", place).filter(F.col("rank") <= k)


def _mine_some(trees: DataFrame, anchors: DataFrame, positives: int, negatives: int, lowest: int, highest: int) -> DataFrame:
    """The hard negatives of a portion of anchors, small enough to be sent to every task."""
    own = anchors.toPandas()
    own["vector"] = [np.array(vector, np.int64) for vector in own["vector"]]
    own["windows"] = [[(-math.inf, math.inf)]] * len(own)
    best = stored(_top(_found(trees, own, positives, True), positives, "anchor"), "positives").select(
        "anchor", F.col("id").alias("positive_id"), F.col("score").alias("positive_score"),
        (F.dense_rank().over(W.partitionBy("anchor").orderBy("score")) - 1).alias("window"))
    scores = {row["anchor"]: row["scores"] for row in
              best.groupBy("anchor").agg(F.sort_array(F.collect_set("positive_score")).alias("scores")).collect()}
    own["windows"] = [[(-(-lowest * score // 100), highest * score // 100) for score in scores.get(anchor, [])]
                      for anchor in own["id"]]
    found = stored(_top(_found(trees, own, negatives, False), negatives, "anchor", "window"), "negatives")
    return best.join(found, ["anchor", "window"]).select(
        F.col("anchor").alias("anchor_id"), "positive_id", "rank", F.col("id").alias("negative_id"), "positive_score",
        F.col("score").alias("negative_score"))


def mine(vectors: DataFrame, anchor: Column, id_col: str = "vec_id", vector_col: str = "embedding", label_col: str = "label",
         positives: int = POSITIVES, negatives: int = NEGATIVES, lowest: int = LOWEST, highest: int = HIGHEST,
         scale: int = SCALE, tree_rows: int = TREE_ROWS, anchors_at_once: int = ANCHORS_AT_ONCE) -> DataFrame:
    """(anchor_id, positive_id, rank, negative_id, positive_score, negative_score) for the rows where ``anchor`` is true.

    Components are multiplied by ``scale`` and rounded down; a score is the inner product with the anchor and must
    fit 64 bits. Higher scores come first, then smaller ids. An anchor's positives are its best other rows
    of the same label. For each of them come the best rows of other labels whose score lies between ``lowest`` and
    ``highest`` percent of the positive's.

    Rows with a null id or label, or a vector that is null, empty or holds a null or non-finite component, take no
    part. Rows that share an id count as one, with the smallest label and vector. Vectors of another
    length than the anchor's don't compare with it. Other columns are left out.
    """
    rows = stored(_prepared(vectors, id_col, vector_col, label_col, anchor, scale), "integer-vectors")
    trees = _trees(rows, tree_rows)
    anchors = rows.filter("anchor").select("id", "label", "vector")
    portions = max(1, math.ceil(anchors.count() / anchors_at_once))
    found = [_mine_some(trees, anchors.filter(F.pmod(F.xxhash64("id"), F.lit(portions)) == portion), positives, negatives,
                        lowest, highest) for portion in range(portions)]
    return reduce(DataFrame.unionByName, found)

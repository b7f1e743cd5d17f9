"""Mix the documents of several sources so that each source supplies its target share of words.

The mix is a sequence of slots, each filled with one block of equally many words. A low-discrepancy
sequence (multiples of the golden ratio, modulo 1) is mapped through the cumulative target shares and
names the source of every slot, so any stretch of the mix holds each source close to its share.

Each source's documents are shuffled by hash into one long text, which is cut into blocks and read
again from its start when it is used up. The n-th slot of a source takes its n-th block. Positions
come from sums over small hash buckets, so a source that holds most of the corpus is spread over many tasks.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from quarry.llm.storage import stored

GOLDEN = 0.6180339887498949
BLOCK_WORDS = 128
BUCKET_ROWS = 500
SLOT_RUN = 4_096
MAX_REPEATS = 2


def count_words(text: Column) -> Column:
    """The number of words between ASCII blanks; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


def targets(sizes: list[int], weights: list[float], share: float, most: float = MAX_REPEATS) -> list[float]:
    """Split ``share`` times all words by weight. No source gets over ``most`` times its size; what that
    leaves is split by weight among the others, until none is above."""
    left, result = share * sum(sizes), [0.0] * len(sizes)
    open_ = [i for i, size in enumerate(sizes) if size > 0]
    while open_ and left > 0:
        unit = left / sum(weights[i] for i in open_)
        full = [i for i in open_ if unit * weights[i] >= most * sizes[i]]
        for i in full or open_:
            result[i] = float(most * sizes[i] if full else unit * weights[i])
        if not full:
            break
        left -= sum(result[i] for i in full)
        open_ = [i for i in open_ if i not in full]
    return result


def _positions(docs: DataFrame, key_cols: list[str]) -> DataFrame:
    """``docs`` with ``start``: the words of the source before each document in its shuffled order."""
    counts = docs.groupBy("source_no").agg(F.count(F.lit(1)).alias("rows"))
    bucketed = docs.join(F.broadcast(counts), "source_no").withColumn("mark", F.xxhash64(*key_cols)).withColumn(
        "bucket", F.pmod("mark", F.ceil(F.col("rows") / BUCKET_ROWS)))
    sums = bucketed.groupBy("source_no", "bucket").agg(F.sum("size").alias("words"))
    before = W.partitionBy("source_no").orderBy("bucket").rowsBetween(W.unboundedPreceding, -1)
    offsets = sums.select("source_no", "bucket", F.coalesce(F.sum("words").over(before), F.lit(0)).alias("offset"))
    inside = W.partitionBy("source_no", "bucket").orderBy("mark", *key_cols).rowsBetween(W.unboundedPreceding, -1)
    return (bucketed.join(offsets, ["source_no", "bucket"])
            .withColumn("start", F.col("offset") + F.coalesce(F.sum("size").over(inside), F.lit(0)))
            .drop("rows", "mark", "bucket", "offset"))


def slots(spark, wanted: list[float], block_words: int = BLOCK_WORDS) -> DataFrame:
    """(slot, source_no, block): which source's which block fills each slot of the mix."""
    total = sum(wanted)
    bounds, reached = [], 0.0
    for own in wanted[:-1]:
        reached += own
        bounds.append(reached / total if total else 1.0)
    point = F.col("slot") * GOLDEN % 1.0
    source = F.size(F.filter(F.array(*map(F.lit, bounds)), lambda bound: bound <= point)) if bounds else F.lit(0)
    drawn = (spark.range(round(total / block_words)).select(F.col("id").alias("slot"))
             .select("slot", source.alias("source_no"), F.floor(F.col("slot") / SLOT_RUN).alias("run")))
    sums = drawn.groupBy("source_no", "run").agg(F.count(F.lit(1)).alias("n"))
    before = W.partitionBy("source_no").orderBy("run").rowsBetween(W.unboundedPreceding, -1)
    offsets = sums.select("source_no", "run", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("offset"))
    inside = W.partitionBy("source_no", "run").orderBy("slot")
    return drawn.join(offsets, ["source_no", "run"]).select(
        "slot", "source_no", (F.col("offset") + F.row_number().over(inside) - 1).alias("block"))


def mix(docs: DataFrame, share: float = 1.5, weights: tuple[float, ...] = (3, 1, 2), key_cols: tuple[str, ...] = ("doc_id",),
        source_col: str = "source", text_col: str = "text", block_words: int = BLOCK_WORDS) -> DataFrame:
    """One row for each stretch of a document that a slot of the mix takes, and one without a slot for
    each stretch that none takes.

    Columns: ``key_cols``, ``size`` (the document's words), ``source_size``, ``target`` (both of its
    source), ``start`` (tells rows of equal keys apart), ``pass`` (0 at first use, 1 at second), ``slot``, ``from_word`` and ``to_word`` (the
    end outside). Sources are taken in the order of their names with null last, and get ``weights`` in
    turn. A document is used up to twice. Null and empty texts have no words and get one row without
    a slot. Reruns over the same rows give the same mix.
    """
    spark = docs.sparkSession
    sized = stored(docs.select(*key_cols, F.col(source_col).alias("_source"), count_words(F.col(text_col)).alias("size"),
                               F.xxhash64(text_col).alias("_text_hash")), "mix-sizes")
    sources = sized.groupBy("_source").agg(F.sum("size").alias("words")).orderBy(F.asc_nulls_last("_source")).collect()
    if not sources:
        return sized.select(*key_cols, "size", *[F.lit(None).cast(kind).alias(name) for name, kind in (
            ("source_size", "long"), ("target", "double"), ("start", "long"), ("pass", "int"), ("slot", "long"),
            ("from_word", "long"), ("to_word", "long"))])
    wanted = targets([row["words"] for row in sources], [weights[i % len(weights)] for i in range(len(sources))], share)
    catalogue = spark.createDataFrame(
        [(row["_source"], i, row["words"], wanted[i]) for i, row in enumerate(sources)],
        "_source string, source_no int, source_size long, target double")
    numbered = (sized.withColumnRenamed("_source", "_own")
                .join(F.broadcast(catalogue), F.col("_own").eqNullSafe(F.col("_source"))).drop("_own", "_source"))
    placed = _positions(numbered, [*key_cols, "_text_hash", "size"]).drop("_text_hash")
    # every pass over the source places the document once more in its endless text
    at = F.col("start") + F.col("source_size") * F.col("pass")
    last = F.greatest(at, at + F.col("size") - 1)
    pieces = (
        placed.withColumn("pass", F.explode(F.sequence(F.lit(0), F.lit(MAX_REPEATS - 1))))
        .withColumn("at", at)
        .withColumn("block", F.explode(F.sequence(F.floor(at / block_words), F.floor(last / block_words))))
        .withColumn("from_word", F.greatest(F.lit(0), F.col("block") * block_words - F.col("at")))
        .withColumn("to_word", F.least(F.col("size"), (F.col("block") + 1) * block_words - F.col("at")))
        .drop("at")
    )
    return (pieces.join(slots(spark, wanted, block_words), ["source_no", "block"], "left")
            .select(*key_cols, "size", "source_size", "target", "start", "pass", "slot", "from_word", "to_word"))


def mixed_documents(docs: DataFrame, share: float = 1.5, weights: tuple[float, ...] = (3, 1, 2),
                    source_col: str = "source", text_col: str = "text", block_words: int = BLOCK_WORDS) -> DataFrame:
    """The documents of the mix with the columns of ``docs``, in the order of their first slots.

    A document taken twice has two rows, one taken not at all has none. Where a source's last block
    ends inside a document, its text is cut after the last word taken. Rows are told apart by their place in
    ``docs``, which must read the same each time, as a stored table does; ids may repeat or be null.
    """
    numbered = docs.withColumn("_row_no", F.monotonically_increasing_id())
    pieces = mix(numbered, share, weights, ("_row_no",), source_col, text_col, block_words).filter(F.col("slot").isNotNull())
    copies = (pieces.groupBy("_row_no", "pass")
              .agg(F.min("slot").alias("_slot"), F.sum(F.col("to_word") - F.col("from_word")).alias("_taken"),
                   F.first("size").alias("_size")).filter("_taken > 0").drop("pass"))
    words = F.regexp_extract_all(F.col(text_col), F.lit(r"([\x20\x09-\x0D]*[^\x20\x09-\x0D]+)"))
    cut = F.array_join(F.slice(words, 1, F.col("_taken").cast("int")), "")
    return (numbered.join(copies.hint("shuffle_hash"), "_row_no")  # hashes the short side; the texts need no sort
            .withColumn(text_col, F.when(F.col("_taken") < F.col("_size"), cut).otherwise(F.col(text_col)))
            .repartitionByRange("_slot").sortWithinPartitions("_slot").select(*[F.col(f"`{name}`") for name in docs.columns]))

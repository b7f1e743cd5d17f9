r"""Training texts from conversations, and from trees of replies with several answers to one message.

A reply tree is a table of messages with the message each answers. Iterative self-joins walk it: in round k every
message learns its ancestor 2^k steps up and the total score of the messages passed, so a conversation
of a thousand turns takes ten rounds. The messages without an answer end the branches, which are ranked
by mean score. Going the same steps from the ends of the chosen branches, largest first, lists each
of their messages once.

Each branch becomes one text of turns ``<|turn|>role<|text|>text<|end|>``, each on its own line. Wherever a role or text has
``<|`` itself, or ``<\|``, ``<\\|`` and so on, it gets one more backslash, and reading takes it away again. So no
text can pose as a turn, and every text comes back unchanged.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from quarry.llm.storage import stored

TURN, TEXT, END = "<|turn|>", "<|text|>", "<|end|>\n"
LEARNED_ROLE = "assistant"


def escape(text: Column) -> Column:
    return F.regexp_replace(text, r"<(\\*)\|", r"<\\$1|")


def unescape(text: Column) -> Column:
    return F.regexp_replace(text, r"<\\(\\*)\|", r"<$1|")


def read_turns(chat: str) -> Column:
    """The turns (role, text) of a formatted text, in order."""
    turns = F.split(F.col(chat), r"<\|end\|>\n")
    return F.transform(F.slice(turns, 1, F.size(turns) - 1), lambda turn: F.struct(
        unescape(F.substring_index(turn, TEXT, 1).substr(len(TURN) + 1, 2 ** 31 - 1)).alias("role"),
        unescape(F.substring_index(turn, TEXT, -1)).alias("text")))


def read_loss(chat: str, loss: str) -> Column:
    """The texts under the loss mask of a formatted text, joined."""
    return F.array_join(F.transform(loss, lambda span: unescape(
        F.col(chat).substr((span["start"] + 1).cast("int"), (span["end"] - span["start"]).cast("int")))), "")


def _joined(left: DataFrame, key: str, right: DataFrame, how: str = "inner") -> DataFrame:
    """``left`` with the columns of the ``right`` message of the same tree whose id is ``key``."""
    right = right.withColumnsRenamed({"tree": "_tree", "id": "_id"})
    return left.join(right, F.col("tree").eqNullSafe(F.col("_tree")) & F.col(key).eqNullSafe(F.col("_id")), how)


def _with_ancestors(messages: DataFrame) -> DataFrame:
    """(tree, id, ups, total, n): ``ups`` lists the ancestors 1, 2, 4... steps up, then null.

    ``total`` and ``n`` are the score and number of the messages from the root down to this one.
    """
    own = messages.groupBy("tree", "id").agg(F.min("parent").alias("parent"), F.avg("score").alias("score"))
    found = _joined(own, "parent", own.select("tree", "id"), "left")
    last = stored(found.select(
        "tree", "id", F.array(F.when(F.col("parent") != F.coalesce("id", "parent"), F.col("_id"))).alias("ups"),
        F.coalesce("score", F.lit(0.0)).alias("total"), F.lit(1).cast("long").alias("n")), "replies")
    up = F.element_at("ups", -1)
    known, before = last.filter(up.isNull()), None
    while True:
        below = last.filter(up.isNotNull())  # only these have ancestors further up
        waiting = below.count()
        if waiting in (0, before):  # depths have no gaps, so what doesn't get less goes round in circles
            return known
        above = known.unionByName(below).filter("id is not null").select(
            "tree", "id", F.col("ups").alias("next"), F.col("total").alias("more"), F.col("n").alias("m"))
        last = stored(_joined(below.withColumn("up", up), "up", above).select(
            "tree", "id", F.array_append("ups", F.get("next", F.size("ups") - 1)).alias("ups"),
            (F.col("total") + F.col("more")).alias("total"), (F.col("n") + F.col("m")).alias("n")), "replies")
        known, before = known.unionByName(last.filter(up.isNull())), waiting


def branches(messages: DataFrame, per_tree: int | None = None) -> DataFrame:
    """(tree, leaf, score, back, id): the messages of the chosen branches, ``back`` steps before their ends.

    ``messages`` has the columns tree, id, parent and score. A branch runs from a message without a known
    parent to one without replies. The ``per_tree`` branches with the highest mean score are chosen in each tree, all if it
    is None; ties go to the smaller last id. Missing scores count as 0. Rows that share an id are one
    message, with the smallest parent; one with a null id has no replies. Messages whose parents go round in
    circles are in no branch.
    """
    known = _with_ancestors(messages)
    answered = known.select("tree", F.col("ups")[0].alias("id")).dropna(subset=["id"]).distinct()
    ends = _joined(known, "id", answered, "left_anti").select(
        "tree", F.col("id").alias("leaf"), (F.col("total") / F.col("n")).alias("score"), F.lit(0).alias("back"), "id",
        (F.size("ups") - 1).alias("steps"))
    if per_tree is not None:
        # a first choice within parts keeps a tree with very many branches out of one task
        for keys in (["tree", F.pmod(F.xxhash64("leaf"), F.lit(64))], ["tree"]):
            place = F.row_number().over(W.partitionBy(*keys).orderBy(F.desc("score"), "leaf"))
            ends = ends.withColumn("place", place).filter(F.col("place") <= per_tree).drop("place")
    ends = stored(ends, "branch-ends")
    found, ups = ends.filter("false").drop("steps"), known.select("tree", "id", "ups")
    for k in reversed(range(ends.agg(F.max("steps")).first()[0] or 0)):
        # a branch joins in at the largest step that it has room for
        found = found.unionByName(ends.filter(F.col("steps") == k + 1).drop("steps"))
        step = F.struct((F.col("back") + 2 ** k).alias("back"), F.get("ups", F.lit(k)).alias("id"))
        found = _joined(found, "id", ups).select(
            "tree", "leaf", "score", F.posexplode(F.array(F.struct("back", "id"), step)).alias("up", "step"),
        ).filter("up = 0 or step.id is not null").select("tree", "leaf", "score", "step.back", "step.id")
    return found.unionByName(ends.filter("steps = 0").drop("steps"))


def format_branches(chosen: DataFrame, messages: DataFrame, learned_role: str = LEARNED_ROLE) -> DataFrame:
    """(tree, leaf, score, chat, loss): each of the ``chosen`` :func:`branches` as one text.

    ``messages`` has the columns tree, id, role and text. ``loss`` lists where the texts of ``learned_role``
    lie in ``chat`` (code points, the end outside). Null roles and texts count as empty. Rows that share an id
    follow each other, by role and text.
    """
    texts = messages.select("tree", "id", *[F.coalesce(F.col(name), F.lit("")).alias(name) for name in ("role", "text")])
    turns = _joined(chosen, "id", texts).select(
        "tree", "leaf", "score", "back", "role", escape(F.col("text")).alias("text"))
    piece = F.concat(F.lit(TURN), escape(F.col("role")), F.lit(TEXT), "text", F.lit(END))
    so_far = W.partitionBy("tree", "leaf").orderBy(F.desc("back"), "role", "text").rowsBetween(W.unboundedPreceding, 0)
    end = (F.sum(F.char_length(piece).cast("long")).over(so_far) - len(END)).alias("end")
    placed = turns.select("tree", "leaf", "score", end, "role", piece.alias("piece"), F.char_length("text").alias("chars"))
    lists = placed.groupBy("tree", "leaf", "score").agg(
        F.array_sort(F.collect_list(F.struct("end", "piece"))).alias("pieces"),
        F.array_sort(F.collect_list(F.when(F.col("role") == learned_role, F.struct(
            (F.col("end") - F.col("chars")).alias("start"), "end")))).alias("loss"))
    return lists.select("tree", "leaf", "score", F.array_join("pieces.piece", "").alias("chat"), "loss")


def format_conversations(turns: DataFrame) -> DataFrame:
    """(conv_id, chat, loss): every conversation as one text, see :func:`format_branches`.

    ``turns`` has the columns conv_id, turn, role and text. Each turn answers the one before it, so a conversation is
    a tree with one branch. Null turns come first, and rows of one turn are ordered by role and text. Rows with
    a null ``conv_id`` are one conversation. Other columns are left out.
    """
    rows = turns.select(F.col("conv_id").alias("tree"), F.coalesce(F.col("turn").cast("long"), F.lit(-2 ** 63)).alias("id"),
                        "role", "text")
    before = F.lag("id").over(W.partitionBy("tree").orderBy("id"))
    links = rows.select("tree", "id").distinct().select("tree", "id", before.alias("parent"), F.lit(0.0).alias("score"))
    return format_branches(branches(links), rows).select(F.col("tree").alias("conv_id"), "chat", "loss")

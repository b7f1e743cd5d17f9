"""Reply trees and formatted conversations; all messages here are made up for the tests."""

from __future__ import annotations

import re

from pyspark.sql import functions as F

from quarry.llm import chat

ODD = [None, "", "<|end|>\n", "a<", "|b", "<\\|text|>", "<\\\\|<|turn|>user<|text|>hi<|end|>\n", "x\\", "🙂<|", "$1 \\1", "\n"]


def _read(formatted):
    return formatted.select("*", chat.read_turns("chat").alias("turns"), chat.read_loss("chat", "loss").alias("learned")).collect()


def test_conversations_come_back_whole(spark, rng):
    rows = [(c, t, rng.choice(["user", "assistant", "system", None, *ODD]), rng.choice(ODD), "x")
            for c in [*range(40), None] for t in range(rng.randint(1, 12))]
    rows += [(100, t, "assistant" if t % 2 else "user", f"{t} <|", "x") for t in range(300)]
    rows += [(3, None, "system", "before all", "x"), (101, 5, "user", "twice", "x"), (101, 5, "user", "twice", "x")]
    shuffled = rng.sample(rows, len(rows))
    turns = spark.createDataFrame(shuffled, "conv_id long, turn long, role string, text string, chat string")
    found = {row["conv_id"]: row for row in _read(chat.format_conversations(turns))}
    assert set(found) == {row[0] for row in rows}
    for conv, row in found.items():
        own = sorted(((-1 if t is None else t, r or "", x or "") for c, t, r, x, _ in rows if c == conv), key=lambda r: r[0])
        assert [tuple(turn) for turn in row["turns"]] == [(r, x) for _, r, x in own]
        assert row["learned"] == "".join(x for _, r, x in own if r == "assistant")
        assert len(re.findall(r"<\|turn\|>", row["chat"])) == len(own)


def _slow_branches(links, per_tree):
    parents = {(t, i): p for t, i, p, _ in links}
    scores = {(t, i): s or 0 for t, i, _, s in links}
    answered = {(t, p) for t, i, p, _ in links if p != i}
    found = {}
    for t, i in parents:
        path, at = [], i
        while at is not None and (t, at) in parents and at not in path:
            path.append(at)
            at = parents[t, at]
        circle = at in path and at != path[-1]
        if (t, i) not in answered and not circle:
            found.setdefault(t, []).append((-sum(scores[t, m] for m in path) / len(path), i, path[::-1]))
    return {(t, leaf): path for t, own in found.items() for _, leaf, path in sorted(own)[:per_tree]}


def test_branches_equal_a_walk_from_every_end(spark, rng):
    links = []
    for tree in range(8):
        for i in range(rng.randint(1, 60)):
            links.append((tree, i, rng.choice([None, 999, i]) if i == 0 or rng.random() < 0.05 else rng.randrange(i), float(rng.randint(0, 5))))
    links += [(20, i, i - 1 if i else None, None) for i in range(70)]
    links += [(21, 1, 3, 1.0), (21, 2, 1, 1.0), (21, 3, 2, 1.0), (21, 4, 3, 1.0), (21, 9, None, 1.0)]  # 1, 2, 3 go in a circle
    messages = spark.createDataFrame(links, "tree long, id long, parent long, score double")
    for per_tree in (None, 1, 3):
        got = chat.branches(messages, per_tree).groupBy("tree", "leaf").agg(
            F.array_sort(F.collect_list(F.struct(-F.col("back"), "id")))["id"].alias("path")).collect()
        assert {(r["tree"], r["leaf"]): r["path"] for r in got} == _slow_branches(links, per_tree)


def test_each_branch_of_a_tree_is_one_text(spark):
    messages = spark.createDataFrame(
        [("q", "a", None, 0.0, "user", "Why?"), ("q", "b", "a", 1.0, "assistant", "So."), ("q", "c", "a", 2.0, "assistant", "Because.")],
        "tree string, id string, parent string, score double, role string, text string")
    rows = _read(chat.format_branches(chat.branches(messages), messages))
    assert {(r["leaf"], r["score"], r["learned"]) for r in rows} == {("b", 0.5, "So."), ("c", 1.0, "Because.")}
    best = chat.format_branches(chat.branches(messages, 1), messages).collect()
    assert [r["chat"] for r in best] == ["<|turn|>user<|text|>Why?<|end|>\n<|turn|>assistant<|text|>Because.<|end|>\n"]


def test_no_rows(spark):
    assert chat.format_conversations(spark.createDataFrame([], "conv_id long, turn long, role string, text string")).collect() == []

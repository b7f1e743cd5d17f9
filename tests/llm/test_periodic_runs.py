"""Repeated phrases against a word-by-word search."""

from __future__ import annotations

import numpy as np
from corpus_texts import ODD_TEXTS, sentence

from quarry.llm import periodic_runs


def _slow_runs(words, min_words=24, min_repeats=3):
    found = {}
    for period in range(1, len(words) // min_repeats + 1):
        start = 0
        for at in range(len(words) - period + 1):
            if at == len(words) - period or words[at] != words[at + period]:
                length = at + period - start
                if length >= max(min_words, min_repeats * period):
                    found.setdefault((start, length), period)
                start = at + 1
    return sorted((start, length, period) for (start, length), period in found.items())


def _slow_collapse(words, runs):
    gone = {at for start, length, period in runs for at in range(start + period, start + length)}
    return " ".join(word for at, word in enumerate(words) if at not in gone)


def _texts(rng):
    texts = [text or "" for text in ODD_TEXTS] + ["Same " * 23, "Same " * 24, "same Same " * 12, "a b c " * 700 + "a b"]
    for _ in range(150):
        words = []
        while len(words) < rng.randint(5, 300):
            phrase = [rng.choice("abc") for _ in range(rng.randint(1, 20))]
            words += (phrase * rng.randint(1, 9))[:rng.randint(1, 90)]
        texts.append(rng.choice([" ", "\n", "\t "]).join(words))
    return texts


def test_runs_and_collapsed_texts_equal_a_slow_search(spark, rng):
    texts = _texts(rng)
    rows = [(i, text, "x", 1) for i, text in enumerate([*texts, None, texts[20], texts[20]])]
    docs = spark.createDataFrame(rows, "doc_id long, text string, runs string, `a.b` int")
    got = {row["doc_id"]: row for row in periodic_runs.periodic_runs(docs).collect()}
    assert len(got) == len(rows) and set(got[0].asDict()) == {"doc_id", "text", "a.b", "runs", "strongest", "collapsed"}
    for i, text, *_ in rows:
        words = (text or "").encode().split()
        words = [word.decode() for word in words]
        runs = _slow_runs(words)
        assert [tuple(run) for run in got[i]["runs"]] == runs, text
        assert got[i]["collapsed"] == _slow_collapse(words, runs)
        best = got[i]["strongest"]
        assert (best is None) == (not runs)
        if runs:
            assert all(runs[best][1] * run[2] >= run[1] * runs[best][2] for run in runs)


def test_other_limits(rng):
    for min_words, min_repeats in [(2, 2), (6, 2), (10, 5), (3, 3)]:
        for text in _texts(rng)[14:60]:
            words = text.split()
            runs = periodic_runs._search([text.encode()], min_words, min_repeats)[0][0]
            assert list(map(tuple, runs.tolist())) == _slow_runs(words, min_words, min_repeats)


def test_common_extensions_of_all_pairs(rng):
    words = np.array([rng.choice([1, 1, 1, 2]) for _ in range(60)] * 3 + [3])
    extend = periodic_runs.Extensions(words)
    i, j = np.triu_indices(len(words), 1)
    assert extend(i, j).tolist() == [
        next((k for k in range(len(words) - b) if words[a + k] != words[b + k]), len(words) - b) for a, b in zip(i, j)]


def test_a_very_long_text(rng):
    words = sentence(rng, 150_000).split()
    words[70_000:90_000] = (words[70_000:70_777] * 30)[:20_000]
    runs = periodic_runs._search([" ".join(words).encode()], 24, 3)[0][0].tolist()
    assert [run for run in runs if run[1] > 10_000 and run[2] == 777]


def test_no_rows(spark):
    assert periodic_runs.periodic_runs(spark.createDataFrame([], "doc_id long, text string")).collect() == []

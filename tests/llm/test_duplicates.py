"""Near-duplicate documents and vectors, components and shared passages against brute force."""

from __future__ import annotations

import math
import re
from itertools import combinations
from pathlib import Path

import numpy as np
from corpus_texts import ODD_TEXTS, sentence
from pyspark.sql import functions as F

from quarry.llm import components, grid_join, minhash, passages
from quarry.llm.storage import stored
from quarry.session import work_root


def _reach(ids, links):
    least = {i: i for i in ids}
    for _ in ids:
        for a, b in links:
            least[a] = least[b] = min(least[a], least[b])
    return least


def test_components_of_a_chain_and_a_star(spark):
    links = [(i, i + 1) for i in range(10, 40)] + [(100, i) for i in range(101, 160)] + [(5, 5)]
    got = {r["id"]: r["component"] for r in components.components(spark.createDataFrame(links, "a long, b long")).collect()}
    assert got == _reach({i for link in links for i in link}, links)


def _edited(rng, text, n):
    words = text.split()
    for at in rng.sample(range(len(words)), n):
        words[at] = f"new{rng.randint(0, 10 ** 6)}"
    return " ".join(words)


def test_near_duplicates_equal_brute_force(spark, rng):
    base = [sentence(rng, 90) for _ in range(6)]
    texts = [*ODD_TEXTS, "two words", "Two\tWORDS", *base, *base[:3]]
    texts += [_edited(rng, base[i % 6], 1 + i % 5) for i in range(60)]
    rows = [(i, t, "x") for i, t in enumerate(texts)] + [(None, base[0], "x"), (3, texts[3], "x")]
    got = minhash.near_duplicates(spark.createDataFrame(rows, "doc_id long, text string, kept string"), words=3, percent=85)
    sets = {}
    for i, text in enumerate(texts):
        words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m.group().lower(), text or ""))
        sets[i] = {tuple(words[k:k + 3]) for k in range(max(1, len(words) - 2))} if words else set()
    links = [(a, b) for a, b in combinations(sets, 2)
             if sets[a] and 100 * len(sets[a] & sets[b]) >= 85 * len(sets[a] | sets[b])]
    least = _reach(sets, links)
    found = got.collect()
    assert len(found) == len(rows)
    for row in found:
        if row["doc_id"] is None:
            assert row["kept"] and row["component_id"] is None
        else:
            i = row["doc_id"]
            assert (row["n_shingles"], row["component_id"], row["kept"]) == (len(sets[i]), least[i], least[i] == i)


def test_copies_of_one_text_that_lie_just_below_the_threshold(spark, rng):
    base = sentence(rng, 120)
    texts = [base] + [_edited(rng, base, 3 + i % 7) for i in range(120)]
    texts += [_edited(rng, texts[i], 1 + i % 4) for i in range(60, 100)]  # copies of copies share their edits
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    got = {r["doc_id"]: r["component_id"] for r in minhash.near_duplicates(docs, words=3, percent=85).collect()}
    words = [text.split() for text in texts]
    sets = [{tuple(own[k:k + 3]) for k in range(len(own) - 2)} for own in words]
    links = [(a, b) for a, b in combinations(range(len(sets)), 2) if 100 * len(sets[a] & sets[b]) >= 85 * len(sets[a] | sets[b])]
    assert got == _reach(range(len(sets)), links)


def test_pairs_that_share_differences_lose_no_link(spark, rng):
    centre = set(range(100))
    sets = [centre]
    for i in range(150):
        parent = sets[rng.randrange(len(sets))]
        kept = set(rng.sample(sorted(parent), max(len(parent) - rng.randint(0, 12), 1)))
        sets.append(kept | {rng.randint(1000, 1400) for _ in range(rng.randint(0, 12))})
    packed = [(i, bytearray(np.array(sorted(own), np.uint64).tobytes())) for i, own in enumerate(sets)]
    full = spark.createDataFrame(packed, "id long, shingles binary")
    around = spark.createDataFrame([(0, i) for i in range(1, len(sets))], "centre long, id long")
    differing = minhash._differences(around, full, 80).cache()
    near = {r["id"] for r in differing.filter("not far").collect()}
    pairs = {tuple(r) for r in minhash._sharing_differences(differing, 80).collect()}
    links = {(a, b) for a, b in combinations(range(len(sets)), 2) if 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b])}
    assert near == {b for a, b in links if a == 0}
    assert {(a, b) for a, b in links if a and not (a in near and b in near)} <= pairs


def test_near_vectors_equal_brute_force(spark):
    random = np.random.default_rng(3)
    centres = random.normal(size=(12, 8))
    vectors = [(centres[i % 12] + random.normal(size=8) * 0.12).tolist() for i in range(150)]
    vectors += vectors[:5] + [[x * 3 for x in vectors[0]]]
    odd = [None, [], [0.0] * 8, [1.0, None] + [0.0] * 6, [math.nan] + [1.0] * 7, [math.inf] + [1.0] * 7]
    got = grid_join.near_vectors(spark.createDataFrame(list(enumerate(vectors + odd)), "vec_id long, embedding array<double>"),
                                 block_rows=16).collect()
    unit = np.array(vectors) / np.linalg.norm(vectors, axis=1, keepdims=True)
    match = unit @ unit.T >= 0.95
    least = _reach(range(len(got)), np.argwhere(match).tolist())
    assert {(r["vec_id"], r["n_links"], r["component_id"]) for r in got} == {
        (i, int(match[i].sum()) - 1 if i < len(vectors) else 0, least[i]) for i in range(len(vectors + odd))}


def test_comparing_vectors_moves_little_more_than_the_vectors(spark):
    vectors = np.random.default_rng(5).normal(size=(4_000, 16)).astype(np.float32)
    vectors[1:4] = vectors[0], -0.0 * vectors[0], vectors[0] * 2
    vectors[4:6] = np.eye(16)[3], np.where(np.eye(16)[3], 1, -0.0)  # equal but for the signs of zeros
    table = spark.createDataFrame(list(enumerate(vectors.tolist())), "vec_id long, embedding array<float>")
    rows = stored(table, "vectors").select(F.col("vec_id").alias("id"), F.col("embedding").alias("vector"))
    width = math.sqrt(0.1)
    blocks = grid_join._blocks(rows.filter("id != 2"), len(vectors), width, 64)
    compared = grid_join._matches(blocks, len(vectors), width, 0.95)
    assert blocks.count() > 60
    assert "Exchange" not in compared._jdf.queryExecution().executedPlan().toString()
    got = {r["vec_id"]: r for r in grid_join.near_vectors(table, block_rows=64).collect()}
    unit = vectors / np.maximum(np.linalg.norm(vectors.astype(float), axis=1, keepdims=True), 1e-9)
    assert [got[i]["n_links"] for i in range(len(vectors))] == [max(0, int(n) - 1) for n in (unit @ unit.T >= 0.95).sum(axis=1)]


def test_tables_on_the_way_to_a_result_are_removed(spark, rng):
    texts = [sentence(rng, 60) for _ in range(20)]
    docs = spark.createDataFrame(list(enumerate(texts + texts[:5])), "doc_id long, text string")
    vectors = spark.createDataFrame([(i, np.eye(4)[i % 4].tolist()) for i in range(20)], "vec_id long, embedding array<double>")
    folder = Path(work_root(spark))
    before = set(folder.iterdir())
    found = minhash.near_duplicates(docs), grid_join.near_vectors(vectors)
    left = sorted(path.name.rsplit("-", 1)[0] for path in set(folder.iterdir()) - before)
    assert left == ["classes", "sketches", "vector-classes"]
    assert [table.filter("kept").count() for table in found] == [20, 4]


def test_shared_passages_are_found_with_their_places(spark, rng):
    shared = sentence(rng, 70)
    texts = [sentence(rng, 100), sentence(rng, 30) + " " + shared + " " + sentence(rng, 40),
             shared + " " + sentence(rng, 200), sentence(rng, 50) + " " + _edited(rng, shared, 4), *ODD_TEXTS]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    got = {r["doc_id"]: r for r in passages.shared_passages(docs).collect()}
    assert set(got) == {2, 3} and {r["other_id"] for r in got.values()} == {1}
    assert abs(got[2]["start_word"]) <= 1 and abs(got[2]["end_word"] - 70) <= 1 and abs(got[2]["other_start"] - 30) <= 1
    assert got[3]["similarity"] >= 0.9


def test_passages_whose_parts_occur_earlier_are_found(spark, rng):
    shared = sentence(rng, 60).split()
    parts = [shared[:30], shared[30:], shared, shared]
    texts = [" ".join([sentence(rng, 80), *part, sentence(rng, 80)]) for part in parts]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    got = [r for r in passages.shared_passages(docs).collect() if (r["doc_id"], r["other_id"]) == (3, 2)]
    assert any(abs(r["start_word"] - 80) <= 2 and abs(r["end_word"] - 140) <= 2 for r in got)


def test_edited_passages_of_sixty_words_are_found(spark, rng):
    shared = [sentence(rng, 60) for _ in range(120)]
    texts = [" ".join([sentence(rng, 60), text, sentence(rng, 60)]) for text in shared]
    texts += [" ".join([sentence(rng, 60), _edited(rng, text, 6), sentence(rng, 60)]) for text in shared]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    got = {(r["doc_id"], r["other_id"]) for r in passages.shared_passages(docs).collect()
           if r["start_word"] < 70 and r["end_word"] > 110}
    assert sum((i + 120, i) in got for i in range(120)) >= 0.95 * 120


def test_a_passage_that_a_document_holds_twice(spark, rng):
    shared = sentence(rng, 80)
    texts = [sentence(rng, 50) + " " + shared, " ".join([shared, sentence(rng, 100), shared, sentence(rng, 30)])]
    docs = spark.createDataFrame([*enumerate(texts), (1, sentence(rng, 300))], "doc_id long, text string")
    got = sorted((r["start_word"], r["end_word"]) for r in passages.shared_passages(docs).collect())
    assert np.abs(np.array(got) - [(0, 80), (180, 260)]).max() <= 2


def test_empty_tables(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert minhash.near_duplicates(docs).count() == 0
    assert passages.shared_passages(docs).count() == 0
    assert grid_join.near_vectors(spark.createDataFrame([], "vec_id long, embedding array<double>")).count() == 0

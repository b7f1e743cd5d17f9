"""Learned text operators: held-out accuracy and counted features against brute force."""

from __future__ import annotations

import re
from collections import Counter
from itertools import groupby, product

import numpy as np
from corpus_texts import ODD_TEXTS, sentence
from pyspark.sql import functions as F

from quarry.llm import language_id, mixing, perplexity, pii, toxicity


def test_language_of_unseen_texts(spark, rng):
    rows = [(i, sentence(rng, 40, lang), lang) for i in range(80) for lang in ("en", "de")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    model = language_id.train(docs.filter("doc_id < 40"))
    got = language_id.predict(docs.filter("doc_id >= 40"), model)
    assert got.filter("lang = lang_pred AND score BETWEEN 0 AND 1").count() == 80
    odd = spark.createDataFrame([(t,) for t in ODD_TEXTS], "text string")
    assert {r["lang_pred"] for r in language_id.predict(odd, model).filter("NOT coalesce(text RLIKE '[a-z]', false)").collect()} == {"und"}
    assert language_id.predict(odd, language_id.train(docs.limit(0))).filter("lang_pred = 'und'").count() == len(ODD_TEXTS)


def test_more_languages_than_one_mask_holds(spark, rng):
    # made-up languages, each with ten letters of its own
    rows = [(" ".join("".join(chr(0x4E00 + 10 * i + rng.randrange(10)) for _ in range(4)) for _ in range(60)), f"l{i}")
            for i in range(130) for _ in range(2)]
    docs = spark.createDataFrame(rows, "text string, lang string")
    assert language_id.predict(docs, language_id.train(docs)).filter("lang = lang_pred").count() == len(rows)


def _features(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
    windows = Counter(tuple(words[k:k + 8]) for k in range(len(words) - 7))
    repeated = {i for k in range(len(words) - 7) if windows[tuple(words[k:k + 8])] > 1 for i in range(k, k + 8)}
    lines = [line for line in (text or "").split("\n") if re.search(r"[^\x20\x09-\x0D]", line)]
    return (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text or "")),
            len(lines) - len(set(lines)), len(repeated))


def test_quality_features_and_verdict(spark, rng):
    line = sentence(rng, 12)
    noise = " ".join("".join(rng.choice("qxzjkvw#%") for _ in range(9)) for _ in range(120))
    good = [sentence(rng, 120) for _ in range(60)]
    texts = [*ODD_TEXTS, f"{line}\n{line}\n{line}\n" + sentence(rng, 30), noise, *good]
    docs = spark.createDataFrame([(i, t, None) for i, t in enumerate(texts)], "doc_id long, text string, lang string")
    got = {r["doc_id"]: r for r in perplexity.judge(docs).collect()}
    for i, text in enumerate(texts):
        r = got[i]
        assert (r["n_words"], r["word_chars"], r["n_symbols"], r["n_dup_lines"], r["n_repeat_words"]) == _features(text)
        assert r["base_failed"] == (r["n_words"] < 20 or 100 * r["n_repeat_words"] > 30 * r["n_words"])
    noisy = len(ODD_TEXTS) + 1
    assert not got[noisy]["kept"] and not got[noisy]["base_failed"]
    assert sum(got[i]["kept"] for i in range(noisy + 1, len(texts))) >= 55


def test_copies_do_not_narrow_the_band_of_good_texts(spark, rng):
    good = [sentence(rng, rng.randint(60, 200)) for _ in range(120)]
    words = good[0].split()
    near = [" ".join([*words[:i % 50], f"new{i}", *words[i % 50 + 1:]]) for i in range(3000)]
    for copies in ([good[0]] * 3000, near):
        rows = [(i, text, "en") for i, text in enumerate([*good, *copies])]
        judged = perplexity.judge(spark.createDataFrame(rows, "doc_id long, text string, lang string"))
        assert judged.filter("doc_id < 120 AND kept").count() >= 114


def test_disguised_insults_are_restored_and_scored(spark, rng):
    # "blockhead" stands for any insult; the labelled texts are made up
    rows = [(i, sentence(rng, 30) + (" blockhead " if i % 4 == 0 else " ") + sentence(rng, 20), int(i % 4 == 0))
            for i in range(400)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    model = toxicity.train(docs.select("doc_id", "text"), docs.select("doc_id", "toxic"), perplexity.train(docs))
    restorer = toxicity.Restorer(model.characters)
    assert [restorer.restore(w) for w in ("bl0ckh3ad", "b l o c k h e a d", "blockheaaaad")] == ["blockhead"] * 3
    tests = ["you bl0ckh3ad", "such a b.l.o.c.k.h.e.a.d there", "the river and the garden", *ODD_TEXTS]
    scores = [r["score"] for r in toxicity.score(spark.createDataFrame(list(enumerate(tests)), "i int, text string"), model)
              .orderBy("i").collect()]
    assert min(scores[:2]) > 0.3 > max(scores[2:])


def test_search_finds_the_best_of_all_readings(spark, rng):
    docs = spark.createDataFrame([(sentence(rng, 200) + " maggot ass blockhead",)] * 20, "text string")
    restorer = toxicity.Restorer(perplexity.train(docs))

    def score(reading, cost):
        padded = "\n\n\n" + reading + "\n"
        return sum(restorer._log_p(padded[i - 3:i], padded[i]) for i in range(3, len(padded))) - cost

    for gram in ("\n\n\nm", "aggo", "kqzx", "ad\n\n", "\n\nas"):
        key = np.array([sum(ord(c) << 16 * i for i, c in enumerate(reversed(gram)))], np.uint64)
        assert abs(restorer._log_p(gram[:3], gram[3]) - perplexity.log_probabilities(restorer.model, key)[0]) < 1e-9

    # made-up disguises of mild insults, and words without a meaning
    for word in ("ma99ot", "a55", "a$$", "bl0ckh3ad", "1d1", "7!m3", "ssso0n", "+h3", "g4aaar"):
        options = []
        for sign, run in groupby(word):
            count = len(list(run))
            options.append([(letter * times, float(times != count)) for letter in toxicity.LOOKALIKES.get(sign, sign)
                            for times in {min(count, 2), 1}])
        best = max(score("".join(p for p, _ in one), sum(c for _, c in one)) for one in product(*options))
        got = restorer.restore(word)
        costs = [sum(c for _, c in one) for one in product(*options) if "".join(p for p, _ in one) == got]
        assert abs(score(got, min(costs)) - best) < 1e-9
    cache = {}
    for text, word in (("you ma99ot", "maggot"), ("an a55!", "ass"), ("a$$", "ass"), ("block" + "h" * 60 + "ead", "blockhead"),
                       ("t h e m a g g o t " * 3 + "b l o c k h e a d", "maggot")):
        assert word in toxicity._plain_words(text, restorer, cache)
    assert len(restorer.restore("a1" * 50_000)) == 100_000


def test_pruned_ngrams_leave_their_weight_to_shorter_ones(spark, monkeypatch):
    docs = spark.createDataFrame([("abab abac abad bcbc " * 9 + "abae",)], "text string")
    monkeypatch.setattr(perplexity, "MIN_SHARE", 0.02)
    model = perplexity.train(docs)

    def total(context):
        first = (ord(context[0]) << 48) | (ord(context[1]) << 32) | (ord(context[2]) << 16)
        keys = np.uint64(first) + np.arange(0x10000, dtype=np.uint64)
        return float(np.exp(perplexity.log_probabilities(model, keys)).sum())

    assert all(abs(total(context) - 1) < 1e-6 for context in ("aba", "bab", "\nab", "\n\na", "\n\n\n"))


def test_language_reads_words_behind_marks():
    assert language_id._letters_only('"Hallo (Welt) 2nd 42 -- ¿Qué _x') == ["hallo", "welt)", "nd", "qué", "x"]


def test_personal_data(spark):
    # all addresses, numbers and the key are made up
    text = ("write to ann.lee@mail.example.com_x@y.example or 10.0.0.255, not 10.0.0.256; card 4111 1111 1111 1111, "
            "call +1 (555) 010-9999, key = \"0b96a8c8d79c4a5085c919698889f59b\"")
    texts = [text, *ODD_TEXTS] + [f"{i} {text}" for i in range(100, 160)]
    docs = spark.createDataFrame([(i, t, "old") for i, t in enumerate(texts)], "doc_id long, text string, spans string")
    found = pii.find(docs, pii.train(docs)).orderBy("doc_id")
    rows = found.collect()
    own = [(s["kind"], text[s["start"]:s["end"]]) for s in rows[0]["pattern_spans"]]
    assert own == [("email", "ann.lee@mail.example.com"), ("email", "_x@y.example"), ("ip", "10.0.0.255"),
                   ("card", "4111 1111 1111 1111"), ("phone", "+1 (555) 010-9999")]
    assert "0b96a8c8d79c4a5085c919698889f59b" in {text[s["start"]:s["end"]] for s in rows[0]["spans"]}
    masked = pii.mask(found).orderBy("doc_id").collect()
    assert "ann.lee" not in masked[0]["text"] and "[EMAIL]" in masked[0]["text"] and masked[1]["text"] is None


def test_mix_meets_its_targets(spark, rng):
    rows = [(i, sentence(rng, rng.randint(1, 300)), "big" if i % 3 == 0 else rng.choice(["a", "b", None])) for i in range(300)]
    rows += [(1000 + i, t, "a") for i, t in enumerate(ODD_TEXTS)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    mix = mixing.mix(docs, block_words=16)
    taken = F.sum(F.when(F.col("slot").isNotNull(), F.col("to_word") - F.col("from_word")).otherwise(0)).alias("taken")
    got = mix.groupBy("doc_id", "size", "source_size", "target").agg(taken).join(docs.select("doc_id", "source"), "doc_id")
    found = got.collect()
    assert len(found) == len(rows) and all(0 <= r["taken"] <= 2 * r["size"] for r in found)
    for source in {r["source"] for r in found}:
        own = [r for r in found if r["source"] == source]
        assert abs(sum(r["taken"] for r in own) - own[0]["target"]) <= 3 * 16
    assert sorted(map(tuple, mixing.mix(docs.repartition(7), block_words=16).na.fill(-1).collect())) == \
        sorted(map(tuple, mix.na.fill(-1).collect()))
    assert mixing.mixed_documents(docs, block_words=16).columns == docs.columns


def test_targets_share_what_full_sources_leave():
    assert mixing.targets([100, 1000, 0], [3, 1, 2], 1.5) == [200.0, 1450.0, 0.0]

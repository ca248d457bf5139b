"""Held-out accuracy of the text models, archives read back, and recall."""

import base64
import hashlib
import random

import numpy as np
from pyspark.sql import functions as F

from sunscore.llm import language, neighbours, quality, toxicity, warc

DRAW = random.Random(9)
SYLLABLES = {"aa": ["ka", "lo", "mi", "tu", "re"], "bb": ["sch", "ung", "ach", "ver", "ein"]}


def sentence(lang="aa", n=40):
    return " ".join("".join(DRAW.choices(SYLLABLES[lang], k=DRAW.randint(1, 4))) for _ in range(n))


def test_languages(spark):
    rows = [(i, sentence(lang), lang) for i, lang in enumerate(["aa", "bb"] * 60)]
    docs = spark.createDataFrame([*rows, (900, None, "aa"), (901, "12 ²!", None)], "doc_id long, text string, lang string")
    model = language.train_language_model(docs.where("doc_id < 80"))
    got = {r["doc_id"]: r["lang_pred"] for r in language.identify_languages(docs, model).collect()}
    assert got == {**{i: lang for i, _, lang in rows}, 900: "und", 901: "und"}
    untrained = language.train_language_model(docs.limit(0))
    assert {r["lang_pred"] for r in language.identify_languages(docs, untrained).collect()} == {"und"}


def test_more_words_than_are_remembered():
    words = [w for _ in range(300) for w in sentence(n=5).split()]
    hashes = np.concatenate([np.unique(language.unit_hashes({g for w in words for g in language.grams(w, n)}, n)) for n in (1, 2)])
    model = language.LanguageModel(["aa", "bb"], np.sort(hashes), np.random.default_rng(1).normal(size=(len(hashes), 2)).astype(np.float32))
    some, all_ = language.WordScores(model, 40), language.WordScores(model)
    for at in range(0, 1500, 30):
        text = words[at : at + 30] + words[:5]
        expected = model.word_scores(text).sum(axis=0, dtype=float)
        assert np.allclose(some.total(text), expected, atol=1e-4) and np.allclose(all_.total(text), expected, atol=1e-4)
    assert np.allclose(some.total(words), model.word_scores(words).sum(axis=0, dtype=float), atol=1e-2)


def labelled_rows(spark, make):
    rows = [(i, make(i % 2), i % 2) for i in range(400)]
    docs = spark.createDataFrame([*[r[:2] for r in rows], (900, None), (901, ""), (901, "")], "doc_id long, text string").withColumn("label", F.lit("x"))
    labels = spark.createDataFrame([(r[0], r[2]) for r in rows] + [(901, None)], "doc_id long, mark int")
    return docs, labels


def accuracy(scored, labels):
    test = scored.join(labels, "doc_id").where("doc_id >= 300 AND doc_id < 900").select("score", "mark").collect()
    return np.mean([(r["score"] >= 0.5) == (r["mark"] == 1) for r in test])


def test_quality(spark):
    docs, labels = labelled_rows(spark, lambda good: sentence() if good else sentence().upper().replace(" ", "!! "))
    model = quality.train_quality_model(docs, labels.where("doc_id < 300"), "mark")
    scored = quality.score_quality(docs, model)
    assert accuracy(scored, labels) > 0.98
    assert scored.where("score BETWEEN 0 AND 1").count() == docs.count()
    assert quality.score_quality(docs, quality.train_quality_model(docs, labels.limit(0), "mark")).where("score = 0.5").count() == docs.count()


def test_toxicity(spark):
    # a made-up word stands for an insult
    docs, labels = labelled_rows(spark, lambda toxic: sentence("aa", 60) + (" zwurbel " if toxic else " ") + sentence("aa", 60))
    model = toxicity.train_toxicity_model(docs, labels.where("doc_id < 300"), "mark")
    scored = toxicity.score_toxicity(docs, model)
    assert accuracy(scored, labels) > 0.98
    assert scored.where("doc_id >= 900 AND score < 0.5").count() == 3


def test_toxicity_adds_up_over_words(spark):
    # Made-up words: "zwurbel" stands for an insult of one language. Toxic texts
    # of the other hold several forms of a stem, a third of the ordinary ones one.
    def text(i, lang, toxic):
        if lang == "aa":
            signs = ["zwurbel"] * toxic
        else:
            signs = ["quomp" + "".join(DRAW.choices(SYLLABLES["bb"], k=2)) for _ in range(8 if toxic else i % 3 == 0)]
        return " ".join(f"{sentence(lang, 20)} {sign}" for sign in signs + [""] * (8 - len(signs)))

    rows = [(i, text(i, lang, toxic), lang, toxic) for i in range(1200) for lang, toxic in [(("aa", "bb")[i // 5 % 2], int(i % 5 == 4))]]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, toxic int")
    model = toxicity.train_toxicity_model(docs, docs.where("doc_id < 900").select("doc_id", "toxic"))
    scored = toxicity.score_toxicity(docs.where("doc_id >= 900"), model).collect()
    for lang in ("aa", "bb"):
        for toxic in (0, 1):
            assert np.mean([(r["score"] >= 0.5) == toxic for r in scored if (r["lang"], r["toxic"]) == (lang, toxic)]) > 0.9


def test_archive_round_trip(spark, scratch):
    payloads = [None, "", "one", "two", "one", "é" * 5000, "one", "3"]
    pages = [((1 << 60) + i, f"http://a.example/{i} x", p, i) for i, p in enumerate(payloads * 5)]
    table = spark.createDataFrame([*pages, (None, None, "no key", 0)], "page_id long, url string, html string, holder int").repartition(4)
    for folder in ("a", "b"):
        warc.write_archive(table.repartition(3), f"{scratch}/{folder}", file_bytes=400)
    files = [spark.read.parquet(f"{scratch}/{f}/manifest").orderBy("file").collect() for f in ("a", "b")]
    assert files[0] == files[1] and len(files[0]) > 3
    last = {}
    for key, _, payload, _ in pages:
        last[payload or ""] = key
    got = {r["key"]: r for r in warc.read_archive(spark, f"{scratch}/a").collect()}
    assert len(got) == len(pages) + 1 and got[None]["payload"] == b"no key"
    for key, _, payload, _ in pages:
        content, holder = (payload or "").encode(), last[payload or ""]
        row = got[key]
        assert row["payload_digest"] == base64.b32encode(hashlib.sha1(content).digest()).decode()
        assert row["payload_bytes"] == len(content)
        if key == holder:
            assert (row["record_type"], row["refers_to"], row["payload"]) == ("response", None, content)
        else:
            assert (row["record_type"], row["refers_to"], row["payload"]) == ("revisit", holder, None)


def test_archive_keeps_every_payload_of_null_and_repeated_keys(spark, scratch):
    pages = [(None, "shared"), (None, "own"), (None, "other"), (1, "shared"), (1, "first"), (2, "shared"), (2, "second"), (2, "third"), (3, "third"), (3, "first")]
    warc.write_archive(spark.createDataFrame([(k, "u", p) for k, p in pages], "page_id long, url string, html string"), f"{scratch}/a")
    got = {(r["key"], r["payload_digest"]): (r["refers_to"], r["payload"]) for r in warc.read_archive(spark, f"{scratch}/a").collect()}
    holders = {"shared": 2, "first": 3, "third": 3}
    for key, payload in pages:
        holder = holders.get(payload, key)
        expected = (None, payload.encode()) if key == holder else (holder, None)
        assert got[key, warc.sha1_base32(payload.encode())] == expected


def test_few_shards_until_memory_asks_for_more():
    assert [neighbours.shard_count(n, 6) for n in (0, 8192, 50_000, 196_608, 3_276_800)] == [1, 1, 6, 6, 100]
    assert neighbours.shard_count(10**6, 1000) == 64


def test_neighbours(spark):
    random_ = np.random.default_rng(4)
    vectors = random_.normal(size=(1200, 16)).astype(np.float32)
    vectors[100:160] = vectors[0]
    rows = [(i, v.tolist(), i) for i, v in enumerate(vectors)]
    odd = [(2000, None, 0), (2001, [0.0] * 16, 0), (2002, [float("nan")] * 16, 0), (2003, [None] * 16, 0), (2004, [], 0)]
    table = spark.createDataFrame(rows + odd, "vec_id long, embedding array<float>, rank int")
    got = {}
    for r in neighbours.nearest_neighbours(table, table.where("vec_id % 50 = 0")).orderBy("query_id", "rank").collect():
        got.setdefault(r["query_id"], []).append(r["vec_id"])
    unit = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    right = 0
    for query in range(0, 1200, 50):
        near = [int(i) for i in np.lexsort((np.arange(1200), -(unit @ unit[query]).round(6))) if i != query][:5]
        right += len(set(near) & set(got[query]))
    assert right / (24 * 5) >= 0.9
    assert got[0] == [100, 101, 102, 103, 104] and set(got) == set(range(0, 1200, 50))
    few = table.where("vec_id < 3")
    assert neighbours.nearest_neighbours(few, few).count() == 6
    assert neighbours.nearest_neighbours(table.limit(0), table).count() == 0

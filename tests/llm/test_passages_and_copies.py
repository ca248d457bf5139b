"""Benchmark passages and near-duplicates against brute force."""

import random

import numpy as np

import corpus_pipeline
from sunscore.llm import decontaminate, near_duplicates
from sunscore.llm.components import connected_components

DRAW = random.Random(2)
VOCABULARY = [f"w{i}" for i in range(60)]


def words(n):
    return DRAW.choices(VOCABULARY, k=n)


def contains(text, part):
    return [i for i in range(len(text) - len(part) + 1) if text[i : i + len(part)] == part]


def test_passages(spark):
    items = [words(30) for _ in range(6)] + [words(10), words(4), ["single"], []]
    texts = [words(DRAW.randint(0, 80)) for _ in range(60)]
    for text in texts[:40]:
        item = DRAW.choice(items)
        start = DRAW.randint(0, max(0, len(item) - 10))
        text[len(text) // 2 : len(text) // 2] = item[start : start + DRAW.choice([9, 10, 11, 25])]
    docs = spark.createDataFrame(
        [(i, ", ".join(t).upper(), i) for i, t in enumerate(texts)] + [(90, None, 1), (91, "", 1)], "doc_id long, text string, items int"
    ).repartition(5)
    benchmark = spark.createDataFrame([(i, " ".join(t)) for i, t in enumerate(items)] * 2 + [(99, None)], "item_id long, text string")
    got = {r["doc_id"]: (r["n_words"], r["n_hit"], r["items"]) for r in decontaminate.find_contamination(docs, benchmark).collect()}
    for i, text in enumerate(texts):
        hit, found = set(), set()
        for number, item in enumerate(items):
            n = min(10, len(item))
            for window in {tuple(item[k : k + n]) for k in range(len(item) - n + 1)} if n else ():
                for at in contains(text, list(window)):
                    hit |= set(range(at, at + n))
                    found.add(str(number))
        assert got[i] == (len(text), len(hit), sorted(found))
    assert got[90] == got[91] == (0, 0, [])
    assert decontaminate.find_contamination(docs, benchmark.limit(0)).where("contaminated").count() == 0


def shingle_set(text):
    return {tuple(text[i : i + 5]) for i in range(max(1, len(text) - 4))}


def brute_force_classes(texts):
    """The smallest number of the linked texts, for each text."""
    classes = list(range(len(texts)))
    sets = [shingle_set(t) for t in texts]
    for a in range(len(texts)):
        for b in range(a):
            if len(sets[a] & sets[b]) >= 0.8 * len(sets[a] | sets[b]) and classes[a] != classes[b]:
                low, high = sorted((classes[a], classes[b]))
                classes = [low if c == high else c for c in classes]
    return classes


def test_near_duplicate_classes(spark):
    texts = [words(n) for n in (1, 3, 5, 40, 80, 200, 200)]
    for base in texts[3:6]:
        for edits in (0, 1, 1, 2, 3, 8) * 4:
            copy = list(base)
            for _ in range(edits):
                copy[DRAW.randrange(len(copy))] = "edited"
            texts.append(copy)
    rows = [(i, " ".join(t), "x") for i, t in enumerate(texts)] + [(500, None, "x"), (501, "...", "x"), (0, " ".join(texts[0]), "y")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, class_id string").repartition(6)
    got = {r["doc_id"]: r["class_id"] for r in near_duplicates.group_near_duplicates(docs).collect()}
    assert got == {**dict(enumerate(brute_force_classes(texts))), 500: 500, 501: 501}
    assert near_duplicates.group_near_duplicates(docs.limit(0)).count() == 0


def test_pairs_among_texts_around_a_common_passage(spark):
    passage = words(100)
    texts = []
    for _ in range(150):
        tail = [f"t{DRAW.getrandbits(40)}" for _ in range(24)]
        texts += [passage + tail, passage + tail[:12] + [f"t{DRAW.getrandbits(40)}" for _ in range(12)]]
    DRAW.shuffle(texts)
    docs = spark.createDataFrame([(i, " ".join(t)) for i, t in enumerate(texts)], "doc_id long, text string").repartition(6)
    got = {r["doc_id"]: r["class_id"] for r in near_duplicates.group_near_duplicates(docs).collect()}
    classes = brute_force_classes(texts)
    assert len(set(classes)) == 150
    assert got == dict(enumerate(classes))


def test_pairs_that_repeat_a_line_differently_often(spark):
    texts = []
    for _ in range(30):
        text, line = ([f"t{DRAW.getrandbits(40)}" for _ in range(n)] for n in (104, 20))
        texts += [text, text + line * 30]
        line = [f"t{DRAW.getrandbits(40)}" for _ in range(20)]
        texts += [text[:30][::-1] + line * 2, text[:30][::-1] + line * 1000]
    docs = spark.createDataFrame([(i, " ".join(t)) for i, t in enumerate(texts)], "doc_id long, text string").repartition(6)
    got = {r["doc_id"]: r["class_id"] for r in near_duplicates.group_near_duplicates(docs).collect()}
    assert got == {i: i - i % 2 for i in range(len(texts))}


def test_one_row_of_each_group_stays(spark):
    copied, unique, other = (" ".join(f"t{DRAW.getrandbits(40)}" for _ in range(40)) for _ in range(3))
    rows = [(1, copied), (1, copied), (2, copied + " end"), (2, unique), (3, other), (None, other), (4, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string").repartition(3)
    kept = corpus_pipeline.keep_one_of_each_group(spark, docs, "").collect()
    assert sorted(map(tuple, kept), key=str) == [(1, copied), (2, unique), (3, other), (4, None)]


def test_registers_agree_as_often_as_weights_do():
    random_ = np.random.default_rng(5)
    words = random_.integers(1, 1 << 60, 400).astype(np.uint64)
    words[:200] = words[random_.integers(0, 3, 200)]  # light shingles, of few words
    texts = [np.unique(near_duplicates.shingles(w)) for w in (words[:260], words[100:], words)]
    of = {s: near_duplicates.WEIGHTS[s & np.uint64(7)] for s in texts[2]}
    holders = near_duplicates.signatures(texts)
    for a, b in [(0, 1), (0, 2), (1, 2)]:
        common, union = np.intersect1d(texts[a], texts[b]), np.union1d(texts[a], texts[b])
        expected = sum(map(of.get, common)) / sum(map(of.get, union))
        assert abs(np.mean(holders[a] == holders[b]) - expected) < 0.09
    lightest, heaviest = (np.arange(1, 10_001, dtype=np.uint64) << np.uint64(3) | np.uint64(n) for n in (1, 5))
    holder = near_duplicates.signatures([np.array([a, b]) for a, b in zip(lightest, heaviest)])
    assert abs(np.mean(holder & np.uint64(7) == 5) - 1 / 1.6) < 0.01


def test_components_of_a_chain(spark):
    edges = spark.createDataFrame([(i, i + 1) for i in range(1, 40)] + [(100, 101), (7, 7)], "a long, b long")
    found = {r["id"]: r["component"] for r in connected_components(edges).collect()}
    assert found == {**{i: 1 for i in range(2, 41)}, 101: 100}

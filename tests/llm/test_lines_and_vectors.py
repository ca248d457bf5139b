"""Repeated lines, vector codes and clusters against brute force."""

import hashlib
import random
from collections import defaultdict

import numpy as np
import pytest

from sunscore.llm import clustering, line_dedup, vector_codes

LONG = "A Notice that   many pages repeat, word for word"


def test_repeated_lines(spark):
    draw = random.Random(8)
    lines = [LONG + str(i) for i in range(6)] + ["short", "", "  ", "é" * 40, "E" * 39, LONG.upper() + "1 \r", "\t" + LONG + "2"]
    rows = [(i, "\n".join(draw.choices(lines, k=draw.randint(1, 9))), i) for i in range(40)]
    rows += [(100, None, 0), (101, "", 0), (3, rows[3][1], 0), (3, LONG + "5\nother", 0), (None, LONG + "1\n\n", 0), (None, LONG + "1", 0)]
    rows += [(200, "\n".join([LONG + "1", f"own line {i}"][i % 2] for i in range(40_000)), 0), (201, LONG + "1", 0)]

    def folded(line):
        return "".join(c.lower() if c.isascii() else c for c in line.strip(" \t\n\x0b\x0c\r"))

    holders = defaultdict(set)
    for key, text, _ in rows:
        for line in (text or "").split("\n"):
            if len(folded(line)) >= 40:
                holders[folded(line)].add(-1 if key is None else key)
    expected = []
    for key, text, _ in rows:
        split = (text or "").split("\n")
        kept = [x for x in split if len(held := holders.get(folded(x), ())) < 5 or max(held) == key]
        expected.append((key, "\n".join(kept), len(split), len(split) - len(kept)))
    docs = spark.createDataFrame(rows, "doc_id long, text string, place int").repartition(5)
    got = [tuple(r) for r in line_dedup.drop_repeated_lines(docs).collect()]
    assert sorted(got, key=str) == sorted(expected, key=str)
    assert sum(r[3] for r in expected) > 20_000
    assert line_dedup.drop_repeated_lines(docs.limit(0)).count() == 0


def nearest(vectors, centres):
    distance = ((vectors[:, None] - centres) ** 2).sum(2)
    return distance.argmin(1), distance.min(1)


def moved(vectors, centres, rounds):
    for _ in range(rounds):
        own = nearest(vectors, centres)[0]
        centres = np.array([vectors[own == k].sum(0) // (own == k).sum() if (own == k).any() else c for k, c in enumerate(centres)])
    return centres


def vector_rows(components, seed=6):
    """Vectors around few centres, with copies, ties and unusable ones."""
    random_ = np.random.default_rng(seed)
    values = (random_.integers(-3, 4, (7, components))[random_.integers(0, 7, 900)] / 4 + random_.normal(0, 0.02, (900, components))).astype(np.float32)
    values[100:400] = values[5]
    usable = [(int(i), v.tolist(), None if i % 9 == 0 else int(i % 4), 1) for i, v in enumerate(values)]
    bad = [None, [], [0.5], [float("nan")] * components, [float("inf")] * components, [None] * components]
    return usable, [(2000 + i, v, 1, 1) for i, v in enumerate(bad)]


SCHEMA = "vec_id long, embedding array<float>, label int, error int"


@pytest.mark.parametrize("components", [8, 64])
def test_vector_codes(spark, components):
    usable, bad = vector_rows(components)
    table = spark.createDataFrame(usable + bad, SCHEMA).repartition(5)
    whole = np.array([np.floor(1024 * np.array(r[1])) for r in usable], np.int64)
    books, codes, errors = [], [], 0
    for part in np.split(whole, 4, axis=1):
        books.append(moved(part, part[:256], 4))
        code, error = nearest(part, books[-1])
        codes.append(code)
        errors = errors + error
    digest = hashlib.sha256(",".join(str(x) for b in books for x in b.ravel()).encode()).hexdigest()
    by_label = defaultdict(int)
    for row, error in zip(usable, errors):
        by_label[row[2]] += int(error)
    expected = {r[0]: ("".join(f"{c[i]:02x}" for c in codes), int(errors[i]), by_label[r[2]], digest) for i, r in enumerate(usable)}
    got = {r[0]: tuple(r[1:]) for r in vector_codes.compress_vectors(table).collect()}
    assert got == expected
    few = spark.createDataFrame([*usable[:3], *usable[:1], (None, *usable[7][1:])], SCHEMA)
    assert vector_codes.compress_vectors(few).where("error = 0").count() == 5
    assert vector_codes.compress_vectors(table.where("vec_id >= 2006")).count() == 0


def test_nearest_entries_far_from_all_and_between_equal_ones():
    random_ = np.random.default_rng(3)
    entries = random_.integers(-50, 50, (70, 3))
    entries[10:20] = entries[0]
    points = np.concatenate([entries, random_.integers(-60, 60, (500, 3)), [[100_000, -5, 0]]])
    for book in (entries, entries[:1], entries[10:20]):
        got = vector_codes.Codebook(book).nearest(points)
        assert np.array_equal(got, nearest(points, book))


def test_clusters(spark):
    usable, bad = vector_rows(64)
    table = spark.createDataFrame(usable + bad, SCHEMA).repartition(5)
    whole = np.array([np.floor(256 * np.array(r[1])) for r in usable], np.int64)
    first = sorted(range(len(usable)), key=lambda i: hashlib.sha256(f"2:{i}".encode()).hexdigest())[:40]
    centres = moved(whole, whole[first], 5)
    cluster, distance = nearest(whole, centres)
    digests = [hashlib.sha256(",".join(map(str, c)).encode()).hexdigest() for c in centres]
    expected = {i: (int(k), int(d), int(distance[cluster == k].sum()), int(distance.sum()), digests[k]) for i, (k, d) in enumerate(zip(cluster, distance))}
    got = {r[0]: tuple(r[1:]) for r in clustering.cluster_vectors(table).collect()}
    assert got == expected
    few = spark.createDataFrame([*usable[:3], *usable[:1], (None, *usable[7][1:])], SCHEMA)
    assert clustering.cluster_vectors(few).count() == 5
    assert clustering.cluster_vectors(table.where("vec_id >= 2000")).count() == 0


def test_boxes_rule_out_far_centroids():
    box = np.array([[0, 0], [4, 4]])
    centroids = np.array([[2, 2], [5, 5], [40, 0], [-30, 9]])
    assert clustering.candidates(*box, centroids).tolist() == [0, 1]


@pytest.mark.parametrize(("dimensions", "bits"), [(2, 4), (3, 3), (9, 1)])
def test_the_curve_visits_every_cell_by_single_steps(dimensions, bits):
    cells = np.stack(np.meshgrid(*[np.arange(1 << bits)] * dimensions), -1).reshape(-1, dimensions)
    places = clustering.hilbert_places(cells, bits)
    assert sorted(places) == list(range(len(cells)))
    assert (np.abs(np.diff(cells[np.argsort(places)], axis=0)).sum(1) == 1).all()

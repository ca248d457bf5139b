"""Near-duplicate documents by probability MinHash.

Every distinct five-word shingle of a text sends out random arrivals at a rate
that is its weight, and each register keeps its earliest one. Once all registers
are filled, arrivals later than the latest of them no longer matter, which ends
the draw early. A shingle that repeats words says less of a text and weighs less.
It weighs the same in every text, however often the text holds it, so two texts
agree in a register with a probability that is their weighted Jaccard similarity.
Texts that agree in all registers of a band become candidates, and candidates are
verified on their exact shingles, without weights.
"""

from __future__ import annotations

import hashlib
import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sunscore.llm.bits import bit_table, may_hold
from sunscore.llm.components import connected_components
from sunscore.llm.texts import hash_runs, hash_words, mix
from sunscore.plans.storage import materialize, stored

SHINGLE_WORDS = 5
SIMILARITY = 0.8
#: Weight of a shingle by its number of different words.
WEIGHTS = np.array([1.0, 0.6, 0.7, 0.8, 0.9, 1.0])
#: At a similarity of 0.8 a pair shares no band once in 300,000 cases; once in 200
#: if the two share only the lightest shingles and differ in the heaviest.
BANDS, BAND_SIZE = 42, 6
REGISTERS = BANDS * BAND_SIZE
#: Buckets up to this size are compared pair by pair, larger ones by what is rare
#: in their texts.
SMALL_BUCKET = 8


def shingles(words: np.ndarray) -> np.ndarray:
    """Hashes of a text's runs of five words; shorter texts are one run. The last
    three bits are a run's number of different words."""
    if not len(words):
        return words
    length = min(len(words), SHINGLE_WORDS)
    runs = hash_runs(words, length)
    places = [words[i : i + len(runs)] for i in range(length)]
    different = np.ones(len(runs), np.uint64)
    for i in range(1, length):
        different += np.logical_and.reduce([places[i] != before for before in places[:i]])
    return runs & ~np.uint64(7) | different


def signatures(sets: list[np.ndarray]) -> np.ndarray:
    """The shingle that holds each register, for texts given as distinct
    shingles; none may be empty."""
    text = np.repeat(np.arange(len(sets)), [len(s) for s in sets])
    shingle = np.concatenate(sets)
    earliest = np.full(len(sets) * REGISTERS, np.inf)
    holder = np.zeros(len(earliest), np.uint64)
    time, draw = np.zeros(len(shingle)), np.uint64(0)
    weight = WEIGHTS[shingle & np.uint64(7)]
    while len(shingle):
        draw += np.uint64(1)
        random = mix(shingle + draw * np.uint64(0x9E3779B97F4A7C15))
        time = time - np.log(((random >> np.uint64(11)) + np.uint64(1)) * 2.0**-53) / weight
        register = text * REGISTERS + (mix(random) % np.uint64(REGISTERS)).astype(np.int64)
        np.minimum.at(earliest, register, time)
        won = earliest[register] == time
        holder[register[won]] = shingle[won]
        latest = earliest.reshape(-1, REGISTERS).max(1)
        on = time < latest[text]
        text, shingle, time, weight = text[on], shingle[on], time[on], weight[on]
    return holder.reshape(-1, REGISTERS)


def _band_hashes(holders: np.ndarray) -> np.ndarray:
    total = np.broadcast_to(np.arange(1, BANDS + 1, dtype=np.uint64), (len(holders), BANDS)).copy()
    for place in range(BAND_SIZE):
        total = mix(total * np.uint64(0x9E3779B97F4A7C15) + holders.reshape(-1, BANDS, BAND_SIZE)[:, :, place])
    return total.view(np.int64)


def _sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """(id, text) to (id, digest of the words, band hashes); texts without
    words have neither."""
    for batch in batches:
        for words in hash_words(batch.column(1)):
            digests, sets = [], []
            for first, end in zip(words.first, words.first[1:]):
                own = words.hashes[first:end]
                digests.append(hashlib.blake2b(own.tobytes(), digest_size=16).hexdigest() if len(own) else None)
                if len(own):
                    sets.append(np.unique(shingles(own)))
            bands = _band_hashes(signatures(sets)).ravel() if sets else np.empty(0, np.int64)
            offsets = np.cumsum([0, *(BANDS * (d is not None) for d in digests)]).astype(np.int32)
            columns = [batch.column(0).slice(words.row, len(digests)), pa.array(digests, pa.string()), pa.ListArray.from_arrays(offsets, bands)]
            yield pa.RecordBatch.from_arrays(columns, names=["id", "digest", "bands"])


def _shared_buckets(leaders: DataFrame) -> DataFrame:
    """Buckets of several texts: each one's texts, their number ``n``, and as
    ``centre`` the text that meets the most others over all its buckets, with that
    number. Copies differ less from what they were copied from than from each
    other, and it meets more of them than they do."""
    members = leaders.select("id", F.explode("bands").alias("bucket"))
    members = members.join(members.groupBy("bucket").agg(F.count(F.lit(1)).alias("n")).where("n > 1"), "bucket")
    met = members.groupBy("id").agg(F.sum("n").alias("met"))
    centres = members.join(met, "id").groupBy("bucket").agg(F.max(F.struct("met", "id")).alias("centre"))
    return members.join(centres, "bucket")


def _candidates(shared: DataFrame) -> DataFrame:
    """Pairs ``a`` > ``b`` of each text with the centres of its buckets, and all
    pairs of small buckets."""
    centre = F.col("centre.id")
    to_centre = shared.where(F.col("id") != centre).select(F.greatest("id", centre).alias("a"), F.least("id", centre).alias("b"))
    small = shared.where(F.col("n").between(3, SMALL_BUCKET)).groupBy("bucket").agg(F.collect_list("id").alias("ids"))
    pairs = small.select(F.explode("ids").alias("a"), "ids").select("a", F.explode("ids").alias("b")).where("a > b")
    return to_centre.unionAll(pairs).distinct()


def _rare_shingle_pairs(shared: DataFrame, group: DataFrame, sets: DataFrame) -> DataFrame:
    """Pairs of different groups among the texts of large buckets.

    Two similar texts share at least 0.8 of the shingles of either, so they have
    one in common among the rarest fifth of both. What merely repeats a frequent
    passage does not meet there, and the texts of a shingle's main group are
    only paired with those outside it.
    """
    members = shared.where(F.col("n") > SMALL_BUCKET).join(group, "id", "left").withColumn("group", F.coalesce("group", "id"))
    mixed = members.groupBy("bucket").agg(F.min("group").alias("least"), F.max("group").alias("most")).where("least < most")
    texts = members.join(mixed.select("bucket"), "bucket").select("id", "group").distinct()

    held = sets.join(texts, "id").select(
        "id", "group", F.size("shingles").alias("size"), F.xxhash64("shingles").alias("version"), F.explode("shingles").alias("shingle")
    )
    frequency = held.groupBy("shingle").agg(F.count(F.lit(1)).alias("texts"))
    rarest_first = Window.partitionBy("id", "version").orderBy("texts", "shingle")
    rare = materialize(
        held.join(frequency, "shingle")
        .withColumn("rank", F.dense_rank().over(rarest_first))
        .where(F.col("rank") <= F.floor((1 - SIMILARITY) * F.col("size") + 1e-6) + 1)
        .where("texts > 1")
        .select("shingle", "texts", "id", "version", "group", "size", "rank")
    )
    # Shingles that the same texts hold, as those of a passage, pair the same texts.
    # The rarest of them comes first in each of these texts and stands for all.
    own = [F.bit_xor(F.xxhash64(F.lit(i), "id", "version")).alias(f"own_{i}") for i in (0, 1)]
    holders = rare.groupBy("shingle").agg(F.min("texts").alias("texts"), F.count(F.lit(1)).alias("n"), *own)
    first = holders.groupBy("n", "own_0", "own_1").agg(F.min(F.struct("texts", "shingle")).alias("first"))
    rare = materialize(rare.join(first.select("first.shingle"), "shingle").drop("texts", "version"))
    of_group = rare.groupBy("shingle", "group").agg(F.count(F.lit(1)).alias("n"))
    main = of_group.groupBy("shingle").agg(F.max_by("group", "n").alias("main"), F.count(F.lit(1)).alias("groups")).where("groups > 1")
    met = rare.join(main.select("shingle", "main"), "shingle")
    # Only texts of similar size meet: those of a level and of the next ones.
    met = met.withColumn("level", F.floor(F.log("size") / -math.log(SIMILARITY - 0.01)))
    nearby = F.explode(F.array(*[F.col("level") + i for i in (-1, 0, 1)])).alias("level")
    outside = met.where("group <> main").select("shingle", nearby, *(F.col(c).alias(f"other_{c}") for c in ("id", "group", "size", "rank")))
    # no more can be common than what follows the first common shingle
    most = 1 + F.least(F.col("size") - F.col("rank"), F.col("other_size") - F.col("other_rank"))
    least = SIMILARITY / (1 + SIMILARITY) * (F.col("size") + F.col("other_size")) - 1e-6
    return (
        met.join(outside, ["shingle", "level"])
        .where(F.col("group") != F.col("other_group"))
        .where(most >= least)
        .select(F.greatest("id", "other_id").alias("a"), F.least("id", "other_id").alias("b"))
        .distinct()
    )


def _verified(pairs: DataFrame, sets: DataFrame) -> DataFrame:
    """The pairs whose shingles are similar enough."""
    one = sets.select(F.col("id").alias("a"), F.col("shingles").alias("one"))
    other = sets.select(F.col("id").alias("b"), F.col("shingles").alias("other"))
    common = F.size(F.array_intersect("one", "other"))
    similar = common >= F.lit(SIMILARITY) * (F.size("one") + F.size("other") - common)
    # sizes alone rule out many pairs before the sets are compared
    possible = F.least(F.size("one"), F.size("other")) >= F.lit(SIMILARITY) * F.greatest(F.size("one"), F.size("other"))
    return pairs.join(one, "a").join(other, "b").where(possible).where(similar).select("a", "b")


def group_near_duplicates(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """``doc_id`` and ``class_id`` per row: the smallest id of all texts that are
    linked, directly or through others, by a Jaccard similarity of at least 0.8
    of their five-word shingles.

    Texts are compared by their words, without case and punctuation. Null texts
    and texts without words are alone, as are null ids. Ids are whole numbers;
    rows that repeat an id are in one class.
    """
    rows = docs.select(F.col(key).cast("long").alias("id"), F.col(text).cast("string").alias("text"))
    sketched = materialize(rows.mapInArrow(_sketch, "id long, digest string, bands array<long>"))
    known = sketched.where(F.col("digest").isNotNull() & F.col("id").isNotNull())
    copies = known.groupBy("digest").agg(F.min("id").alias("leader"))
    of_leader = materialize(known.select("id", "digest").join(copies, "digest").select("id", "leader").distinct())
    leaders = known.join(copies.select(F.col("leader").alias("id"), "digest"), ["id", "digest"]).select("id", "bands")
    shared = materialize(_shared_buckets(leaders))
    pairs = materialize(_candidates(shared))

    needed = pairs.select(F.explode(F.array("a", "b")).alias("id")).distinct().select(F.xxhash64("id").alias("hash"))
    table = bit_table(needed, "hash")

    def shingle_sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            batch = batch.filter(pa.array(may_hold(table, batch.column(2).to_numpy())))
            for words in hash_words(batch.column(1)):
                sets = [np.unique(shingles(words.hashes[a:b])).view(np.int64) for a, b in zip(words.first, words.first[1:])]
                offsets = np.cumsum([0, *map(len, sets)]).astype(np.int32)
                lists = pa.ListArray.from_arrays(offsets, np.concatenate(sets))
                yield pa.RecordBatch.from_arrays([batch.column(0).slice(words.row, len(sets)), lists], names=["id", "shingles"])

    sets = materialize(
        rows.withColumn("hash", F.xxhash64("id")).where("id IS NOT NULL").mapInArrow(shingle_sets, "id long, shingles array<long>")
    )
    # Most texts of a group resemble its centre. Once they are known to, only
    # pairs that may still join two groups are left to compare, those of large
    # buckets among them.
    nearest = shared.where("id <> centre.id").groupBy(F.col("id").alias("a")).agg(F.max("centre").alias("centre")).select("a", F.col("centre.id").alias("b"))
    first_links = materialize(_verified(nearest, sets))
    group = connected_components(first_links).withColumnRenamed("component", "group")
    left = (
        pairs.unionAll(_rare_shingle_pairs(shared, group, sets))
        .distinct()
        .join(group.toDF("a", "group_a"), "a", "left")
        .join(group.toDF("b", "group_b"), "b", "left")
        .where(F.coalesce("group_a", "a") != F.coalesce("group_b", "b"))
        .select("a", "b")
    )
    # Copies follow their leader and need no links. An id with several texts links
    # their leaders.
    leader = of_leader.groupBy("id").agg(F.min("leader").alias("leader"), F.count(F.lit(1)).alias("texts"))
    several = of_leader.toDF("id", "a").join(leader.where("texts > 1"), "id").select("a", F.col("leader").alias("b"))
    found = connected_components(group.toDF("a", "b").unionAll(_verified(left, sets)).unionAll(several))
    classes = stored(found.toDF("leader", "component"), "duplicate-classes")
    return (
        sketched.select("id")
        .join(leader.select("id", "leader"), "id", "left")
        .join(classes, "leader", "left")
        .select(F.col("id").alias("doc_id"), F.coalesce("component", "leader", "id").alias("class_id"))
    )

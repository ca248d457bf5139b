"""Personal data, byte-pair encoding and shard assignment on small rows."""

import hashlib
import os
import random
import re
import zlib

import pytest
import tiktoken

from sunscore.llm import bpe, pii, sharding
from sunscore.llm.jobs import ranks_path

pytestmark = pytest.mark.skipif("TOKENIZER_DIR" not in os.environ, reason="no tokenizer files")

PATTERNS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


def plain_spans(text):
    found = []
    for order, (kind, pattern) in enumerate(PATTERNS.items()):
        for m in re.finditer(pattern, text):
            digits = re.sub("[^0-9]", "", m[0])
            if (
                kind == "email"
                or (kind == "ip" and all(int(p) <= 255 for p in m[0].split(".")))
                or (kind == "card" and 12 <= len(digits) <= 19 and pii.luhn_valid(digits))
                or (kind == "phone" and 9 <= len(digits) <= 15)
            ):
                found.append((m.start(), order, kind, m.end()))
    return [(start, kind, end) for start, _, kind, end in sorted(found)]


def test_base_spans_equal_the_plain_patterns():
    # made-up fragments; the card number is a well-known test number
    parts = [*"ab.@@%+-_ ()..--1234567890é", "a@b.co", "1.2.3.4", "+1 (", "4111 1111 1111 1111"]
    draw = random.Random(5)
    for _ in range(5000):
        text = "".join(draw.choices(parts, k=draw.randint(0, 30)))
        assert [tuple(s) for s in pii.find_spans(text) if s.kind in pii.BASE_KINDS] == plain_spans(text)


def test_checksums_and_context_decide():
    # invented account and phone numbers
    assert [s.kind for s in pii.find_spans("pay GB82 WEST 1234 5698 7654 32 now")] == ["iban"]
    assert pii.find_spans("pay GB83 WEST 1234 5698 7654 32 now") == []
    assert [s.kind for s in pii.find_spans("please call 030 123 4567 today")] == ["local_phone"]
    assert pii.find_spans("order 030 123 4567 today") == []
    assert pii.redact("mail me@example.com!") == "mail <email>!"


def test_account_numbers_end_where_their_country_says():
    # well-known example numbers, and one made up for a country without a known length
    british, german, other = "GB82 WEST 1234 5698 7654 32", "DE89370400440532013000", "ZZ33 1234 5678 9012 345"
    assert pii.iban_valid(other)
    for number in (british, german, other):
        for after in ("", " BIC DEUTDEFF", " EUR 500", " 500", ", 12", " A", f" {british}"):
            text = f"AB12 {number}{after}"
            assert pii.redact(text) == "AB12 <iban>" + after.replace(british, "<iban>"), text
    assert pii.find_spans(f"{german}EUR") == pii.find_spans("GB82 " * 50_000) == []


def test_odd_texts(spark):
    rows = [(1, None, "x"), (2, "", "x"), (2, "", "x"), (3, "9" * 200_000, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, spans string")
    assert [r["spans"] for r in pii.summarize_pii(pii.detect_pii(docs)).orderBy("doc_id").collect()] == [""] * 4
    assert [r["text"] for r in pii.redact_pii(docs).orderBy("doc_id").collect()] == [r[1] for r in rows]
    encoded = bpe.encode_texts(docs, ranks_path(), digests=True).orderBy("doc_id").collect()
    assert [r["decoded_sha256"] for r in encoded] == [hashlib.sha256((r[1] or "").encode()).hexdigest() for r in rows]
    assert encoded[0]["n_tokens"] == 0
    assert bpe.encode_texts(docs.limit(0), ranks_path()).count() == 0


def test_encoding_equals_merging():
    with open(ranks_path(), "rb") as f:
        ranks = bpe.parse_ranks(f.read())
    encoder = bpe.Encoder(ranks)
    merging = tiktoken.Encoding("own", pat_str=bpe.SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})
    parts = ["a", "e", "th", " ", "  ", "\n", "\t", "é", "漢", "😀", "1", "23", "!", "'s", "ing", "\x1c", " ", "²", "_", "==", "\r\n"]
    draw = random.Random(3)
    for text in ["".join(draw.choices(parts, k=draw.randint(0, 14))) for _ in range(5000)] + ["ab" * 9000]:
        assert encoder.encode(text).tolist() == merging.encode_ordinary(text)
    piece = bpe.PrefixEncoding(encoder.vocabulary, b"unbreakable")
    piece.append(b"ness")
    assert piece.last == bpe.PrefixEncoding(encoder.vocabulary, b"unbreakableness").last
    piece.replace(2, 7, b"think")
    assert piece.tokens() == bpe.PrefixEncoding(encoder.vocabulary, b"unthinkableness").tokens()


@pytest.mark.parametrize("shards", [1, 3, 40])
def test_an_added_shard_takes_rows_only_into_itself(spark, shards):
    texts = [None, "", "same", "same", "é"] * 80
    docs = spark.createDataFrame([(i, t, i) for i, t in enumerate(texts)], "doc_id long, text string, shard int")
    rows = sharding.assign_shards(docs, shards).collect()
    for r in rows:
        content = (texts[r["doc_id"]] or "").encode()
        assert (r["size"], r["text_crc32"]) == (len(content) + 16, zlib.crc32(content))
        assert r["grown_shard"] in (r["shard"], shards)
    grown = {r["doc_id"]: r["shard"] for r in sharding.assign_shards(docs, shards + 1).collect()}
    assert grown == {r["doc_id"]: r["grown_shard"] for r in rows}
    for shard in {r["shard"] for r in rows}:
        own = sorted(r["slot"] for r in rows if r["shard"] == shard)
        assert own == list(range(len(own)))
    assert sharding.assign_shards(docs.limit(0), shards).count() == 0

"""Byte-level BPE by dynamic programming over prefixes.

For every prefix of a piece of text there is exactly one token that can come
last in its encoding. Storing that token per prefix gives the encoding of every
prefix at once: appending a byte adds one entry, and an edit leaves all entries
before it as they are. A token may follow another only if the two, joined,
would again be encoded as these two tokens.
"""

from __future__ import annotations

import base64
import hashlib
from collections.abc import Iterator

import ahocorasick
import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

#: Encoded pieces, and pairs of tokens, that a task remembers before it starts
#: afresh.
REMEMBERED_PIECES = 100_000
REMEMBERED_PAIRS = 200_000


def parse_ranks(lines: bytes) -> dict[bytes, int]:
    """Token bytes to rank, from lines of base64 token and rank."""
    return {base64.b64decode(token): int(rank) for token, rank in (x.split() for x in lines.splitlines() if x.strip())}


class Vocabulary:
    """Ranks, and for each token the two tokens that it is merged from."""

    def __init__(self, ranks: dict[bytes, int]):
        self.ranks = ranks
        self.longest = max(map(len, ranks))
        size = max(ranks.values()) + 1
        self.tokens = [b""] * size
        for token, rank in ranks.items():
            self.tokens[rank] = token
        self.lengths = [len(token) for token in self.tokens]
        self.matcher = ahocorasick.Automaton()
        for token, rank in ranks.items():
            self.matcher.add_word(token.decode("latin-1"), rank)
        self.matcher.make_automaton()
        self.known_pairs: dict[int, bool] = {}
        self._halves: list[tuple[int, int] | None] = [None] * size
        self._joined: dict[int, int] = {}
        for rank in sorted(ranks.values()):
            token = self.tokens[rank]
            for cut in range(1, len(token)):
                left, right = ranks.get(token[:cut]), ranks.get(token[cut:])
                if left is None or right is None:
                    continue
                if self._halves[rank] is None and max(left, right) < rank and self._adjacent(left, right, rank):
                    self._halves[rank] = (left, right)
                self._joined[left << 32 | right] = rank

    def _adjacent(self, left: int, right: int, below: int) -> bool:
        """Whether merges ranked under ``below`` leave ``left`` and ``right``
        side by side. The merges that formed the two are undone from the last
        to the first; at each point the pair that touches must not merge
        earlier than the merge just undone."""
        pairs, halves = self._joined, self._halves
        while True:
            joined = pairs.get(left << 32 | right)
            if joined is not None and joined < below:
                return False
            own_left, own_right = halves[left], halves[right]
            if own_left is None and own_right is None:
                return True
            # of equal ranks, the merge further left happens first
            if own_right is None or (own_left is not None and left > right):
                below, left = left, own_left[1]
            else:
                below, right = right + 1, own_right[0]

    def follows(self, left: int, right: int) -> bool:
        """Whether ``right`` can come directly after ``left``."""
        if len(self.known_pairs) >= REMEMBERED_PAIRS:
            self.known_pairs.clear()
        valid = self.known_pairs[left << 32 | right] = self._adjacent(left, right, len(self.tokens))
        return valid

    def merged(self, token: int) -> bool:
        """False for a longer token that no merges lead to."""
        return len(self.tokens[token]) == 1 or self._halves[token] is not None


class PrefixEncoding:
    """The encoding of every prefix of one piece, as its last token."""

    def __init__(self, vocabulary: Vocabulary, piece: bytes = b""):
        self.vocabulary = vocabulary
        self.piece = b""
        self.last: list[int] = []
        self.append(piece)

    def append(self, more: bytes) -> None:
        """Extend the piece; work grows with ``more`` alone."""
        vocabulary, last, begin = self.vocabulary, self.last, len(self.piece)
        piece = self.piece + more
        lengths, known, follows = vocabulary.lengths, vocabulary.known_pairs, vocabulary.follows
        from_byte = max(0, begin - vocabulary.longest)
        done = begin
        # tokens that end at each byte, the longest first
        for end, token in vocabulary.matcher.iter(piece[from_byte:].decode("latin-1")):
            end += from_byte + 1
            if end <= done:
                continue
            start = end - lengths[token]
            if start:
                before = last[start - 1]
                valid = known.get(before << 32 | token)
                if valid is None:
                    valid = follows(before, token)
            else:
                valid = vocabulary.merged(token)
            if valid:
                last.append(token)
                done = end
        if done != len(piece):
            raise ValueError("the vocabulary lacks a single-byte token")
        self.piece = piece

    def replace(self, start: int, end: int, new: bytes) -> None:
        """Replace ``piece[start:end]``; prefixes up to ``start`` are kept, the
        rest is encoded again."""
        tail = self.piece[end:]
        self.piece, self.last = self.piece[:start], self.last[:start]
        self.append(new + tail)

    def tokens(self) -> list[int]:
        out, end = [], len(self.piece)
        while end:
            out.append(self.last[end - 1])
            end -= len(self.vocabulary.tokens[out[-1]])
        return out[::-1]


class _Pieces(dict):
    """Piece to its token ids as little-endian 32-bit bytes."""

    def __init__(self, vocabulary: Vocabulary):
        self.vocabulary = vocabulary

    def __missing__(self, piece: str) -> bytes:
        data = piece.encode("utf-8", "surrogatepass")
        whole = self.vocabulary.ranks.get(data)
        ids = [whole] if whole is not None else PrefixEncoding(self.vocabulary, data).tokens()
        coded = np.array(ids, "<u4").tobytes()
        if len(piece) <= 64:
            if len(self) >= REMEMBERED_PIECES:
                self.clear()
            self[piece] = coded
        return coded


class Encoder:
    """Encodes whole texts: each match of the split pattern by itself."""

    def __init__(self, ranks: dict[bytes, int], pattern: str = SPLIT_PATTERN):
        self.vocabulary = Vocabulary(ranks)
        self._split = regex.compile(pattern).findall
        self._pieces = _Pieces(self.vocabulary)

    def encode(self, text: str | None) -> np.ndarray:
        """Token ids of a text; null and empty texts have none."""
        return np.frombuffer(b"".join(map(self._pieces.__getitem__, self._split(text or ""))), "<u4")

    def forget(self) -> None:
        """Free what was remembered of the texts so far."""
        self._pieces.clear()
        self.vocabulary.known_pairs.clear()

    def decode(self, ids: np.ndarray) -> bytes:
        return b"".join(map(self.vocabulary.tokens.__getitem__, ids.tolist()))


_encoders: dict[tuple[str, str], Encoder] = {}


def _encoder(lines: bytes, pattern: str) -> Encoder:
    """The worker process's encoder, kept for the next task of the same
    vocabulary."""
    key = (hashlib.sha256(lines).hexdigest(), pattern)
    if key not in _encoders:
        _encoders.clear()
        _encoders[key] = Encoder(parse_ranks(lines), pattern)
    return _encoders[key]


def encode_texts(
    docs: DataFrame, ranks_file: str, key: str = "doc_id", text: str = "text", pattern: str = SPLIT_PATTERN,
    digests: bool = False,
) -> DataFrame:
    """``doc_id`` and ``ids`` (array of int) per row.

    With ``digests`` the ids are not returned but counted and hashed, then
    decoded again: ``n_tokens``, ``ids_sha256`` (ids as little-endian unsigned
    32-bit integers) and ``decoded_sha256``. ``ranks_file`` is read on the
    driver and sent to the workers; its size is that of the vocabulary.
    """
    with open(ranks_file, "rb") as f:
        lines = docs.sparkSession.sparkContext.broadcast(f.read())

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = _encoder(lines.value, pattern)
        for batch in batches:
            out: list[list] = [[], [], []] if digests else [[]]
            for value in batch.column(1):
                ids = encoder.encode(value.as_py())
                if digests:
                    out[0].append(len(ids))
                    out[1].append(hashlib.sha256(ids.tobytes()).hexdigest())
                    out[2].append(hashlib.sha256(encoder.decode(ids)).hexdigest())
                else:
                    out[0].append(ids.astype(np.int32))
            kinds = [pa.int64(), pa.string(), pa.string()] if digests else [pa.list_(pa.int32())]
            names = ["n_tokens", "ids_sha256", "decoded_sha256"] if digests else ["ids"]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), *(pa.array(x, k) for x, k in zip(out, kinds))], names=["doc_id", *names]
            )
        encoder.forget()

    rows = docs.select(F.col(key).alias("doc_id"), F.col(text).cast("string").alias("text"))
    columns = "n_tokens long, ids_sha256 string, decoded_sha256 string" if digests else "ids array<int>"
    return rows.mapInArrow(encode, f"doc_id {rows.schema['doc_id'].dataType.simpleString()}, {columns}")

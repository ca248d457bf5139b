"""WARC archives: a deterministic sharded writer and its reader.

Records are dealt into shards by ranges of their key and sorted, so the same
records give the same files in every run and every retry. A task writes each
file under a temporary name and renames it when it is whole; the manifest,
written last, lists the files that count. Equal payloads are stored once: one
record holds the payload and the others refer to it.
"""

from __future__ import annotations

import base64
import hashlib
import re
import uuid
import zlib
from collections.abc import Iterator
from urllib.parse import quote

import numpy as np
import pandas as pd
import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


#: Uncompressed bytes of a shard; small archives have at least ``LEAST_SHARDS``.
SHARD_BYTES = 1 << 30
LEAST_SHARDS = 64
FILE_BYTES = 256 << 20
KEYS_PER_SHARD = 50
NO_DATE = "1970-01-01T00:00:00Z"
IDENTICAL = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"

_ID = "<urn:record:%s>"
_MANIFEST = pa.schema(
    [("shard", pa.int32()), ("file", pa.string()), *((n, pa.int64()) for n in ("records", "bytes", "first_key", "last_key"))]
)


def open_store(uri: str) -> tuple[fs.FileSystem, str]:
    """File system and path of a folder; Spark's spellings of URIs are taken."""
    if "://" not in uri and not uri.startswith("file:"):
        return fs.LocalFileSystem(), uri
    return fs.FileSystem.from_uri(re.sub(r"^file:/+", "file:///", uri).replace("s3a://", "s3://", 1))


def sha1_base32(data: bytes) -> str:
    return base64.b32encode(hashlib.sha1(data).digest()).decode()


def _record(kind: str, headers: dict[str, str], block: bytes) -> bytes:
    """One record as a gzip member of its own."""
    headers = {"WARC-Type": kind, **headers, "WARC-Block-Digest": f"sha1:{sha1_base32(block)}", "Content-Length": str(len(block))}
    head = "".join(f"{name}: {value}\r\n" for name, value in headers.items())
    packer = zlib.compressobj(6, zlib.DEFLATED, 31)
    return packer.compress(f"WARC/1.1\r\n{head}\r\n".encode() + block + b"\r\n\r\n") + packer.flush()


def page_record(key: int | None, uri: str | None, payload: bytes, refers_to: int | None, date: str) -> bytes:
    """A response, or a revisit, which keeps the HTTP headers alone. Characters
    that a header can't hold are percent-encoded in the address."""
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    headers = {
        "WARC-Record-ID": _ID % ("" if key is None else key),
        "WARC-Target-URI": quote(uri or "about:blank", safe="%:/?#[]@!$&'()*+,;=~"),
        "WARC-Date": date,
        "WARC-Payload-Digest": f"sha1:{sha1_base32(payload)}",
        "Content-Type": "application/http;msgtype=response",
    }
    if refers_to is not None:
        return _record("revisit", headers | {"WARC-Profile": IDENTICAL, "WARC-Refers-To": _ID % refers_to}, http)
    return _record("response", headers, http + payload)


class _ArchiveFile:
    """One file of a shard, invisible under its name until it is whole."""

    def __init__(self, folder: str, shard: int, number: int, date: str):
        self.store, path = open_store(folder)
        self.shard, self.name = shard, f"part-{shard:06d}-{number:04d}.warc.gz"
        self.final, self.temporary = f"{path}/{self.name}", f"{path}/_temporary-{uuid.uuid4().hex}"
        self.out = self.store.open_output_stream(self.temporary, compression=None)
        self.keys: list[int | None] = []
        self.bytes = self.records = 0
        fields = {"WARC-Record-ID": _ID % self.name, "WARC-Date": date, "Content-Type": "application/warc-fields"}
        self._write(_record("warcinfo", fields, b"format: WARC File Format 1.1\r\n"))

    def _write(self, data: bytes) -> None:
        self.out.write(data)
        self.bytes += len(data)

    def add(self, key: int | None, data: bytes) -> None:
        self._write(data)
        self.records += 1
        self.keys = [*self.keys[:1], key]

    def commit(self) -> tuple:
        self.out.close()
        self.store.move(self.temporary, self.final)
        return self.shard, self.name, self.records, self.bytes, self.keys[0], self.keys[-1]


def _shard_bounds(records: DataFrame) -> np.ndarray:
    """Greatest key of every shard but the last, from the data alone: a sample
    of keys chosen by their hash, weighted by payload size."""
    size = F.octet_length("payload") + F.lit(500)
    rows, total = records.agg(F.count(F.lit(1)), F.coalesce(F.sum(size), F.lit(0))).first()
    shards = max(-(-total // SHARD_BYTES), min(LEAST_SHARDS, rows // 8), 1)
    share = min(1_000_000, 1_000_000 * KEYS_PER_SHARD * shards // max(1, rows) + 1)
    chosen = records.where(F.col("key").isNotNull() & (F.pmod(F.xxhash64("key"), F.lit(1_000_000)) < share))
    sample = chosen.select("key", size.alias("size")).toPandas().sort_values(["key", "size"])
    before = sample["size"].cumsum().to_numpy()
    cuts = np.searchsorted(before, np.arange(1, shards) * (before[-1] if len(before) else 0) / shards)
    return np.unique(sample["key"].to_numpy(np.int64)[cuts]) if len(before) else np.empty(0, np.int64)


def write_archive(
    pages: DataFrame,
    folder: str,
    key: str = "page_id",
    uri: str = "url",
    payload: str = "html",
    date: str = NO_DATE,
    file_bytes: int = FILE_BYTES,
) -> None:
    """Write one record per row of ``pages`` to a new ``folder``.

    Of rows with equal payloads the one with the largest key holds it. Null
    payloads are empty; a null key or address is left blank. Rows that repeat
    key and payload are all stored in full. Files are closed at the first record
    that takes them past ``file_bytes`` compressed.
    """
    records = pages.select(
        F.col(key).cast("long").alias("key"), F.col(uri).alias("uri"), F.coalesce(F.col(payload), F.lit("")).alias("payload")
    ).withColumn("digest", F.sha1("payload"))
    digests = records.select("key", "digest")
    shared = digests.groupBy("digest").agg(F.max("key").alias("holder"), F.count(F.lit(1)).alias("n")).where("n > 1")
    revisits = digests.join(shared, "digest").where(~F.col("key").eqNullSafe(F.col("holder"))).select("key", "digest", "holder")
    bounds = _shard_bounds(records)

    @F.pandas_udf("int")
    def shard(keys: pd.Series) -> pd.Series:
        return pd.Series(np.searchsorted(bounds, keys.to_numpy(np.int64)).astype(np.int32))

    # A note that a key's payload is held elsewhere sorts just before the records
    # with that key and payload, so the payloads move once, in the range sort.
    nothing = F.lit(None).cast("string")
    notes = revisits.distinct().select("key", nothing.alias("uri"), nothing.alias("payload"), "digest", "holder")
    dealt = records.withColumn("holder", F.lit(None).cast("long")).unionByName(notes).withColumn("shard", shard(F.coalesce("key", F.lit(-(1 << 63)))))
    ordered = dealt.repartitionById(len(bounds) + 1, "shard").sortWithinPartitions(
        "shard", F.col("key").asc_nulls_first(), "digest", F.col("payload").isNotNull(), "uri"
    )

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        done, file, number, note = [], None, 0, None
        open_store(folder)[0].create_dir(open_store(folder)[1], recursive=True)
        for batch in batches:
            for key, uri, payload, digest, holder, shard in zip(*(column.to_pylist() for column in batch.columns)):
                if payload is None:
                    note = (key, digest, holder)
                    continue
                if file is not None and (file.shard != shard or file.bytes >= file_bytes):
                    number = number + 1 if file.shard == shard else 0
                    done.append(file.commit())
                    file = None
                file = file or _ArchiveFile(folder, shard, number, date)
                refers_to = note[2] if note is not None and note[:2] == (key, digest) else None
                file.add(key, page_record(key, uri, payload.encode(), refers_to, date))
        if file is not None:
            done.append(file.commit())
        yield pa.RecordBatch.from_pylist([dict(zip(_MANIFEST.names, entry)) for entry in done], _MANIFEST)

    ordered.mapInArrow(write, "shard int, file string, records long, bytes long, first_key long, last_key long").write.parquet(f"{folder}/manifest")


def parse_records(stream) -> Iterator[tuple[dict[str, str], bytes]]:
    """Headers and block of each record of an uncompressed WARC stream."""
    while line := stream.readline():
        if not line.strip():
            continue
        if not line.startswith(b"WARC/"):
            raise ValueError(f"not a WARC record: {line[:40]!r}")
        headers = {}
        while (line := stream.readline()).strip():
            name, _, value = line.decode().partition(":")
            headers[name.strip().lower()] = value.strip()
        yield headers, stream.read(int(headers["content-length"]))


def read_archive(spark: SparkSession, folder: str, payloads: bool = True) -> DataFrame:
    """Records of the files in the manifest: ``key``, ``uri``, ``record_type``,
    ``payload_bytes``, ``payload_digest``, ``refers_to`` and, unless left out,
    ``payload`` (null for revisits). Digests are checked against the content."""
    files = spark.read.parquet(f"{folder}/manifest")
    columns = "key long, uri string, record_type string, payload_bytes long, payload_digest string, refers_to long"

    def read(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        import gzip

        store, path = open_store(folder)
        names = [c.split()[0] for c in columns.split(", ")] + ["payload"] * payloads
        for batch in batches:
            for name in batch["file"]:
                rows, held = [], 0
                with store.open_input_stream(f"{path}/{name}", compression=None) as raw, gzip.GzipFile(fileobj=raw) as stream:
                    for headers, block in parse_records(stream):
                        if headers["warc-type"] == "warcinfo":
                            continue
                        http, _, payload = block.partition(b"\r\n\r\n")
                        digest = headers["warc-payload-digest"].removeprefix("sha1:")
                        revisit = headers["warc-type"] == "revisit"
                        if sha1_base32(block) != headers["warc-block-digest"].removeprefix("sha1:") or (
                            not revisit and sha1_base32(payload) != digest
                        ):
                            raise ValueError(f"damaged record {headers['warc-record-id']} in {name}")
                        own, refers = (re.sub(r"^<urn:record:|>$", "", headers.get(h, "")) for h in ("warc-record-id", "warc-refers-to"))
                        size = int(re.search(rb"Content-Length: (\d+)", http)[1])
                        row = (int(own) if own else None, headers["warc-target-uri"], headers["warc-type"], size, digest, int(refers) if refers else None)
                        rows.append((*row, None if revisit else payload) if payloads else row)
                        held += len(payload) * payloads
                        if len(rows) >= 5000 or held > 16 << 20:
                            yield pd.DataFrame(rows, columns=names, dtype=object)
                            rows, held = [], 0
                yield pd.DataFrame(rows, columns=names, dtype=object)

    dealt = files.select("file").repartition(max(1, files.count()), "file")
    return dealt.mapInPandas(read, columns + ", payload binary" * payloads)

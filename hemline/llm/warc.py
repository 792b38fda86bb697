"""Write web pages to WARC archives and read them back.

Output is byte-for-byte deterministic regardless of input partitioning: records are sorted by URL
into shards whose boundaries depend only on the data, and every header is derived from its page.
Each file is written to a temporary path and renamed once complete, so task retries are
idempotent. The manifest is written last, and readers only see the files it lists.

The archive directory must be on a file system that PyArrow can access from the executors.
"""

from __future__ import annotations

import hashlib
import io
import math
from bisect import bisect_left
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import count, groupby
from operator import itemgetter
from uuid import uuid4

import pyarrow as pa
from pyarrow.fs import FileSystem, FileType
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    col,
    concat_ws,
    length,
    lit,
    md5,
    pmod,
    sha1,
    sha2,
    struct,
    substring,
    to_json,
    unhex,
    when,
    xxhash64,
)
from pyspark.sql.pandas.types import from_arrow_schema

from hemline.llm import warc_records as records
from hemline.llm.frames import (
    materialize_lookup,
    collapse_hot_key_duplicates,
    text_or_empty,
)
from hemline.llm.warc_records import CorruptArchiveError
from hemline.sources.files import SUCCESS_MARKER, Location
from hemline.sources.workspace import materialize

MANIFEST = "manifest"

_SORTED_URL_CHARS = 200
_HEADER_BYTES = 500
_SAMPLES_PER_SHARD = 32
_READ_BATCH_BYTES = 8 << 20
# Up to this many duplicates of a row are shuffled and left for the write task to deduplicate.
_MAX_SHUFFLED_COPIES = 256
_MANIFEST_SCHEMA = pa.schema(
    [(name, pa.string()) for name in ("file", "sha256", "first_key", "last_key")]
    + [(name, pa.int64()) for name in ("shard", "n_pages", "n_bytes")]
)
_PAGE_SCHEMA = pa.schema(
    [(name, pa.int64()) for name in ("page_id", "payload_bytes", "refers_to")]
    + [(name, pa.string()) for name in ("payload_digest", "record_type", "url", "file")]
    + [("payload", pa.binary())]
)


@dataclass(frozen=True)
class ArchiveLayout:
    """Sharding, deduplication and compression settings for a WARC archive."""

    # Roll over to a new file before exceeding this compressed size. Each file has at least one page.
    max_file_bytes: int = 1 << 30
    # Uncompressed bytes per shard. By default, shard size and count both scale with the square root
    # of the input size: 32 MB shards for 1 GB of pages, and 10 GB shards for 100 TB.
    shard_bytes: int | None = None
    # Payloads smaller than this are always stored in full, even if they are duplicates.
    min_revisit_bytes: int = 0
    # Capture timestamp for all records, since the input pages have none.
    date: str = "1970-01-01T00:00:00Z"
    compression_level: int = 6


def write_warc(
    pages: DataFrame, archive_dir: str, layout: ArchiveLayout = ArchiveLayout()
) -> DataFrame:
    """Write ``pages`` (``page_id``, ``url``, ``html``) to ``archive_dir`` and return the manifest.

    Among pages with identical payloads, the one with the smallest ID (nulls last) is written as a
    response record and the rest as revisit records. Rows identical in all three columns are
    deduplicated, and other columns are ignored.

    A null or empty ``html`` becomes an empty payload, a missing URL becomes ``about:blank``, and a
    null ID is omitted. A page over the file size limit gets its own file. Empty input produces an
    empty manifest. A completed archive is never overwritten; rerunning completes an interrupted one.
    """
    spark = pages.sparkSession
    target = Location.of(spark, archive_dir)
    if (target / MANIFEST / SUCCESS_MARKER).exists():
        raise FileExistsError(f"{archive_dir} already holds an archive")

    payload = text_or_empty("html").cast("binary").alias("payload")
    pages = pages.select(col("page_id").cast("long"), "url", payload)
    pages = collapse_hot_key_duplicates(pages, "page_id", _MAX_SHUFFLED_COPIES).drop(
        "n_copies"
    )
    keyed_pages = pages.withColumns(
        {"key": _sort_key(), "payload_bytes": length("payload")}
    )
    content_hash = unhex(sha2("payload", 256))
    page_index = materialize(
        keyed_pages.withColumn("content", content_hash).drop("payload")
    )
    bounds = _range_bounds(page_index, layout)
    broadcast_bounds = spark.sparkContext.broadcast(bounds)
    uri = target.uri()

    @arrow_udf("int")
    def assign_shard(keys: pa.Array) -> pa.Array:
        shard_ids = [
            bisect_left(broadcast_bounds.value, key) for key in keys.to_pylist()
        ]
        return pa.array(shard_ids, pa.int32())

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for shard_id, rows in groupby(
            _deduplicate_sorted_rows(batches), itemgetter("shard")
        ):
            yield pa.RecordBatch.from_pylist(
                list(_write_shard(uri, shard_id, rows, layout)), _MANIFEST_SCHEMA
            )

    manifest = (
        keyed_pages.join(_find_revisits(page_index, layout), "key", "left")
        .withColumn("sha1", unhex(sha1("payload")))
        .withColumn("payload", when(col("original").isNull(), col("payload")))
        .withColumn("shard", assign_shard("key"))
        .repartitionById(len(bounds) + 1, "shard")
        .sortWithinPartitions("shard", "key")
        .mapInArrow(write_partition, from_arrow_schema(_MANIFEST_SCHEMA))
    )
    manifest.write.mode("append").json((target / MANIFEST).path)
    return read_manifest(spark, archive_dir)


def read_manifest(spark: SparkSession, archive_dir: str) -> DataFrame:
    """Return one row per file in a completed archive, with its size, checksum and key range."""
    manifest_dir = Location.of(spark, archive_dir) / MANIFEST
    if not (manifest_dir / SUCCESS_MARKER).exists():
        raise FileNotFoundError(f"{archive_dir} holds no finished archive")
    return (
        spark.read.schema(from_arrow_schema(_MANIFEST_SCHEMA))
        .json(manifest_dir.escaped().path)
        .distinct()
    )


def read_warc(spark: SparkSession, archive_dir: str) -> DataFrame:
    """Read an archive as one row per page, validating record lengths and digests.

    A revisit has a null ``payload`` but carries the size and digest of the page it ``refers_to``.
    """
    uri = Location.of(spark, archive_dir).uri()
    manifest = read_manifest(spark, archive_dir)

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for entry in batch.to_pylist():
                yield from _read_file(uri, entry)

    return manifest.repartition(manifest.count() or 1).mapInArrow(
        read_partition, from_arrow_schema(_PAGE_SCHEMA)
    )


def _sort_key() -> Column:
    """Build a sort key from the URL prefix, with a row hash as the tiebreaker."""
    row_json = to_json(struct("page_id", "url", xxhash64("payload").alias("payload")))
    return concat_ws(" ", substring("url", 1, _SORTED_URL_CHARS), md5(row_json))


def _range_bounds(page_index: DataFrame, layout: ArchiveLayout) -> list[str]:
    """Return the upper-bound keys that split the pages into shards of roughly equal size.

    Spark's range partitioner takes a different sample on every run. This samples deterministically
    by key hash, weighted by record size, which gives a fixed number of sampled keys per shard.
    """
    record_bytes = col("payload_bytes").cast("long") + _HEADER_BYTES
    total_bytes = page_index.agg(F.sum(record_bytes)).first()[0] or 0
    shard_bytes = layout.shard_bytes or math.isqrt(max(total_bytes, 1 << 20) << 20)
    sample_interval = max(1, shard_bytes // _SAMPLES_PER_SHARD)
    sample = page_index.where(
        pmod(xxhash64("key"), lit(sample_interval)) < record_bytes
    ).select("key", record_bytes)
    bounds, accumulated_bytes = [], 0
    for key, n_bytes in sorted(sample.distinct().collect()):
        accumulated_bytes += max(n_bytes, sample_interval)
        if accumulated_bytes >= shard_bytes:
            bounds.append(key)
            accumulated_bytes = 0
    return bounds


def _find_revisits(page_index: DataFrame, layout: ArchiveLayout) -> DataFrame:
    """Map the ``key`` of each page with a duplicate payload to the ``original`` that stores it."""
    eligible = page_index.where(col("payload_bytes") >= layout.min_revisit_bytes)
    canonical_page = F.min(
        struct(col("page_id").isNull().alias("no_id"), "page_id", "key", "url")
    )
    row_size = length(to_json("original"))
    originals = eligible.groupBy("content").agg(
        canonical_page.alias("original"), F.count("*").alias("n")
    )
    revisits = eligible.join(
        materialize_lookup(originals.where("n > 1"), row_size), "content"
    )
    revisits = (
        revisits.where("key != original.key").select("key", "original").distinct()
    )
    return materialize_lookup(revisits, row_size + length("key"))


def _deduplicate_sorted_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
    chunks = (chunk for batch in batches for chunk in pa.table(batch).to_batches(256))
    rows = (row for chunk in chunks for row in chunk.to_pylist())
    return (next(group) for _, group in groupby(rows, itemgetter("key")))


def _write_shard(
    uri: str, shard_id: int, pages: Iterator[dict], layout: ArchiveLayout
) -> Iterator:
    """Write a shard to one or more files and yield a manifest entry for each."""

    def compress(record: bytes) -> bytes:
        return records.gzip_member(record, layout.compression_level)

    fs, archive_dir = FileSystem.from_uri(uri)
    fs.create_dir(archive_dir)
    members = (
        (page["key"], compress(records.page_record(page, layout.date)))
        for page in pages
    )
    key, member = next(members)
    for file_index in count():
        if key is None:
            return
        stem = f"pages-{shard_id:06d}-{file_index:04d}"
        temp_path = f"{archive_dir}/.{stem}.{uuid4().hex}.tmp"
        warcinfo = compress(records.info_record(f"{stem} {key}", layout.date))
        checksum = hashlib.sha256(warcinfo)
        first_key = key
        n_bytes = len(warcinfo)
        n_pages = 0
        with fs.open_output_stream(
            temp_path, compression=None, buffer_size=1 << 20
        ) as stream:
            stream.write(warcinfo)
            while key is not None and (
                not n_pages or n_bytes + len(member) <= layout.max_file_bytes
            ):
                stream.write(member)
                checksum.update(member)
                last_key, n_bytes, n_pages = key, n_bytes + len(member), n_pages + 1
                key, member = next(members, (None, None))

        # File names include the checksum, so an existing file is identical output from an earlier attempt.
        file_name = f"{stem}-{checksum.hexdigest()[:16]}.warc.gz"
        if fs.get_file_info(f"{archive_dir}/{file_name}").type == FileType.NotFound:
            fs.move(temp_path, f"{archive_dir}/{file_name}")
        else:
            fs.delete_file(temp_path)
        entry = (
            file_name,
            checksum.hexdigest(),
            first_key,
            last_key,
            shard_id,
            n_pages,
            n_bytes,
        )
        yield dict(zip(_MANIFEST_SCHEMA.names, entry))


def _read_file(uri: str, entry: dict) -> Iterator[pa.RecordBatch]:
    fs, archive_dir = FileSystem.from_uri(uri)
    rows, buffered_bytes, n_pages = [], 0, 0
    with fs.open_input_stream(
        f"{archive_dir}/{entry['file']}", compression="gzip"
    ) as stream:
        for headers, block in records.read_records(io.BufferedReader(stream, 1 << 20)):
            if headers["WARC-Type"] != "warcinfo":
                rows.append(_page_row(headers, block) | {"file": entry["file"]})
                buffered_bytes, n_pages = (
                    buffered_bytes + _HEADER_BYTES + len(block),
                    n_pages + 1,
                )
            if buffered_bytes >= _READ_BATCH_BYTES:
                yield pa.RecordBatch.from_pylist(rows, _PAGE_SCHEMA)
                rows, buffered_bytes = [], 0
    if n_pages != entry["n_pages"]:
        raise CorruptArchiveError(
            f"{entry['file']} has {n_pages} of its {entry['n_pages']} pages"
        )
    yield pa.RecordBatch.from_pylist(rows, _PAGE_SCHEMA)


def _page_row(headers: dict[str, str], block: bytes) -> dict:
    content_length, payload = records.split_http(block)
    digest = headers["WARC-Payload-Digest"]
    is_response = headers["WARC-Type"] == "response"
    if is_response and digest != records.digest_field(hashlib.sha1(payload).digest()):
        raise CorruptArchiveError(
            f"the payload of {headers['WARC-Record-ID']} has another digest"
        )
    id_headers = {"page_id": records.PAGE_ID, "refers_to": records.REFERS_TO_PAGE_ID}
    return {
        column: int(headers[name])
        for column, name in id_headers.items()
        if name in headers
    } | {
        "payload_bytes": content_length,
        "payload_digest": digest.removeprefix("sha1:"),
        "record_type": headers["WARC-Type"],
        "url": headers["WARC-Target-URI"],
        "payload": payload if is_response else None,
    }

"""Tests for WARC round trips, deterministic output and corruption detection."""

import gzip
import hashlib
import random
from base64 import b32encode
from pathlib import Path

import pytest

from hemline.llm.queries import warc_round_trip
from hemline.llm.warc import ArchiveLayout, read_manifest, read_warc, write_warc
from hemline.sources.workspace import materialize
from tests.llm.support import generate_text, add_conflicting_columns
from tests.support import (
    assert_same_rows,
    frame,
    collect_rows,
    shuffled_rows,
    run_statement,
)

SMALL_FILE_LAYOUT = ArchiveLayout(max_file_bytes=8_000, shard_bytes=60_000)

RNG = random.Random(5)
PAGES = [
    (n, f"https://{RNG.choice('abc')}.example/{n}", generate_text(RNG, 100))
    for n in range(10, 160)
]
PAGES += [(n, "https://hot.example/", "<p>same</p>") for n in range(200, 260)]
# Synthetic edge cases: missing values, header injection in the URL, a WARC record in the payload.
PAGES += [
    (1, None, None),
    (2, "", ""),
    (
        3,
        "https://a.example/é x\r\nWARC-Type: forged",
        "\r\n\r\nWARC/1.1\r\nContent-Length: 1\0😀",
    ),
    (4, "https://a.example/long", generate_text(RNG, 50_000)),
    (None, "https://a.example/no-id", "<p>same</p>"),
]


def pages(spark, rows):
    records = (dict(zip(("page_id", "url", "html"), row)) for row in rows)
    return frame(spark, "page_id long, url string, html string", records)


def read_files(directory):
    return {
        path.name: path.read_bytes()
        for path in Path(directory).iterdir()
        if path.is_file()
    }


@pytest.fixture(scope="module")
def archive(spark, tmp_path_factory):
    archive_dir = str(tmp_path_factory.mktemp("archive") / "with space")
    pages_df = add_conflicting_columns(
        pages(spark, PAGES + PAGES[:5]), "key", "shard", "payload", "original"
    )
    write_warc(pages_df, archive_dir, SMALL_FILE_LAYOUT)
    return archive_dir


def test_round_trip_returns_each_page_once(spark, archive):
    actual = collect_rows(read_warc(spark, archive).drop("url", "file"))
    first_id_by_payload, expected = {}, []
    for page_id, _, html in PAGES:
        payload = (html or "").encode()
        original_id = first_id_by_payload.setdefault(payload, page_id)
        expected.append(
            {
                "page_id": page_id,
                "payload_bytes": len(payload),
                "refers_to": None if original_id == page_id else original_id,
                "payload_digest": b32encode(hashlib.sha1(payload).digest()).decode(),
                "record_type": "response" if original_id == page_id else "revisit",
                "payload": payload if original_id == page_id else None,
            }
        )
    assert_same_rows(actual, expected)


def test_repeated_pages_are_deduplicated_before_shuffle(spark, archive, tmp_path):
    skewed_df = materialize(pages(spark, PAGES + [PAGES[0], PAGES[-1]] * 3000))
    with shuffled_rows(spark) as stages:
        write_warc(skewed_df, str(tmp_path), SMALL_FILE_LAYOUT)
    assert max(map(max, stages.values())) < 1000
    actual_df, expected_df = (
        read_warc(spark, path).drop("file") for path in (str(tmp_path), archive)
    )
    assert_same_rows(collect_rows(actual_df), collect_rows(expected_df))


def test_files_hold_sorted_key_ranges_and_roll_over_by_compressed_size(spark, archive):
    manifest = collect_rows(read_manifest(spark, archive).orderBy("file"))
    files = read_files(archive)
    assert [entry["file"] for entry in manifest] == sorted(files)
    assert len(manifest) > 2 * len({entry["shard"] for entry in manifest}) > 4
    keys = [entry[bound] for entry in manifest for bound in ("first_key", "last_key")]
    assert keys == sorted(keys)
    for entry in manifest:
        content = files[entry["file"]]
        assert len(content) == entry["n_bytes"]
        assert hashlib.sha256(content).hexdigest() == entry["sha256"]
        assert len(content) <= SMALL_FILE_LAYOUT.max_file_bytes or entry["n_pages"] == 1
        assert gzip.decompress(content).startswith(
            b"WARC/1.1\r\nWARC-Type: warcinfo\r\n"
        )
        assert b"\nWARC-Type: forged" not in gzip.decompress(content)


def test_output_is_identical_after_reordered_input_and_partial_write(
    spark, archive, tmp_path
):
    expected = read_files(archive)
    first_file = min(expected)
    (tmp_path / first_file).write_bytes(expected[first_file])
    with pytest.raises(FileNotFoundError):
        read_warc(spark, str(tmp_path))
    write_warc(
        pages(spark, PAGES[::-1]).repartition(5), str(tmp_path), SMALL_FILE_LAYOUT
    )
    assert read_files(tmp_path) == expected
    with pytest.raises(FileExistsError):
        write_warc(pages(spark, []), str(tmp_path))


def test_short_payloads_skip_deduplication_and_corruption_is_detected(spark, tmp_path):
    rows = [(1, "u", "tiny"), (2, "u", "tiny"), (3, "u", "longer"), (4, "u", "longer")]
    layout = ArchiveLayout(min_revisit_bytes=5)
    (entry,) = collect_rows(write_warc(pages(spark, rows), str(tmp_path), layout))
    actual = collect_rows(read_warc(spark, str(tmp_path)).orderBy("page_id"))
    assert [row["refers_to"] for row in actual] == [None, None, None, 3]

    # Simulate payload corruption.
    path = tmp_path / entry["file"]
    path.write_bytes(
        gzip.compress(gzip.decompress(path.read_bytes()).replace(b"tiny", b"tidy"))
    )
    with pytest.raises(Exception, match="cut short or altered"):
        read_warc(spark, str(tmp_path)).collect()


def test_empty_input_writes_empty_archive(spark, tmp_path):
    assert write_warc(pages(spark, []), str(tmp_path)).isEmpty()
    assert read_warc(spark, str(tmp_path)).isEmpty()


def test_round_trip_matches_reference_sql(spark, small_dir, output_dir):
    actual = collect_rows(warc_round_trip(spark, small_dir, output_dir))
    assert_same_rows(actual, run_statement(small_dir, "warc_round_trip"))

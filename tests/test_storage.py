"""Tests that stored tables stay readable and free of duplicates after failed or retried writes."""

from datetime import date
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, raise_error

from hemline.sources.datasets import Dataset, DatedDataset, build_range_filter
from hemline.sources.files import Location, ManagedFolder
from hemline.sources.keyed_log import KeyedLog
from hemline.sources.merged import MergedTable
from hemline.sources.workspace import (
    run_concurrently,
    materialize,
    release,
    get_shared_folder,
    materialize_result,
)
from tests.support import frame

MONDAY = date(2026, 2, 2)
TUESDAY = date(2026, 2, 3)


@pytest.fixture
def location(spark, tmp_path):
    return Location.of(spark, tmp_path / "table")


def make_dated_df(spark, *rows):
    return frame(
        spark, "n int, calc_date date", [{"n": n, "calc_date": day} for n, day in rows]
    )


def counts(spark, **values):
    return frame(
        spark, "key string, n bigint", [{"key": k, "n": n} for k, n in values.items()]
    )


def inject_write_failure(rows):
    """Return a copy of ``rows`` that raises an error partway through a write."""
    return rows.repartition(2).withColumn("n", coalesce(raise_error("stopped"), "n"))


def content(rows):
    return sorted(map(tuple, rows.collect()))


def add_up(rows):
    return rows.groupBy("key").agg(F.sum("n").alias("n"))


@pytest.mark.parametrize("file_format", ["parquet", "csv"])
def test_replace_dates_preserves_other_partitions(spark, location, file_format):
    dataset = DatedDataset(location, file_format)
    df = make_dated_df(spark, (1, MONDAY), (2, TUESDAY))
    dataset.replace_dates(df, [MONDAY, TUESDAY])
    dataset.replace_dates(make_dated_df(spark, (8, MONDAY), (3, TUESDAY)), [TUESDAY])
    assert content(dataset.read(df.schema)) == [(1, MONDAY), (3, TUESDAY)]


def test_replace_dates_with_no_rows_commits_empty_partition(spark, location):
    dataset = DatedDataset(location)
    df = make_dated_df(spark, (1, MONDAY), (2, TUESDAY))
    dataset.replace_dates(df, [MONDAY, TUESDAY])
    dataset.replace_dates(make_dated_df(spark), [TUESDAY])
    assert dataset.dates() == [MONDAY, TUESDAY]
    assert content(dataset.read(df.schema)) == [(1, MONDAY)]


def test_failed_write_preserves_existing_partitions_and_commits_no_new_ones(
    spark, location
):
    dataset = DatedDataset(location)
    df = make_dated_df(spark, (1, MONDAY), (2, TUESDAY))
    dataset.replace_dates(df, [MONDAY])
    with pytest.raises(Exception, match="stopped"):
        dataset.replace_dates(inject_write_failure(df), [MONDAY, TUESDAY])
    with pytest.raises(Exception, match="stopped"):
        dataset.on(TUESDAY).replace(inject_write_failure(df.select("n")))
    assert content(dataset.read(df.schema)) == [(1, MONDAY)]
    assert dataset.missing_dates(df.select("calc_date")) == [TUESDAY]


def test_append_new_skips_existing_keys(spark, location):
    dataset = Dataset(location)
    for df in (counts(spark, a=1, b=2), counts(spark, b=5, c=3), counts(spark)):
        dataset.append_new(df, ["key"], build_range_filter(df, "key"))
    assert content(dataset.read(df.schema)) == [("a", 1), ("b", 2), ("c", 3)]


def test_merged_table_merges_and_compacts_batches(spark, location):
    table = MergedTable(location, counts(spark).schema, add_up, max_batches=2)
    assert content(table.read()) == []
    for n in range(1, 6):
        table.add(counts(spark, a=1, **{f"k{n}": n}))
        assert content(table.read()) == [
            ("a", n),
            *((f"k{k}", k) for k in range(1, n + 1)),
        ]
    superseded = [Path(path).name for path in table.superseded()]
    assert [name.rpartition("-")[2] for name in superseded] == [
        "table",
        "batch",
        "batch",
    ]
    assert not any(
        name in path for path in table.read().inputFiles() for name in superseded
    )


def test_merged_table_deletes_only_superseded_versions_from_current_run(
    spark, location
):
    batch = counts(spark, a=1)
    MergedTable(location, batch.schema, add_up).add(batch)
    table = MergedTable(location, batch.schema, add_up, max_batches=0)
    for _ in range(4):
        table.add(batch)
    versions = sorted(
        int(path.name.split("-")[1]) for path in Path(location.path).iterdir()
    )
    assert versions == [0, 3, 4]
    assert content(table.read()) == [("a", 5)]


@pytest.mark.parametrize("max_batches", [0, 5])
def test_merged_table_add_is_atomic_and_idempotent(spark, location, max_batches):
    batch = counts(spark, a=1)
    table = MergedTable(location, batch.schema, add_up, max_batches)
    table.add(batch, version=0)
    with pytest.raises(Exception, match="stopped"):
        table.add(inject_write_failure(batch), version=1)
    assert content(table.read()) == [("a", 1)]
    table.add(batch, version=1)
    table.add(batch, version=1)
    assert content(table.read()) == [("a", 2)]
    with pytest.raises(ValueError, match="ahead of 0"):
        table.add(batch, version=0)


def test_keyed_log_deduplicates_and_compacts_across_restarts(spark, location):
    def open_log():
        return KeyedLog(location, spark.range(0).schema, key="id", order="id", fan_in=3)

    log = open_log()
    for n in range(20):
        log = open_log() if n == 4 else log
        log.append_new(spark.range(n, n + 3))
    assert content(log.read()) == [(n,) for n in range(22)]
    # 20 is 202 in base 3 (the fan-in), so 20 appends compact to 2 + 0 + 2 directories.
    assert len({Path(file).parent for file in log.read().inputFiles()}) == 4
    # Only the superseded directories from the first run still need cleanup.
    assert [Path(path).name[-1] for path in log.superseded()] == ["3", "4"]


def test_failed_or_empty_append_adds_no_rows(spark, location):
    df = counts(spark, a=1)
    log = KeyedLog(location, df.schema, key="key", order="key")
    log.append_new(counts(spark))
    with pytest.raises(Exception, match="stopped"):
        log.append_new(inject_write_failure(df))
    assert content(log.read()) == []
    log.append_new(df)
    assert content(log.read()) == [("a", 1)]


def test_materialize_writes_to_shared_folder(spark):
    df = materialize(counts(spark, a=1))
    assert content(df) == [("a", 1)]
    assert all(
        get_shared_folder(spark).path.removeprefix("file:") in f
        for f in df.inputFiles()
    )


def test_intermediate_tables_are_deleted_after_result_is_materialized(spark, location):
    def exists(files):
        return Location(spark, files[0]).exists()

    source_df = materialize(counts(spark, a=1))
    intermediate_files = []

    def compute():
        df = run_concurrently(
            spark, {"step": lambda: materialize(source_df.union(source_df))}
        )["step"]
        intermediate_files.extend(df.inputFiles())
        return add_up(df)

    result_df = materialize_result(compute)
    external_df = Dataset(location).replace(source_df)
    assert content(result_df) == [("a", 2)]
    assert exists(source_df.inputFiles()) and not exists(intermediate_files)
    release(result_df, external_df)
    assert exists(external_df.inputFiles()) and not exists(result_df.inputFiles())


def test_shared_folder_must_be_configured_on_cluster():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_folder(SimpleNamespace(conf={}, sparkContext=context))


def test_managed_folder_rejects_existing_directory(spark, tmp_path):
    with pytest.raises(FileExistsError):
        ManagedFolder(Location.of(spark, tmp_path))


def test_run_concurrently_propagates_exceptions(spark):
    assert run_concurrently(spark, {"a": lambda: 1, "b": spark.range(2).count}) == {
        "a": 1,
        "b": 2,
    }
    with pytest.raises(ZeroDivisionError):
        run_concurrently(spark, {"a": lambda: 1, "b": lambda: 1 / 0})

"""Tests that uploads are published atomically, so shops always read a complete release."""

import json
from pathlib import Path

import pytest
from pyspark.sql.functions import col, lit, raise_error, when

from hemline.cli import main
from hemline.plans.outputs import Outputs
from hemline.plans.uploads import publish_upload_feed, refresh_upload_feed
from hemline.sources.datasets import Dataset
from hemline.sources.files import Location
from hemline.sources.releases import ReleasedBundle, ReleaseError
from tests.support import change, only, make_product, collect_rows


@pytest.fixture(params=["parquet", "csv"])
def bundle(spark, tmp_path, request):
    return ReleasedBundle(Location.of(spark, tmp_path / "up load"), request.param)


def publish(bundle, version, stop_in=None):
    """Publish two datasets containing ``version``, failing a task in the one named ``stop_in``."""

    def write_datasets(target):
        datasets = {}
        for name in ("first", "second"):
            should_fail = (col("id") == 3) & lit(name == stop_in)
            value = (
                when(should_fail, raise_error("stopped"))
                .otherwise(version)
                .alias("version")
            )
            df = bundle.location.spark.range(4, numPartitions=4).select(value)
            datasets[name] = Dataset(target / name, bundle.file_format).replace(df)
        return datasets

    return bundle.publish(f"v{version}", write_datasets)


def collect_versions(datasets):
    return [row["version"] for df in datasets.values() for row in collect_rows(df)]


@pytest.mark.parametrize("stop_in", ["first", "second"])
def test_failed_write_preserves_previous_release(bundle, stop_in):
    publish(bundle, 1)
    for _ in range(2):
        with pytest.raises(Exception, match="stopped"):
            publish(bundle, 2, stop_in)
        assert collect_versions(bundle.read()) == [1] * 8
    assert publish(bundle, 3).number == 2
    assert collect_versions(bundle.read()) == [3] * 8


def test_interrupted_manifest_write_does_not_switch_release(bundle, monkeypatch):
    publish(bundle, 1)
    original_write_text = Location.write_text

    def fail_after_partial_write(location, text):
        original_write_text(location, text[:20])
        raise InterruptedError

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(Location, "write_text", fail_after_partial_write)
        publish(bundle, 2)
    assert collect_versions(bundle.read()) == [1] * 8


def test_previous_release_stays_readable_and_two_versions_are_retained(bundle):
    publish(bundle, 1)
    v1_datasets = bundle.read()
    publish(bundle, 2)
    assert collect_versions(v1_datasets) == [1] * 8
    publish(bundle, 3)
    assert {x.name for x in Path(bundle.location.path).iterdir()} == {
        "_releases",
        "blue",
        "green",
    }
    with pytest.raises(ReleaseError, match="release 1 has been written over"):
        bundle.read(bundle.latest(3)[-1])


def test_rollback_requires_intact_previous_release(bundle):
    with pytest.raises(ReleaseError, match="nothing has been released"):
        bundle.read()
    publish(bundle, 1)
    with pytest.raises(ReleaseError, match="no earlier release"):
        bundle.roll_back()
    publish(bundle, 2)
    assert (bundle.roll_back().label, collect_versions(bundle.read())) == (
        "v1",
        [1] * 8,
    )
    with pytest.raises(Exception, match="stopped"):
        publish(bundle, 3, stop_in="second")
    with pytest.raises(ReleaseError, match="written over"):
        bundle.roll_back()
    assert collect_versions(bundle.read()) == [1] * 8


def test_publish_fails_on_unwritten_dataset_or_concurrent_publish(spark, bundle):
    with pytest.raises(ReleaseError, match="not completely written: first"):
        bundle.publish("v0", lambda target: {"first": spark.range(1)})

    def simulate_concurrent_publish(target):
        publish(bundle, 1)
        return {}

    with pytest.raises(FileExistsError):
        bundle.publish("v0", simulate_concurrent_publish)
    assert bundle.live().label == "v1"


def test_refresh_reports_changes_and_can_be_rolled_back(
    spark, inputs, output_dir, capsys
):
    def read_live_skus():
        manifest = json.loads(
            max(Path(output_dir, "upload", "_releases").glob("r*")).read_text()
        )
        df = spark.read.parquet(f"{output_dir}/upload/{manifest['side']}/all")
        return sorted(row["sku"] for row in collect_rows(df))

    changes = [change(1, "09:00", "delete"), change(2, "09:00", sku="c")]
    data_dir = inputs(
        products=[make_product(), make_product(sku="b")], product_changes=changes
    )
    publish_upload_feed(spark, data_dir, output_dir)
    diff_df = refresh_upload_feed(spark, data_dir, output_dir).filter(
        "price_list = 'new_pb_im'"
    )
    actual = {
        row["sku"]: (row["old_price"], row["new_price"])
        for row in collect_rows(diff_df)
    }
    assert actual == {"a": (167, None), "c": (None, 167)}
    assert read_live_skus() == ["b", "c"]

    assert main(["upload", "--output", output_dir, "--roll-back"]) == 0
    assert "release 3 of 2026-02-03: 2 rows" in capsys.readouterr().out
    assert read_live_skus() == ["a", "b"]
    assert only(
        Outputs.at(spark, output_dir).upload.read()["resellers"].filter("sku = 'a'")
    )
    assert main(["upload", "--output", f"{output_dir}/elsewhere"]) == 2

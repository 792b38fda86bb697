"""Tests for the weekly run and its CLI: published outputs and failure recovery."""

from datetime import date
from pathlib import Path

import pytest

from hemline import DEFAULT_RULES, Tables
from hemline.cli import main
from hemline.plans.outputs import Outputs
from hemline.plans.weekly import run_weekly
from hemline.schemas import SCHEMAS, SchemaError
from hemline.settings import apply_settings
from hemline.sources.datasets import Dataset
from hemline.statements import build_statement
from tests.support import (
    append_parquet_file,
    make_carryover,
    only,
    make_product,
    run_duckdb_query,
    collect_rows,
    write_csv,
)

# Maps each report to the SQL statement whose result it should match, to two decimal places.
REPORTS = {
    ("summary", "all"): "price_catalog",
    ("summary", "new"): "price_new_season",
    ("summary", "current"): "price_current_season",
    ("summary", "last"): "price_last_season",
    ("summary", "old"): "price_old_seasons",
    ("summary", "carryover"): "price_carryover",
    ("summary", "resellers"): "price_resellers",
    ("upload", "all"): "price_catalog",
    ("upload", "resellers"): "price_resellers",
}


class SimulatedFailure(Exception):
    pass


@pytest.fixture
def writes(monkeypatch):
    """Record written dataset paths, raising ``SimulatedFailure`` if a path contains ``stop_at``."""

    class WriteLog(list):
        stop_at = None

    write_log = WriteLog()
    original_replace = Dataset.replace

    def record_and_replace(dataset, *args, **kwargs):
        if write_log.stop_at and write_log.stop_at in dataset.location.path:
            raise SimulatedFailure
        write_log.append(dataset.location.path)
        return original_replace(dataset, *args, **kwargs)

    monkeypatch.setattr(Dataset, "replace", record_and_replace)
    return write_log


@pytest.fixture(scope="module")
def published(spark, awkward_dir, tmp_path_factory):
    outputs = Outputs.at(
        spark, str(tmp_path_factory.mktemp("run")), report_format="csv"
    )
    return run_weekly(Tables(spark, awkward_dir), outputs, DEFAULT_RULES)


def run_statement_rounded(data_dir, name):
    schema_rows = run_duckdb_query(data_dir, f"DESCRIBE {build_statement(name)}")
    columns = [
        (
            f"round({col_name} * 100) / 100 AS {col_name}"
            if col_type == "DOUBLE"
            else col_name
        )
        for col_name, col_type in (
            (row["column_name"], row["column_type"]) for row in schema_rows
        )
    ]
    return run_duckdb_query(
        data_dir, f"SELECT {', '.join(columns)} FROM ({build_statement(name)})"
    )


def test_detail_reports_include_input_and_derived_columns(published):
    def get_columns(name):
        return set(published.datasets["detail", name].columns)

    assert get_columns("new") >= {
        *SCHEMAS["products"].names,
        "ideal_tm",
        "tm_margin_week",
        "new_tm",
    }
    assert get_columns("old") >= {
        *SCHEMAS["products"].names,
        "protected",
        "calculated_tm",
        "new_tm",
    }
    assert get_columns("carryover") >= {
        *SCHEMAS["carryover"].names,
        "sales_velocity",
        "new_tm",
    }
    assert get_columns("resellers") >= {
        "row_",
        "jp_ab",
        "hk_ab_tgm_cap",
        "lnbx_new",
        "us_ab_disc",
    }


def test_run_reports_sku_counts_per_cohort(published, awkward_dir):
    expected = run_duckdb_query(awkward_dir, build_statement("cohort_sku_counts"))
    assert published.sku_counts == {row["cohort"]: row["n_skus"] for row in expected}


def test_missing_input_column_fails_before_writing(spark, small_dir, output_dir):
    tables = Tables(spark, small_dir)
    invalid_tables = Tables(
        spark, tables, variable_costs=tables["variable_costs"].drop("total")
    )
    with pytest.raises(SchemaError, match="total is missing"):
        run_weekly(invalid_tables, Outputs.at(spark, output_dir), DEFAULT_RULES)
    assert not Path(output_dir).exists()


def test_csv_type_mismatch_fails_before_writing(spark, small_dir, tmp_path, output_dir):
    row = dict.fromkeys(SCHEMAS["products"].names) | make_product(pb_im="tbc")
    write_csv(tmp_path / "products.csv", [row])
    other_dfs = {
        name: Tables(spark, small_dir)[name] for name in SCHEMAS.keys() - {"products"}
    }
    with pytest.raises(SchemaError, match="products: .*pb_im is not a double: tbc"):
        run_weekly(
            Tables(spark, tmp_path, **other_dfs),
            Outputs.at(spark, output_dir),
            DEFAULT_RULES,
        )
    assert not Path(output_dir).exists()


def test_failed_run_resumes_unless_inputs_changed(spark, inputs, output_dir, writes):
    data_dir = inputs(products=[make_product(sku="a")])
    upload = Outputs.at(spark, output_dir).upload

    def run(stop_at):
        writes.clear()
        writes.stop_at = stop_at
        return run_weekly(
            Tables(spark, data_dir), Outputs.at(spark, output_dir), DEFAULT_RULES
        )

    with pytest.raises(SimulatedFailure):
        run(stop_at="summary/old")
    assert not Path(output_dir, "upload").exists()

    append_parquet_file(data_dir, "products", [make_product(sku="b")])
    with pytest.raises(SimulatedFailure):
        run(stop_at="upload/blue/resellers")
    assert len(writes) == 21
    assert upload.live() is None

    result = run(stop_at=None)
    assert writes == [f"{output_dir}/upload/blue/resellers"]
    assert (upload.live().label, list(upload.read())) == (
        "2026-02-03",
        ["all", "resellers"],
    )
    nonzero_counts = {
        tuple(row.values())
        for row in collect_rows(result.row_counts(spark))
        if row["n_rows"]
    }
    assert {n_rows for _, _, n_rows in nonzero_counts} == {2}
    assert len(nonzero_counts) == 8


def test_next_run_extends_archive_and_replaces_upload(spark, inputs, output_dir):
    history = [{"sku": "gone", "calc_date": date(2026, 1, 27), "pb_im_arc": 5.0}]
    slow_mover = make_carryover(sku="slow", sold_lm=0)
    week1_dir = inputs(
        carryover=[slow_mover],
        products=[make_product(sku="sold out")],
        price_archive=history,
    )
    options = ["--output", output_dir, "--run-date", "2026-02-03", "--preview"]
    assert main(["run", "--input", week1_dir, *options]) == 0

    # The feed still shows 200, but the price ratchet marks down from the archived price of 167.
    settings = {
        "calendar": {"run_date": date(2026, 2, 10)},
        "optional": {"price_ratchet": True},
    }
    rules = apply_settings(DEFAULT_RULES, settings)
    run_weekly(
        Tables(spark, inputs(carryover=[slow_mover])),
        Outputs.at(spark, output_dir),
        rules,
    )

    archive_rows = collect_rows(spark.read.parquet(f"{output_dir}/archive/prices"))
    assert sorted(
        (row["calc_date"].day, row["sku"], row["pb_im_arc"]) for row in archive_rows
    ) == [
        (3, "slow", 167),
        (3, "sold out", 167),
        (10, "slow", 143),
        (27, "gone", 5),
    ]
    assert spark.read.parquet(f"{output_dir}/summary/all").count() == 3
    assert only(Outputs.at(spark, output_dir).upload.read()["all"])["sku"] == "slow"

    archive_args = ["--table", "price_archive", f"{output_dir}/archive/prices"]
    job_args = ["job", "price_history_intervals", "--input", week1_dir, *archive_args]
    assert main([*job_args, "--output", output_dir]) == 0
    assert (
        spark.read.parquet(f"{output_dir}/results/price_history_intervals").count() == 4
    )


def test_cli_runs_job_with_calendar_overrides(spark, inputs, output_dir):
    calendar_args = (
        "--run-date 2026-08-04 --new-season AW26:2026-11-01 --current-season SS26:2026-10-01 "
        "--last-season AW25 --future-season SS27"
    )
    options = [
        "--input",
        inputs(products=[make_product()]),
        "--output",
        output_dir,
        *calendar_args.split(),
    ]
    assert main(["job", "channel_prices", *options]) == 0
    row = only(spark.read.parquet(f"{output_dir}/results/channel_prices"))
    assert (row["cohort"], row["new_pb_im"]) == ("last", 154)


def test_cli_sets_and_validates_job_parameters(spark, small_dir, output_dir, capsys):
    options = [
        "job",
        "rolling_stock_cover",
        "--input",
        small_dir,
        "--output",
        output_dir,
    ]
    assert main([*options, "--set", "n_runs=2"]) == 0
    result_df = spark.read.parquet(f"{output_dir}/results/rolling_stock_cover")
    assert result_df.select("calc_date").distinct().count() == 2
    assert main([*options, "--set", "weeks=2"]) == 2
    assert "has no parameter weeks" in capsys.readouterr().err


def test_cli_reports_missing_inputs(spark, tmp_path, capsys):
    assert main(["job", "price_catalog", "--input", str(tmp_path)]) == 2
    assert "no products.parquet or products.csv" in capsys.readouterr().err


def test_cli_lists_jobs(capsys):
    assert main(["jobs"]) == 0
    assert "price_catalog " in capsys.readouterr().out

"""Test helpers for building small input tables and comparing results regardless of row order."""

import csv
import io
import json
import math
import re
from collections import Counter, defaultdict
from collections.abc import Callable, Iterable, Iterator, Mapping
from contextlib import contextmanager, redirect_stdout
from datetime import UTC, datetime
from pathlib import Path
from tempfile import TemporaryDirectory

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from hemline.schemas import SCHEMAS
from hemline.statements import build_statement

# A typical article: 20% sell-through at a 50% margin.
_ARTICLE_DEFAULTS = {
    "sku": "a",
    "brand": "Quenlow",
    "season_group": "3. Seasonal",
    "publishing_date": "2025-10-01",
    "available_qty": 8,
    "eur_cost_price": 100.0,
    "net_whs_value": -200.0,
    "pb_row1": 300.0,
    "pb_im": 200.0,
}


def make_product(**overrides) -> dict:
    return {
        **_ARTICLE_DEFAULTS,
        "season": "AW25",
        "subcat": "Bags",
        "subcat_merch": "Leather",
        **overrides,
    }


def make_carryover(**overrides) -> dict:
    defaults = {
        "season": "CO",
        "co_status": "Existing CO",
        "avg_ops_date": "2026-01-20",
    }
    return {**_ARTICLE_DEFAULTS, **defaults, **overrides}


def at(timestamp: str) -> datetime:
    return datetime.fromisoformat(timestamp).replace(tzinfo=UTC)


def move(move_id: int, kind: str, timestamp: str, **overrides) -> dict:
    defaults = {
        "sku": "a",
        "channel": "IM",
        "qty": 1,
        "unit_price": 200.0,
        "booked_at": at(timestamp),
    }
    return {
        "move_id": move_id,
        "kind": kind,
        "moved_at": at(timestamp),
        **defaults,
        **overrides,
    }


def change(change_id: int, time: str, op: str = "upsert", **overrides) -> dict:
    row = make_product(**overrides) if op == "upsert" else {"sku": "a", **overrides}
    return {
        "change_id": change_id,
        "changed_at": at(f"2026-02-03 {time}"),
        "op": op,
        **row,
    }


def append_parquet_file(data_dir: str | Path, table: str, rows: Iterable[dict]) -> None:
    """Append one Parquet file to an input table to simulate an incoming batch."""
    table_dir = Path(data_dir) / f"{table}.parquet"
    table_dir.mkdir(parents=True, exist_ok=True)
    arrow_table = pa.Table.from_pylist(
        list(rows), schema=to_arrow_schema(SCHEMAS[table])
    )
    pq.write_table(
        arrow_table, table_dir / f"part-{len(list(table_dir.iterdir())):04d}.parquet"
    )


def write_tables(data_dir: Path, **tables: Iterable[dict]) -> str:
    for name in SCHEMAS:
        append_parquet_file(data_dir, name, tables.pop(name, []))
    assert not tables, f"unknown tables {list(tables)}"
    return str(data_dir)


def write_csv(path: Path, rows: list[dict]) -> None:
    """Write rows as CSV with a byte-order mark and CRLF line endings, like a spreadsheet export."""
    with path.open("w", newline="", encoding="utf-8-sig") as file:
        writer = csv.DictWriter(file, rows[0])
        writer.writeheader()
        writer.writerows(rows)


def frame(
    spark: SparkSession, schema: str | StructType, rows: Iterable[dict]
) -> DataFrame:
    schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    return spark.createDataFrame(
        pa.Table.from_pylist(list(rows), schema=to_arrow_schema(schema))
    )


def get_query_plan(df: DataFrame, mode: str = "formatted") -> str:
    with redirect_stdout(io.StringIO()) as buffer:
        df.explain(mode)
    return buffer.getvalue()


@contextmanager
def _capture_event_log(
    spark: SparkSession, read_line: Callable[[str], None]
) -> Iterator[None]:
    """Capture the Spark event log for the block, then call ``read_line`` on each line."""
    context, jvm = spark._jsc.sc(), spark._jvm
    conf = context.getConf().set("spark.eventLog.compress", "false")
    conf.set("spark.eventLog.rolling.enabled", "false")
    with TemporaryDirectory() as log_dir:
        listener = jvm.org.apache.spark.scheduler.EventLoggingListener(
            "events",
            jvm.scala.Option.empty(),
            jvm.java.net.URI(Path(log_dir).as_uri()),
            conf,
            context.hadoopConfiguration(),
        )
        listener.start()
        context.listenerBus().waitUntilEmpty()
        context.addSparkListener(listener)
        try:
            yield
        finally:
            context.listenerBus().waitUntilEmpty()
            context.removeSparkListener(listener)
            listener.stop()
        with Path(log_dir, "events").open(encoding="utf-8") as lines:
            for line in lines:
                read_line(line)


@contextmanager
def executed_operators(spark: SparkSession) -> Iterator[set[str]]:
    """Yield a set, populated on exit, of operators in the block's actions, writes and micro-batches."""
    operators = set()
    with _capture_event_log(
        spark, lambda line: operators.update(re.findall('"nodeName":"([^"]*)"', line))
    ):
        yield operators


def assert_native(operators: set[str]) -> None:
    """Assert that no operator runs Python on executors or is a Cartesian or nested loop join."""
    assert operators
    forbidden_pattern = "Python|Pandas|Arrow|CartesianProduct|NestedLoopJoin"
    assert not [name for name in operators if re.search(forbidden_pattern, name)]


@contextmanager
def shuffled_rows(spark: SparkSession) -> Iterator[dict[int, list[int]]]:
    """Yield a mapping, populated on exit, from stage ID to shuffle records read per task."""
    stages = defaultdict(list)

    def read_line(line: str) -> None:
        if '"Task Metrics"' in line:
            task = json.loads(line)
            shuffle_metrics = task["Task Metrics"]["Shuffle Read Metrics"]
            stages[task["Stage ID"]].append(shuffle_metrics["Total Records Read"])

    with _capture_event_log(spark, read_line):
        yield stages


@contextmanager
def broadcast_rows(spark: SparkSession) -> Iterator[list[int]]:
    """Yield a list, populated on exit, with the row count of each table broadcast in the block."""
    accumulator_ids, row_counts = set(), []

    def collect_accumulator_ids(node: dict) -> None:
        if node["nodeName"] == "BroadcastExchange":
            metrics = {
                metric["name"]: metric["accumulatorId"] for metric in node["metrics"]
            }
            accumulator_ids.add(metrics["number of output rows"])
        for child in node["children"]:
            collect_accumulator_ids(child)

    def read_line(line: str) -> None:
        event = json.loads(line)
        if "sparkPlanInfo" in event:
            collect_accumulator_ids(event["sparkPlanInfo"])
        row_counts.extend(
            n
            for acc_id, n in event.get("accumUpdates", ())
            if acc_id in accumulator_ids
        )

    with _capture_event_log(spark, read_line):
        yield row_counts


@contextmanager
def work_done(spark: SparkSession) -> Iterator[Counter]:
    """Yield a counter, populated on exit, of the block's ``jobs`` and ``rows_read`` from files."""
    metrics = Counter()

    def read_line(line: str) -> None:
        metrics["jobs"] += line.startswith('{"Event":"SparkListenerJobStart"')
        if '"Task Metrics"' in line:
            metrics["rows_read"] += json.loads(line)["Task Metrics"]["Input Metrics"][
                "Records Read"
            ]

    with _capture_event_log(spark, read_line):
        yield metrics


def read_table_rows(data_dir: str, table: str) -> list[dict]:
    return pq.read_table(Path(data_dir) / f"{table}.parquet").to_pylist()


def collect_rows(df: DataFrame) -> list[dict]:
    return df.toArrow().to_pylist()


def only(df: DataFrame) -> dict:
    (row,) = collect_rows(df)
    return row


def run_duckdb_query(data_dir: str, sql: str) -> list[dict]:
    """Run ``sql`` in DuckDB against the input tables in ``data_dir`` and return the rows."""
    with duckdb.connect() as connection:
        for path in Path(data_dir).glob("*.parquet"):
            files = path / "*.parquet" if path.is_dir() else path
            connection.read_parquet(str(files)).create_view(path.stem)
        result = connection.sql(sql)
        return [dict(zip(result.columns, row)) for row in result.fetchall()]


def run_statement(data_dir: str, name: str) -> list[dict]:
    """Run the reference SQL statement ``name`` in DuckDB and return the rows."""
    return run_duckdb_query(data_dir, build_statement(name))


def assert_same_rows(
    actual: list[dict], expected: list[dict], tolerance: float = 0.0
) -> None:
    """Assert that rows match as multisets, with a relative or absolute ``tolerance`` for doubles."""
    assert len(actual) == len(expected), f"{len(actual)} rows, expected {len(expected)}"
    for row, expected_row in zip(
        sorted(actual, key=_sort_key), sorted(expected, key=_sort_key)
    ):
        assert list(row) == list(
            expected_row
        ), f"columns {list(row)}, expected {list(expected_row)}"
        diffs = {
            k: (row[k], expected_row[k])
            for k in row
            if not _values_match(row[k], expected_row[k], tolerance)
        }
        assert not diffs, f"(actual, expected) {diffs} in {expected_row}"


def _sort_key(row: dict) -> tuple:
    """Build a sort key with non-float values first, so rounding differences rarely reorder rows."""
    values = list(row.values())
    exact_keys = [(0,) if v is None or isinstance(v, float) else (1, v) for v in values]
    float_keys = [
        (1, v) if isinstance(v, float) and v == v else (0, v is None) for v in values
    ]
    return exact_keys, float_keys


def _values_match(actual: object, expected: object, tolerance: float) -> bool:
    if isinstance(actual, float) and isinstance(expected, float):
        both_nan = math.isnan(actual) and math.isnan(expected)
        return both_nan or math.isclose(
            actual, expected, rel_tol=tolerance, abs_tol=tolerance
        )
    return type(actual) is type(expected) and actual == expected


@contextmanager
def configured(spark: SparkSession, settings: Mapping[str, str]) -> Iterator[None]:
    original_settings = {key: spark.conf.get(key, None) for key in settings}
    for key, value in settings.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in original_settings.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)

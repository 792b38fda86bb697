"""Tests for reading input tables from Parquet, CSV and JDBC sources."""

import gzip
import math
import random
from datetime import date
from decimal import Decimal
from itertools import cycle
from pathlib import Path
from uuid import uuid4

import pytest
from pyspark.errors import PySparkException
from pyspark.sql.functions import lit

from hemline import Tables
from hemline.plans.prices import price_catalog
from hemline.quality.feeds import validate_feeds
from hemline.schemas import (
    FEEDS,
    LOOKUP_KEYS,
    SCHEMAS,
    TEXT,
    SchemaError,
    conform_to_schema,
)
from tests.support import (
    assert_native,
    assert_same_rows,
    configured,
    executed_operators,
    frame,
    move,
    only,
    get_query_plan,
    make_product,
    collect_rows,
    run_statement,
    read_table_rows,
    write_csv,
)


def test_check_reports_all_errors_across_tables(spark, small_dir, tmp_path):
    products = Tables(spark, small_dir)["products"]
    invalid_df = products.drop("pb_im").withColumn(
        "available_qty", products.available_qty * 1.5
    )
    with pytest.raises(SchemaError) as exc_info:
        Tables(spark, tmp_path, products=invalid_df).check("products", "promos")
    assert str(exc_info.value).splitlines() == [
        "products: available_qty is double, not bigint; pb_im is missing",
        f"no promos.parquet or promos.csv in {tmp_path}",
    ]


def test_conform_to_schema_resolves_columns_by_name_and_widens_types(spark):
    rows = [{"note": "x", "Amount": Decimal("12.50"), "SKU": "a", "book": "09GB"}]
    df = frame(
        spark, "note string, Amount decimal(8, 2), SKU string, book string", rows
    )
    assert only(conform_to_schema(df, "pricebooks")) == {
        "book": "09GB",
        "sku": "a",
        "amount": 12.5,
    }


def test_price_catalog_from_csv_directories_matches_sql(spark, small_dir, tmp_path):
    null_markers = cycle(["", "NA", "N/A", "#N/A", "NULL"])
    for name in (*FEEDS, *LOOKUP_KEYS):
        non_text_cols = [
            field.name for field in SCHEMAS[name] if field.dataType != TEXT
        ]
        rows = [
            row
            | {
                column: next(null_markers)
                for column in non_text_cols
                if row[column] is None
            }
            for row in read_table_rows(small_dir, name)
        ]
        folder = tmp_path / f"{name}.csv"
        folder.mkdir()
        write_csv(folder / "as declared.csv", rows[0::3])
        write_csv(
            folder / "sorted [1].csv", [dict(sorted(row.items())) for row in rows[1::3]]
        )
        reordered_rows = [
            {"note": "x", **dict(reversed(row.items()))} for row in rows[2::3]
        ]
        write_csv(folder / "100%.csv", reordered_rows)
    catalog = collect_rows(price_catalog(spark, str(tmp_path)))
    assert_same_rows(catalog, run_statement(small_dir, "price_catalog"))


def test_csv_integers_accept_trailing_decimal_zero(spark, tmp_path):
    (tmp_path / "brand_exclusions.csv").write_text("tier,brand,season_rank\n3.0, a ,\n")
    row = only(Tables(spark, tmp_path)["brand_exclusions"])
    assert row == {"brand": " a ", "season_rank": None, "tier": 3}


def test_newlines_in_csv_fields_require_multiline_option(spark, tmp_path):
    (tmp_path / "pricebooks.csv").write_text('book,sku,amount\n09GB,"a\nb",1\n')
    assert (
        only(Tables(spark, tmp_path, multiline_csv=True)["pricebooks"])["sku"] == "a\nb"
    )
    with pytest.raises(Exception, match="MALFORMED"):
        Tables(spark, tmp_path)["pricebooks"].select("sku").collect()


def test_large_csv_with_unescaped_quote_is_split_into_partitions(spark, tmp_path):
    (tmp_path / "promo_exclusions.csv").write_text(
        "sku\n" + '"a, ""b"""\n' * 3000 + 'belt 32"\n'
    )
    with configured(spark, {"spark.sql.files.maxPartitionBytes": "4k"}):
        df = Tables(spark, tmp_path)["promo_exclusions"]
        assert df.rdd.getNumPartitions() > 4
        assert_same_rows(
            collect_rows(df), [{"sku": 'a, "b"'}] * 3000 + [{"sku": 'belt 32"'}]
        )


def test_unparseable_csv_number_fails_job(spark, tmp_path):
    (tmp_path / "variable_costs.csv").write_text('price_column,total\nGB,"0,12"\n')
    with pytest.raises(PySparkException, match="total is not a double: 0,12"):
        Tables(spark, tmp_path)["variable_costs"].collect()


def test_csv_columns_are_resolved_per_file_from_header_and_partition_path(
    spark, tmp_path
):
    folder = tmp_path / "pricebooks.csv" / "book=09GB"
    folder.mkdir(parents=True)
    (folder / "1.csv").write_text("SKU,sku,Amount\nother,NA,1\n")
    (folder / "2.csv.gz").write_bytes(gzip.compress(b'\n"amount",sku\nNA,b\n'))
    (folder / "empty.csv").write_text("")
    assert_same_rows(
        collect_rows(Tables(spark, tmp_path)["pricebooks"]),
        [
            {"book": "09GB", "sku": sku, "amount": x}
            for sku, x in (("NA", 1.0), ("b", None))
        ],
    )
    (folder / "3.csv").write_text("sku,price\nc,1\n")
    with pytest.raises(SchemaError, match="3.csv: amount is missing"):
        Tables(spark, tmp_path).check("pricebooks")


def test_many_csv_files_with_mixed_column_order_are_not_read_on_driver(spark, tmp_path):
    rng = random.Random(1)
    folder = tmp_path / "promos.csv"
    expected = []
    folder.mkdir()
    for n in range(5000):
        rows = [
            dict(zip(SCHEMAS["promos"].names, (f"{n}, {k}", n / 7, None, True)))
            for k in "ab"
        ]
        cols = [*rows[0], *rng.sample(["note", "buyer", "sku_old"], rng.randint(0, 2))]
        rng.shuffle(cols)
        write_csv(
            folder / f"{n} [é%].csv", [{x: row.get(x, x) for x in cols} for row in rows]
        )
        expected += rows

    def get_thread_bytes_read():
        fs_stats = getattr(
            spark._jvm, "org.apache.hadoop.fs.FileSystem"
        ).getAllStatistics()
        return sum(stats.getThreadStatistics().getBytesRead() for stats in fs_stats)

    with executed_operators(spark) as operators:
        bytes_before = get_thread_bytes_read()
        promos = Tables(spark, tmp_path)["promos"]
        assert_same_rows(collect_rows(promos), expected)
        assert get_thread_bytes_read() == bytes_before
    assert_native(operators)
    assert get_query_plan(promos.select("sku"), "simple").count("FileScan csv") == 3


@pytest.mark.parametrize(
    ("content", "problem"),
    [("sku\na\nb,c\n", "MALFORMED"), ("a\nsku\n", "2.csv: sku is missing")],
    ids=["long row", "lost header"],
)
def test_single_malformed_csv_file_fails_job(spark, tmp_path, content, problem):
    folder = tmp_path / "promo_exclusions.csv"
    folder.mkdir()
    (folder / "1.csv").write_text("note,sku\nx,a sku\n")
    (folder / "2.csv").write_text(content)
    with pytest.raises(Exception, match=problem):
        Tables(spark, tmp_path)["promo_exclusions"].collect()


def test_raw_export_lines_are_numbered_across_splits(spark, tmp_path):
    folder = tmp_path / "export_lines.csv" / "export_date=2026-01-13"
    folder.mkdir(parents=True)
    for name in ("a", "b"):
        (folder / name).write_text("".join(f"{name} {n}\r\n" for n in range(1, 3001)))
    with configured(spark, {"spark.sql.files.maxPartitionBytes": "4k"}):
        lines = collect_rows(Tables(spark, tmp_path)["export_lines"])
    assert len(lines) == 6000
    assert all(row["line"][2:] == str(row["line_no"]) for row in lines)
    assert (
        len({(row["file_id"], row["export_date"], row["line"][0]) for row in lines})
        == 2
    )
    assert len({row["file_id"] for row in lines}) == 2


def test_timestamp_ntz_is_interpreted_as_utc(spark, inputs):
    # This local time does not exist in the session time zone.
    timestamp = "2025-09-28 02:30:00.000001"
    moves = Tables(spark, inputs(stock_moves=[move(1, "sale", timestamp)]))[
        "stock_moves"
    ]
    ntz_df = moves.withColumn("moved_at", lit(timestamp).cast("timestamp_ntz"))
    assert only(conform_to_schema(ntz_df, "stock_moves")) == only(moves)


def test_validation_preserves_every_row_as_clean_or_quarantined(
    spark, typical_dir, output_dir
):
    validate_feeds(spark, typical_dir, output_dir)
    for feed in FEEDS:
        output_df = spark.read.parquet(str(Path(output_dir, "validated", feed)))
        verdicts = {
            (row["verdict"], bool(row["broken_rules"]))
            for row in collect_rows(output_df)
        }
        assert verdicts == {("clean", False), ("quarantined", True)}
        source_df = Tables(spark, typical_dir)[feed]
        assert_same_rows(
            collect_rows(output_df.select(source_df.columns)), collect_rows(source_df)
        )


@pytest.fixture(scope="module")
def database_url(spark, awkward_dir):
    """Load the edge-case lookups into in-memory Derby in Spark's JVM and return the JDBC URL."""
    system = spark._jvm.java.lang.System
    system.setProperty(
        "derby.stream.error.method", "java.io.OutputStream.nullOutputStream"
    )
    url = f"jdbc:derby:memory:test_{uuid4().hex};create=true"
    tables = Tables(spark, awkward_dir)
    for name in LOOKUP_KEYS:
        tables[name].selectExpr("*", "1 AS unused").write.jdbc(url, f"shop_{name}")
    return url

"""Test CSV I/O and line tables. The malformed lines are synthetic test data."""

from __future__ import annotations

import gzip
import re
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import spark_partition_id

from tests.awkward import LINE_BREAKS, EDGE_CASE_NAMES
from tests.support import (
    SALES_HEADER,
    assert_rows_equal,
    make_sale,
    sales,
    make_session,
    stores,
    write_tables,
)
from tillbook.catalogue import QUERIES
from tillbook.schema import PRODUCTS, SALES, STORES, SchemaMismatch
from tillbook.sources import csv_files
from tillbook.sources.lines import read_lines

STORE_HEADER = "store_id,store_name,city,region"


def test_reads_large_file_in_multiple_partitions(spark, tmp_path):
    lines = [
        "region,city,store_name,store_id",
        *(f"a,b,c,{number}" for number in range(3000)),
    ]
    (tmp_path / "stores.csv").write_text("\n".join(lines))
    small_partition_session = make_session(
        spark, {"spark.sql.files.maxPartitionBytes": "5000"}
    )
    raw_df = csv_files.read_raw_csv(
        small_partition_session, str(tmp_path), STORES, multiline=True
    )
    assert raw_df.select(spark_partition_id()).distinct().count() > 4
    assert_rows_equal(
        raw_df.select("store_id"), [(str(number),) for number in range(3000)]
    )


@pytest.mark.parametrize(
    "query, table",
    [
        ("revenue_by_store", "fact_sales"),
    ],
)
def test_renamed_column_raises_schema_mismatch(spark, tmp_path, query, table):
    path = f"{write_tables(tmp_path)}/{table}.parquet"
    pq.write_table(pq.read_table(path).rename_columns({"unit_price": "price"}), path)
    with pytest.raises(SchemaMismatch, match="lacks unit_price"):
        QUERIES[query](spark, str(tmp_path))


def test_clean_csv_round_trips_arbitrary_text(spark, tmp_path):
    texts = [
        *EDGE_CASE_NAMES,
        *LINE_BREAKS,
        " ",
        "\t",
        "N/A",
        "store_id",
        "a\0b",
        "x" * 100_000,
        None,
    ]
    rows = [(text,) * 4 for text in texts] + [tuple(STORES.columns)]
    csv_files.write_clean_csv(stores(spark, *rows), str(tmp_path), STORES)
    assert_rows_equal(csv_files.read_clean_csv(spark, str(tmp_path), STORES), rows)
    files = csv_files.open_clean_files(
        spark, csv_files.clean_path(str(tmp_path), STORES), STORES
    )
    staged_df = csv_files.load_staging(files, STORES)
    assert_rows_equal(staged_df.filter("reason IS NULL").select(*STORES.columns), rows)


def test_writes_clean_sales_as_plain_csv_and_overwrites_previous_output(
    spark, tmp_path
):
    for row in (make_sale("T0"), make_sale("T1", flag=True, unit_price=None)):
        csv_files.write_clean_csv(sales(spark, row).coalesce(1), str(tmp_path), SALES)
    (output_file,) = Path(csv_files.clean_path(str(tmp_path), SALES)).glob("*.csv")
    assert output_file.read_text().splitlines() == [
        f"{SALES_HEADER},flag_negative_quantity",
        "T1,2025-07-01,S1,P1,2,,Cash,Online,Member,1",
    ]


def test_load_staging_reports_reason_for_each_rejected_record(spark, tmp_path):
    lines = [
        "any,header",
        "P1,Tea,,,4.0,1,",
        "P2,Tea,,lots,4,1,",
        "P3,Tea,,1,1,1,,extra",
    ]
    (tmp_path / "inventory.csv").write_text("\n".join(lines))
    files = csv_files.open_clean_files(spark, str(tmp_path), PRODUCTS)
    staged_df = csv_files.load_staging(files, PRODUCTS)
    valid_df = staged_df.filter("reason IS NULL").select(
        "product_id", "stock_on_hand", "reorder_level"
    )
    assert_rows_equal(valid_df, [("P1", None, 4)])
    assert_rows_equal(
        staged_df.filter("reason IS NOT NULL").select(
            "reason", "column_name", "line_text"
        ),
        [("bad_value", "stock_on_hand", lines[2]), ("malformed", None, lines[3])],
    )


def test_line_numbers_are_consecutive_across_file_splits(spark, tmp_path):
    line_counts = {"a": 3000, "b": 2}
    for name, count in line_counts.items():
        (tmp_path / name).write_text(
            "".join(f"{name}{line_no}\n" for line_no in range(1, count + 1))
        )
    small_partition_session = make_session(
        spark, {"spark.sql.files.maxPartitionBytes": "1000"}
    )
    lines_df = read_lines(small_partition_session, str(tmp_path))
    assert_rows_equal(
        lines_df.select("file_id", "line_no", "line_text"),
        [
            (file_id, line_no, f"{name}{line_no}")
            for file_id, (name, count) in enumerate(line_counts.items(), start=1)
            for line_no in range(1, count + 1)
        ],
    )

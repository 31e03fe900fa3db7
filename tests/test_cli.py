"""End-to-end CLI tests using one month of a retail chain's data."""

from __future__ import annotations

import re

import pytest

from tests.support import (
    SALES_HEADER,
    assert_rows_equal,
    make_sale,
    sales,
    write_exports,
)
from tillbook.cli import main
from tillbook.schema import PRODUCTS


def test_full_run_prints_store_report(spark, tmp_path, capsys):
    raw_dir = write_exports(tmp_path / "raw")
    assert (
        main(
            ["run", raw_dir, f"{tmp_path}/house", "--window", "2025-07-01..2025-07-31"]
        )
        == 0
    )
    assert "|Web Shop  |NULL|1 " in capsys.readouterr().out
    assert main(["query", "reconcile_counts", f"{tmp_path}/house"]) == 0
    assert re.search(r"file_products_staged *\|3 *\|3 *\|true", capsys.readouterr().out)


def test_subcommands_run_individually(spark, tmp_path):
    def write_csv(name: str, *lines: str) -> str:
        (tmp_path / name).write_text("\n".join(lines))
        return str(tmp_path / name)

    warehouse_dir, clean_dir, inbox_dir = (
        str(tmp_path / name) for name in ("house", "clean", "inbox")
    )
    override_header = ",".join(["staged_id", *PRODUCTS.columns, "price_from"])
    sales(spark, make_sale("T8")).write.parquet(inbox_dir)
    assert main(["clean", write_exports(tmp_path / "raw"), clean_dir]) == 0
    assert main(["load", clean_dir, warehouse_dir]) == 0
    assert main(["build", warehouse_dir, "--strict"]) == 1
    for command in (
        ["update", warehouse_dir, "2025-07"],
        [
            "repair",
            write_csv("lost.csv", "header", "P9,Salt,Pantry,,1,0.20,"),
            warehouse_dir,
        ],
        [
            "rule-products",
            write_csv("rulings.csv", override_header, "P1,P1,Tea,Drinks,8,10,2,,"),
            warehouse_dir,
        ],
        [
            "merge",
            write_csv("late.csv", SALES_HEADER, "T4,2025-07-04,S1,P2,1,4,,,"),
            warehouse_dir,
            "late",
        ],
        [
            "stream",
            "fact_load",
            inbox_dir,
            warehouse_dir,
            "--catch-up-only",
            "--max-files",
            "5",
        ],
        ["rule-quantities", "return", warehouse_dir],
        ["validate", warehouse_dir],
        ["report", warehouse_dir, f"{tmp_path}/reports"],
        ["--save", f"{tmp_path}/overview", "query", "sales_overview", warehouse_dir],
        [
            "--save",
            f"{tmp_path}/staged",
            "sql",
            "SELECT count(*) AS n FROM stg_product",
            warehouse_dir,
        ],
    ):
        assert main(command) == 0, command
    assert_rows_equal(
        spark.read.parquet(f"{tmp_path}/reports/low_stock"), [("P1", "Tea", 8, 10)]
    )
    assert_rows_equal(
        spark.read.parquet(f"{tmp_path}/overview"), [(6, 6, 0, 0, 42.5, 0.0)]
    )
    assert_rows_equal(spark.read.parquet(f"{tmp_path}/staged"), [(4,)])


def test_missing_warehouse_fails_without_writing_output(spark, tmp_path):
    assert main(["report", f"{tmp_path}/nowhere", f"{tmp_path}/reports"]) == 1
    assert main(["build", f"{tmp_path}/nowhere"]) == 1
    assert not list(tmp_path.iterdir())


def test_rejects_window_with_start_after_end(capsys):
    with pytest.raises(SystemExit):
        main(["validate", "house", "--window", "2025-07-31..2025-07-01"])
    assert "--window" in capsys.readouterr().err

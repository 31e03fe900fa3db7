"""Helpers for building test tables and comparing results."""

from __future__ import annotations

import datetime as dt
import math
from collections.abc import Iterable, Sequence
from decimal import Decimal
from pathlib import Path
from typing import Any

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from tillbook import plain_sql
from tillbook.schema import NEGATIVE_QUANTITY_FLAG, PRODUCTS, SALES, STORES, Layer
from tillbook.sources.tables import TABLE_SCHEMAS, table_path

_ARROW_TYPES = {
    "string": pa.string(),
    "int": pa.int32(),
    "bigint": pa.int64(),
    "boolean": pa.bool_(),
    "date": pa.date32(),
    "timestamp_ntz": pa.timestamp("us"),
    "decimal(10,2)": pa.decimal128(10, 2),
}
DAY = dt.date(2025, 7, 1)
SALES_HEADER = ",".join(field.header for field in SALES.raw_fields)
STORE = ("S1", "Hill Shop", "Hill", "North")

# Synthetic exports with deliberate data quality issues.
_STORE_EXPORT = (
    "store_id,store_name,city,region\nS1,Hill Shop,Hill,North\nweb,Web Shop,N/A,N/A\n"
)
_INVENTORY_EXPORT = """\
product_id,product_name,category,stock_on_hand,reorder_level,unit_cost,supplier
P1,Green Tea,drinks ,8,10,2.00,"Leaf, Inc."
P1,Green Tea,Pantry,12.0,10,2.00,"Leaf, Inc."
P2,Soap,Home,,5,1.10,
"""
_SALE_LINES = (
    "T1,2025-07-01,S1,P1,2,5.00,cash,in-store,member",
    "T1,2025-07-01,S1,P1,2,5.00,cash,in-store,member",
    ",,,,,,,,",
    "T2,07/02/2025,Web,P2,3.0,7.50,GCASH,ONLINE,",
    "T3,03-Jul-2025,s1,P1,-1,5.00,Cash,In-Store,Walk-in",
    "T4,2025-07-04,S1,P2,1,,Card,Online,Member",
    "T5,2025-07-05,S1,P9,1,1.00,Card,Online,Member",
    "T6,some day,S1,P1,1,1.00,Card,Online,Member",
)


def make_sale(
    transaction_id: str | None, flag: bool | None = False, **changes: Any
) -> tuple:
    """Build a valid staged sale of two units at 5.00, overriding fields with ``changes``."""
    defaults = (transaction_id, DAY, "S1", "P1", 2, "5.00", "Cash", "Online", "Member")
    return _make_row(
        dict(zip(SALES.columns, defaults)) | {NEGATIVE_QUANTITY_FLAG: flag} | changes,
        "unit_price",
    )


def make_product(product_id: str | None, **changes: Any) -> tuple:
    """Build a valid, well-stocked staged product, overriding fields with ``changes``."""
    defaults = (product_id, "Green Tea", "Drinks", 50, 10, "2.00", "Leaf & Co")
    return _make_row(dict(zip(PRODUCTS.columns, defaults)) | changes, "unit_cost")


def make_session(spark: SparkSession, conf: dict[str, str]) -> SparkSession:
    """Create a session on the shared SparkContext with the given SQL config overrides."""
    session = spark.newSession()
    for key, value in conf.items():
        session.conf.set(key, value)
    return session


def make_arrow_table(rows: Iterable[Sequence], schema: str) -> pa.Table:
    """Build an Arrow table from rows and a Spark DDL schema string."""
    types = {
        name: _ARROW_TYPES[dtype] for name, dtype in map(str.split, schema.split(", "))
    }
    return pa.Table.from_pylist(
        [dict(zip(types, row)) for row in rows], pa.schema(types)
    )


def make_df(spark: SparkSession, rows: Iterable[Sequence], schema: str) -> DataFrame:
    """Build a small DataFrame via Arrow so that no Python worker is needed."""
    return spark.createDataFrame(make_arrow_table(rows, schema), schema)


def sales(spark: SparkSession, *rows: tuple) -> DataFrame:
    """Build a DataFrame with the sales schema."""
    return make_df(spark, rows, SALES.schema)


def products(spark: SparkSession, *rows: tuple) -> DataFrame:
    """Build a DataFrame with the products schema."""
    return make_df(spark, rows, PRODUCTS.schema)


def stores(spark: SparkSession, *rows: tuple) -> DataFrame:
    """Build a DataFrame with the stores schema."""
    return make_df(spark, rows, STORES.schema)


def make_sales_layer(spark: SparkSession, *rows: tuple) -> Layer:
    """Build a layer from sales rows plus the default store and product of :func:`make_sale`."""
    return Layer(
        stores(spark, STORE), products(spark, make_product("P1")), sales(spark, *rows)
    )


def write_exports(directory: Path, *sale_lines: str) -> str:
    """Write store, inventory and sales CSV exports, by default with one sale per scenario."""
    directory.mkdir(exist_ok=True)
    (directory / "store_list.csv").write_text(_STORE_EXPORT)
    (directory / "inventory.csv").write_text(_INVENTORY_EXPORT)
    (directory / "sales_july.csv").write_text(
        "\n".join([SALES_HEADER, *(sale_lines or _SALE_LINES)])
    )
    return str(directory)


def get_file_mtimes(directory: str) -> dict[str, int]:
    """Map each file under a directory to its modification time."""
    return {str(path): path.stat().st_mtime_ns for path in Path(directory).rglob("*.*")}


def write_tables(directory: Path, **tables: Iterable[Sequence]) -> str:
    """Write every input table as Parquet; tables not given in ``tables`` are empty."""
    directory.mkdir(exist_ok=True)
    for name, schema in TABLE_SCHEMAS.items():
        pq.write_table(
            make_arrow_table(tables.get(name, []), schema),
            table_path(str(directory), name),
        )
    return str(directory)


def run_sql(data_dir: str, sql: str) -> pa.Table:
    """Run DuckDB SQL against the input tables in ``data_dir``."""
    with duckdb.connect() as conn:
        for name in TABLE_SCHEMAS:
            conn.execute(f"CREATE VIEW {name} AS FROM '{table_path(data_dir, name)}'")
        return pa.table(conn.sql(sql))


def collect_rows(result: DataFrame | pa.Table) -> list[tuple]:
    """Collect rows as tuples, preserving their order."""
    table = result.toArrow() if isinstance(result, DataFrame) else result
    return list(zip(*(column.to_pylist() for column in table.columns)))


def assert_rows_equal(
    result: DataFrame | pa.Table, expected: Iterable[Sequence]
) -> None:
    """Assert that rows match in any order, allowing a small tolerance for floats only."""
    actual_rows = sorted(collect_rows(result), key=_sort_key)
    expected_rows = sorted(map(tuple, expected), key=_sort_key)
    for got, want in zip(actual_rows, expected_rows):
        assert len(got) == len(want) and all(
            map(_values_match, got, want)
        ), f"{got} is not {want}"
    assert len(actual_rows) == len(
        expected_rows
    ), f"{len(actual_rows)} rows instead of {len(expected_rows)}"


def assert_matches_sql(result: DataFrame, query_name: str, data_dir: str) -> None:
    """Assert that columns, types and rows match the reference SQL query ``query_name``."""
    actual = result.toArrow()
    expected = run_sql(data_dir, plain_sql.statement(query_name))
    schemas = [
        [(field.name, field.type) for field in table.schema]
        for table in (actual, expected)
    ]
    assert schemas[0] == schemas[1], f"{schemas[0]} is not {schemas[1]}"
    assert_rows_equal(actual, collect_rows(expected))


def _make_row(values: dict[str, Any], decimal_column: str) -> tuple:
    amount = None if values[decimal_column] is None else Decimal(values[decimal_column])
    return tuple((values | {decimal_column: amount}).values())


def _sort_key(row: tuple) -> list[tuple]:
    exact_values = (None if isinstance(value, float) else value for value in row)
    return [(value is None, 0 if value is None else value) for value in exact_values]


def _values_match(actual: Any, expected: Any) -> bool:
    if isinstance(actual, float) and expected is not None:
        return math.isclose(actual, expected, rel_tol=1e-9, abs_tol=1e-9)
    return actual == expected

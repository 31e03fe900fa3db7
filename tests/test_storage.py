"""Tests for catalog tables, published tables and scratch directories."""

from __future__ import annotations

import datetime as dt
import os
from pathlib import Path
from types import SimpleNamespace
from urllib.parse import urlparse

import pytest
from pyspark.errors import AnalysisException
from pyspark.sql.functions import raise_error

from tests.support import (
    assert_rows_equal,
    get_file_mtimes,
    make_product,
    products,
    make_sale,
    sales,
    make_session,
)
from tillbook.schema import NEGATIVE_QUANTITY_FLAG, PRODUCTS, SALES
from tillbook.sources import catalog, folders, published
from tillbook.sources.keyed import KeyedTable, id_bucket
from tillbook.sources.published import MicroBatch
from tillbook.sources.scratch import ScratchDir, get_checkpoint_dir
from tillbook.sources.tables import read_table
from tillbook.sources.warehouse import Warehouse, load_partition_path

AUGUST = dt.date(2025, 8, 1)


def test_staging_table_defaults_flag_and_can_be_reopened(spark, warehouse):
    table = warehouse.staging_table(SALES)
    catalog.append_to_table(sales(spark, make_sale("T0")), table)
    catalog.reload_table(sales(spark, make_sale("T1", flag=True)), table)
    catalog.append_to_table(
        sales(spark, make_sale("T2")).drop(NEGATIVE_QUANTITY_FLAG), table
    )
    expected = [make_sale("T1", flag=True), make_sale("T2", flag=False)]
    assert_rows_equal(
        Warehouse(spark, warehouse.root, database="reopened").staged(SALES), expected
    )
    assert_rows_equal(read_table(spark, warehouse.root, "stg_sales"), expected)


def test_staging_table_supports_relative_warehouse_path(spark, tmp_path):
    warehouse = Warehouse(spark, os.path.relpath(tmp_path / "my house"))
    catalog.reload_table(sales(spark, make_sale("T1")), warehouse.staging_table(SALES))
    assert_rows_equal(
        spark.read.parquet(f"{tmp_path}/my house/staging/stg_sales"), [make_sale("T1")]
    )


def test_insert_missing_rows_appends_all_rows_for_new_keys_once(spark, warehouse):
    table = warehouse.staging_table(PRODUCTS)
    catalog.reload_table(products(spark, make_product("P1"), make_product(None)), table)
    mtimes_before = get_file_mtimes(warehouse.staging_path(PRODUCTS))
    patch_rows = [
        make_product("P1", supplier="Other"),
        make_product("P2"),
        make_product("P2"),
        make_product(None),
    ]
    inserted_counts = [
        catalog.insert_missing_rows(
            table, products(spark, *patch_rows), [PRODUCTS.key]
        ).count()
        for _ in range(2)
    ]
    assert inserted_counts == [2, 0]
    assert_rows_equal(warehouse.staged(PRODUCTS), [make_product("P1"), *patch_rows[1:]])
    mtimes_after = get_file_mtimes(warehouse.staging_path(PRODUCTS))
    assert all(
        mtimes_after[path] == mtime
        for path, mtime in mtimes_before.items()
        if path.endswith(".parquet")
    )


def test_failed_write_preserves_existing_table(spark, warehouse):
    table = warehouse.model(SALES)
    table.replace(sales(spark, make_sale("T1")))
    with pytest.raises(Exception, match="disk on fire"):
        table.replace(table.read().withColumn("channel", raise_error("disk on fire")))
    assert_rows_equal(table.read(), [make_sale("T1")])


def test_missing_column_raises_instead_of_writing_nulls(spark, warehouse):
    table = warehouse.model(SALES)
    incomplete_df = sales(spark, make_sale("T1")).drop("quantity")
    for write in (table.replace, table.draft):
        with pytest.raises(AnalysisException, match="quantity"):
            write(incomplete_df)


def test_upsert_rewrites_only_affected_month_partitions(spark, warehouse):
    table = warehouse.model(SALES)
    table.replace(
        sales(spark, make_sale("T1"), make_sale("T2"), make_sale("T3", txn_date=AUGUST))
    )
    (july_dir, august_dir), snapshot_df = sorted(table.current().folders), table.read()
    incoming_rows = [make_sale("T1", txn_date=AUGUST, quantity=None), make_sale("T4")]
    table.upsert(sales(spark, *incoming_rows), [SALES.key])
    assert_rows_equal(
        table.read(),
        [*incoming_rows, make_sale("T2"), make_sale("T3", txn_date=AUGUST)],
    )
    assert august_dir in table.current().folders
    assert table.unused_folders() == [f"{table.path}/{july_dir}"]
    assert snapshot_df.count() == 3


def test_upsert_does_not_rewrite_files_for_other_days(spark, tmp_path):
    small_file_session = make_session(spark, {"spark.sql.files.maxRecordsPerFile": "2"})
    table = Warehouse(small_file_session, f"{tmp_path}/odd name=1").model(SALES)
    rows = [make_sale(f"T{i}", txn_date=dt.date(2025, 7, 1 + i % 3)) for i in range(6)]
    table.replace(sales(small_file_session, *rows))
    files_before = set(table.read().inputFiles())
    table.upsert(sales(small_file_session, make_sale("T0", quantity=9)), [SALES.key])
    assert (
        len(files_before) == 3
        and len(files_before - set(table.read().inputFiles())) == 1
    )
    assert len(table.unused_folders()) == 1
    assert_rows_equal(table.read(), [make_sale("T0", quantity=9), *rows[1:]])


def test_keyed_table_appends_changes_and_compacts_small_files(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(published, "COMPACTION_STEP", 2)
    table = KeyedTable(spark, str(tmp_path), PRODUCTS.schema)
    files_per_batch = []
    initial_rows = [make_product(f"P{i}") for i in range(20)]
    for batch_id, rows in enumerate(
        [initial_rows, *([make_product("P0", supplier=s)] for s in "dcba")]
    ):
        changes_df = products(spark, *rows).select("*", id_bucket(PRODUCTS.key))
        batch = MicroBatch("a", batch_id)
        table.put(table.draft(changes_df, batch), batch)
        files_per_batch.append(set(table.log.read().inputFiles()))
    assert [len(files) for files in files_per_batch] == [
        1,
        2,
        2,
        3,
        2,
    ] and files_per_batch[0] < files_per_batch[-1]
    assert_rows_equal(
        table.read(), [make_product("P0", supplier="a"), *initial_rows[1:]]
    )


def test_failed_reload_preserves_existing_staging_rows(spark, warehouse):
    table = warehouse.staging_table(SALES)
    sales_df = sales(spark, make_sale("T1"))
    catalog.reload_table(sales_df, table)
    failing_df = spark.table(table).withColumn("channel", raise_error("disk on fire"))
    with pytest.raises(Exception, match="disk on fire"):
        catalog.reload_table(failing_df, table)
    assert_rows_equal(warehouse.staged(SALES), [make_sale("T1")])


def test_reload_interrupted_between_renames_recovers_on_restart(
    spark, warehouse, monkeypatch
):
    table = warehouse.staging_table(SALES)
    original_move = folders.move

    def fail_on_final_rename(session, source, target):
        if source.endswith(".ready"):
            raise ConnectionError
        original_move(session, source, target)

    with monkeypatch.context() as patcher, pytest.raises(ConnectionError):
        patcher.setattr(folders, "move", fail_on_final_rename)
        catalog.reload_table(sales(spark, make_sale("T1")), table)
    assert_rows_equal(
        Warehouse(spark, warehouse.root, "restarted").staged(SALES), [make_sale("T1")]
    )


def test_micro_batch_append_is_idempotent_per_stream(spark, warehouse):
    table = warehouse.model(SALES)
    for key, batch in [
        ("T1", MicroBatch("a", 0)),
        ("T2", MicroBatch("a", 0)),
        ("T3", MicroBatch("b", 0)),
    ]:
        table.append(sales(spark, make_sale(key)), batch)
    assert_rows_equal(table.read(), [make_sale("T1"), make_sale("T3")])


def test_write_conflict_raises_instead_of_losing_update(spark, warehouse):
    table = warehouse.model(SALES)
    table.replace(sales(spark, make_sale("T1")))

    def transform_with_concurrent_append(df):
        warehouse.model(SALES).append(sales(spark, make_sale("T2")))
        return df

    with pytest.raises(FileExistsError):
        table.rewrite(lambda df: df, transform_with_concurrent_append)
    assert_rows_equal(table.read(), [make_sale("T1"), make_sale("T2")])


def test_scratch_dir_uses_checkpoint_dir_and_removes_only_its_own_files(spark):
    checkpoint_dir = Path(urlparse(get_checkpoint_dir(spark)).path)
    with ScratchDir(spark) as scratch:
        saved_file = Path(urlparse(scratch.save(spark.range(1)).inputFiles()[0]).path)
        assert checkpoint_dir in saved_file.parents
    assert checkpoint_dir.exists() and not saved_file.exists()


def test_cluster_requires_explicit_checkpoint_dir():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_checkpoint_dir(SimpleNamespace(sparkContext=context, conf={}))


def test_rejects_path_traversal_in_load_name():
    with pytest.raises(ValueError):
        load_partition_path("rejected_new_sales", "x/../../model")


def test_rejects_glob_characters_in_table_path(spark, tmp_path):
    with pytest.raises(ValueError, match="glob"):
        Warehouse(spark, f"{tmp_path}/house[1]").model(SALES)

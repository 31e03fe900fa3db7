"""Test the physical plan properties that the jobs need to scale on a large cluster."""

from __future__ import annotations

import re
from collections.abc import Callable

import pytest
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, when

from tests.support import STORE, make_sale, sales, make_session, stores
from tillbook.catalogue import QUERIES
from tillbook.operators import joins, keys, screening
from tillbook.sources.scratch import ScratchDir

NO_BROADCASTS = {"spark.sql.autoBroadcastJoinThreshold": "-1"}
READ_ONLY_QUERIES = sorted(
    name
    for name, query in QUERIES.items()
    if re.search("quality|reports", query.__module__)
)
ANALYSIS_QUERIES = sorted(
    name for name, query in QUERIES.items() if "analysis" in query.__module__
)


@pytest.fixture
def plan_of(capsys) -> Callable[[DataFrame], str]:
    def explain(df: DataFrame) -> str:
        df.explain("formatted")
        return capsys.readouterr().out

    return explain


@pytest.fixture
def stored_plans(plan_of, monkeypatch) -> list[str]:
    """Capture the plans of the intermediate results a query materializes before returning."""
    plans, original_save = [], ScratchDir.save

    def save_and_explain(scratch: ScratchDir, df: DataFrame) -> DataFrame:
        plans.append(plan_of(df))
        return original_save(scratch, df)

    monkeypatch.setattr(ScratchDir, "save", save_and_explain)
    return plans


@pytest.fixture(scope="module")
def cluster(spark):
    """Return a session with auto-broadcast disabled and a skew threshold of a few kilobytes."""
    small_partition_conf = {
        "spark.sql.shuffle.partitions": "40",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "8k",
        "spark.sql.adaptive.coalescePartitions.minPartitionSize": "1k",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "8k",
    }
    return make_session(spark, NO_BROADCASTS | small_partition_conf)


def make_skewed_sales(spark, hot_column: str) -> DataFrame:
    """Build sales with distinct IDs and products, except for a hot key on every third row."""
    row_id = col("id")
    defaults = {
        name: lit(value)
        for name, value in sales(spark, make_sale("T")).first().asDict().items()
    }
    df = spark.range(0, 30_000, numPartitions=8).withColumns(defaults)
    distinct_value = F.hex(F.hash(row_id))
    df = df.withColumns(
        dict.fromkeys(["transaction_id", "product_id", "channel"], distinct_value)
    )
    df = df.withColumn("store_id", when(row_id > 0, "S1"))
    return df.withColumn(
        hot_column, when(row_id % 3 == 0, "0").otherwise(distinct_value)
    ).drop("id")


@pytest.mark.parametrize("name", READ_ONLY_QUERIES)
def test_query_avoids_forced_broadcasts_cartesian_products_and_python_udfs(
    cluster, sample_dir, plan_of, stored_plans, name
):
    plan = plan_of(QUERIES[name](cluster, sample_dir)) + "".join(stored_plans)
    assert not re.search("Broadcast|CartesianProduct|EvalPython|InPandas|InArrow", plan)


@pytest.mark.parametrize("name", ANALYSIS_QUERIES)
def test_analysis_avoids_unscalable_operators_and_scans_facts_at_most_twice(
    cluster, sample_dir, plan_of, monkeypatch, name
):
    plans, original_save = [], ScratchDir.save

    def save_and_explain(scratch: ScratchDir, df: DataFrame) -> DataFrame:
        plans.append(plan_of(df))
        return original_save(scratch, df)

    monkeypatch.setattr(ScratchDir, "save", save_and_explain)
    plans.append(plan_of(QUERIES[name](cluster, sample_dir)))
    assert not re.search(
        "Broadcast|Cartesian|Coalesce|EvalPython|InPandas|InArrow", "".join(plans)
    )
    assert len(re.findall(r"Location: .*fact_sales", "".join(plans))) <= 2


def test_reports_use_column_pruning_and_predicate_pushdown(spark, sample_dir, plan_of):
    plan = plan_of(QUERIES["revenue_by_store"](spark, sample_dir))
    assert (
        "ReadSchema: struct<store_id:string,quantity:int,unit_price:decimal(10,2),flag_"
        in plan
    )
    assert re.search(r"PushedFilters: .*IsNotNull\(quantity\)", plan)
    assert "EqualTo(product_id,PRD-000003)" in plan_of(
        QUERIES["lookup_product"](spark, sample_dir)
    )


@pytest.mark.parametrize("name", ["audit_sample", "top_products_per_store"])
def test_window_group_limit_is_applied_before_shuffle(spark, sample_dir, plan_of, name):
    assert re.search(
        r"row_number\(\), \d+, Partial", plan_of(QUERIES[name](spark, sample_dir))
    )


def test_skew_join_splits_hot_key_despite_aggregation_on_join_key(cluster, plan_of):
    sales_df = make_skewed_sales(cluster, "product_id")
    duplicates_df = keys.duplicate_key_rows(sales_df, ["product_id"])
    products_df = sales_df.select("product_id").distinct()
    aggregated_df = (
        joins.skew_safe_join(sales_df, products_df, "product_id")
        .groupBy("product_id")
        .agg(F.max("channel"))
    )
    for result_df in (duplicates_df, aggregated_df):
        result_df.toArrow()
        assert "skew=true" in plan_of(result_df)


@pytest.mark.parametrize("hot_column", ["transaction_id", "product_id"])
def test_sales_validation_uses_skew_join_on_hot_key(cluster, plan_of, hot_column):
    staged_df = make_skewed_sales(cluster, hot_column)
    products_df = staged_df.select("product_id").distinct()
    fact_df = sales(cluster, make_sale("0"))
    validated_df = screening.validate_sales(
        staged_df, stores(cluster, STORE), products_df, fact_df
    )
    validated_df.toArrow()
    skewed_join_keys = re.findall(
        r"skew=true.*\nLeft keys.*?coalesce\((\w+)#", plan_of(validated_df)
    )
    assert hot_column in skewed_join_keys

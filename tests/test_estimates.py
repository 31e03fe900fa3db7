"""Test sketches, sampling and models against exact results and held-out sales."""

from __future__ import annotations

import datetime as dt
import math
import statistics
from collections import Counter, defaultdict

import pandas as pd
import pytest
from pyspark.sql.functions import col

from tests.support import (
    assert_rows_equal,
    make_product,
    products,
    collect_rows,
    run_sql,
    make_sale,
    sales,
)
from tillbook import plain_sql
from tillbook.analysis import (
    category_model,
    forecast,
    gap_model,
    queries,
    sampling,
    segments,
)
from tillbook.schema import Period
from tillbook.sources.tables import read_table, read_tables


@pytest.fixture(params=["sample_dir", "awkward_dir", "empty_dir"])
def data_dir(request) -> str:
    return request.getfixturevalue(request.param)


def run_reference_sql(data_dir: str, query_name: str) -> list[dict]:
    return run_sql(data_dir, plain_sql.statement(query_name)).to_pylist()


def compute_roc_auc(scores: pd.Series, labels: pd.Series) -> float:
    positives = labels.sum()
    negatives = (~labels).sum()
    return (scores.rank()[labels].sum() - positives * (positives + 1) / 2) / (
        positives * negatives
    )


def test_store_quantiles_are_observed_values_within_rank_tolerance(spark, data_dir):
    values_by_store = defaultdict(list)
    for row in run_reference_sql(data_dir, "usable_sales"):
        values_by_store[row["store_id"]].append(row["value"])
    actual = collect_rows(queries.approx_sale_value_quantiles(spark, data_dir))
    assert len(actual) == len(values_by_store)
    for store, count, min_value, *estimates, max_value in actual:
        values = values_by_store[store]
        assert (count, min_value, max_value) == (len(values), min(values), max(values))
        for quantile, estimate in zip((0.25, 0.5, 0.95), estimates):
            assert estimate in values
            assert sum(value < estimate for value in values) / count <= quantile + 0.01
            assert sum(value <= estimate for value in values) / count >= quantile - 0.01


def test_audit_sample_is_uniform_within_strata_and_deterministic(spark, data_dir):
    strata = defaultdict(list)
    for row in run_reference_sql(data_dir, "valued_sales"):
        unflagged_stratum = "incomplete" if row["value"] is None else "other"
        stratum = "flagged" if row["flag_negative_quantity"] else unflagged_stratum
        strata[row["store_id"], stratum].append(row["transaction_id"])
    sampled_rows = collect_rows(queries.audit_sample(spark, data_dir))
    sample_sizes = Counter(
        (store, stratum, size) for _, _, store, stratum, size in sampled_rows
    )
    assert sample_sizes == {
        (*key, len(ids)): min(5, len(ids)) for key, ids in strata.items()
    }
    centered_ranks = [
        (sorted(strata[store, stratum]).index(key) + 0.5) / size - 0.5
        for key, _, store, stratum, size in sampled_rows
    ]
    assert abs(sum(centered_ranks)) <= 1.5 * math.sqrt(len(sampled_rows))
    repartitioned_df = read_table(spark, data_dir, "fact_sales").repartition(5)
    assert_rows_equal(sampling.audit_sample(repartitioned_df), sampled_rows)


def test_gap_model_outperforms_store_baseline_on_holdout(
    spark, sample_dir, tmp_path, caplog
):
    sales_df = read_table(spark, sample_dir, "fact_sales")
    cutoff = dt.date(2025, 10, 1)
    result = gap_model.score_capture_gaps(sales_df, cutoff, str(tmp_path))
    scored_pdf = result.sales.toPandas()
    sales_pdf = pd.DataFrame(run_reference_sql(sample_dir, "valued_sales"))
    train_pdf = sales_pdf[sales_pdf.txn_date < cutoff]
    store_gap_rates = train_pdf.value.isna().groupby(train_pdf.store_id).mean()
    baseline = scored_pdf.store_id.map(store_gap_rates).fillna(
        train_pdf.value.isna().mean()
    )
    auc_scores = {
        "model": compute_roc_auc(scored_pdf.gap_probability, scored_pdf.is_incomplete),
        "store_baseline": compute_roc_auc(baseline, scored_pdf.is_incomplete),
    }
    assert (
        len(scored_pdf) == len(sales_pdf) - len(train_pdf)
        and "did not converge" not in caplog.text
    )
    assert auc_scores["model"] >= auc_scores["store_baseline"] + 0.01
    assert result.auc == pytest.approx(auc_scores, abs=1e-9)
    assert (
        abs(scored_pdf.gap_probability.mean() - scored_pdf.is_incomplete.mean()) <= 0.03
    )


@pytest.mark.parametrize(
    "training", [[], [make_sale("T0")], [make_sale("T0", quantity=None)]]
)
def test_gap_model_handles_minimal_training_data_without_label_leakage(
    spark, tmp_path, training
):
    holdout_fields = {
        "txn_date": dt.date(2025, 10, 2),
        "store_id": "S9",
        "channel": None,
    }
    sales_df = sales(
        spark,
        *training,
        make_sale("T1", **holdout_fields),
        make_sale("T2", True, quantity=None, **holdout_fields),
    )
    scored_df = gap_model.score_capture_gaps(
        sales_df, dt.date(2025, 10, 1), str(tmp_path)
    ).sales
    (first,), (second,) = collect_rows(scored_df.select("gap_probability"))
    assert 0 < first == second < 1


def test_suggested_categories_match_staged_categories_for_most_new_products(
    spark, sample_dir
):
    suggestions_pdf = queries.suggest_product_category(spark, sample_dir).toPandas()
    staged_categories = dict(
        collect_rows(
            run_sql(sample_dir, "FROM stg_product SELECT product_id, category")
        )
    )
    eval_pdf = suggestions_pdf[
        suggestions_pdf.is_new & (suggestions_pdf.staged_categories == 1)
    ]
    assert len(eval_pdf) >= 30 and suggestions_pdf.product_id.is_unique
    assert (
        eval_pdf.suggested_category == eval_pdf.product_id.map(staged_categories)
    ).mean() >= 0.5


def test_suggests_category_for_any_product_name(spark, tmp_path):
    train_rows = [
        make_product("P1"),
        make_product("P2"),
        make_product("P3", product_name="Soap", category="Home"),
    ]
    names = {
        "P3": "Soap",
        "P4": "SOAP bar",
        "P5": "Anvil",
        "P6": "?!",
        "P7": None,
        None: "Soap",
    }
    staged_df = products(
        spark, *(make_product(key, product_name=name) for key, name in names.items())
    )
    suggestions_df = category_model.suggest_product_category(
        products(spark, *train_rows), staged_df, str(tmp_path)
    )
    assert_rows_equal(
        suggestions_df.select("product_id", "is_new", "suggested_category"),
        [
            ("P3", False, "Home"),
            ("P4", True, "Home"),
            *[(f"P{n}", True, "Drinks") for n in (5, 6)],
        ],
    )
    untrained_df = category_model.suggest_product_category(
        products(spark), staged_df, str(tmp_path)
    )
    assert_rows_equal(untrained_df.select("suggested_category"), [(None,)] * 4)


def test_segments_have_ordered_ids_correct_distances_and_low_inertia(
    spark, data_dir, tmp_path
):
    segments_pdf = (
        queries.store_segments(spark, data_dir, str(tmp_path))
        .toPandas()
        .set_index("store_id")
    )
    sales_pdf = run_sql(
        data_dir,
        "SELECT store_id, coalesce('=' || category, '') AS category "
        "FROM fact_sales JOIN dim_product USING (product_id)",
    ).to_pandas()
    assert (
        segments_pdf.transaction_count.to_dict()
        == sales_pdf.store_id.value_counts().to_dict()
    )
    if segments_pdf.empty:
        return
    profiles = pd.crosstab(sales_pdf.store_id, sales_pdf.category, normalize="index")
    distances = (
        (profiles - profiles.groupby(segments_pdf.segment).transform("mean")) ** 2
    ).sum(axis=1)
    assert list(segments_pdf.sort_index().segment.drop_duplicates()) == [1, 2, 3, 4]
    assert segments_pdf.squared_distance.to_dict() == pytest.approx(distances.to_dict())
    max_inertia_ratio = 0.4 if segments_pdf.transaction_count.mean() >= 100 else 0.85
    assert (
        distances.sum()
        <= max_inertia_ratio * ((profiles - profiles.mean()) ** 2).sum().sum()
    )
    assert (
        spark.read.parquet(f"{tmp_path}/segment_profiles").count()
        == 4 * profiles.shape[1]
    )


def test_segment_count_is_capped_by_distinct_profiles(spark, tmp_path):
    products_df = products(spark, make_product("P1"), make_product("P2", category=None))
    rows = [
        make_sale(f"T{n}", store_id=f"S{n}", product_id=f"P{n % 2 + 1}")
        for n in range(5)
    ]
    segments_df = segments.store_segments(
        sales(spark, *rows), products_df, str(tmp_path)
    )
    assert_rows_equal(segments_df, [(f"S{n}", 1, n % 2 + 1, 0.0) for n in range(5)])


def test_forecast_includes_actuals_and_outperforms_naive_baseline(
    spark, data_dir, sample_dir
):
    sql = """SELECT category, txn_date, sum(quantity)::BIGINT
        FROM fact_sales JOIN dim_product USING (product_id)
        WHERE quantity > 0 AND NOT flag_negative_quantity GROUP BY ALL"""
    demand = Counter(
        {
            (category, day): units
            for category, day, units in collect_rows(run_sql(data_dir, sql))
        }
    )
    train_start = dt.date(2025, 6, 1)
    train_end = dt.date(2025, 10, 17)
    days = [train_end + dt.timedelta(offset) for offset in range(-6, 15)]
    forecast_df = queries.forecast_category_demand(spark, data_dir)
    assert_rows_equal(
        forecast_df.drop("forecast_units"),
        [
            (category, day, demand[category, day], demand[category, days[i % 7]])
            for category in {
                category for category, day in demand if train_start <= day <= train_end
            }
            for i, day in enumerate(days[7:])
        ],
    )
    rows = collect_rows(forecast_df)
    assert all(0 <= units < math.inf for *_, units in rows)
    if data_dir == sample_dir:
        naive_mae, model_mae = (
            statistics.mean(abs(row[i] - row[2]) for row in rows) for i in (3, 4)
        )
        assert model_mae <= 0.95 * naive_mae


def test_forecast_ignores_sales_after_training_period(spark, sample_dir):
    sales_df, products_df = read_tables(spark, sample_dir, "fact_sales", "dim_product")
    history = Period(dt.date(2025, 6, 1), dt.date(2025, 9, 1))
    full_forecast_df, truncated_forecast_df = (
        forecast.forecast_category_demand(df, products_df, history).drop("actual_units")
        for df in (sales_df, sales_df.where(col("txn_date") <= history.last))
    )
    assert_rows_equal(full_forecast_df, collect_rows(truncated_forecast_df))


def test_forecasts_categories_with_intermittent_demand(spark):
    history = Period(dt.date(2025, 6, 1), dt.date(2025, 10, 17))
    saturdays = [dt.date(2025, 6, 7) + dt.timedelta(weeks=week) for week in range(19)]
    weekly_sales = (
        make_sale(str(day), txn_date=day, quantity=100) for day in saturdays
    )
    sales_df = sales(
        spark, *weekly_sales, make_sale("once", txn_date=history.first, product_id="P2")
    )
    products_df = products(spark, make_product("P1"), make_product("P2", category=None))
    rows = collect_rows(
        forecast.forecast_category_demand(sales_df, products_df, history)
    )
    forecast_units = {
        (category, day.weekday()): units
        for category, day, _, _, units in rows
        if units > 0
    }
    assert set(forecast_units) == {("Drinks", 5), (None, 6)}
    assert forecast_units["Drinks", 5] == pytest.approx(100)


def test_gap_model_logs_non_convergence(
    spark, awkward_dir, tmp_path, monkeypatch, caplog
):
    monkeypatch.setattr(gap_model, "_GIVE_UP_AFTER", 2)
    sales_df = read_table(spark, awkward_dir, "fact_sales")
    gap_model.score_capture_gaps(sales_df, dt.date(2025, 10, 1), str(tmp_path))
    assert "did not converge" in caplog.text

"""Forecast each category's daily demand for restocking."""

from __future__ import annotations

import datetime as dt
import logging

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    collect_list,
    dayofweek,
    exp,
    explode,
    lit,
    map_from_entries,
    max_by,
    regr_avgx,
    regr_slope,
    sequence,
    sqrt,
    struct,
    try_divide,
    try_element_at,
    unix_date,
    when,
)

from tillbook.functions.measures import reduces_stock
from tillbook.operators.joins import join_dimension
from tillbook.schema import Period
from tillbook.sources.scratch import materialize

log = logging.getLogger(__name__)


def forecast_category_demand(
    fact: DataFrame, dim_product: DataFrame, history: Period, days_ahead: int = 14
) -> DataFrame:
    """Fit on ``history`` and return forecast, actual and baseline demand for the following days.

    The forecast is a trend multiplied by a weekday factor, fitted per category. The seasonal naive
    baseline repeats the last week of history. Logs the mean absolute error of both.
    """
    txn_date = col("txn_date")
    is_training = txn_date <= history.last
    demand = _daily_demand(
        fact, dim_product, history, history.last + dt.timedelta(days_ahead)
    )
    by_weekday = Window.partitionBy("category", dayofweek(txn_date))
    baseline_units = max_by("units", when(is_training, txn_date)).over(by_weekday)
    forecast = materialize(
        _fit_forecast(demand, is_training)
        .withColumn("baseline_units", baseline_units)
        .filter(~is_training)
        .select(
            "category",
            txn_date.alias("forecast_date"),
            col("units").alias("actual_units"),
            "baseline_units",
            "forecast_units",
        )
    )
    abs_errors = [
        F.abs(col(name) - col("actual_units")) for name in forecast.columns[-2:]
    ]
    baseline_mae, forecast_mae = forecast.agg(*map(avg, abs_errors)).first()
    log.info(
        "mean absolute error: forecast %s, baseline %s", forecast_mae, baseline_mae
    )
    return forecast


def _daily_demand(
    fact: DataFrame, dim_product: DataFrame, history: Period, end_date: dt.date
) -> DataFrame:
    """Return zero-filled daily ``units`` up to ``end_date`` for categories sold in ``history``."""
    sales = fact.filter(
        reduces_stock() & col("txn_date").between(history.first, end_date)
    )
    daily_units = (
        join_dimension(sales, dim_product, "product_id")
        .groupBy("category", "txn_date")
        .agg(F.sum("quantity").alias("units"))
    )
    category_demand = daily_units.groupBy("category").agg(
        F.min("txn_date").alias("first_sale"),
        map_from_entries(collect_list(struct("txn_date", "units"))).alias("demand"),
    )
    date_spine = explode(sequence(lit(history.first), lit(end_date)))
    units = coalesce(try_element_at("demand", "txn_date"), lit(0))
    return (
        category_demand.filter(col("first_sale") <= history.last)
        .withColumn("txn_date", date_spine)
        .select("category", "txn_date", units.alias("units"))
    )


def _fit_forecast(demand: DataFrame, is_training: Column) -> DataFrame:
    """Fit on the rows matching ``is_training`` and add ``forecast_units`` to every row.

    No outliers are removed. Instead, a square-root transform stabilizes the variance of the counts,
    so bulk orders contribute without distorting the trend. The trend is exponential, so it can
    decay towards zero but never reaches it.
    """
    by_category = Window.partitionBy("category")
    by_weekday = Window.partitionBy("category", dayofweek("txn_date"))
    epoch_day = unix_date("txn_date")
    target = col("seen")
    trend = col("trend")
    growth_rate = try_divide(
        regr_slope(target, epoch_day).over(by_category), avg(target).over(by_category)
    )
    centered_day = epoch_day - regr_avgx(target, epoch_day).over(by_category)
    weekday_factor = try_divide(
        F.sum(target).over(by_weekday), F.sum(when(is_training, trend)).over(by_weekday)
    )
    return (
        demand.withColumn("seen", when(is_training, sqrt("units")))
        .withColumn("trend", exp(coalesce(growth_rate, lit(0.0)) * centered_day))
        .withColumn(
            "forecast_units",
            (trend * coalesce(weekday_factor, avg(target).over(by_category))) ** 2,
        )
    )

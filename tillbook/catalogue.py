"""Registry of batch queries and streaming jobs, keyed by name."""

from __future__ import annotations

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from tillbook.analysis import queries as analysis
from tillbook.plans import queries as plans
from tillbook.quality import queries as quality
from tillbook.reports import queries as reports
from tillbook.streaming import queries as streaming
from tillbook.streaming.monitors import DailyStoreRevenue, ExportQuality
from tillbook.streaming.sales import CleanSales, FactLoad
from tillbook.streaming.stock import LowStockAlerts, ProductUpsert

QUERIES: dict[str, Callable[[SparkSession, str], DataFrame]] = {
    name: function
    for module in (plans, quality, reports, analysis, streaming)
    for name, function in inspect.getmembers(module, inspect.isfunction)
    if function.__module__ == module.__name__ and not name.startswith("_")
}
STREAMS = {
    stream_cls.name: stream_cls
    for stream_cls in (
        CleanSales,
        FactLoad,
        DailyStoreRevenue,
        ExportQuality,
        ProductUpsert,
        LowStockAlerts,
    )
}

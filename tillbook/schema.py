"""Schemas for the pipeline's three entities: columns, types and model constraints."""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import DataFrame

PRICE_TYPE = "decimal(10,2)"
LINE_VALUE_TYPE = "decimal(21,2)"
MONEY_TOTAL_TYPE = "decimal(31,2)"
NEGATIVE_QUANTITY_FLAG = "flag_negative_quantity"
# Column holding the rejection reason; null for valid rows.
REASON = "reason"


class SchemaMismatch(ValueError):
    """Raised when an input's columns or types don't match its declared schema."""


@dataclass(frozen=True)
class Field:
    """A column definition. ``width`` and ``required`` are enforced in the model, not in staging."""

    name: str
    dtype: str = "string"
    width: int | None = None
    required: bool = False
    default: str | None = None
    csv_name: str | None = None
    exported: bool = True

    @property
    def header(self) -> str:
        """The column's name in CSV files."""
        return self.csv_name or self.name


@dataclass(frozen=True)
class Entity:
    """An entity (stores, products or sales) and its table name in each layer.

    The first field is the primary key of the model table.
    """

    dataset: str
    raw_table: str
    staging_table: str
    model_table: str
    quarantine_table: str
    fields: tuple[Field, ...]

    @property
    def key(self) -> str:
        return self.fields[0].name

    @property
    def columns(self) -> list[str]:
        return [field.name for field in self.fields]

    @property
    def schema(self) -> str:
        return ", ".join(f"{field.name} {field.dtype}" for field in self.fields)

    @property
    def raw_fields(self) -> list[Field]:
        return [field for field in self.fields if field.exported]

    @property
    def raw_columns(self) -> list[str]:
        return [field.name for field in self.raw_fields]

    @property
    def raw_schema(self) -> str:
        return ", ".join(f"{name} string" for name in self.raw_columns)


class Layer(NamedTuple):
    """The three tables of one layer: raw, staging or model."""

    stores: DataFrame
    products: DataFrame
    sales: DataFrame


@dataclass(frozen=True)
class Period:
    """An inclusive date range."""

    first: dt.date
    last: dt.date

    def __post_init__(self) -> None:
        if self.first > self.last:
            raise ValueError(
                f"the period starts on {self.first}, after its end on {self.last}"
            )


STORES = Entity(
    dataset="stores",
    raw_table="raw_stores",
    staging_table="stg_store",
    model_table="dim_store",
    quarantine_table="rejected_stores",
    fields=(
        Field("store_id", width=10, required=True),
        Field("store_name", width=100, required=True),
        Field("city", width=50),
        Field("region", width=50),
    ),
)

PRODUCTS = Entity(
    dataset="inventory",
    raw_table="raw_inventory",
    staging_table="stg_product",
    model_table="dim_product",
    quarantine_table="rejected_products",
    fields=(
        Field("product_id", width=10, required=True),
        Field("product_name", width=150),
        Field("category", width=50),
        Field("stock_on_hand", "int"),
        Field("reorder_level", "int"),
        Field("unit_cost", PRICE_TYPE),
        Field("supplier", width=100),
    ),
)

SALES = Entity(
    dataset="sales",
    raw_table="raw_sales",
    staging_table="stg_sales",
    model_table="fact_sales",
    quarantine_table="rejected_sales",
    fields=(
        Field("transaction_id", width=15, required=True),
        Field("txn_date", "date", required=True, csv_name="date"),
        Field("store_id", width=10, required=True),
        Field("product_id", width=10, required=True),
        Field("quantity", "int"),
        Field("unit_price", PRICE_TYPE),
        Field("payment_method", width=20),
        Field("channel", width=20),
        Field("customer_type", width=20),
        Field(NEGATIVE_QUANTITY_FLAG, "boolean", default="false", exported=False),
    ),
)

ENTITIES = (STORES, PRODUCTS, SALES)
RAW_TABLES = {entity.raw_table: entity for entity in ENTITIES}
STAGING_TABLES = {entity.staging_table: entity for entity in ENTITIES}
MODEL_TABLES = {entity.model_table: entity for entity in ENTITIES}
# Client-provided mapping from a staged ID to a product record.
RULING_SCHEMA = f"staged_id string, {PRODUCTS.schema}, price_from {PRICE_TYPE}"

# Default date range the stored model is expected to cover, unless a job overrides it.
EXPORT_WINDOW = Period(dt.date(2025, 6, 1), dt.date(2025, 10, 31))

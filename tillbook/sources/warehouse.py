"""The storage layout of one retail chain's warehouse."""

from __future__ import annotations

import hashlib
import re

from pyspark.sql import DataFrame, SparkSession

from tillbook.schema import ENTITIES, MODEL_TABLES, SALES, STAGING_TABLES, Entity, Layer
from tillbook.sources import catalog, folders
from tillbook.sources.published import PublishedTable, partition_by_month
from tillbook.sources.results import store_table


class Warehouse:
    """The staging tables, dimensional model and audit trail under one root directory.

    ``clean/``       the clean CSV files of a full run, with their audit log
    ``staging/``     typed catalog tables without constraints, so conflicts stay visible
    ``model/``       the star schema as published tables; sales are partitioned by month
    ``quarantine/``  every rejected row, with its reason
    ``audit/``       the previous values of changed rows, and the load ledgers
    ``streams/``     streaming checkpoints and the tables that the streams maintain

    All state is stored under the root, so a new instance or session resumes where another stopped.
    """

    def __init__(
        self, spark: SparkSession, root: str, database: str | None = None
    ) -> None:
        self.spark = spark
        self.root = root.rstrip("/")
        self.clean_dir = f"{self.root}/clean"
        digest = hashlib.sha256(
            folders.qualify_path(spark, self.root).encode()
        ).hexdigest()
        self.database = database or f"tillbook_{digest[:12]}"
        self._registered: set[Entity] = set()

    def create_staging(self, *entities: Entity) -> None:
        """Create the database and staging tables for ``entities`` (default: all) if missing."""
        unregistered = [
            entity for entity in entities or ENTITIES if entity not in self._registered
        ]
        if unregistered:
            tables = {entity.staging_table: entity for entity in unregistered}
            catalog.create_tables(
                self.spark, self.database, f"{self.root}/staging", tables
            )
            self._registered.update(unregistered)

    def staging_table(self, entity: Entity) -> str:
        """Return the qualified name of an entity's staging table, creating the table if needed."""
        self.create_staging(entity)
        return f"{self.database}.{entity.staging_table}"

    def staging_path(self, entity: Entity) -> str:
        """Return the directory of an entity's staging table."""
        return f"{self.root}/staging/{entity.staging_table}"

    def staged(self, entity: Entity) -> DataFrame:
        """Read an entity's staging table."""
        return self.spark.table(self.staging_table(entity))

    def read_staging(self) -> Layer:
        """Read the staging tables for stores, products and sales."""
        return Layer(*map(self.staged, ENTITIES))

    def create_model(self) -> None:
        """Create both dimension tables and the fact table if they do not exist."""
        for entity in ENTITIES:
            self.model(entity).create()

    def model(self, entity: Entity) -> PublishedTable:
        """Return an entity's dimension or fact table."""
        path = f"{self.root}/model/{entity.model_table}"
        partition_spec = (
            partition_by_month("txn_date", SALES.key) if entity is SALES else None
        )
        return PublishedTable(self.spark, path, entity.schema, partition_spec)

    def read_model(self) -> Layer:
        """Read the current snapshots of both dimension tables and the fact table."""
        return Layer(*(self.model(entity).read() for entity in ENTITIES))

    def find_table(self, name: str) -> DataFrame | None:
        """Return the staging or model table ``name``, or None if it was never created."""
        if entity := STAGING_TABLES.get(name):
            table_exists = folders.exists(self.spark, self.staging_path(entity))
            return self.staged(entity) if table_exists else None
        if entity := MODEL_TABLES.get(name):
            table = self.model(entity)
            return table.read() if table.current().number else None
        return None

    def quarantine(self, name: str, df: DataFrame) -> DataFrame:
        """Overwrite the quarantine table ``name`` with the rejected rows and read it back."""
        return store_table(df, f"{self.root}/quarantine", name)

    def quarantined(self, name: str) -> DataFrame:
        """Read the quarantine table ``name``."""
        return self.spark.read.parquet(f"{self.root}/quarantine/{name}")

    def audit(self, name: str, df: DataFrame) -> DataFrame:
        """Overwrite the audit table ``name`` and read it back."""
        return store_table(df, f"{self.root}/audit", name)

    def audited(self, name: str) -> DataFrame:
        """Read the audit table ``name``."""
        return self.spark.read.parquet(f"{self.root}/audit/{name}")

    def register_views(self) -> None:
        """Register each existing table's current state as a temp view with its unqualified name."""
        for name in (*STAGING_TABLES, *MODEL_TABLES):
            if (df := self.find_table(name)) is not None:
                df.createOrReplaceTempView(name)


def load_partition_path(name: str, load_name: str) -> str:
    """Return the path of one load's partition in the quarantine or audit table ``name``.

    The partitions form one table with a ``load`` column. Rerunning a load overwrites only its own
    partition.
    """
    if not re.fullmatch(r"[\w.-]+", load_name):
        raise ValueError(
            f"name a load with letters, digits, '.', '_' and '-' only, not {load_name!r}"
        )
    return f"{name}/load={load_name}"


def next_version_partition_path(name: str, table: PublishedTable) -> str:
    """Return the partition path in the audit table ``name`` for the next version of ``table``.

    The partitions form one table with a ``version`` column. Retrying a write that failed before
    its commit reuses the same partition, so nothing is recorded twice.
    """
    return f"{name}/version={table.current().number + 1}"

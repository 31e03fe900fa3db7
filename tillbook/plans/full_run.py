"""Resumable end-to-end pipeline from the raw exports to the store revenue report.

Each stage overwrites its own output, so an interrupted stage is safe to rerun. A stage is complete
only if the run's journal records it, its input is unchanged and its output is intact.
"""

from __future__ import annotations

import logging
from dataclasses import dataclass
from functools import partial
from itertools import chain
from typing import Any

from pyspark.sql import DataFrame

from tillbook.plans.cleaning import clean_exports
from tillbook.plans.model import build_dimensions, build_facts
from tillbook.plans.staging import load_clean_files
from tillbook.plans.validation import validate_warehouse
from tillbook.reports.revenue import order_by_revenue_desc, revenue_by_store
from tillbook.schema import ENTITIES, PRODUCTS, SALES, STORES, Entity, Period
from tillbook.session import UNSORTED_WRITES, run_concurrently, temporary_settings
from tillbook.sources import folders
from tillbook.sources.csv_files import clean_path
from tillbook.sources.exports import export_paths
from tillbook.sources.journal import Journal
from tillbook.sources.results import store_table
from tillbook.sources.warehouse import Warehouse

log = logging.getLogger(__name__)

STAGES = ("cleaning", "staging", "dimensions", "facts", "validation", "report")
_REPORT = "revenue_by_store"
_ENTITIES_BY_STAGE = {"dimensions": (STORES, PRODUCTS), "facts": (SALES,)}
_SETTINGS = {
    # When there are too many ids to broadcast, let AQE use a shuffled hash join if their
    # partitions are small enough. This avoids sorting the sales.
    "spark.sql.adaptive.maxShuffledHashJoinLocalMapThreshold": "64m",
    # The JVM won't JIT-compile larger methods, and the code generated for the sales rules is
    # close to this size.
    "spark.sql.codegen.hugeMethodLimit": "8000",
}


@dataclass(frozen=True)
class FullRun:
    """A pipeline run that loads the exports in ``raw_dir`` into a warehouse.

    The clean files, reports and journal are stored in the warehouse's ``clean``, ``reports`` and
    ``run`` directories. ``window`` is the expected date range of the sales, and ``multiline``
    allows line breaks inside the exports' quoted fields.
    """

    raw_dir: str
    warehouse: Warehouse
    window: Period | None = None
    multiline: bool = False

    def run(
        self, stop_after: str = STAGES[-1], redo_from: str | None = None
    ) -> list[str]:
        """Run the pending stages through ``stop_after`` and return the stages that ran.

        ``redo_from`` forces a rerun from that stage, even if it already completed.
        """
        executed_stages = []
        for index, name in enumerate(STAGES[: STAGES.index(stop_after) + 1]):
            finished, input_fingerprint = self.finished_stages(), self._describe_input(
                name
            )
            if name != redo_from and self._stands(
                name, finished.get(name, {}), input_fingerprint
            ):
                log.info("%s: already finished", name)
                continue
            upstream = {stage: finished[stage] for stage in STAGES[:index]}
            if finished != upstream:
                # Invalidate this stage and all downstream stages before modifying their output.
                self._journal.add(upstream)
            record = {"input": input_fingerprint, "counts": self._work(name)}
            self._journal.add(
                upstream | {name: record | {"output": self._describe_output(name)}}
            )
            executed_stages.append(name)
        return executed_stages

    def finished_stages(self) -> dict[str, dict[str, Any]]:
        """Return each completed stage's journal record: ``input``, ``output`` and ``counts``."""
        return self._journal.latest()[1]

    def store_revenue(self) -> DataFrame:
        """Read the saved store revenue report, ordered by revenue descending."""
        report = self.warehouse.spark.read.parquet(f"{self._reports_dir}/{_REPORT}")
        return order_by_revenue_desc(report, "store_name", "city")

    @property
    def _reports_dir(self) -> str:
        return f"{self.warehouse.root}/reports"

    @property
    def _journal(self) -> Journal:
        return Journal(self.warehouse.spark, f"{self.warehouse.root}/run")

    def _describe_input(self, stage: str) -> str:
        """Return a fingerprint that changes whenever the stage's input changes."""
        spark = self.warehouse.spark
        clean_dir = self.warehouse.clean_dir
        staging_path = self.warehouse.staging_path

        def fingerprint_files(*paths: str) -> str:
            return folders.fingerprint(spark, paths).digest

        def format_versions(*entities: Entity) -> str:
            return str(
                [self.warehouse.model(entity).current().number for entity in entities]
            )

        if stage == "cleaning":
            exports = (export_paths(spark, self.raw_dir, entity) for entity in ENTITIES)
            return f"{fingerprint_files(*chain.from_iterable(exports))} multiline={self.multiline}"
        if stage == "staging":
            return fingerprint_files(
                *(clean_path(clean_dir, entity) for entity in ENTITIES)
            )
        if stage == "dimensions":
            return fingerprint_files(staging_path(STORES), staging_path(PRODUCTS))
        if stage == "facts":
            return f"{fingerprint_files(staging_path(SALES))} {format_versions(STORES, PRODUCTS)}"
        if stage == "validation":
            return f"{format_versions(*ENTITIES)} {self.window}"
        return format_versions(*ENTITIES)

    def _describe_output(self, stage: str, until: int | None = None) -> list:
        """Return a stage's published table versions, or its files' fingerprint up to ``until``.

        Later jobs may append to staging or publish new model versions without invalidating the
        stage. Missing, truncated or replaced files do invalidate it.
        """
        warehouse = self.warehouse
        if entities := _ENTITIES_BY_STAGE.get(stage):
            return [warehouse.model(entity).current().number for entity in entities]
        paths = {
            "cleaning": [
                clean_path(warehouse.clean_dir, entity) for entity in ENTITIES
            ],
            "staging": [warehouse.staging_path(entity) for entity in ENTITIES],
            "validation": [f"{warehouse.root}/validation"],
            "report": [f"{self._reports_dir}/{_REPORT}"],
        }
        return list(folders.fingerprint(warehouse.spark, paths[stage], until))

    def _stands(self, stage: str, record: dict[str, Any], source: str) -> bool:
        """Return whether a completed stage's input is unchanged and its output is intact."""
        if record.get("input") != source or not (output := record.get("output")):
            return False
        if stage in _ENTITIES_BY_STAGE:
            tables = map(self.warehouse.model, _ENTITIES_BY_STAGE[stage])
            return all(
                table.holds_version(version) for table, version in zip(tables, output)
            )
        return self._describe_output(stage, until=output[-1]) == output

    def _work(self, stage: str) -> dict[str, Any]:
        """Run one stage and return its counts."""
        warehouse = self.warehouse
        stage_runners = {
            "cleaning": self._clean,
            "staging": self._load,
            "dimensions": lambda: build_dimensions(warehouse, warehouse.read_staging()),
            "facts": lambda: build_facts(warehouse, warehouse.staged(SALES)),
            "validation": lambda: validate_warehouse(warehouse, self.window),
            "report": self._report,
        }
        with temporary_settings(warehouse.spark, _SETTINGS):
            return stage_runners[stage]()

    def _clean(self) -> dict[str, Any]:
        spark = self.warehouse.spark
        clean_dir = self.warehouse.clean_dir
        return clean_exports(spark, self.raw_dir, clean_dir, self.multiline)

    def _load(self) -> dict[str, Any]:
        cleaning_counts = self.finished_stages()["cleaning"]["counts"]

        def load_entity(entity: Entity) -> tuple[str, dict[str, int]]:
            path = clean_path(self.warehouse.clean_dir, entity)
            expected_count = cleaning_counts[entity.dataset]["clean_rows"]
            return entity.staging_table, load_clean_files(
                self.warehouse, path, entity, expected_count
            )

        self.warehouse.create_staging()
        load_tasks = (partial(load_entity, entity) for entity in ENTITIES)
        with temporary_settings(self.warehouse.spark, UNSORTED_WRITES):
            return dict(run_concurrently(self.warehouse.spark, *load_tasks))

    def _report(self) -> dict[str, Any]:
        model = self.warehouse.read_model()
        report = revenue_by_store(model.sales, model.stores)
        return {"report_rows": store_table(report, self._reports_dir, _REPORT).count()}

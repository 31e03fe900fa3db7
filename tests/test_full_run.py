"""Test stopping and resuming the full pipeline, from raw exports to report."""

from __future__ import annotations

from pathlib import Path
from urllib.parse import urlparse

import pytest

from tests.support import (
    get_file_mtimes,
    make_product,
    products,
    collect_rows,
    sales,
    write_exports,
)
from tillbook.plans import full_run
from tillbook.plans.full_run import STAGES, FullRun
from tillbook.schema import PRODUCTS, SALES
from tillbook.sources import catalog
from tillbook.sources.scratch import get_checkpoint_dir
from tillbook.sources.warehouse import Warehouse

EXPECTED_REPORT = [("Web Shop", None, 1, 22.5, 22.5), ("Hill Shop", "Hill", 1, 10, 10)]


@pytest.fixture
def restart(spark, tmp_path):
    raw_dir = write_exports(tmp_path / "raw")
    return lambda: FullRun(raw_dir, Warehouse(spark, str(tmp_path / "warehouse")))


def run_and_crash_after(step: str, run: FullRun) -> None:
    """Simulate a crash after ``step`` writes its output but before the journal records it."""
    original_step = getattr(full_run, step)

    def failing_step(*args):
        original_step(*args)
        raise ConnectionError

    with pytest.MonkeyPatch.context() as monkeypatch, pytest.raises(ConnectionError):
        monkeypatch.setattr(full_run, step, failing_step)
        run.run()


def test_resuming_after_each_stage_crash_matches_uninterrupted_run(restart):
    steps = ["clean_exports", "load_clean_files", "build_dimensions", "build_facts"]
    for i, step in enumerate(steps):
        run_and_crash_after(step, restart())
        assert tuple(restart().finished_stages()) == STAGES[:i]
    run = restart()
    assert run.run() == ["facts", "validation", "report"]
    assert collect_rows(run.store_revenue()) == EXPECTED_REPORT
    assert run.warehouse.staged(SALES).count() == 6
    counts = run.finished_stages()["facts"]["counts"]
    assert counts == {"loaded": 4, "no_product": 1, "missing_required": 1}

    mtimes_before = get_file_mtimes(run.warehouse.root)
    assert restart().run() == []
    assert get_file_mtimes(run.warehouse.root) == mtimes_before
    assert restart().run(redo_from="validation") == ["validation", "report"]


def test_changed_input_reruns_its_stage_and_downstream_stages(spark, restart):
    run = restart()
    assert run.run(stop_after="facts") == list(STAGES[:4])
    catalog.append_to_table(
        products(spark, make_product("P9")), run.warehouse.staging_table(PRODUCTS)
    )
    assert restart().run(stop_after="facts") == ["dimensions", "facts"]
    assert run.warehouse.model(SALES).read().count() == 5

    write_exports(Path(run.raw_dir), "T1,2025-07-01,S1,P1,1,3.00,,,")
    run_and_crash_after("clean_exports", restart())
    assert restart().finished_stages() == {}
    assert restart().run() == list(STAGES)
    assert collect_rows(run.store_revenue()) == [("Hill Shop", "Hill", 1, 3, 3)]


def test_restart_reloads_corrupted_staging_table(spark, restart):
    checkpoint_dir = Path(urlparse(get_checkpoint_dir(spark)).path)
    run = restart()
    entries_before = set(checkpoint_dir.iterdir())
    run.run(stop_after="facts")
    assert (
        set(checkpoint_dir.iterdir()) == entries_before
    ), "a run leaves no scratch folder"
    catalog.reload_table(sales(spark), run.warehouse.staging_table(SALES))
    assert restart().run(stop_after="facts") == ["staging", "dimensions", "facts"]
    assert run.warehouse.model(SALES).read().count() == 4

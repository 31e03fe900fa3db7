"""Helpers for building small synthetic corpora, and reference implementations of the operators."""

from __future__ import annotations

import random
import re
from collections.abc import Callable, Iterable
from itertools import combinations

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

# Column names that the operators use internally.
CONFLICTING_COLUMNS = "count key place places leader size score spans label weight start end block".split()
SYLLABLES = "ba do ki lu me no pra ste ti vo wen zu".split()


def make_df(
    spark: SparkSession, rows: Iterable[tuple], **schema: pa.DataType
) -> DataFrame:
    """Create a DataFrame with extra columns that collide with the operators' internal names.

    The schema defaults to ``doc_id`` and ``text``.
    """
    schema = schema or {"doc_id": pa.int64(), "text": pa.string()}
    table = pa.Table.from_pylist(
        [dict(zip(schema, row)) for row in rows], pa.schema(schema)
    )
    for name in CONFLICTING_COLUMNS:
        if name not in schema:
            table = table.append_column(
                name, pa.array(["extra"] * len(table), pa.string())
            )
    return spark.createDataFrame(table)


def generate_words(rng: random.Random, count: int) -> list[str]:
    """Generate ``count`` synthetic words from random syllables."""
    return ["".join(rng.choices(SYLLABLES, k=rng.randint(1, 4))) for _ in range(count)]


def substitute_words(
    rng: random.Random, words: list[str], num_edits: int, choices: int = 10**6
) -> list[str]:
    """Return a copy with ``num_edits`` random words replaced from a vocabulary of size ``choices``."""
    edit_positions = set(rng.sample(range(len(words)), num_edits))
    return [
        f"x{rng.randrange(choices)}" if i in edit_positions else w
        for i, w in enumerate(words)
    ]


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0d]+", text or "")


def max_text_by_id(rows: Iterable[tuple]) -> dict[int, str]:
    """Return the lexicographically greatest text per non-null id, treating null text as empty."""
    return dict(sorted((row[0], row[1] or "") for row in rows if row[0] is not None))


def brute_force_components(
    nodes: dict, is_linked: Callable
) -> dict[int, tuple[int, int]]:
    """Compare all pairs to find each node's degree and the smallest id in its connected component."""
    degrees, components = dict.fromkeys(nodes, 0), {node: node for node in nodes}
    for left, right in combinations(nodes, 2):
        if is_linked(nodes[left], nodes[right]):
            degrees[left] += 1
            degrees[right] += 1
            min_root, max_root = sorted((components[left], components[right]))
            if min_root != max_root:
                components = {
                    node: min_root if root == max_root else root
                    for node, root in components.items()
                }
    return {node: (degrees[node], components[node]) for node in nodes}


def assert_matches_sql(result_df: DataFrame, sql: str, data_dir: str) -> None:
    """Assert that a DataFrame's columns and rows match the reference SQL run in DuckDB."""
    with duckdb.connect() as conn:
        for name in ("documents", "embeddings"):
            conn.read_parquet(f"{data_dir}/{name}.parquet").create_view(name)
        expected = conn.sql(sql)
        assert result_df.columns == expected.columns
        assert sorted(map(tuple, result_df.collect())) == sorted(expected.fetchall())

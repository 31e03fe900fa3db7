"""Group near-duplicate embeddings with an epsilon grid order join (Böhm et al., 2001).

Two unit vectors meet a cosine threshold when they are within a distance epsilon. Vectors are sorted
by their cell in an epsilon-wide grid over the top principal components. Intervals of the sorted
sequence are joined recursively, and a pair of intervals is pruned when their bounding boxes are
more than epsilon apart. This is safe because projection never increases distances. The upper levels
of the recursion are Spark joins on the boxes. The lower levels run locally on each pair of blocks.

Pruning depends on the data. If vectors are spread evenly over many dimensions, little is pruned and
the cost is quadratic in the number of distinct vectors per label.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    arrow_udf,
    col,
    count,
    exists,
    explode,
    expr,
    floor,
    forall,
    isnotnull,
    lit,
    size,
    struct,
    transform,
    when,
)

from tillbook.llm.arrays import (
    lengths_to_offsets,
    from_list_array,
    lengths_to_row_indices,
    concat_ranges,
    to_list_array,
)
from tillbook.llm.documents import deduplicate_by_key
from tillbook.llm.groups import (
    LINK_SUMMARY_SCHEMA,
    assign_representatives,
    fingerprint,
    summarize_links,
    with_components,
)
from tillbook.llm.tasks import Columns, map_batches, working_tables
from tillbook.operators.joins import skew_safe_join
from tillbook.operators.ordering import running_total
from tillbook.sources.scratch import ScratchDir, materialize

# Children per interval in the upper recursion levels. The lower levels split intervals in half.
_FAN_OUT = 64
_LEAF_ROWS = 256
# A vector is shuffled once per nearby block, so blocks are as large as comfortably fits in a task.
_BLOCK_ROWS, _BLOCK_COMPONENTS = 4096, 1 << 20
# A task summarizes its buffered edges once it has this many.
_MAX_BUFFERED_EDGES = 1 << 19
# PCA uses only this many leading dimensions, which bounds the size of the covariance matrix.
_AXIS_COMPONENTS = 256
# Added to epsilon when pruning, so that rounding error never drops a matching pair.
_TOLERANCE = 1e-6


def embedding_groups(
    vectors: DataFrame,
    cosine: float = 0.93,
    grid_dimensions: int = 8,
    block_rows: int | None = None,
) -> DataFrame:
    """Link vectors with the same non-null ``label`` and a cosine similarity of at least ``cosine``.

    ``vectors`` has ``vec_id``, ``embedding`` and ``label``. Similarity is computed in double
    precision. ``grid_dimensions`` and ``block_rows`` only affect performance.

    Returns one row per vector: ``vec_id``, ``n_links`` (number of directly linked vectors),
    ``component_id`` (minimum id in the connected component) and ``kept`` (true for that id).

    Vectors that are null, empty or all zero, or contain a null or non-finite value, have no links.
    Vectors of different lengths are never linked. Rows with a null id are dropped, and duplicate
    ids keep the greatest row by embedding and label. Empty input returns an empty result.
    """
    if not -1 <= cosine <= 1:
        raise ValueError("a cosine lies between -1 and 1")
    typed = vectors.select(col("vec_id").cast("long"), "embedding", "label")
    if dict(typed.dtypes)["embedding"] != "array<float>":
        typed = typed.withColumn("embedding", col("embedding").cast("array<double>"))
    deduped = deduplicate_by_key(typed, "vec_id", "embedding", "label")
    is_finite = forall(
        "embedding", lambda value: value.isNotNull() & (F.abs(value) < math.inf)
    )
    is_valid = (
        isnotnull("label") & is_finite & exists("embedding", lambda value: value != 0)
    )
    with working_tables(vectors.sparkSession) as scratch:
        digest = when(is_valid, fingerprint("label", "embedding")).alias("digest")
        digests = scratch.save(deduped.select("vec_id", digest))
        members = scratch.save(assign_representatives(digests, "vec_id", "digest"))
        weights = members.groupBy(col("leader").alias("vec_id")).agg(
            count("*").alias("weight")
        )
        representatives = scratch.save(deduped.filter(is_valid).join(weights, "vec_id"))
        join = GridJoin(
            cosine, grid_dimensions, block_rows or _rows_per_block(representatives)
        )
        tiles = join.tiles(
            scratch.save(join.in_grid_order(representatives, scratch)), scratch
        )
        links = tiles.groupBy("space", "low", "high").applyInArrow(
            lambda tile: join.links(tile), LINK_SUMMARY_SCHEMA
        )
        is_kept = (col("vec_id") == col("component_id")).alias("kept")
        components = with_components(members, links, scratch)
        return materialize(
            components.select("vec_id", "n_links", "component_id", is_kept)
        )


def _max_dimension(vectors: DataFrame) -> int:
    return vectors.agg(F.max(size("embedding"))).first()[0] or 1


def _rows_per_block(vectors: DataFrame) -> int:
    return min(
        max(_BLOCK_COMPONENTS // _max_dimension(vectors), _LEAF_ROWS), _BLOCK_ROWS
    )


def principal_axes(vectors: DataFrame, n_axes: int) -> np.ndarray:
    """Return the top ``n_axes`` principal axes of the normalized vectors as matrix columns."""
    width = min(_max_dimension(vectors), _AXIS_COMPONENTS)
    partial_moments = map_batches(
        vectors.select("embedding"), partial(_moments, width), "at int, sum double"
    )
    indices, sums = partial_moments.groupBy("at").sum("sum").toArrow().columns
    moments = np.zeros((width + 1, width + 1))
    moments.flat[indices.to_numpy()] = sums.to_numpy()
    totals = moments[-1, :-1]
    scatter = moments[:-1, :-1] - np.outer(totals, totals) / max(moments[-1, -1], 1)
    axes = np.linalg.eigh(scatter).eigenvectors[:, ::-1][:, :n_axes]
    return np.pad(axes, ((0, 0), (0, n_axes - axes.shape[1])))


def _normalize_vectors(column: pa.Array | pa.ChunkedArray, width: int) -> np.ndarray:
    """L2-normalize vectors in double precision, then truncate or zero-pad them to ``width``."""
    values, lengths = from_list_array(column)
    starts = lengths_to_offsets(lengths)[:-1]
    rows = lengths_to_row_indices(lengths)
    cols = concat_ranges(0, lengths)
    values = (
        values.astype(np.float64) / np.maximum.reduceat(np.abs(values), starts)[rows]
    )
    values /= np.sqrt(np.add.reduceat(values * values, starts))[rows]
    matrix = np.zeros((len(lengths), width))
    in_bounds = cols < width
    matrix[rows[in_bounds], cols[in_bounds]] = values[in_bounds]
    return matrix


def _moments(width: int, batch: pa.RecordBatch) -> Columns:
    augmented = np.pad(
        _normalize_vectors(batch["embedding"], width),
        ((0, 0), (0, 1)),
        constant_values=1,
    )
    return {"at": np.arange((width + 1) ** 2), "sum": (augmented.T @ augmented).ravel()}


@dataclass(frozen=True)
class GridJoin:
    """Parameters and stages of the epsilon grid order join."""

    cosine: float
    dimensions: int
    block_rows: int

    @property
    def epsilon(self) -> float:
        return math.sqrt(2 - 2 * self.cosine) + _TOLERANCE

    def in_grid_order(self, vectors: DataFrame, scratch: ScratchDir) -> DataFrame:
        """Add each vector's PCA projection (``point``) and its ``block`` number in grid order.

        The sort keeps each ``space`` (vectors with the same label and length) contiguous.
        """
        axes = principal_axes(vectors, self.dimensions)

        def project(embeddings: pa.Array) -> pa.Array:
            points = _normalize_vectors(embeddings, len(axes)) @ axes
            return to_list_array(
                points.ravel(), axes.shape[1] * np.arange(len(points) + 1)
            )

        projected = vectors.select(
            struct("label", size("embedding").alias("length")).alias("space"),
            "vec_id",
            "embedding",
            "weight",
            arrow_udf(project, "array<double>")("embedding").alias("point"),
            lit(1).alias("one"),
        ).withColumn(
            "cell", transform("point", lambda value: floor(value / self.epsilon))
        )
        ranked = running_total(
            projected, ["space", "cell", "point", "vec_id"], "one", "rank", scratch
        )
        block = expr(f"(rank - 1) DIV {self.block_rows}")
        return ranked.withColumn("block", block).drop("one", "cell", "rank")

    def close_blocks(self, sorted_vectors: DataFrame, scratch: ScratchDir) -> DataFrame:
        """Find the candidate block pairs in each space by top-down bounding box pruning."""
        axes = range(self.dimensions)
        boxes = scratch.save(
            sorted_vectors.groupBy("space", "block").agg(
                *(F.min(col("point")[axis]).alias(f"from_{axis}") for axis in axes),
                *(F.max(col("point")[axis]).alias(f"to_{axis}") for axis in axes),
            )
        )
        squared_gaps = (
            f"pow(greatest(0, a.from_{axis} - b.to_{axis}, b.from_{axis} - a.to_{axis}), 2)"
            for axis in axes
        )
        is_candidate = (col("a.node") <= col("b.node")) & (
            expr(" + ".join(squared_gaps)) <= self.epsilon**2
        )
        max_block = boxes.agg(F.max("block")).first()[0] or 0
        span = 1
        while span * _FAN_OUT <= max_block:
            span *= _FAN_OUT
        pairs = boxes.select(
            "space", lit(0).alias("low"), lit(0).alias("high")
        ).distinct()
        while span:
            nodes = boxes.groupBy("space", expr(f"block DIV {span}").alias("node")).agg(
                *(F.min(f"from_{axis}").alias(f"from_{axis}") for axis in axes),
                *(F.max(f"to_{axis}").alias(f"to_{axis}") for axis in axes),
            )
            children = nodes.select("space", expr(f"node DIV {_FAN_OUT}"), struct("*"))
            for parent, child in (("low", "a"), ("high", "b")):
                pairs = skew_safe_join(
                    pairs, children.toDF("space", parent, child), ["space", parent]
                )
            pairs = scratch.save(
                pairs.filter(is_candidate).selectExpr(
                    "space", "a.node AS low", "b.node AS high"
                )
            )
            span //= _FAN_OUT
        return pairs

    def tiles(self, sorted_vectors: DataFrame, scratch: ScratchDir) -> DataFrame:
        """Replicate each vector to every tile (candidate block pair) that includes its block."""
        pair_blocks = explode(array_distinct(array("low", "high")))
        pairs = self.close_blocks(sorted_vectors, scratch).withColumn(
            "block", pair_blocks
        )
        return sorted_vectors.join(pairs, ["space", "block"])

    def links(self, tile: pa.Table) -> pa.Table:
        """Join a tile's two blocks, or self-join its only block, and summarize the links."""
        points = from_list_array(tile["point"])[0].reshape(tile.num_rows, -1)
        blocks = tile["block"].to_numpy()
        order = np.lexsort(
            (points[:, 0], *np.floor(points / self.epsilon).T[::-1], blocks)
        )
        tile, blocks = tile.take(order), blocks[order]
        unit_vectors = _normalize_vectors(tile["embedding"], len(tile["embedding"][0]))
        low, high = (
            slice(*np.searchsorted(blocks, tile[side][0].as_py() + np.arange(2)))
            for side in ("low", "high")
        )
        pair_batches = _batch_pairs(self._join(unit_vectors, points[order], low, high))
        ids = tile["vec_id"].to_numpy()
        weights = tile["weight"].to_numpy()
        summaries = (summarize_links(ids, weights, *pairs.T) for pairs in pair_batches)
        return pa.concat_tables(map(pa.table, summaries))

    def _join(
        self, unit_vectors: np.ndarray, points: np.ndarray, low: slice, high: slice
    ) -> Iterator[np.ndarray]:
        """Yield matching row pairs (i, j), with i in ``low``, j in ``high`` and i < j."""
        low_points = points[low]
        high_points = points[high]
        if not len(low_points) or not len(high_points) or low.start >= high.stop:
            return
        gaps = np.maximum(
            low_points.min(0) - high_points.max(0),
            high_points.min(0) - low_points.max(0),
        )
        if np.linalg.norm(gaps.clip(0)) > self.epsilon:
            return
        if max(len(low_points), len(high_points)) <= _LEAF_ROWS:
            pairs = np.argwhere(
                unit_vectors[low] @ unit_vectors[high].T >= self.cosine
            ) + (low.start, high.start)
            yield pairs[pairs[:, 0] < pairs[:, 1]]
            return
        for left in _split_interval(low):
            for right in _split_interval(high):
                yield from self._join(unit_vectors, points, left, right)


def _batch_pairs(pair_chunks: Iterable[np.ndarray]) -> Iterator[np.ndarray]:
    """Batch pairs into arrays of about ``_MAX_BUFFERED_EDGES``. The last batch may be empty."""
    buffer, n_buffered = [], 0
    for pairs in pair_chunks:
        buffer.append(pairs)
        n_buffered += len(pairs)
        if n_buffered >= _MAX_BUFFERED_EDGES:
            yield np.concatenate(buffer)
            buffer, n_buffered = [], 0
    yield np.concatenate([np.zeros((0, 2), int), *buffer])


def _split_interval(interval: slice) -> tuple[slice, slice]:
    middle = (interval.start + interval.stop) // 2
    return slice(interval.start, middle), slice(middle, interval.stop)

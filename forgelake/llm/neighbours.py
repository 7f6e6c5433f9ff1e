"""Approximate nearest neighbour search by maximum inner product, using a :class:`KMeansTree`.

The tree is fitted on a bounded sample, and then every vector is assigned to a leaf. Queries visit leaves in
best-bin-first order. The number of visits is increased until a bounded sample of the queries reaches the target recall
against brute-force search. Adjacent leaves are grouped into cells, so a query is shuffled once per cell that it visits.
Cells with many vectors or many queries are split into tiles of bounded size.

Inputs need ``vec_id`` and ``embedding``; other columns are ignored. A row is dropped if its id is null, or if its
vector is null, zero or has a null or non-finite component. Rows are deduplicated by id, keeping the lexicographically
smallest vector. Vectors shorter than the longest indexed one are zero-padded.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, broadcast, desc, inline, lit, xxhash64

from forgelake.llm.arrays import (
    from_list_array,
    lengths_to_offsets,
    offsets_to_segment_ids,
    group_indices_by_key,
    concat_ranges,
    to_list_array,
)
from forgelake.llm.frames import stored
from forgelake.llm.kmeans_tree import KMeansTree
from forgelake.operators.ranking import top_per_group

_ROUTE_SCHEMA = (
    "vec_id bigint, embedding array<double>, cell bigint, leaves array<bigint>"
)
_NEIGHBOURS_SCHEMA = (
    "query_id bigint, found array<struct<vec_id bigint, leaf int, score double>>"
)
_QUERY_BATCH_SIZE = 256
_MIN_LEAF_POINTS = 8


class VectorIndex(NamedTuple):
    """The tree, the vector count per leaf, and the materialised ``vectors`` with their assigned ``leaf``."""

    tree: KMeansTree
    dimensions: int
    leaf_sizes: np.ndarray
    vectors: DataFrame


class Calibration(NamedTuple):
    """The number of leaves to visit per query, and the recall measured at that setting."""

    visits: int
    recall: float


def select_valid_vectors(df: DataFrame) -> DataFrame:
    """Cast embeddings to double precision, drop invalid rows and deduplicate by ``vec_id``."""
    vectors = df.selectExpr(
        "bigint(vec_id) AS vec_id", "CAST(embedding AS array<double>) AS embedding"
    )
    is_finite = "forall(embedding, part -> coalesce(abs(part) < double('inf'), false))"
    valid_vectors = vectors.filter(
        f"vec_id IS NOT NULL AND {is_finite} AND exists(embedding, part -> part != 0)"
    )
    return stored(
        valid_vectors.groupBy("vec_id").agg(F.min("embedding").alias("embedding")),
        "vectors",
    )


def nearest_neighbours(
    vectors: DataFrame, queries: DataFrame, k: int, recall: float = 0.95
) -> DataFrame:
    """Index ``vectors``, calibrate, and return the :func:`search` results with a ``measured_recall`` column."""
    index = build_index(select_valid_vectors(vectors))
    queries = select_valid_vectors(queries)
    calibration = calibrate(index, queries, k, recall)
    return search(index, queries, k, calibration.visits).withColumn(
        "measured_recall", lit(calibration.recall)
    )


def build_index(
    vectors: DataFrame,
    branching: int = 16,
    leaf_size: int = 64,
    sample_size: int = 32_768,
) -> VectorIndex:
    """Index validated vectors using a tree fitted on at most ``sample_size`` of them.

    Leaves hold about ``leaf_size`` vectors if the sample is large enough; otherwise they grow with the table.
    """
    n_vectors, dimensions = vectors.selectExpr(
        "count(*)", "coalesce(max(size(embedding)), 1)"
    ).first()
    sample = (
        _to_matrix(_sample(vectors, sample_size)["embedding"], dimensions)
        if n_vectors
        else np.zeros((1, dimensions))
    )
    tree = KMeansTree(
        sample,
        branching,
        max(_MIN_LEAF_POINTS, leaf_size * len(sample) // max(n_vectors, 1)),
    )
    assign_leaf = arrow_udf(
        lambda column: pa.array(tree.leaves_of(_to_matrix(column, dimensions))), "int"
    )
    indexed = stored(
        vectors.withColumn("leaf", assign_leaf("embedding")), "vector-index"
    )
    return VectorIndex(
        tree, dimensions, _count_by(indexed, "leaf", tree.leaves), indexed
    )


def calibrate(
    index: VectorIndex,
    queries: DataFrame,
    k: int,
    recall: float,
    sample_size: int = 256,
) -> Calibration:
    """Find the number of leaf visits that validated queries need to reach the target ``recall`` at ``k``.

    Ground truth is computed by brute force for at most ``sample_size`` queries. The number of visits is then increased
    until their mean recall is two standard errors above the target.
    """
    sample = _sample(queries, sample_size)
    dimensions = index.dimensions

    def brute_force_search(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield from _top_k_neighbours(
                sample, pa.table(batch), k, dimensions
            ).to_batches()

    ground_truth = _best(
        index.vectors.mapInArrow(brute_force_search, _NEIGHBOURS_SCHEMA), k
    ).toArrow()
    if not ground_truth.num_rows:
        return Calibration(1, 1.0)
    query_indices = np.searchsorted(sample["vec_id"], ground_truth["query_id"])
    leaves = ground_truth["leaf"].to_numpy()
    leaf_ranks = np.zeros(len(leaves), np.int64)
    for i, query in enumerate(_to_matrix(sample["embedding"], dimensions)):
        leaf_ranks[query_indices == i] = np.argsort(list(index.tree.best_bins(query)))[
            leaves[query_indices == i]
        ]
    visits = 1
    while True:
        recalls = np.bincount(query_indices, leaf_ranks < visits) / np.maximum(
            np.bincount(query_indices), 1
        )
        if (
            recalls.mean() - 2 * recalls.std() / np.sqrt(len(recalls)) >= recall
            or visits > leaf_ranks.max()
        ):
            return Calibration(visits, float(recalls.mean()))
        visits += visits // 20 + 1


def search(
    index: VectorIndex, queries: DataFrame, k: int, visits: int, tile_size: int = 4096
) -> DataFrame:
    """Return the top ``k`` matches per validated query: ``query_id``, 1-based ``rank``, ``vec_id`` and exact ``score``.

    The vector with the query's own id is excluded, and ties go to the smaller id. A query visits more than ``visits``
    leaves if they hold too few vectors, so it gets fewer than ``k`` results only if the index has too few candidates.
    """
    dimensions = index.dimensions
    _, cell_of = np.unique(
        lengths_to_offsets(index.leaf_sizes)[:-1] // tile_size, return_inverse=True
    )
    route = partial(
        _route_queries, index.tree, dimensions, index.leaf_sizes, cell_of, visits, k
    )
    # Tree traversal costs far more than shuffling a query, so repartition regardless of the input's size in bytes.
    n_partitions = max(
        queries.sparkSession.sparkContext.defaultParallelism,
        queries.count() // tile_size,
    )
    routes = stored(
        queries.repartition(n_partitions, "vec_id").mapInArrow(route, _ROUTE_SCHEMA),
        "routes",
    )

    # Split each cell into a grid of tiles, hashing its vectors to grid rows and its queries to grid columns.
    heights = np.maximum(
        np.bincount(cell_of, index.leaf_sizes).astype(np.int64) // tile_size, 1
    )
    widths = _count_by(routes, "cell", len(heights)) // tile_size + 1
    grid = {
        "leaf": np.arange(len(cell_of)),
        "cell": cell_of,
        "height": heights[cell_of],
        "width": widths[cell_of],
    }
    grid_df = queries.sparkSession.createDataFrame(pa.table(grid))
    tiled_queries = routes.join(
        broadcast(grid_df.drop("leaf").distinct()), "cell"
    ).selectExpr(
        *routes.columns,
        "explode(sequence(0, height - 1)) AS row",
        "pmod(xxhash64(vec_id), width) AS column",
    )
    tiled_vectors = index.vectors.join(broadcast(grid_df), "leaf").selectExpr(
        *index.vectors.columns,
        "cell AS cell",
        "pmod(xxhash64(vec_id), height) AS row",
        "explode(sequence(0, width - 1)) AS column",
    )
    tiles = tiled_queries.groupBy("cell", "row", "column").cogroup(
        tiled_vectors.groupBy("cell", "row", "column")
    )
    candidates = tiles.applyInArrow(
        lambda query_table, vector_table: _top_k_neighbours(
            query_table, vector_table, k, dimensions
        ),
        _NEIGHBOURS_SCHEMA,
    )
    return _best(candidates, k).selectExpr(
        "query_id", "int(position) AS rank", "vec_id", "score"
    )


def _sample(vectors: DataFrame, size: int) -> pa.Table:
    """Collect at most ``size`` rows, sampled by id hash and sorted by id."""
    sampled_ids = vectors.select("vec_id").orderBy(xxhash64("vec_id")).limit(size)
    return (
        vectors.join(broadcast(sampled_ids), "vec_id", "left_semi")
        .toArrow()
        .sort_by("vec_id")
    )


def _count_by(df: DataFrame, column: str, length: int) -> np.ndarray:
    counts = df.groupBy(column).count().toArrow()
    return np.bincount(
        counts[column].to_numpy(), counts["count"].to_numpy(), length
    ).astype(np.int64)


def _to_matrix(column: pa.Array | pa.ChunkedArray, dimensions: int) -> np.ndarray:
    """Stack vectors, zero-padded or truncated to ``dimensions``. Truncated components would only multiply zeros."""
    values, offsets = from_list_array(column)
    lengths = np.minimum(np.diff(offsets), dimensions)
    matrix = np.zeros((len(lengths), dimensions))
    matrix[np.arange(dimensions) < lengths[:, None]] = values[
        concat_ranges(offsets[:-1], lengths)
    ]
    return matrix


def _route_queries(
    tree: KMeansTree,
    dimensions: int,
    leaf_sizes: np.ndarray,
    cell_of: np.ndarray,
    visits: int,
    k: int,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Emit one row per query and visited cell, listing the leaves to search in that cell."""
    sizes = leaf_sizes.tolist()
    for batch in batches:
        for chunk in pa.table(batch).to_batches(_QUERY_BATCH_SIZE):
            routes = []
            for row, query in enumerate(_to_matrix(chunk["embedding"], dimensions)):
                visited, n_candidates = [], 0
                for leaf in tree.best_bins(query):
                    visited.append(leaf)
                    n_candidates += sizes[leaf]
                    if len(visited) >= visits and n_candidates > k:
                        break
                leaves = np.array(visited)
                routes += [
                    (row, cell, leaves[indices])
                    for cell, indices in group_indices_by_key(cell_of[leaves])
                ]
            rows, cells, leaves = map(list, zip(*routes))
            leaf_lists = to_list_array(
                np.concatenate(leaves),
                lengths_to_offsets([len(part) for part in leaves]),
            )
            yield chunk.take(rows).append_column("cell", pa.array(cells)).append_column(
                "leaves", leaf_lists
            )


def _top_k_neighbours(
    queries: pa.Table, vectors: pa.Table, k: int, dimensions: int
) -> pa.Table:
    """Return the top ``k`` of ``vectors`` for each query, restricted to its ``leaves`` if that column is present.

    Candidates are selected by matrix multiplication. Its rounding error depends on a vector's position, so they are
    rescored with a position-independent computation to ensure that identical vectors tie exactly.
    """
    vectors = vectors.sort_by("leaf")
    is_routed = "leaves" in queries.column_names
    ids = vectors["vec_id"].to_numpy()
    leaves = vectors["leaf"].to_numpy()
    vector_matrix = _to_matrix(vectors["embedding"], dimensions)
    tolerance = 1e-12 * np.abs(vector_matrix).max(initial=0)
    top_indices = [np.zeros(0, np.intp)]
    scores = [np.zeros(0)]
    for batch in queries.to_batches(_QUERY_BATCH_SIZE):
        query_matrix = _to_matrix(batch["embedding"], dimensions)
        products = (
            _products_in_leaves(query_matrix, batch["leaves"], vector_matrix, leaves)
            if is_routed
            else query_matrix @ vector_matrix.T
        )
        for query_id, query, approx_scores in zip(
            batch["vec_id"].to_pylist(), query_matrix, products
        ):
            candidates = np.flatnonzero((approx_scores > -np.inf) & (ids != query_id))
            if len(candidates) > k:
                threshold = (
                    np.partition(approx_scores[candidates], -k)[-k]
                    - tolerance * np.abs(query).sum()
                )
                candidates = candidates[approx_scores[candidates] >= threshold]
            exact_scores = (vector_matrix[candidates] * query).sum(axis=1)
            top_k = np.lexsort((ids[candidates], -exact_scores))[:k]
            top_indices.append(candidates[top_k])
            scores.append(exact_scores[top_k])
    rows = np.concatenate(top_indices)
    offsets = lengths_to_offsets([len(part) for part in top_indices[1:]])
    neighbours = pa.StructArray.from_arrays(
        [ids[rows], leaves[rows], np.concatenate(scores)], ["vec_id", "leaf", "score"]
    )
    return pa.table(
        {
            "query_id": queries["vec_id"],
            "found": pa.ListArray.from_arrays(offsets.astype(np.int32), neighbours),
        }
    )


def _products_in_leaves(
    query_matrix: np.ndarray,
    query_leaves: pa.Array,
    vector_matrix: np.ndarray,
    vector_leaves: np.ndarray,
) -> np.ndarray:
    """Compute each query's inner products with the vectors in its visited leaves. All other entries are ``-inf``."""
    products, (leaf_ids, offsets) = np.full(
        (len(query_matrix), len(vector_matrix)), -np.inf
    ), from_list_array(query_leaves)
    query_indices = offsets_to_segment_ids(offsets)
    for leaf, indices in group_indices_by_key(leaf_ids):
        leaf_slice = slice(*np.searchsorted(vector_leaves, [leaf, leaf + 1]))
        products[query_indices[indices], leaf_slice] = (
            query_matrix[query_indices[indices]] @ vector_matrix[leaf_slice].T
        )
    return products


def _best(candidates: DataFrame, k: int) -> DataFrame:
    return top_per_group(
        candidates.select("query_id", inline("found")),
        ["query_id"],
        [desc("score"), "vec_id"],
        k,
    )

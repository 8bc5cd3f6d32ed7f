"""Approximate maximum inner product search using one robust-pruned graph per shard.

Vectors are hash-partitioned by id into shards of bounded size, so clusters and duplicates cannot cause skew.
Every query block searches every shard; the candidates are scored exactly and merged.
"""

import math
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reviewtide.llm.arrays import (
    sizes_to_bounds,
    from_list_array,
    bounds_to_group_ids,
    concat_ranges,
    to_list_array,
)
from reviewtide.llm.pruned_graph import build_graph, search_graph
from reviewtide.llm.runtime import distribute_package, shuffle_partitions
from reviewtide.operators.ranking import top_n_per_group
from reviewtide.operators.scaling import materialize

VECTORS_PER_SHARD = 8192
QUERIES_PER_BLOCK = 2048
MAX_DEGREE = 40
BUILD_BEAM_WIDTH = 48
SEARCH_BEAM_WIDTH = 96
_INDEX_SCHEMA = "shard INT, node INT, vec_ids ARRAY<BIGINT>, embedding ARRAY<DOUBLE>, edges ARRAY<INT>, is_entry BOOLEAN"
_SCAN_BATCH_SIZE = 256

# Maps a shard's nodes, their vectors and the queries to batches of (query indices, candidate nodes padded with -1).
_CandidateGenerator = Callable[
    [pa.Table, np.ndarray, np.ndarray], Iterator[tuple[np.ndarray, np.ndarray]]
]


def select_valid_vectors(df: DataFrame) -> DataFrame:
    """Return one ``embedding`` of doubles per ``vec_id``, keeping the minimum for duplicate ids.

    Drops rows with a null id, and vectors that are null, all zero or contain a null or non-finite component.
    """
    vector = F.col("embedding").cast("array<double>")
    is_finite = F.forall(
        vector, lambda value: F.coalesce(F.abs(value) < math.inf, F.lit(False))
    )
    valid_df = df.filter(
        F.col("vec_id").isNotNull()
        & is_finite
        & F.exists(vector, lambda value: value != 0)
    )
    return valid_df.groupBy(F.col("vec_id").cast("long").alias("vec_id")).agg(
        F.min(vector).alias("embedding")
    )


def build_index(
    df: DataFrame,
    shard_vectors: int = VECTORS_PER_SHARD,
    degree: int = MAX_DEGREE,
    beam_width: int = BUILD_BEAM_WIDTH,
) -> DataFrame:
    """Build a graph index with one row per node, which can be stored and searched later.

    The input is filtered by :func:`select_valid_vectors`. Identical vectors in a shard share a node, and shorter
    vectors are zero-padded.
    """
    distribute_package(df.sparkSession)
    vectors_df, num_shards = _assign_groups(df, shard_vectors, "shard")

    def build_shard(shard: pa.Table) -> pa.Table:
        shard = shard.sort_by("vec_id")
        matrix = _to_matrix(shard["embedding"])
        distinct, nodes, counts = np.unique(
            matrix, axis=0, return_inverse=True, return_counts=True
        )
        graph, entries = build_graph(distinct, degree, beam_width)
        indices = np.arange(len(distinct) + 1, dtype=np.int32)
        return pa.table(
            {
                "shard": shard["shard"][: len(distinct)],
                "node": indices[:-1],
                "vec_ids": to_list_array(
                    shard["vec_id"].to_numpy()[np.argsort(nodes, kind="stable")],
                    sizes_to_bounds(counts),
                ),
                "embedding": to_list_array(
                    distinct.ravel(), indices * distinct.shape[1]
                ),
                "edges": to_list_array(graph.ravel(), indices * degree),
                "is_entry": np.isin(indices[:-1], entries),
            }
        )

    return materialize(
        _group_round_robin(vectors_df, "shard", num_shards).applyInArrow(
            build_shard, _INDEX_SCHEMA
        )
    )


def search_index(
    index: DataFrame,
    queries: DataFrame,
    k: int,
    beam_width: int = SEARCH_BEAM_WIDTH,
    block_queries: int = QUERIES_PER_BLOCK,
) -> DataFrame:
    """Find the approximate ``k`` nearest neighbours of each query, excluding its own id.

    Queries are filtered by :func:`select_valid_vectors`. Returns ``query_id``, a 1-based ``rank``, ``vec_id`` and
    the exact inner product as ``score``. Ties go to the smaller id. A larger ``beam_width`` improves recall.
    An empty index returns no rows.
    """

    def traverse_graph(nodes: pa.Table, vectors: np.ndarray, query_vectors: np.ndarray):
        graph = from_list_array(nodes["edges"])[0].reshape(len(nodes), -1)
        return search_graph(
            vectors,
            graph,
            np.flatnonzero(nodes["is_entry"]),
            query_vectors,
            max(beam_width, 2 * k),
        )

    return _search(index, queries, k, traverse_graph, block_queries)


def measure_recall(
    index: DataFrame, queries: DataFrame, k: int, beam_width: int = SEARCH_BEAM_WIDTH
) -> float:
    """Return the recall at ``k`` of :func:`search_index`, or 1 if there are no true neighbours.

    The ground truth requires a brute-force scan, so use a small set of ``queries`` when tuning ``beam_width``.
    """

    def scan_all_vectors(
        nodes: pa.Table, vectors: np.ndarray, query_vectors: np.ndarray
    ):
        vec_ids, bounds = from_list_array(nodes["vec_ids"])
        id_order = np.argsort(vec_ids[bounds[:-1]])
        for rows in np.array_split(
            np.arange(len(query_vectors)),
            math.ceil(len(query_vectors) / _SCAN_BATCH_SIZE),
        ):
            yield rows, id_order[
                np.argsort(
                    -query_vectors[rows] @ vectors[id_order].T, axis=1, kind="stable"
                )[:, : 2 * k]
            ]

    join_keys = ["query_id", "vec_id"]
    retrieved_df = search_index(index, queries, k, beam_width).select(
        *join_keys, F.lit(1).alias("found")
    )
    comparison_df = _search(index, queries, k, scan_all_vectors).join(
        retrieved_df, join_keys, "left"
    )
    return comparison_df.agg(
        F.coalesce(F.avg(F.zeroifnull("found")), F.lit(1.0))
    ).first()[0]


def _search(
    index: DataFrame,
    queries: DataFrame,
    k: int,
    generate_candidates: _CandidateGenerator,
    block_queries: int = QUERIES_PER_BLOCK,
) -> DataFrame:
    """Cogroup every query block with every shard and keep the top ``k`` candidates per query."""
    distribute_package(index.sparkSession)
    num_shards = 1 + (index.agg(F.max("shard")).first()[0] or 0)
    queries, num_blocks = _assign_groups(queries, block_queries, "block")

    def search_cogroup(nodes: pa.Table, block: pa.Table) -> pa.Table:
        if not (len(nodes) and len(block)):
            return pa.schema(
                {"query_id": pa.int64(), "vec_id": pa.int64(), "score": pa.float64()}
            ).empty_table()
        return _search_shard(nodes.sort_by("node"), block, k, generate_candidates)

    def replicate_to_tasks(df: DataFrame, replica_col: str, num_replicas: int):
        replicated_df = df.withColumn(
            replica_col, F.explode(F.sequence(F.lit(0), F.lit(num_replicas - 1)))
        )
        return _group_round_robin(
            replicated_df.withColumn(
                "task", F.col("shard") * num_blocks + F.col("block")
            ),
            "task",
            num_shards * num_blocks,
        )

    cogrouped = replicate_to_tasks(index, "block", num_blocks).cogroup(
        replicate_to_tasks(queries, "shard", num_shards)
    )
    candidates_df = cogrouped.applyInArrow(
        search_cogroup, "query_id BIGINT, vec_id BIGINT, score DOUBLE"
    )
    nearest_df = top_n_per_group(
        candidates_df, ["query_id"], [F.desc("score"), F.asc("vec_id")], k
    )
    return nearest_df.select(
        "query_id", F.col("place").alias("rank"), "vec_id", "score"
    )


def _assign_groups(
    df: DataFrame, group_size: int, group_col: str
) -> tuple[DataFrame, int]:
    """Hash the valid vectors into groups of about ``group_size`` and return them with the number of groups."""
    num_groups = max(1, math.ceil(df.count() / group_size))
    return (
        select_valid_vectors(df).withColumn(
            group_col, F.pmod(F.xxhash64("vec_id"), F.lit(num_groups))
        ),
        num_groups,
    )


def _group_round_robin(df: DataFrame, group_col: str, num_groups: int):
    """Group by a zero-based id, partitioned round-robin. Hashing would spread these expensive groups unevenly."""
    num_partitions = min(num_groups, 16 * shuffle_partitions(df.sparkSession))
    return (
        df.withColumn(group_col, F.col(group_col).cast("int"))
        .repartitionById(num_partitions, group_col)
        .groupBy(group_col)
    )


def _search_shard(
    nodes: pa.Table, block: pa.Table, k: int, generate_candidates: _CandidateGenerator
) -> pa.Table:
    vectors = _to_matrix(nodes["embedding"])
    query_ids = block["vec_id"].to_numpy()
    queries = _to_matrix(block["embedding"], vectors.shape[1])
    vec_ids, bounds = from_list_array(nodes["vec_ids"])
    components = np.ascontiguousarray(vectors.T)
    tables = []
    for batch, candidates in generate_candidates(nodes, vectors, queries):
        rows, candidates = (
            np.repeat(batch, (candidates >= 0).sum(axis=1)),
            candidates[candidates >= 0],
        )
        # Sum in a fixed order so that identical vectors get the same score in every shard.
        scores = sum(
            query_values[rows] * node_values[candidates]
            for query_values, node_values in zip(queries.T, components)
        )
        # Only the first k + 1 ids of a duplicated vector are needed; the extra one allows for the query itself.
        copies = np.minimum(np.diff(bounds)[candidates], k + 1)
        ids, rows, scores = (
            vec_ids[concat_ranges(bounds[candidates], copies)],
            np.repeat(rows, copies),
            np.repeat(scores, copies),
        )
        order = np.lexsort((ids, -scores, rows))
        order = order[ids[order] != query_ids[rows[order]]]
        top_k = order[
            np.arange(len(order)) - np.searchsorted(rows[order], rows[order]) < k
        ]
        tables.append(
            pa.table(
                {
                    "query_id": query_ids[rows[top_k]],
                    "vec_id": ids[top_k],
                    "score": scores[top_k],
                }
            )
        )
    return pa.concat_tables(tables)


def _to_matrix(column: pa.ChunkedArray, width: int | None = None) -> np.ndarray:
    """Convert vectors to matrix rows, zero-padded or truncated to ``width``."""
    values, bounds = from_list_array(column)
    sizes = np.diff(bounds)
    matrix = np.zeros((len(column), max(sizes.max(), width or 0)))
    matrix[bounds_to_group_ids(bounds), concat_ranges(0, sizes)] = values
    return matrix[:, :width]

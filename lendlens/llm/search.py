"""Exact top-k search by inner product, with block-max pruning.

The method follows Mallia et al., "Faster Learned Sparse Retrieval with Block-Max Pruning" (2024).
Each dimension is treated as one term, or two if values can be negative: score upper bounds use the
block maximum for positive weights and the block minimum for negative weights.

Vectors are hash-partitioned into shards and queries into batches, both of bounded size. Each task
searches one shard for one batch, and Spark merges the per-shard results. Every shard is replicated
for every batch, so both are made as large as task memory allows.
"""

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lendlens.llm import arrays
from lendlens.llm.workers import prepare_workers
from lendlens.session import shuffle_partitions
from lendlens.sources.scratch import materialize

_BLOCKS_SCHEMA = "shard int, ids array<long>, forward array<long>, maxima array<long>, minima array<long>"
_INT64_INFO = np.iinfo(np.int64)
# Sentinel for an unfilled result slot. Real scores are clipped to stay above it.
_EMPTY_SLOT = _INT64_INFO.min
# Maximum number of vectors and of total components (32 MB) per shard or batch.
_SIDE_VECTORS, _SIDE_COMPONENTS = 2**16, 2**22
# Number of queries in a batch whose bounds and matches are held in memory at once.
_QUERY_CHUNK_SIZE = 2048


def quantize(embeddings: DataFrame, scale: float = 64) -> DataFrame:
    """Return `vec_id` and an integer `vector` of floor(scale * x) for each x in `embedding`.

    Rows whose embedding is null or contains a null or non-finite component are dropped.
    """
    values = F.col("embedding").cast("array<double>")
    is_finite = F.forall(values, lambda x: x.isNotNull() & (F.abs(x) < math.inf))
    vector = F.transform(values, lambda x: F.floor(scale * x))
    return embeddings.filter(is_finite).select("vec_id", vector.alias("vector"))


def top_k_search(
    vectors: DataFrame,
    queries: DataFrame,
    k: int = 20,
    block_size: int = 64,
    shard_size: int | None = None,
    batch_size: int | None = None,
) -> DataFrame:
    """Return the top `k` matches per query as `query_id`, 1-based `rank`, `vec_id` and `score`.

    Both inputs have `vec_id` and an integer `vector`. A query never matches a row with the same
    id, and ties are broken by ascending `vec_id`. A query with fewer than `k` candidates returns
    all of them. If either input is empty, so is the result.

    Rows with a null id or vector are dropped, and identical rows are deduplicated. If several
    queries share an id, the smallest vector is used. Missing or null components are treated as 0,
    and scores are clipped to the 64-bit range. The three size parameters affect only speed and
    memory use; omitted sizes are derived from the vector count and dimensionality.
    """
    if any(
        size is not None and size < 1
        for size in (k, block_size, shard_size, batch_size)
    ):
        raise ValueError("k and all sizes must be at least 1")
    spark = vectors.sparkSession
    prepare_workers(spark)
    vectors = _select_valid_vectors(vectors)
    queries = materialize(
        _select_valid_vectors(queries)
        .groupBy("vec_id")
        .agg(F.min("vector").alias("vector"))
    )
    num_batches = _choose_num_partitions(queries, batch_size)
    num_shards = _choose_num_partitions(
        vectors, shard_size, wanted=math.ceil(shuffle_partitions(spark) / num_batches)
    )

    def build_shard_index(shard: pa.Table) -> pa.Table:
        return build_blocks(shard, block_size)

    def search(blocks: pa.Table, batch: pa.Table) -> pa.Table:
        return _search_shard(blocks, batch, k)

    index = (
        vectors.withColumn("shard", _hash_partition_id(num_shards))
        .repartition(max(num_shards, shuffle_partitions(spark)), "shard")
        .distinct()
        .groupBy("shard")
        .applyInArrow(build_shard_index, _BLOCKS_SCHEMA)
        .withColumn("batch", _explode_partition_ids(num_batches))
    )
    queries = queries.withColumns(
        {
            "batch": _hash_partition_id(num_batches),
            "shard": _explode_partition_ids(num_shards),
        }
    )
    index, queries = (
        df.repartition(shuffle_partitions(spark), "shard", "batch").groupBy(
            "shard", "batch"
        )
        for df in (index, queries)
    )
    matches = index.cogroup(queries).applyInArrow(
        search, "query_id long, vec_id long, score long"
    )
    rank = F.row_number().over(
        Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    )
    return matches.select("query_id", rank.alias("rank"), "vec_id", "score").filter(
        F.col("rank") <= k
    )


class BlockSearch:
    """Block-max search over one shard, tracking the top `k` `scores` and `ids` per query."""

    def __init__(
        self, blocks: pa.Table, query_ids: np.ndarray, weights: pa.Array, k: int
    ):
        maxima, minima = (
            _to_matrix(blocks[name].combine_chunks()) for name in ("maxima", "minima")
        )
        extrema = np.hstack([maxima, minima])
        int_weights = _to_matrix(weights, maxima.shape[1])
        self._weights = int_weights.astype(_choose_exact_dtype(int_weights, extrema))
        self._query_ids = query_ids
        self._blocks = [
            (
                ids.values.to_numpy(),
                forward_index.values.to_numpy().reshape(len(ids), -1),
            )
            for ids, forward_index in zip(blocks["ids"], blocks["forward"])
        ]
        weights_by_sign = np.hstack(
            [self._weights.clip(min=0), self._weights.clip(max=0)]
        )
        self._bounds = _inner_products(weights_by_sign, extrema)
        self.scores = np.full((len(query_ids), k), _EMPTY_SLOT)
        self.ids = np.zeros_like(self.scores)
        self.blocks_scored = 0

    def run(self) -> None:
        """Scan each query's blocks by descending upper bound until one is below its k-th score.

        The k-th scores are updated after 1, 2, 4, ... blocks. Between updates, all queries that
        need the same block are scored against it together.
        """
        block_ranks = np.argsort(np.argsort(-self._bounds, axis=1), axis=1)
        block_rounds = np.frexp(block_ranks)[1]
        for round_idx in range(block_rounds.max() + 1):
            should_score = (block_rounds == round_idx) & (
                self._bounds >= self.scores[:, -1:]
            )
            if not should_score.any():
                return
            self.blocks_scored += int(should_score.sum())
            queries_by_block = enumerate(map(np.flatnonzero, should_score.T))
            self._keep_best(
                [
                    self._score(block_idx, indices)
                    for block_idx, indices in queries_by_block
                    if len(indices)
                ]
            )

    def _score(self, block_idx: int, query_indices: np.ndarray) -> np.ndarray:
        """Return matches that beat the current k-th best as three rows: query index, score, id."""
        ids, forward_index = self._blocks[block_idx]
        scores = _inner_products(self._weights[query_indices], forward_index)
        row, column = np.divmod(
            np.flatnonzero(scores >= self.scores[query_indices, -1:]), len(ids)
        )
        query_idx, score, vec_id = matches = np.stack(
            [query_indices[row], scores[row, column], ids[column]]
        )
        is_better = (score > self.scores[query_idx, -1]) | (
            vec_id < self.ids[query_idx, -1]
        )
        return matches[:, is_better & (vec_id != self._query_ids[query_idx])]

    def _keep_best(self, matches: list[np.ndarray]) -> None:
        num_queries, k = self.scores.shape
        current_top_k = np.stack(
            [np.arange(num_queries).repeat(k), self.scores.ravel(), self.ids.ravel()]
        )
        query_indices, scores, ids = np.concatenate([current_top_k, *matches], axis=1)
        order = np.lexsort((ids, ~scores, query_indices))
        top_k_indices = order[
            arrays.lengths_to_offsets(np.bincount(query_indices))[:-1, None]
            + np.arange(k)
        ]
        self.scores, self.ids = scores[top_k_indices], ids[top_k_indices]


def _select_valid_vectors(df: DataFrame) -> DataFrame:
    return df.select(
        F.col("vec_id").cast("long"), F.col("vector").cast("array<long>")
    ).dropna()


def _choose_num_partitions(
    df: DataFrame, partition_size: int | None, wanted: int = 1
) -> int:
    """Return the number of partitions needed at `partition_size` vectors each.

    The default size is the capacity of one task, reduced to as little as an eighth of that to
    reach the target parallelism of `wanted` tasks.
    """
    num_vectors, num_dims = df.agg(F.count("*"), F.max(F.size("vector"))).first()
    capacity = min(_SIDE_VECTORS, _SIDE_COMPONENTS / (num_dims or 1))
    partition_size = partition_size or min(
        max(num_vectors / wanted, capacity / 8), capacity
    )
    return max(math.ceil(num_vectors / math.ceil(partition_size)), 1)


def _hash_partition_id(num_partitions: int) -> Column:
    return F.pmod(F.xxhash64("vec_id", "vector"), F.lit(num_partitions)).cast("int")


def _explode_partition_ids(num_partitions: int) -> Column:
    return F.explode(F.sequence(F.lit(0), F.lit(num_partitions - 1)))


def build_blocks(shard: pa.Table, block_size: int) -> pa.Table:
    """Split a shard into blocks, each with a forward index and per-dimension maxima and minima."""
    ids = shard["vec_id"].to_numpy()
    matrix = _to_matrix(shard["vector"].combine_chunks())
    blocks = _partition_by_widest_dimension(matrix, np.arange(len(ids)), block_size)
    return pa.table(
        {
            "shard": shard["shard"][: len(blocks)],
            "ids": [ids[block] for block in blocks],
            "forward": [matrix[block].ravel() for block in blocks],
            "maxima": [matrix[block].max(axis=0) for block in blocks],
            "minima": [matrix[block].min(axis=0) for block in blocks],
        }
    )


def _partition_by_widest_dimension(
    matrix: np.ndarray, indices: np.ndarray, block_size: int
) -> list[np.ndarray]:
    """Recursively bisect rows on the highest-variance dimension to tighten each block's bounds."""
    if len(indices) <= block_size:
        return [indices]
    indices = indices[np.argsort(matrix[indices, matrix[indices].var(axis=0).argmax()])]
    mid = math.ceil(len(indices) / block_size / 2) * block_size
    return _partition_by_widest_dimension(
        matrix, indices[:mid], block_size
    ) + _partition_by_widest_dimension(matrix, indices[mid:], block_size)


def _search_shard(blocks: pa.Table, batch: pa.Table, k: int) -> pa.Table:
    column_names = ["query_id", "vec_id", "score"]
    if not len(blocks) or not len(batch):
        return pa.table([pa.array([], pa.int64())] * 3, column_names)
    results = []
    for queries in batch.combine_chunks().to_batches(_QUERY_CHUNK_SIZE):
        query_ids = queries["vec_id"].to_numpy()
        search = BlockSearch(blocks, query_ids, queries["vector"], k)
        search.run()
        filled_slots = np.nonzero(search.scores != _EMPTY_SLOT)
        results.append(
            [
                query_ids[filled_slots[0]],
                search.ids[filled_slots],
                search.scores[filled_slots],
            ]
        )
    return pa.concat_tables(pa.table(columns, column_names) for columns in results)


def _to_matrix(vectors: pa.Array, num_dims: int | None = None) -> np.ndarray:
    """Stack vectors as rows, zero-padded or truncated to `num_dims` (default: the longest)."""
    lengths = np.diff(arrays.list_offsets(vectors))
    matrix = np.zeros((len(vectors), max(lengths.max(), num_dims or 1)), np.int64)
    matrix[np.arange(matrix.shape[1]) < lengths[:, None]] = vectors.flatten().fill_null(
        0
    )
    return matrix[:, :num_dims]


def _choose_exact_dtype(weights: np.ndarray, extrema: np.ndarray) -> type:
    """Return float64 if it represents every possible score exactly, else object (Python ints)."""
    max_weight, max_value = (
        np.abs(matrix.astype(np.float64)).max() for matrix in (weights, extrema)
    )
    return np.float64 if max_weight * max_value * weights.shape[1] < 2**53 else object


def _inner_products(weights: np.ndarray, vectors: np.ndarray) -> np.ndarray:
    """Compute pairwise inner products in the dtype of `weights`, clipped to the 64-bit range."""
    products = weights @ vectors.astype(weights.dtype).T
    if products.dtype == object:
        products = products.clip(-_INT64_INFO.max, _INT64_INFO.max)
    return products.astype(np.int64)

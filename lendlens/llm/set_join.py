"""Exact set similarity join, returning either the similar pairs or their connected components.

Sets that share a prefix signature (see `prefixes`) are candidates. To avoid all-pairs comparison
of near-duplicates when computing components, each signature's sets are first compared with a single
hub set. Later passes pair only sets in different *groups* (the components found so far), under a
quota that keeps each pass linear. The quota grows until every signature is fully processed, so no
edge is missed.
"""

import math
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, PandasCogroupedOps
from pyspark.sql import functions as F

from lendlens.llm import arrays
from lendlens.llm.prefixes import PrefixScheme
from lendlens.operators.graph import connected_components
from lendlens.operators.joins import broadcast_if_small, join_groups
from lendlens.sources.scratch import materialize

_QUOTA_GROWTH = 16
# Approximate number of sets on each side of a cell in a signature's join grid.
_CELL_SIDE = 512
# Pairs are verified in tiles, which hold two blocks of fewer than 2**19 tokens or 2**8 sets.
_BLOCK_TOKEN_BITS, _BLOCK_SET_BITS = 19, 8
_SIGNATURES = pa.list_(pa.struct([("signature", pa.int64()), ("cap", pa.int64())]))
_SIDE = ("node", "size", "group")
_PAIR = ("node_a", "node_b", "group_a", "group_b")
_LINK = ("node_a", "node_b", "overlap", "union")


def size_class(size: Column) -> Column:
    """Return the bit length of `size`. Within a class, prefer consecutive ids for similar sets."""
    return F.length(F.bin(size))


def find_similar_pairs(sets: DataFrame, scheme: PrefixScheme) -> DataFrame:
    """Return each similar pair once, as `node_a` < `node_b` with its `overlap` and `union` sizes.

    See `find_similar_groups` for the schema of `sets`. A task holds at most one grid cell of
    candidates or one tile.
    """
    sets = materialize(_sort_tokens_by_frequency(sets))
    postings = _build_inverted_index(sets, scheme).withColumn("group", F.col("node"))
    shared_postings = postings.join(
        broadcast_if_small(materialize(_find_cross_group_signatures(postings))),
        "signature",
    )

    def verify_tile(tile_pairs: pa.Table, tile_sets: pa.Table) -> pa.Table:
        return _find_tile_links(tile_pairs, tile_sets, scheme)

    tiles = _cogroup_by_tile(
        _pairs_across_groups(shared_postings, quota=math.inf), sets
    )
    return tiles.applyInArrow(verify_tile, ", ".join(f"{name} long" for name in _LINK))


def find_similar_groups(sets: DataFrame, scheme: PrefixScheme, quota: int) -> DataFrame:
    """Map each non-root `node` to its `group`, the smallest node id in its connected component.

    `sets` is a materialized table with a unique `node` id and its distinct `tokens`. In the first
    pass after the hub comparison, each set gets about `quota` candidates per signature.
    """
    sets = materialize(_sort_tokens_by_frequency(sets))
    postings = materialize(_with_hubs(_build_inverted_index(sets, scheme)))
    singleton_group_cols = {"group": F.col("node"), "other_group": F.col("other_node")}
    groups = _verify_and_merge_groups(
        postings.where("fits_hub").withColumns(singleton_group_cols), sets, scheme
    )
    while True:
        labeled_postings = _with_groups(
            postings.select("signature", "node", "size", "cap"), groups
        )
        cross_group_signatures = materialize(
            _find_cross_group_signatures(labeled_postings)
        )
        max_non_leaders = cross_group_signatures.agg(F.max("outsiders")).first()[0]
        if max_non_leaders is None:
            return groups
        postings = labeled_postings.join(
            broadcast_if_small(cross_group_signatures), "signature"
        )
        merged_groups = _verify_and_merge_groups(
            _pairs_across_groups(postings, quota), sets, scheme
        )
        relabeled_members = _with_groups(
            groups.toDF("member", "node"), merged_groups
        ).select("member", "group")
        groups = materialize(merged_groups.union(relabeled_members))
        if max_non_leaders <= quota:
            return groups
        postings = materialize(postings.where(F.col("outsiders") > quota))
        quota *= _QUOTA_GROWTH


def _sort_tokens_by_frequency(sets: DataFrame) -> DataFrame:
    """Return each set's `size` and its `shared` tokens, sorted by document frequency."""
    occurrences = sets.select(
        "node", F.size("tokens").alias("size"), F.explode("tokens").alias("token")
    )
    frequencies = occurrences.groupBy("token").agg(F.count("*").alias("frequency"))
    return (
        join_groups(occurrences, frequencies.where(F.col("frequency") > 1), "token")
        .groupBy("node", "size")
        .agg(
            F.sort_array(F.collect_list(F.struct("frequency", "token"))).alias("shared")
        )
    )


def _build_inverted_index(sets: DataFrame, scheme: PrefixScheme) -> DataFrame:
    """Build the inverted index, with columns `signature`, `node`, `size` and `cap`."""

    def compute_signatures(shared_tokens: pa.Array, sizes: pa.Array) -> pa.Array:
        frequencies, tokens = (
            field.to_numpy() for field in shared_tokens.flatten().flatten()
        )
        signature_caps = (
            scheme.signatures(
                size, tokens[start:end].tolist(), frequencies[start:end].tolist()
            )
            for size, (start, end) in zip(
                sizes.to_pylist(), pairwise(arrays.list_offsets(shared_tokens))
            )
        )
        return pa.array([list(caps.items()) for caps in signature_caps], _SIGNATURES)

    @F.arrow_udf("array<struct<signature: long, cap: long>>")
    def prefix_signatures(shared_tokens: pa.Array, sizes: pa.Array) -> pa.Array:
        return arrays.map_slices(compute_signatures, shared_tokens, sizes)

    with_signatures = sets.select(
        "node", "size", prefix_signatures("shared", "size").alias("signatures")
    )
    return materialize(with_signatures).select("node", "size", F.inline("signatures"))


def _with_hubs(postings: DataFrame) -> DataFrame:
    """Keep postings that may have a match and add their signature's hub (least distinctive set)."""
    hub_sort_key = F.struct(F.col("cap") / F.col("size"), "node", "size", "cap")
    buckets = (
        postings.groupBy("signature")
        .agg(
            F.count("*").alias("sets"),
            F.max(hub_sort_key).alias("hub"),
            F.min("size").alias("least_size"),
            F.max("cap").alias("greatest_cap"),
        )
        .where(F.col("sets") > 1)
    )
    hub = F.col("hub")
    return (
        join_groups(postings, buckets, "signature")
        .where(_passes_size_filter(F.col("least_size"), F.col("greatest_cap")))
        .select(
            *postings.columns,
            hub["node"].alias("other_node"),
            hub["size"].alias("other_size"),
            (
                _passes_size_filter(hub["size"], hub["cap"])
                & (hub["node"] != F.col("node"))
            ).alias("fits_hub"),
        )
    )


def _passes_size_filter(other_size: Column, other_cap: Column) -> Column:
    return (other_size <= F.col("cap")) & (F.col("size") <= other_cap)


def _with_groups(rows: DataFrame, groups: DataFrame) -> DataFrame:
    joined = rows.join(broadcast_if_small(groups), "node", "left")
    return joined.withColumn("group", F.coalesce("group", "node"))


def _find_cross_group_signatures(postings: DataFrame) -> DataFrame:
    """Find multi-group signatures. `leader` is the largest group; `outsiders` counts other sets."""
    return (
        postings.groupBy("signature", "group")
        .count()
        .groupBy("signature")
        .agg(
            F.max_by("group", "count").alias("leader"),
            F.sum("count").alias("sets"),
            (F.sum("count") - F.max("count")).alias("outsiders"),
        )
        .where(F.col("outsiders") > 0)
    )


def _pairs_across_groups(postings: DataFrame, quota: float) -> DataFrame:
    """Pair non-leader sets with sets in other groups, sampling if `outsiders` exceeds the quota.

    Sets in the leader group are never paired with each other, and skewed signatures are salted
    across a grid of join keys.
    """
    sample_fraction = F.least(quota / F.col("outsiders"), F.lit(1))
    grid_rows, grid_columns = (
        F.ceil(n / _CELL_SIDE)
        for n in (F.col("outsiders"), sample_fraction * F.col("sets"))
    )
    node_hash = F.xxhash64("node")
    non_leader_postings = postings.where(F.col("group") != F.col("leader")).select(
        "signature",
        F.pmod(node_hash, grid_rows).alias("row"),
        F.explode(F.sequence(F.lit(0), grid_columns - 1)).alias("column"),
        *_SIDE,
        "cap",
    )
    sampled_postings = postings.where(
        F.shiftrightunsigned(node_hash, 32) < sample_fraction * 2**32
    ).select(
        "signature",
        F.explode(F.sequence(F.lit(0), grid_rows - 1)).alias("row"),
        F.pmod(node_hash, grid_columns).alias("column"),
        *(F.col(name).alias(f"other_{name}") for name in (*_SIDE, "cap")),
    )
    return (
        non_leader_postings.join(sampled_postings, ["signature", "row", "column"])
        .where(F.col("group") != F.col("other_group"))
        .where(_passes_size_filter(F.col("other_size"), F.col("other_cap")))
    )


def _verify_and_merge_groups(
    candidates: DataFrame, sets: DataFrame, scheme: PrefixScheme
) -> DataFrame:
    """Verify candidates and map each merged group's id (`node`) to its new, smaller `group` id."""

    def verify_tile(tile_pairs: pa.Table, tile_sets: pa.Table) -> pa.Table:
        return _find_tile_merges(tile_pairs, tile_sets, scheme)

    edges = _cogroup_by_tile(candidates, sets).applyInArrow(
        verify_tile, "group long, joins long"
    )
    return connected_components(edges).withColumnRenamed("root", "group")


def _cogroup_by_tile(candidates: DataFrame, sets: DataFrame) -> PandasCogroupedOps:
    """Deduplicate candidate pairs and cogroup them by tile with the sets they reference.

    A set is sent once to each tile that needs it, however many of the tile's pairs reference it.
    """
    left, right = (
        F.struct(*(F.col(prefix + c).alias(c) for c in _SIDE))
        for prefix in ("", "other_")
    )
    a = F.least(left, right)
    b = F.greatest(left, right)
    tile_id = F.xxhash64(*_block_key(a), *_block_key(b))
    pairs = candidates.select(tile_id, a["node"], b["node"], a["group"], b["group"])
    pairs = materialize(pairs.toDF("tile", *_PAIR).distinct())
    tile_sets = (
        pairs.select("tile", F.explode(F.array("node_a", "node_b")))
        .toDF("tile", "node")
        .distinct()
        .join(
            sets.select("node", "size", F.col("shared.token").alias("tokens")), "node"
        )
    )
    return pairs.groupBy("tile").cogroup(tile_sets.groupBy("tile"))


def _block_key(side: Column) -> tuple[Column, Column]:
    """Return the size class and node id bucket of a set. Larger sets use smaller buckets."""
    size_bits = size_class(side["size"])
    block_size = F.pow(
        2,
        F.greatest(
            F.least(_BLOCK_TOKEN_BITS - size_bits, F.lit(_BLOCK_SET_BITS)), F.lit(0)
        ),
    )
    return size_bits, F.floor(side["node"] / block_size)


def _sizes_and_tokens(sets: pa.Table) -> tuple[dict[int, int], dict[int, np.ndarray]]:
    nodes = sets["node"].to_pylist()
    tokens = {node: row.values.to_numpy() for node, row in zip(nodes, sets["tokens"])}
    return dict(zip(nodes, sets["size"].to_pylist())), tokens


def _find_tile_links(pairs: pa.Table, sets: pa.Table, scheme: PrefixScheme) -> pa.Table:
    """Compute each pair's overlap and keep the pairs that meet the similarity threshold."""
    sizes, tokens = _sizes_and_tokens(sets)
    edges = []
    for a, b in zip(pairs["node_a"].to_pylist(), pairs["node_b"].to_pylist()):
        overlap = len(np.intersect1d(tokens[a], tokens[b], assume_unique=True))
        if scheme.links(overlap, sizes[a], sizes[b]):
            edges.append((a, b, overlap, sizes[a] + sizes[b] - overlap))
    return pa.table(list(np.array(edges, np.int64).reshape(-1, len(_LINK)).T), _LINK)


def _find_tile_merges(
    pairs: pa.Table, sets: pa.Table, scheme: PrefixScheme
) -> pa.Table:
    """Merge the groups of similar pairs with union-find, skipping pairs already connected."""
    sizes, tokens = _sizes_and_tokens(sets)
    parents: dict[int, int] = {}
    find_root = partial(_find_root, parents)
    for a, b, *groups in zip(*(pairs[name].to_numpy().tolist() for name in _PAIR)):
        min_root, max_root = sorted(map(find_root, groups))
        if min_root != max_root:
            overlap = len(np.intersect1d(tokens[a], tokens[b], assume_unique=True))
            if scheme.links(overlap, sizes[a], sizes[b]):
                parents[max_root] = min_root
    edges = (list(parents), list(map(find_root, list(parents))))
    return pa.table(
        [pa.array(endpoints, pa.int64()) for endpoints in edges], ["group", "joins"]
    )


def _find_root(parents: dict[int, int], node: int) -> int:
    """Return the root of a node in a union-find forest, using path halving."""
    while node in parents:
        parents[node] = node = parents.get(parents[node], parents[node])
    return node

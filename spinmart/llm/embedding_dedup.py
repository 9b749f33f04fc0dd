"""Near-duplicate vector detection using an inverted index with product quantization (IVF-PQ).

Exact duplicates are indexed once. Each vector belongs to one inverted list and probes every list
with a nearby boundary. Within a list, candidates are selected by lookup-table distance and verified
by exact cosine similarity. Each code stores its quantization error, so candidate selection adds no
false negatives; a pair is missed only if neither vector probes the other's list.

Skewed lists are partitioned into tiles of bounded size. Each tile emits link counts and a spanning
forest rather than individual pairs.
"""

from __future__ import annotations

import math
import statistics
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spinmart.llm.links import build_spanning_stars
from spinmart.llm.quantizer import ProductQuantizer, pad_or_truncate
from spinmart.llm.sampling import bounded_sample
from spinmart.operators.components import connected_components
from spinmart.operators.skew import lookup
from spinmart.sources.scratch import materialize

_SUBSPACES = 8
_BATCH_ROWS = 1024
_ROUNDING_TOLERANCE = 1e-6


def cluster_embeddings(
    vectors: DataFrame,
    min_cosine: float = 0.98,
    *,
    probe_deviations: float = 2.0,
    list_rows: int = 128,
    tile_rows: int = 512,
    training_rows: int = 16_384,
) -> DataFrame:
    """Cluster vectors (`vec_id`, `embedding`, `label`) by cosine within each label and dimension.

    Returns each row's `vec_id`, `n_links` (number of other directly linked rows), `component_id`
    (the minimum id in its connected component) and `kept`. A row has no links if its id, label or
    vector is null, or if the vector is empty, all zeros or contains a null or non-finite value.
    Duplicate rows are preserved and count as linked to each other.

    Args:
        probe_deviations: Probe radius, in standard deviations of the distance by which a pair at
            `min_cosine` crosses a list boundary. `math.inf` finds every pair.
        list_rows: Average inverted list size within the largest label.
        tile_rows: Approximate number of members, and of query vectors, per tile.
        training_rows: Maximum sample size for training the index. All rows are still indexed.
    """
    rows = _with_duplicate_class(vectors)
    distinct_vectors = (
        rows.dropna(subset="class")
        .groupBy("class")
        .agg(
            F.min("vec_id").cast("long").alias("node"),
            F.count("*").alias("copies"),
            F.first("scope").alias("scope"),
            F.first("vector").alias("vector"),
        )
    )
    distinct_vectors = materialize(distinct_vectors, "distinct-vectors")

    index = _train_quantizer(distinct_vectors, list_rows, training_rows)
    radius = (
        _cosine_to_distance(min_cosine) * min(1.0, probe_deviations * index.spread)
        + _ROUNDING_TOLERANCE
    )
    unencoded = distinct_vectors.drop("class")
    encoded = unencoded.mapInArrow(
        partial(_encode, index=index, reach=radius),
        f"{unencoded.schema.toDDL()}, probes array<long>, code binary, error double",
    )

    def search(tile: pa.Table) -> pa.Table:
        return _search_tile(tile, index, min_cosine)

    tiles = _assign_tiles(materialize(encoded, "coded-vectors"), tile_rows)
    links = tiles.groupBy("scope", "list_id", "tile").applyInArrow(
        search, "node long, links long, root long"
    )
    links = materialize(links, "vector-links")

    clusters = (
        distinct_vectors.select("class", "node", "copies")
        .join(links.groupBy("node").agg(F.sum("links").alias("links")), "node", "left")
        .join(connected_components(links.select("node", "root")), "node", "left")
    )
    component_id = F.coalesce("root", "node", "vec_id")
    return lookup(rows.select("vec_id", "class"), clusters, ["class"]).select(
        "vec_id",
        (F.zeroifnull("links") + F.zeroifnull(F.col("copies") - 1)).alias("n_links"),
        component_id.alias("component_id"),
        component_id.eqNullSafe(F.col("vec_id")).alias("kept"),
    )


def _cosine_to_distance(min_cosine: float) -> float:
    return math.sqrt(2 - 2 * min_cosine)


def _with_duplicate_class(vectors: DataFrame) -> DataFrame:
    """Add a blocking key (`scope`) and a hash shared by exact duplicates (`class`)."""
    vector = F.col("embedding")
    is_valid = (
        F.col("vec_id").isNotNull()
        & F.col("label").isNotNull()
        & F.forall(vector, lambda x: F.abs(x) < math.inf)
        & F.exists(vector, lambda x: x != 0)
    )
    return vectors.select(
        "vec_id",
        F.struct("label", F.array_size(vector).alias("width")).alias("scope"),
        vector.alias("vector"),
        F.when(
            is_valid, F.unhex(F.sha2(F.to_json(F.struct("label", vector)), 256))
        ).alias("class"),
    )


def _l2_normalize(vectors: np.ndarray) -> np.ndarray:
    scaled = vectors.astype(np.float64) / np.abs(vectors).max(axis=-1, keepdims=True)
    return scaled / np.linalg.norm(scaled, axis=-1, keepdims=True)


def _to_index_space(vectors: pa.Array, dim: int) -> np.ndarray:
    return np.stack(
        [
            pad_or_truncate(_l2_normalize(vector.values.to_numpy()), dim)
            for vector in vectors
        ]
    )


def _train_quantizer(
    vectors: DataFrame, list_rows: int, training_rows: int
) -> ProductQuantizer:
    sample = bounded_sample(vectors, F.xxhash64("class"), training_rows).toArrow()[
        "vector"
    ]
    if not len(sample):
        return ProductQuantizer.train(np.ones((1, _SUBSPACES)), 1, _SUBSPACES)
    most_common_dim = statistics.mode(pc.list_value_length(sample).to_pylist())
    dim = _SUBSPACES * math.ceil(most_common_dim / _SUBSPACES)
    max_scope_rows = vectors.groupBy("scope").count().agg(F.max("count")).first()[0]
    num_lists = math.ceil(max_scope_rows / list_rows)
    return ProductQuantizer.train(_to_index_space(sample, dim), num_lists, _SUBSPACES)


def _encode(
    batches: Iterator[pa.RecordBatch], index: ProductQuantizer, reach: float
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for start in range(0, batch.num_rows, _BATCH_ROWS):
            chunk = batch.slice(start, _BATCH_ROWS)
            vectors = _to_index_space(chunk["vector"], index.width)
            probes = index.probes(vectors, reach)
            codes, errors = index.encode(
                vectors, np.array([list_ids[0] for list_ids in probes])
            )
            chunk = chunk.append_column("probes", pa.array(probes))
            chunk = chunk.append_column(
                "code", pa.array([code.tobytes() for code in codes])
            )
            yield chunk.append_column("error", pa.array(errors))


def _assign_tiles(encoded: DataFrame, tile_rows: int) -> DataFrame:
    """Assign vectors to tiles so each query-member pair of a list is compared in exactly one tile.

    Each list's grid has one row per query block and one column per member block. Queries (`asks`)
    are replicated across their grid row, and members (`answers`) across their grid column.
    """
    probes = encoded.select("*", F.posexplode("probes").alias("probe_no", "list_id"))
    is_member = F.col("probe_no") == 0
    grids = probes.groupBy("scope", "list_id").agg(
        F.ceil(F.count("*") / tile_rows).alias("height"),
        F.ceil(F.count_if(is_member) / tile_rows).alias("breadth"),
    )
    num_rows = F.col("height")
    num_cols = F.col("breadth")
    tile = F.col("tile")
    row = F.pmod(F.xxhash64("node"), num_rows)
    column = F.pmod(F.xxhash64("node"), num_cols)
    row_tiles = F.sequence(row * num_cols, (row + 1) * num_cols - 1)
    column_tiles = F.sequence(column, num_rows * num_cols - 1, num_cols)
    assigned_tiles = F.when(
        is_member, F.array_union(row_tiles, column_tiles)
    ).otherwise(row_tiles)
    return (
        lookup(probes, grids.filter(num_cols > 0), ["scope", "list_id"], "inner")
        .withColumn("tile", F.explode(assigned_tiles))
        .withColumn("asks", F.floor(tile / num_cols) == row)
        .withColumn("answers", is_member & (tile % num_cols == column))
        .drop("probe_no", "height", "breadth")
    )


def _search_tile(
    tile: pa.Table, index: ProductQuantizer, min_cosine: float
) -> pa.Table:
    nodes, copies, errors = (
        tile[name].to_numpy() for name in ("node", "copies", "error")
    )
    query_idx, member_idx = (
        np.flatnonzero(tile[name].to_numpy()) for name in ("asks", "answers")
    )
    unit_vectors = _l2_normalize(
        pc.list_flatten(tile["vector"]).to_numpy().reshape(len(nodes), -1)
    )
    codes = np.frombuffer(b"".join(tile["code"].to_pylist()), np.uint8).reshape(
        len(nodes), -1
    )

    queries = pad_or_truncate(unit_vectors[query_idx], index.width)
    distances = index.distances(queries, tile["list_id"][0].as_py(), codes[member_idx])
    is_candidate = (
        distances - errors[member_idx]
        <= _cosine_to_distance(min_cosine) + _ROUNDING_TOLERANCE
    )
    is_candidate &= query_idx[:, None] != member_idx
    query_idx = query_idx[is_candidate.any(axis=1)]
    member_idx = member_idx[is_candidate.any(axis=0)]
    rows, columns = np.nonzero(
        unit_vectors[query_idx] @ unit_vectors[member_idx].T >= min_cosine
    )
    src, dst = query_idx[rows], member_idx[columns]

    # Deduplicate pairs found in both directions by keeping the one whose query has the smaller id.
    probed_lists = pc.list_flatten(tile["probes"]).to_numpy()
    probe_rows = pc.list_parent_indices(tile["probes"]).to_numpy()
    assigned_list = pc.list_element(tile["probes"], 0).to_numpy()
    is_mutual = np.isin(
        assigned_list[src] * len(nodes) + dst, probed_lists * len(nodes) + probe_rows
    )
    keep_mask = ~is_mutual | (nodes[src] < nodes[dst])
    src, dst = src[keep_mask], dst[keep_mask]

    degrees = np.bincount(src, copies[dst], len(nodes)) + np.bincount(
        dst, copies[src], len(nodes)
    )
    root_by_node = dict(zip(*build_spanning_stars(nodes[src], nodes[dst])))
    linked = nodes[degrees > 0]
    roots = np.array([root_by_node.get(node, node) for node in linked], np.int64)
    return pa.table(
        {"node": linked, "links": degrees[degrees > 0].astype(np.int64), "root": roots}
    )

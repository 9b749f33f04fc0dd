"""Near-duplicate detection with SimHash and multi-index hashing (Norouzi, Punjani and Fleet, 2012).

Two fingerprints within Hamming distance d differ by at most d // m bits in at least one of their
m segments. Each segment value therefore probes a small Hamming ball in that segment's hash table,
and only the resulting candidates are compared in full.

Fingerprints are deduplicated before indexing. Oversized buckets are split into chunks, and each
pair of chunks is verified independently and emits a spanning forest instead of all matching pairs.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial
from itertools import combinations, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spinmart.llm.links import build_spanning_stars
from spinmart.llm.text import join_to_documents, make_elementwise_udf, sanitize_text
from spinmart.operators.components import connected_components
from spinmart.operators.frames import nested_literal
from spinmart.operators.skew import lookup
from spinmart.sources.scratch import materialize

SEED = 42
SEGMENTS = 2
CHUNK_ROWS = 256
_SHINGLE_BATCH_SIZE = 1 << 15


def fingerprint(text: bytes, shingle_words: int) -> int:
    """Return the bitwise majority of the shingles' XXH64 hashes as a signed 64-bit integer."""
    words = text.lower().split()
    shingles = map(
        b" ".join, zip(*(words[n:] for n in range(min(shingle_words, len(words)))))
    )
    hashes = np.fromiter(map(xxhash.xxh64_intdigest, shingles, repeat(SEED)), "<u8")
    bit_counts = np.zeros(64, np.int64)
    for start in range(0, len(hashes), _SHINGLE_BATCH_SIZE):
        bits = np.unpackbits(hashes[start : start + _SHINGLE_BATCH_SIZE].view(np.uint8))
        bit_counts += bits.reshape(-1, 64).sum(axis=0, dtype=np.uint16)
    return int(np.packbits(2 * bit_counts > len(hashes)).view("<i8")[0])


def cluster_by_simhash(
    docs: DataFrame,
    shingle_words: int = 3,
    max_distance: int = 3,
    segments: int = SEGMENTS,
    chunk_rows: int = CHUNK_ROWS,
) -> DataFrame:
    """Return each row's `doc_id`, `fingerprint` and `component_id` (its cluster's smallest id).

    Text shorter than a shingle is treated as one shingle. Null or blank text has fingerprint zero
    and is clustered normally; tied bits are set to zero. Duplicate rows are preserved. Rows with a
    null id are not clustered and get a null component.

    Args:
        segments: Segments per fingerprint, 2 or 4. Two keep random collisions rare up to billions
            of documents; four shrink the Hamming balls when `max_distance` is large.
        chunk_rows: Approximate number of fingerprints from one bucket that are verified together.
    """
    return _cluster_documents(
        docs, shingle_words, max_distance, segments, chunk_rows
    ).drop("content")


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = 3, max_distance: int = 3
) -> DataFrame:
    """Keep the row with the smallest id in each cluster, preserving the input columns.

    If that id has several texts in the cluster, the text hash breaks the tie. Rows with a null id
    are not clustered and are only deduplicated among themselves by exact text.
    """
    representatives = (
        _cluster_documents(docs, shingle_words, max_distance, SEGMENTS, CHUNK_ROWS)
        .filter(F.col("doc_id") == F.col("component_id"))
        .groupBy(F.col("doc_id").alias("key"))
        .agg(F.min("content").alias("chosen"))
    )
    return (
        join_to_documents(docs, F.col("doc_id"), representatives)
        .filter((F.xxhash64("doc.text") == F.col("chosen")) | F.isnull("key"))
        .withColumn("content", F.when(F.isnull("key"), F.sha2("doc.text", 256)))
        .dropDuplicates(["key", "content"])
        .select("doc.*")
    )


def _cluster_documents(
    docs: DataFrame,
    shingle_words: int,
    max_distance: int,
    segments: int,
    chunk_rows: int,
) -> DataFrame:
    """Return the `cluster_by_simhash` result plus a `content` column holding the text hash."""
    if segments not in (2, 4):
        raise ValueError("a fingerprint is cut into 2 or 4 segments")
    fingerprint_udf = make_elementwise_udf(
        partial(fingerprint, shingle_words=shingle_words), "long"
    )
    fingerprints = docs.select(
        "doc_id",
        fingerprint_udf(sanitize_text().cast("binary")).alias("fingerprint"),
        F.xxhash64("text").alias("content"),
    )
    fingerprints = materialize(fingerprints, "fingerprints")
    nodes = (
        fingerprints.dropna()
        .groupBy("fingerprint")
        .agg(F.min("doc_id").cast("long").alias("node"))
    )
    nodes = materialize(nodes, "distinct-fingerprints")

    tiles = _build_candidate_tiles(
        nodes, segments, max_distance // segments, chunk_rows
    )
    edges = tiles.mapInArrow(
        partial(_verify_candidates, max_distance=max_distance), "node long, root long"
    )
    clusters = nodes.join(connected_components(edges), "node", "left")
    component = F.when(F.col("doc_id").isNotNull(), F.coalesce("root", "node"))
    return lookup(fingerprints, clusters, ["fingerprint"]).select(
        "doc_id", "fingerprint", component.alias("component_id"), "content"
    )


def _build_candidate_tiles(
    nodes: DataFrame, segments: int, radius: int, chunk_rows: int
) -> DataFrame:
    """Return chunk pairs (`near`, `far`) whose bucket keys differ by at most `radius` bits."""
    width = 64 // segments
    # A bucket key holds the segment value in the low bits and the table index in the high bits.
    bucket_keys = [
        F.shiftrightunsigned("fingerprint", n * width).bitwiseAND((1 << width) - 1)
        + (n << width)
        for n in range(segments)
    ]
    members = nodes.select("*", F.explode(F.array(*bucket_keys)).alias("entry"))
    sizes = materialize(
        members.groupBy("entry").agg(F.count("*").alias("size")), "table-entries"
    )
    buckets = sizes.withColumn("chunks", F.ceil(F.col("size") / chunk_rows))
    chunks = (
        lookup(members, buckets.filter(F.col("size") > chunk_rows), ["entry"])
        .withColumn(
            "chunk", F.pmod(F.xxhash64("fingerprint"), F.coalesce("chunks", F.lit(1)))
        )
        .groupBy(F.struct("entry", "chunk").alias("at"))
        .agg(F.collect_list(F.struct("node", "fingerprint")).alias("members"))
    )

    bit_flips = (combinations(range(width), n_bits) for n_bits in range(radius + 1))
    masks = [
        sum(1 << bit for bit in flipped) for combos in bit_flips for flipped in combos
    ]
    bucket_key = F.col("entry")
    probe_key = F.col("probe")
    # Probe only from the larger key to the smaller, so each bucket pair is generated once.
    probes = (
        buckets.withColumn("flipped", F.explode(nested_literal(masks, "array<long>")))
        .withColumn("probe", bucket_key.bitwiseXOR(F.col("flipped")))
        .filter(
            (probe_key < bucket_key) | ((probe_key == bucket_key) & (F.col("size") > 1))
        )
    )
    bucket_index = buckets.select(
        bucket_key.alias("probe"), F.col("chunks").alias("far_chunks")
    )
    pairs = (
        probes.join(bucket_index.hint("shuffle_hash"), "probe")
        .withColumn("chunk", F.explode(F.sequence(F.lit(0), F.col("chunks") - 1)))
        .withColumn(
            "far_chunk", F.explode(F.sequence(F.lit(0), F.col("far_chunks") - 1))
        )
        .select(
            F.struct("entry", "chunk").alias("near_at"),
            F.struct(probe_key.alias("entry"), F.col("far_chunk").alias("chunk")).alias(
                "far_at"
            ),
        )
        .filter(F.col("far_at") <= F.col("near_at"))
    )
    pairs_with_near = pairs.join(chunks.toDF("near_at", "near"), "near_at")
    return pairs_with_near.join(chunks.toDF("far_at", "far"), "far_at").select(
        "near", "far"
    )


def _verify_candidates(
    batches: Iterator[pa.RecordBatch], max_distance: int
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        forests = [np.empty((2, 0), np.int64)]
        for near, far in zip(_unpack(batch["near"]), _unpack(batch["far"])):
            diff_bits = (near[1][:, None] ^ far[1]).view(np.uint64)
            rows, columns = np.nonzero(np.bitwise_count(diff_bits) <= max_distance)
            forests.append(build_spanning_stars(near[0][rows], far[0][columns]))
        nodes, roots = build_spanning_stars(*np.concatenate(forests, axis=1))
        yield pa.record_batch({"node": nodes, "root": roots})


def _unpack(chunks: pa.ListArray) -> list[np.ndarray]:
    """Convert each chunk to a (2, n) array with ids in row 0 and fingerprints in row 1."""
    members = np.stack([field.to_numpy() for field in chunks.flatten().flatten()])
    return np.split(members, np.cumsum(chunks.value_lengths().to_numpy())[:-1], axis=1)

"""Detect near-duplicate embeddings with p-stable LSH, verified by exact cosine similarity.

Identical vectors are deduplicated first. The LSH tables store a 16-byte sketch instead of each
vector, and only entries with a similar sketch in their bucket are joined back to their vectors for
verification. A pair is counted only in the first table where it collides, so tasks can return
counts and spanning forests instead of pairs.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    exists,
    first,
    forall,
    lit,
    struct,
    xxhash64,
    zeroifnull,
)

from chartlab.llm.arrays import columns_to_numpy, runs, rebatch_by_group
from chartlab.llm.crowding import assign_tiles
from chartlab.llm.stable_hashing import SKETCH_BITS, LSHTables
from chartlab.llm.tables import EMBEDDINGS, deduplicate_by_key, materialize_to_parquet
from chartlab.operators.components import connected_components
from chartlab.operators.components_tasks import label_components
from chartlab.runtime import materialize, materialize_with_metrics
from chartlab.sources.tables import read_table

MIN_COSINE = 0.9
RECALL = 0.99
ROWS_PER_SALT = 256

_BUCKET_KEYS = ("dimension", "table", "bucket")
_TILE_KEYS = (*_BUCKET_KEYS, "tile")
_ENTRY_SCHEMA = "node bigint, dimension int, table int, bucket bigint"

Batches = Iterator[pa.RecordBatch]


def find_near_duplicates(
    embeddings: DataFrame,
    min_cosine: float = MIN_COSINE,
    recall: float = RECALL,
    seed: int = 0,
    part_rows: int = ROWS_PER_SALT,
) -> DataFrame:
    """Return one row per ``vec_id``, with ``n_links``, ``component_id`` and ``kept``.

    Two vectors of the same dimension are linked if their cosine similarity is at least
    ``min_cosine``. A pair exactly at the threshold is found with probability ``recall``, more
    similar pairs with higher probability, and identical vectors always. ``component_id`` is the
    smallest ID in the connected component, and that vector is kept.

    An ``embedding`` that is null, empty or all zeros, or has a null or non-finite element, is never
    linked. Rows with a null ID are dropped, and duplicate IDs count once.
    """
    is_valid = forall("embedding", lambda x: F.abs(x) < float("inf")) & exists(
        "embedding", lambda x: x != 0
    )
    hash_cols = [xxhash64(lit(i), "embedding").alias(f"half_{i}") for i in range(2)]
    deduped_df = deduplicate_by_key(embeddings, "vec_id", "embedding")
    valid_df = deduped_df.filter(is_valid).withColumn("content", struct(*hash_cols))
    nodes_df, num_nodes = materialize_with_metrics(
        valid_df.groupBy("content").agg(
            F.min("vec_id").cast("bigint").alias("node"),
            count("*").alias("copies"),
            first("embedding").alias("embedding"),
        ),
        count("*"),
    )

    links_df = materialize(
        _find_similarity_edges(
            nodes_df, LSHTables(num_nodes, min_cosine, recall, seed), part_rows
        )
    )
    edges_df = links_df.filter("node != root").selectExpr(
        "node AS source", "root AS target"
    )
    labeled_nodes_df = (
        nodes_df.drop("embedding")
        .join(
            links_df.groupBy("node").agg(F.sum("links").alias("links")), "node", "left"
        )
        .join(connected_components(edges_df), "node", "left")
    )
    members_df = valid_df.select("vec_id", "content").join(labeled_nodes_df, "content")
    component_id = coalesce("component", "node", "vec_id")
    return (
        deduped_df.select("vec_id")
        .join(members_df, "vec_id", "left")
        .select(
            "vec_id",
            (zeroifnull("links") + zeroifnull(col("copies") - 1)).alias("n_links"),
            component_id.alias("component_id"),
            (component_id == col("vec_id")).alias("kept"),
        )
    )


def embedding_duplicates_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster embeddings with cosine similarity >= 0.9 and mark one per cluster as kept."""
    return find_near_duplicates(read_table(spark, data_dir, EMBEDDINGS))


def _find_similarity_edges(
    nodes_df: DataFrame, tables: LSHTables, part_rows: int
) -> DataFrame:
    """Return the ``links`` count and local component ``root`` of each linked ``node``, per tile."""
    entries_df = nodes_df.select("node", "embedding").mapInArrow(
        partial(_hash_to_buckets, tables=tables), f"{_ENTRY_SCHEMA}, sketch binary"
    )
    prefilter_fn = partial(_prefilter_by_sketch, tables=tables)
    prefiltered_df = (
        assign_tiles(entries_df, _BUCKET_KEYS, "node", part_rows)
        .mapInArrow(prefilter_fn, _ENTRY_SCHEMA)
        .distinct()
    )
    candidates_df = materialize_to_parquet(prefiltered_df).join(
        nodes_df.drop("content"), "node"
    )
    return assign_tiles(candidates_df, _BUCKET_KEYS, "node", part_rows).mapInArrow(
        partial(_verify_cosine_similarity, tables=tables),
        "node bigint, links bigint, root bigint",
    )


def _hash_to_buckets(batches: Batches, tables: LSHTables) -> Batches:
    for batch in batches:
        dimensions = batch["embedding"].value_lengths().to_numpy()
        for dimension in np.unique(dimensions):
            rows = batch.filter(dimensions == dimension)
            unit_vectors = _normalize_vectors(rows["embedding"])
            sketches = pa.array(map(bytes, tables.sketches(unit_vectors)), pa.binary())
            for table_id, buckets in enumerate(tables.buckets(unit_vectors).T):
                key_columns = [
                    np.full(len(rows), value, np.int32)
                    for value in (dimension, table_id)
                ]
                columns = [rows["node"], *key_columns, buckets, sketches]
                yield pa.record_batch(columns, ["node", *_BUCKET_KEYS, "sketch"])


def _prefilter_by_sketch(batches: Batches, tables: LSHTables) -> Batches:
    """Yield the entries whose sketch is similar to that of another entry in the same tile."""
    for rows in rebatch_by_group(batches, _TILE_KEYS):
        bits = np.unpackbits(
            np.frombuffer(b"".join(rows["sketch"].to_pylist()), np.uint8)
        )
        signs = bits.reshape(-1, SKETCH_BITS) * np.float32(2) - 1
        is_candidate = np.zeros(len(rows), bool)
        for tile, _, left, right in _iter_similar_pairs(
            rows, signs.__getitem__, tables.min_sketch_product
        ):
            is_candidate[tile][left] = is_candidate[tile][right] = True
        yield from rows.select(["node", *_BUCKET_KEYS]).filter(
            is_candidate
        ).to_batches()


def _verify_cosine_similarity(batches: Batches, tables: LSHTables) -> Batches:
    for rows in rebatch_by_group(batches, _TILE_KEYS):
        nodes, copies, table_ids = columns_to_numpy(rows, "node", "copies", "table")
        get_unit_vectors = partial(_normalize_vectors, rows["embedding"].chunk(0))
        link_counts = np.zeros(len(rows), np.int64)
        roots = nodes.copy()
        for tile, unit_vectors, left, right in _iter_similar_pairs(
            rows, get_unit_vectors, tables.min_cosine
        ):
            for previous_buckets in tables.buckets(unit_vectors).T[
                : table_ids[tile.start]
            ]:
                is_new = previous_buckets[left] != previous_buckets[right]
                left, right = left[is_new], right[is_new]
            np.add.at(link_counts[tile], left, copies[tile][right])
            np.add.at(link_counts[tile], right, copies[tile][left])
            roots[tile] = nodes[tile][label_components(left, right, len(unit_vectors))]
        yield pa.record_batch(
            {"node": nodes, "links": link_counts, "root": roots}
        ).filter(link_counts > 0)


def _iter_similar_pairs(
    rows: pa.Table, get_vectors: Callable[[slice], np.ndarray], min_dot_product: float
) -> Iterator[tuple[slice, np.ndarray, np.ndarray, np.ndarray]]:
    """Yield the row slice, vectors and tile-local pair indices of each tile with similar pairs."""
    (sides,) = columns_to_numpy(rows, "side")
    starts, sizes = runs(*columns_to_numpy(rows, *_TILE_KEYS))
    for start, size in zip(starts[sizes > 1].tolist(), sizes[sizes > 1].tolist()):
        tile = slice(start, start + size)
        vectors = get_vectors(tile)
        right_start = np.searchsorted(sides[tile], 0)
        left_vectors = vectors[:right_start] if sides[start] else vectors
        left, right = np.nonzero(
            left_vectors @ vectors[right_start:].T >= min_dot_product
        )
        in_upper_triangle = left < right + right_start
        if in_upper_triangle.any():
            yield tile, vectors, left[in_upper_triangle], right[
                in_upper_triangle
            ] + right_start


def _normalize_vectors(
    embeddings: pa.ListArray, rows: slice = slice(None)
) -> np.ndarray:
    """L2-normalize equal-dimension vectors, max-abs scaling first so squaring cannot overflow."""
    selected = embeddings[rows]
    vectors = (
        selected.flatten().to_numpy().reshape(len(selected), -1).astype(np.float64)
    )
    vectors /= np.abs(vectors).max(axis=1, keepdims=True)
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)

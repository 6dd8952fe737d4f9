"""Near-duplicate document detection with SimHash.

Fingerprints are deduplicated first, so any number of identical documents becomes a single node.
``hamming.find_hamming_edges`` then connects the distinct fingerprints. Texts are read once and
never shuffled.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial
from itertools import islice, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lower, lpad

from chartlab.llm.hamming import find_hamming_edges
from chartlab.llm.tables import DOCUMENTS, quote_columns, deduplicate_by_key
from chartlab.llm.texts import map_texts
from chartlab.operators.components import connected_components
from chartlab.operators.joins import broadcast_if_small, join_aggregate
from chartlab.runtime import materialize
from chartlab.sources.tables import read_table

SHINGLE_WORDS = 3
MAX_DISTANCE = 3
HASH_SEED = 42

_SHINGLES_PER_BATCH = 50_000


def simhash(text: Column | str, shingle_words: int = SHINGLE_WORDS) -> Column:
    """Return a bigint fingerprint: the bits set in over half of a text's XXH64 shingle hashes.

    Words are split on ASCII whitespace, and A-Z is lowercased. A text with fewer than
    ``shingle_words`` words is a single shingle, and a text with no words has fingerprint zero.
    """
    return map_texts(
        partial(_compute_fingerprints, shingle_words=shingle_words), "bigint", text
    )


def find_near_duplicates(
    documents: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Return one row per ``doc_id`` with its ``fingerprint`` and ``component_id``.

    Documents are connected if the Hamming distance between their fingerprints is at most
    ``max_distance``, and ``component_id`` is the smallest id in the connected component. No edge is
    missed. Null and empty texts have fingerprint zero and therefore share a component. Rows with a
    null id are dropped, and rows are deduplicated by id.
    """
    texts = deduplicate_by_key(documents, "doc_id", "text")
    fingerprints = materialize(
        texts.select("doc_id", simhash("text", shingle_words).alias("node"))
    )
    nodes = materialize(
        fingerprints.groupBy("node").agg(F.min("doc_id").alias("first_id"))
    )
    components = connected_components(
        materialize(find_hamming_edges(nodes, "node", max_distance))
    )

    connected_nodes = materialize(components.join(nodes, "node"))
    component_ids = connected_nodes.groupBy("component").agg(
        F.min("first_id").alias("linked_id")
    )
    node_labels = join_aggregate(connected_nodes, component_ids, ["component"]).select(
        "node", "linked_id"
    )
    labeled_nodes = nodes.join(node_labels, "node", "left")
    return join_aggregate(fingerprints, labeled_nodes, ["node"]).select(
        "doc_id",
        col("node").alias("fingerprint"),
        coalesce("linked_id", "first_id").alias("component_id"),
    )


def drop_near_duplicates(
    documents: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Keep the smallest-id document of each ``find_near_duplicates`` component, with all columns."""
    other_columns = documents.drop("doc_id", "text").columns
    unique_docs = deduplicate_by_key(documents, "doc_id", "text", *other_columns)
    components = find_near_duplicates(unique_docs, shingle_words, max_distance)
    duplicate_ids = components.filter(col("doc_id") != col("component_id")).select(
        "doc_id"
    )
    deduplicated = unique_docs.join(
        broadcast_if_small(duplicate_ids), "doc_id", "left_anti"
    )
    return deduplicated.select(quote_columns(documents.columns))


def simhash_duplicates_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster documents whose SimHash fingerprints differ in at most three bits."""
    components = find_near_duplicates(read_table(spark, data_dir, DOCUMENTS))
    return components.withColumn(
        "fingerprint", lower(lpad(F.hex("fingerprint"), 16, "0"))
    )


def _compute_fingerprints(texts: Sequence[bytes], shingle_words: int) -> pa.Array:
    fingerprint_bits = np.zeros((len(texts), 64), bool)
    for row, text in enumerate(texts):
        words = text.lower().split()
        shifted_words = [
            islice(words, start, None)
            for start in range(min(shingle_words, len(words)))
        ]
        hashes = map(
            xxhash.xxh64_digest, map(b" ".join, zip(*shifted_words)), repeat(HASH_SEED)
        )
        bit_counts = np.zeros(64, np.int64)
        num_shingles = 0
        while batch := b"".join(islice(hashes, _SHINGLES_PER_BATCH)):
            bits = np.unpackbits(np.frombuffer(batch, np.uint8)).reshape(-1, 64)
            bit_counts += bits.sum(axis=0, dtype=np.uint16)
            num_shingles += len(bits)
        fingerprint_bits[row] = 2 * bit_counts > num_shingles
    return pa.array(np.packbits(fingerprint_bits).view(">i8").astype(np.int64))

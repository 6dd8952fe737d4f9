"""Find all string pairs at edit distance 1 without an all-pairs comparison.

Each string is indexed by blocking keys (``gap``): the prefix and suffix around one character, or
around an insertion point. Two strings match on a key exactly when one substitution or insertion
turns one into the other, so the cost is proportional to the input and output sizes.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    col,
    endswith,
    explode,
    left,
    length,
    levenshtein,
    lit,
    sequence,
    substr,
    when,
    xxhash64,
)


def find_one_edit_pairs(texts: DataFrame) -> DataFrame:
    """Return ``text_a`` and ``text_b`` once for each pair at edit distance 1, in either order.

    ``texts`` has one row per distinct ``text``, with a unique ``id``. Blocking keys are shuffled as
    hashes with that id; the final distance check only guards against hash collisions. Spark's size
    estimates ignore the explode into keys, so a merge hint prevents a broadcast.
    """
    text, position = col("text"), col("place")
    prefix = left(text, position)
    character = substr(text, position + 1, lit(1))
    positions = texts.withColumn("place", explode(sequence(lit(0), length(text))))
    character_keys = positions.filter(character != "").select(
        "id",
        xxhash64(prefix, substr(text, position + 2)).alias("gap"),
        (~endswith(prefix, character)).alias("starts_run"),
    )
    insertion_keys = positions.select(
        "id", xxhash64(prefix, substr(text, position + 1)).alias("gap")
    )
    candidates = (
        character_keys.select("id", "gap", lit(False))
        .union(insertion_keys.select("id", "gap", lit(True)))
        .toDF("partner_id", "gap", "is_shorter")
    )
    # Deleting either letter of "oo" gives the same string, so keep only the first of a run.
    is_canonical_match = when(col("is_shorter"), col("starts_run")).otherwise(
        col("id") < col("partner_id")
    )
    return (
        character_keys.hint("merge")
        .join(candidates, "gap")
        .filter(is_canonical_match)
        .join(texts.select("id", text.alias("text_a")), "id")
        .join(
            texts.select(col("id").alias("partner_id"), text.alias("text_b")),
            "partner_id",
        )
        .filter(levenshtein("text_a", "text_b", 1) == 1)
        .select("text_a", "text_b")
    )

"""Low-dimensional row embeddings of a sparse matrix, by randomised subspace iteration.

Random vectors are repeatedly multiplied by the matrix and its transpose until the leading singular
vectors dominate (Halko, Martinsson and Tropp, "Finding structure with randomness", 2011). Each
multiplication is a join and a partial aggregate, so no dense row or column ends up in a single
task. Only the Gram matrix, with one row per dimension, is collected to the driver.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    lit,
    posexplode,
    sqrt,
    try_divide,
    xxhash64,
    zeroifnull,
)

from chartlab.operators.joins import join_aggregate
from chartlab.runtime import materialize


def embed_rows(
    entries: DataFrame,
    dimensions: int,
    outer_iterations: int = 2,
    power_iterations: int = 3,
) -> DataFrame:
    """Return ``row`` and a unit ``vector`` for the non-negative ``(row, column, weight)`` entries.

    Weights are divided by the square roots of their row and column sums, so the vectors reflect
    the distribution of a row's weight rather than its total. Each of the ``outer_iterations`` runs
    ``power_iterations`` power iterations and then orthonormalizes the vectors.
    """
    axes = [f"axis_{index}" for index in range(dimensions)]
    matrix = materialize(_normalize_weights(entries))
    random_values = (xxhash64("column", lit(axis)) / 2.0**63 for axis in axes)
    basis = (
        matrix.select("column").distinct().withColumns(dict(zip(axes, random_values)))
    )
    for _ in range(outer_iterations):
        for _ in range(power_iterations):
            basis = _multiply(matrix, _multiply(matrix, basis, "row"), "column")
        basis = _orthonormalize(materialize(basis), axes)
    norm = sqrt(sum(col(axis) ** 2 for axis in axes))
    unit_vector = array(*(zeroifnull(try_divide(axis, "length")) for axis in axes))
    row_vectors = _multiply(matrix, basis, "row").withColumn("length", norm)
    return row_vectors.select("row", unit_vector.alias("vector"))


def _normalize_weights(entries: DataFrame) -> DataFrame:
    with_sums = entries
    for key in ("row", "column"):
        marginals = entries.groupBy(key).agg(F.sum("weight").alias(f"{key}_sum"))
        with_sums = join_aggregate(with_sums, marginals, [key])
    weight = col("weight") / sqrt(col("row_sum") * col("column_sum"))
    return with_sums.select("row", "column", weight.alias("weight"))


def _multiply(matrix: DataFrame, vectors: DataFrame, output_key: str) -> DataFrame:
    join_key, *axes = vectors.columns
    sums = (F.sum(col("weight") * col(axis)).alias(axis) for axis in axes)
    return join_aggregate(matrix, vectors, [join_key]).groupBy(output_key).agg(*sums)


def _orthonormalize(basis: DataFrame, axes: list[str]) -> DataFrame:
    """Return an orthonormal basis of the same subspace. Axes beyond the matrix rank become zero."""
    inner_products = (
        basis.select(posexplode(array(*axes)).alias("index", "value"), *axes)
        .groupBy("index")
        .agg(*(F.sum(col("value") * col(axis)) for axis in axes))
    )
    gram = np.zeros((len(axes), len(axes)))
    for index, *sums in inner_products.collect():
        gram[index] = sums
    eigenvalues, eigenvectors = np.linalg.eigh(gram)
    is_nonzero = eigenvalues > eigenvalues.max() * 1e-12
    transform = (
        eigenvectors * is_nonzero / np.sqrt(np.where(is_nonzero, eigenvalues, 1.0))
    )
    return basis.withColumns(
        {
            new_axis: sum(col(axis) * factor for axis, factor in zip(axes, factors))
            for new_axis, factors in zip(axes, transform.T.tolist())
        }
    )

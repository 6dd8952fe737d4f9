"""An optimizer barrier that blocks predicate pushdown through a column expression."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import array, explode


def optimizer_barrier(column: Column) -> Column:
    """Return the same value as a new column that is opaque to the optimizer.

    Spark pushes a filter or join below a projection by inlining the projected expression, which
    would parse the same JSON body or normalize the same credit line several times. Exploding a
    single-element array preserves the rows and whole-stage codegen, but blocks that pushdown.
    Use the result directly in ``select`` or ``withColumn``.
    """
    return explode(array(column))

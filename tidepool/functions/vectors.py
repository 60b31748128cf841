"""Array expressions for sparse and dense vectors."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from .text import col_


def array_total(values) -> Column:
    """Sum of a numeric array (0 for an empty array)."""
    return F.aggregate(col_(values), F.lit(0.0).cast("double"), lambda acc, x: acc + x.cast("double"))


def array_squared_norm(values) -> Column:
    """Sum of squares of a numeric array, without the square root."""
    return F.aggregate(col_(values), F.lit(0.0).cast("double"),
                       lambda acc, x: acc + x.cast("double") * x.cast("double"))


def densify(indices, values, dim: int) -> Column:
    """Dense array of ``dim`` doubles: element f is the sum of values whose index is f.

    Entries at indices >= dim are ignored; repeated indices add up.
    """
    pairs = F.arrays_zip(col_(indices).alias("i"), col_(values).alias("v"))
    return F.transform(
        F.sequence(F.lit(0), F.lit(dim - 1)) if dim > 0 else F.array().cast("array<int>"),
        lambda f: F.aggregate(
            F.filter(pairs, lambda p: p["i"] == f),
            F.lit(0.0).cast("double"),
            lambda acc, p: acc + p["v"].cast("double"),
        ),
    )

"""Double-precision arithmetic on fixed-length array columns.

Sums are unrolled element by element so that they benefit from codegen, whereas ``zip_with`` and
``aggregate`` would be interpreted.
"""

from pyspark.sql import Column
from pyspark.sql.functions import expr, get, sqrt


def dot(left: str, right: str, rank: int) -> Column:
    """Return the dot product of two vector columns, or null if either is null."""
    return expr(" + ".join(f"double({left}[{i}]) * {right}[{i}]" for i in range(rank)))


def distance(left: str, right: str, rank: int) -> Column:
    """Return the Euclidean distance between two vector columns."""
    return sqrt(
        expr(
            " + ".join(
                f"pow(double({left}[{i}]) - {right}[{i}], 2)" for i in range(rank)
            )
        )
    )


def elementwise(template: str, rank: int) -> Column:
    """Build a vector by expanding a SQL template for each index ``{i}``, e.g. ``"avg(features[{i}])"``."""
    return expr("array(" + ", ".join(template.format(i=i) for i in range(rank)) + ")")


def vector_to_columns(vector: str, rank: int) -> list[Column]:
    """Expand a vector into the scalar columns ``f0``, ``f1``, ..."""
    return [get(vector, i).alias(f"f{i}") for i in range(rank)]

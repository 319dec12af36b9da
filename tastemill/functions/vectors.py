"""Arithmetic on array columns.

Functions that take `dims` spell out one term per axis, which keeps them in generated code.
"""

from functools import reduce
from operator import add

from pyspark.sql import Column
from pyspark.sql import functions as F

from tastemill.functions.numbers import is_finite


def is_valid_vector(vector: Column) -> Column:
    """Whether the vector has elements, and all of them are finite."""
    return (F.size(vector) > 0) & F.forall(vector, is_finite)


def dot(a: Column, b: Column) -> Column:
    """The dot product, in double precision."""
    products = F.zip_with(a, b, lambda x, y: x.cast("double") * y)
    return F.aggregate(products, F.lit(0.0), lambda total, product: total + product)


def l2_norm(vector: Column) -> Column:
    """The Euclidean length."""
    return F.sqrt(dot(vector, vector))


def cosine(a: Column, b: Column) -> Column:
    """The cosine of two vectors; 0 if either has no length."""
    return cosine_from_sums(dot(a, b), dot(a, a), dot(b, b))


def cosine_from_sums(product: Column, squares_a: Column, squares_b: Column) -> Column:
    """The cosine, given the dot product and both sums of squares; 0 if either sum is 0."""
    ratio = F.coalesce(F.try_divide(product, F.sqrt(squares_a * squares_b)), F.lit(0.0))
    return F.least(F.greatest(ratio, F.lit(-1.0)), F.lit(1.0))


def euclidean_distance(a: Column, b: Column, dims: int) -> Column:
    """The Euclidean distance."""
    gaps = [a[axis] - b[axis] for axis in range(dims)]
    return F.sqrt(reduce(add, (gap * gap for gap in gaps)))


def mean_vector(vector: Column, dims: int, weight: Column | int = 1) -> Column:
    """Aggregate: the weighted element-wise mean."""
    weight = F.lit(weight)
    return F.array(
        *(F.sum(vector[axis] * weight) / F.sum(weight) for axis in range(dims))
    )

"""Column expressions that solve small linear systems row by row, for per-location models.

Vectors are array columns. Symmetric and lower triangular matrices are arrays of rows truncated at the diagonal.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from skyledger.functions.values import array_sum, as_column, let


def lower_triangle(
    col_names: Sequence[str], entry_fn: Callable[[str, str], Column]
) -> Column:
    """Build the lower triangular matrix of ``entry_fn(a, b)`` over pairs of the given columns."""
    return F.array(
        *[
            F.array(*[entry_fn(a, b) for b in col_names[: row + 1]])
            for row, a in enumerate(col_names)
        ]
    )


def _dot(a: Column, b: Column) -> Column:
    """Compute the dot product, treating missing entries as 0."""
    return array_sum(F.zip_with(a, b, lambda p, q: F.coalesce(p * q, F.lit(0.0))))


def _matvec(lower: Column, vector: Column) -> Column:
    return F.transform(lower, lambda row: _dot(row, vector))


def _transposed_matvec(lower: Column, vector: Column) -> Column:
    return F.transform(
        lower,
        lambda _, index: _dot(
            F.transform(lower, lambda row: F.get(row, index)), vector
        ),
    )


def whitening(covariance: Column | str) -> Column:
    """Compute the whitening matrix (inverse Cholesky factor) of a covariance matrix.

    Each row regresses one variable on the preceding variables and scales the residual to unit variance.
    """

    def append_row(acc: Column, covariance_row: Column) -> Column:
        def build_row(loadings: Column) -> Column:
            residual_std = F.sqrt(
                F.element_at(covariance_row, -1) - _dot(loadings, loadings)
            )
            weights = F.array_append(_transposed_matvec(acc, loadings), -1.0)
            return F.transform(
                weights, lambda weight: F.try_divide(-weight, residual_std)
            )

        return F.concat(acc, F.array(let(_matvec(acc, covariance_row), build_row)))

    return F.aggregate(covariance, F.array().cast("array<array<double>>"), append_row)


def solve_symmetric(matrix: Column | str, rhs: Column | str) -> Column:
    """Solve ``matrix @ x = rhs`` for a symmetric positive definite matrix."""
    return let(
        whitening(matrix),
        lambda inv_cholesky: _transposed_matvec(
            inv_cholesky, _matvec(inv_cholesky, as_column(rhs))
        ),
    )

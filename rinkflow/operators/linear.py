"""A solver for large, sparse, symmetric positive definite linear systems.

This is the conjugate gradient method with a diagonal preconditioner, in the form of Chronopoulos
and Gear (1989), which needs one pass over the data per iteration. Vectors are DataFrames with one
row per unknown; only a few dot products are collected to the driver.

In the usual notation, the state's `solution`, `residual` and `direction` are x, r and p, `image` is
A p, and `product` is A z, where z is the preconditioned residual. The dot products `progress` and
`curvature` are gamma = (r, z) and delta = (A z, z).
"""

from collections.abc import Callable, Sequence
from itertools import combinations_with_replacement

from pyspark.sql import DataFrame

from rinkflow.folders import ScratchStore
from rinkflow.operators.reshape import aggregate

MAX_ITERATIONS = 1000

# Scratch dataset name for the solver state, which also backs the final solution.
SOLVER_STATE = "solver"

# The next residual is a linear combination of these vectors, so its norm is known a pass early.
_VECTOR_COLUMNS = ("residual", "product", "image")
_VECTOR_PAIRS = list(combinations_with_replacement(_VECTOR_COLUMNS, 2))
_DOT_PRODUCTS = {
    "progress": "sum(residual * residual / diagonal)",
    "curvature": "sum(product * residual / diagonal)",
    **{f"{left}_{right}": f"sum({left} * {right})" for left, right in _VECTOR_PAIRS},
}


def solve_linear_system(
    equations_df: DataFrame,
    key_columns: Sequence[str],
    compute_terms: Callable[[DataFrame], DataFrame],
    has_converged: Callable[[float, float], bool],
    scratch: ScratchStore,
) -> DataFrame:
    """Solve A x = b and return `equations_df` with x added as `solution`.

    `equations_df` has one row per unknown, with b as `target` and the `diagonal` of A. A vector has
    the key columns and `value`. Each entry of A times a vector is the equation's `own_weight` times
    its value, plus the sum of the `term` values that `compute_terms` returns for that key.
    `has_converged` receives the squared norm of b - A x and the dot product of x and b.
    """
    input_columns = equations_df.columns
    state_df = equations_df.selectExpr(
        "*",
        "0d AS solution",
        "double(target) AS residual",
        "0d AS direction",
        "0d AS image",
    )
    prev_gamma = prev_alpha = None
    x_dot_b = 0.0
    for _ in range(MAX_ITERATIONS):
        vector_df = state_df.selectExpr(*key_columns, "residual / diagonal AS value")
        sums_df = aggregate(compute_terms(vector_df), key_columns, total="sum(term)")
        joined_df = state_df.join(sums_df, list(key_columns)).selectExpr(
            *state_df.columns, "total + own_weight * residual / diagonal AS product"
        )
        state_df, dot_products = scratch.save_and_measure(
            SOLVER_STATE, joined_df, **_DOT_PRODUCTS
        )
        gamma = dot_products["progress"]
        delta = dot_products["curvature"]
        if not gamma:
            return state_df.selectExpr(*input_columns, "solution")

        beta = gamma / prev_gamma if prev_gamma else 0.0
        alpha = gamma / (delta - beta * gamma / prev_alpha if beta else delta)
        state_df = _advance(state_df, input_columns, alpha, beta)
        x_dot_b += alpha * gamma
        weights = dict(zip(_VECTOR_COLUMNS, (1.0, -alpha, -alpha * beta)))
        if has_converged(_squared_norm(weights, dot_products), x_dot_b):
            return state_df.selectExpr(*input_columns, "solution")
        prev_gamma, prev_alpha = gamma, alpha
    raise RuntimeError(f"The equations were not solved in {MAX_ITERATIONS} steps")


def _advance(
    state_df: DataFrame, input_columns: list[str], alpha: float, beta: float
) -> DataFrame:
    """Update the search direction, solution and residual for one iteration."""
    direction_expr = f"(residual / diagonal + {beta!r}d * direction)"
    image_expr = f"(product + {beta!r}d * image)"
    return state_df.selectExpr(
        *input_columns,
        f"solution + {alpha!r}d * {direction_expr} AS solution",
        f"residual - {alpha!r}d * {image_expr} AS residual",
        f"{direction_expr} AS direction",
        f"{image_expr} AS image",
    )


def _squared_norm(weights: dict[str, float], dot_products: dict[str, float]) -> float:
    return sum(
        weights[left]
        * weights[right]
        * dot_products[f"{left}_{right}"]
        * (1 if left == right else 2)
        for left, right in _VECTOR_PAIRS
    )

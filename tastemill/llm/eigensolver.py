"""Matrix-free block Jacobi-Davidson eigensolver for symmetric matrices.

Follows Sleijpen and van der Vorst (1996). Each matrix product scans a distributed table and costs
the same for one vector as for a few dozen, so every iteration works on a block of vectors.
"""

from collections.abc import Callable

import numpy as np

MatMulFn = Callable[[np.ndarray], np.ndarray]

_EPSILON = np.finfo(float).eps
# At this many blocks, the search subspace restarts from the leading half of its Ritz vectors.
_MAX_SUBSPACE_BLOCKS = 12
_MAX_INNER_STEPS = 12
_MAX_OUTER_STEPS = 500


def residual_precision_limit(dims: int) -> float:
    """Return the smallest residual resolvable in float64, relative to the largest eigenvalue."""
    return 16 * _EPSILON * dims**0.5


def leading_eigenpairs(
    matmul: MatMulFn, dims: int, count: int, seed: int = 0
) -> tuple[np.ndarray, np.ndarray]:
    """Return the `count` largest eigenvalues, descending, and their unit eigenvectors as columns.

    Each outer iteration computes the Ritz pairs of the search subspace, locks the leading pairs
    whose residuals are within `residual_precision_limit`, and expands the subspace with a
    correction vector for each pair in the next block.
    """
    count = min(count, dims)
    rng = np.random.default_rng(seed)
    block_size = min(2 * count, dims)
    eigenvalues, scale = np.empty(0), 0.0
    locked = basis = products = np.empty((dims, 0))
    directions = rng.standard_normal((dims, block_size))
    for step in range(1, _MAX_OUTER_STEPS):
        new_vectors = _orthonormalize(directions, np.hstack([locked, basis]), rng)
        basis = np.hstack([basis, new_vectors])
        products = np.hstack([products, matmul(new_vectors)])
        ritz_values, basis, products = _rayleigh_ritz(basis, products)
        residuals = _project_out(products - basis * ritz_values, locked)
        scale = max(scale, np.abs(ritz_values).max())

        converged = (
            np.linalg.norm(residuals, axis=0) <= residual_precision_limit(dims) * scale
        )
        converged |= len(eigenvalues) + len(ritz_values) == dims
        n_converged = int(np.logical_and.accumulate(converged).sum())
        eigenvalues = np.append(eigenvalues, ritz_values[:n_converged])
        locked = np.hstack([locked, basis[:, :n_converged]])
        if len(eigenvalues) >= count:
            order = np.argsort(-eigenvalues, kind="stable")[:count]
            return eigenvalues[order], locked[:, order]

        block = slice(n_converged, n_converged + block_size)
        deflation_basis = np.hstack([locked, basis[:, block]])
        directions = _solve_correction_equation(
            matmul, deflation_basis, ritz_values[block], residuals[:, block], step
        )
        needs_restart = len(ritz_values) >= _MAX_SUBSPACE_BLOCKS * block_size
        retained = slice(n_converged, len(ritz_values) // 2 if needs_restart else None)
        basis = basis[:, retained]
        products = products[:, retained]
    raise ArithmeticError(f"only {len(eigenvalues)} of {count} eigenvectors converged")


def minres(
    matmul: MatMulFn, rhs: np.ndarray, max_steps: int, tolerance: float
) -> np.ndarray:
    """Solve a symmetric, possibly indefinite system per column (Paige and Saunders, 1975).

    All columns share each matrix product. Stops once every relative residual is within `tolerance`.
    """
    rhs_norm = residual = np.linalg.norm(rhs, axis=0)
    lanczos = _safe_divide(rhs, rhs_norm)
    solution = prev_lanczos = direction = prev_direction = np.zeros_like(rhs)
    beta = sine = prev_sine = np.zeros_like(rhs_norm)
    cosine = prev_cosine = np.ones_like(rhs_norm)
    for _ in range(max_steps):
        product = matmul(lanczos)
        alpha = (lanczos * product).sum(axis=0)
        product = product - alpha * lanczos - beta * prev_lanczos
        next_beta = np.linalg.norm(product, axis=0)

        # Apply the previous two Givens rotations and a new one to triangularize the Lanczos matrix.
        diagonal = cosine * alpha - prev_cosine * sine * beta
        superdiagonal = sine * alpha + prev_cosine * cosine * beta
        pivot = np.hypot(diagonal, next_beta)
        new_direction = (
            lanczos - superdiagonal * direction - prev_sine * beta * prev_direction
        )
        prev_direction = direction
        direction = _safe_divide(new_direction, pivot)
        prev_cosine = cosine
        cosine = _safe_divide(diagonal, pivot)
        prev_sine = sine
        sine = _safe_divide(next_beta, pivot)

        solution = solution + cosine * residual * direction
        residual = -sine * residual
        if (np.abs(residual) <= tolerance * rhs_norm).all():
            break
        prev_lanczos = lanczos
        lanczos = _safe_divide(product, next_beta)
        beta = next_beta
    return solution


def _solve_correction_equation(
    matmul: MatMulFn,
    deflation_basis: np.ndarray,
    shifts: np.ndarray,
    residuals: np.ndarray,
    step: int,
) -> np.ndarray:
    """Solve `(A - shift) t = -residual` orthogonal to `deflation_basis`, more accurately each step."""

    def projected_matmul(vectors: np.ndarray) -> np.ndarray:
        vectors = _project_out(vectors, deflation_basis)
        return _project_out(matmul(vectors) - vectors * shifts, deflation_basis)

    n_steps = min(2 + step // 4, _MAX_INNER_STEPS)
    return minres(
        projected_matmul,
        -_project_out(residuals, deflation_basis),
        n_steps,
        0.5 ** (step + 1),
    )


def _rayleigh_ritz(basis: np.ndarray, products: np.ndarray) -> tuple[np.ndarray, ...]:
    """Return the Ritz values in descending order, the Ritz vectors, and their matrix products."""
    projection = basis.T @ products
    ritz_values, rotation = np.linalg.eigh((projection + projection.T) / 2)
    return ritz_values[::-1], basis @ rotation[:, ::-1], products @ rotation[:, ::-1]


def _orthonormalize(
    directions: np.ndarray, basis: np.ndarray, rng: np.random.Generator
) -> np.ndarray:
    """Return orthonormal columns extending `basis`, replacing dependent directions with random ones."""
    dims, n_existing = basis.shape
    for direction in directions.T[: dims - n_existing]:
        vector = _project_out(direction, basis)
        if np.linalg.norm(vector) <= _EPSILON**0.5 * np.linalg.norm(direction):
            vector = _project_out(rng.standard_normal(dims), basis)
        vector = _project_out(vector, basis)
        basis = np.column_stack([basis, vector / np.linalg.norm(vector)])
    return basis[:, n_existing:]


def _project_out(vectors: np.ndarray, basis: np.ndarray) -> np.ndarray:
    return vectors - basis @ (basis.T @ vectors)


def _safe_divide(values: np.ndarray, divisors: np.ndarray) -> np.ndarray:
    return values / np.where(divisors == 0, np.inf, divisors)

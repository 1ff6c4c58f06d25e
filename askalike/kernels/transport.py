"""Batched optimal transport solvers for integer masses."""

from __future__ import annotations

from itertools import cycle

import numpy as np

# Penalty per unit of untransported mass. Unit vectors are at most 2 apart, so transporting it is
# always cheaper than paying the penalty at both a source and a sink.
_DUMMY_COST = 2.0
_CELLS_PER_SEARCH = 4096
_ROUNDING_TOLERANCE = 1e-10
_NO_LIMIT = np.iinfo(np.int64).max

# Decreasing entropic regularization strengths, and the number of Sinkhorn iterations for each.
_SINKHORN_SCHEDULE = ((0.2, 6), (0.08, 8), (0.03, 10), (0.01, 16))

# Avoids division by zero for padding entries, which have mass 0.
_TINY = 1e-200


def least_cost(supply: np.ndarray, demand: np.ndarray, cost: np.ndarray) -> np.ndarray:
    """Compute the exact minimum transport cost per unit of mass.

    ``supply`` is (n_problems, m), ``demand`` is (n_problems, n) with equal totals, and ``cost`` is
    (n_problems, m, n). Padding has mass 0 and infinite cost. The revised simplex method is vectorized
    across problems, and each leaves the active set as soon as no pivot improves its transport plan.
    """
    n_problems, m, n = cost.shape
    # Scale the masses and perturb them by one to prevent degenerate pivots and cycling.
    scale = 2 * (m + n) + 1
    flow = np.concatenate([supply * scale + 1, demand * scale - 1], axis=1)
    basis_cost = np.zeros(flow.shape)
    all_duals = np.full(flow.shape, _DUMMY_COST)
    basis_inverse = np.tile(np.eye(m + n, dtype=np.int8), (n_problems, 1, 1))

    block_size = max(1, _CELLS_PER_SEARCH // n)
    blocks = [
        slice(start, min(start + block_size, m)) for start in range(0, m, block_size)
    ]
    stall_count = np.zeros(n_problems, int)
    active = np.arange(n_problems)
    for block in cycle(blocks):
        duals = all_duals[active]
        reduced_cost = (
            cost[active, block] - duals[:, block, None] - duals[:, None, m:]
        ).reshape(len(active), -1)
        entering = reduced_cost.argmin(axis=1)
        reduced_cost = reduced_cost[np.arange(len(active)), entering]
        improves = reduced_cost < -_ROUNDING_TOLERANCE
        stall_count[active] = np.where(improves, 0, stall_count[active] + 1)

        pivoting, (source, sink) = active[improves], np.divmod(
            entering[improves] + block.start * n, n
        )
        direction = (
            basis_inverse[pivoting, :, source] + basis_inverse[pivoting, :, m + sink]
        )
        leaving = np.where(direction > 0, flow[pivoting], _NO_LIMIT).argmin(axis=1)
        pivot_row = basis_inverse[pivoting, leaving]
        direction[np.arange(len(pivoting)), leaving] = 0
        problem_idx, basis_idx = np.nonzero(direction)
        sign = direction[problem_idx, basis_idx]
        flow[pivoting[problem_idx], basis_idx] -= (
            sign * flow[pivoting, leaving][problem_idx]
        )
        basis_inverse[pivoting[problem_idx], basis_idx] -= (
            sign[:, None] * pivot_row[problem_idx]
        )
        all_duals[pivoting] += reduced_cost[improves, None] * pivot_row
        basis_cost[pivoting, leaving] = cost[pivoting, source, sink]

        active = active[stall_count[active] < len(blocks)]
        if not len(active):
            break
    return (np.rint(flow / scale) * basis_cost).sum(axis=1) / supply.sum(axis=1)


def estimated_cost(
    supply: np.ndarray, demand: np.ndarray, cost: np.ndarray, max_error: float
) -> np.ndarray:
    """Approximate :func:`least_cost` to within ``max_error``.

    Uses the midpoint of the Sinkhorn bounds, falling back to the exact solver if they are too far apart.
    """
    lower, upper = _sinkhorn_bounds(supply, demand, cost)
    estimate = (lower + upper) / 2
    needs_exact = ~(upper - lower <= 2 * max_error)
    if needs_exact.any():
        estimate[needs_exact] = least_cost(
            supply[needs_exact], demand[needs_exact], cost[needs_exact]
        )
    return estimate


def _sinkhorn_bounds(
    supply: np.ndarray, demand: np.ndarray, cost: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Compute lower and upper bounds on the optimal cost with a few Sinkhorn iterations (Cuturi 2013).

    Feasible dual potentials give the lower bound. The approximate transport plan, rounded to match
    the marginals exactly (Altschuler et al. 2017), gives the upper bound.
    """
    total = supply.sum(axis=1)[:, None, None]
    row_mass = supply[:, :, None] / total
    col_mass = demand[:, None, :] / total
    finite_cost = np.minimum(cost, _DUMMY_COST)
    row_dual = np.zeros(row_mass.shape)
    col_dual = np.zeros(col_mass.shape)
    for epsilon, n_iterations in _SINKHORN_SCHEDULE:
        plan = np.exp((row_dual + col_dual - cost) / epsilon)
        col_scale = np.ones(col_mass.shape)
        for _ in range(n_iterations):
            row_scale = row_mass / (plan @ col_scale.transpose(0, 2, 1) + _TINY)
            col_scale = col_mass / (row_scale.transpose(0, 2, 1) @ plan + _TINY)
        row_dual += epsilon * np.log(np.where(row_mass > 0, row_scale, 1))
        col_dual += epsilon * np.log(np.where(col_mass > 0, col_scale, 1))
    row_dual = np.where(row_mass > 0, (cost - col_dual).min(axis=2, keepdims=True), 0)
    col_dual = np.where(col_mass > 0, (cost - row_dual).min(axis=1, keepdims=True), 0)
    lower = (row_mass * row_dual).sum(axis=(1, 2)) + (col_mass * col_dual).sum(
        axis=(1, 2)
    )

    plan *= col_scale
    plan *= np.minimum(row_scale, row_mass / (plan.sum(axis=2, keepdims=True) + _TINY))
    row_err = np.abs(row_mass - plan.sum(axis=2, keepdims=True))
    col_err = np.abs(col_mass - plan.sum(axis=1, keepdims=True))
    plan += row_err * col_err / (row_err.sum(axis=1, keepdims=True) + _TINY)
    return np.maximum(lower, 0), np.einsum("ijk,ijk->i", plan, finite_cost)

"""OWL-QN optimiser used to train the linear classifiers."""

from __future__ import annotations

from collections import deque
from collections.abc import Callable

import numpy as np

Objective = Callable[[np.ndarray], tuple[float, np.ndarray]]

_HISTORY_SIZE = 10
_CONVERGENCE_WINDOW = 10


def minimise(
    objective: Objective,
    x0: np.ndarray,
    l1: np.ndarray | float = 0.0,
    tolerance: float = 1e-3,
) -> np.ndarray:
    """Minimise a smooth loss plus an L1 penalty by orthant-wise L-BFGS (Andrew and Gao, 2007).

    ``objective`` returns the loss and its gradient. Iteration stops when the relative decrease in
    the penalised loss over the convergence window falls below ``tolerance``.
    """
    x = x0.astype(np.float64)
    l1 = np.broadcast_to(l1, x0.shape)
    loss, gradient = objective(x)
    costs = [loss + l1 @ np.abs(x)]
    history = deque(maxlen=_HISTORY_SIZE)
    while (
        len(costs) < _CONVERGENCE_WINDOW
        or costs[-_CONVERGENCE_WINDOW] - costs[-1] > tolerance * costs[-1]
    ):
        subgradient_at_zero = np.sign(gradient) * np.maximum(np.abs(gradient) - l1, 0)
        pseudo_gradient = np.where(
            x == 0, subgradient_at_zero, gradient + l1 * np.sign(x)
        )
        direction = -_apply_inverse_hessian(pseudo_gradient, history)
        orthant = np.where(x == 0, -np.sign(pseudo_gradient), np.sign(x))
        for step_size in 0.5 ** np.arange(50):
            x_new = x + step_size * direction
            x_new[(l1 > 0) & (np.sign(x_new) != orthant)] = 0
            loss, new_gradient = objective(x_new)
            cost = loss + l1 @ np.abs(x_new)
            if cost < costs[-1] + 1e-4 * min(pseudo_gradient @ (x_new - x), 0):
                break
        else:
            return x
        step = x_new - x
        grad_diff = np.where(step != 0, new_gradient - gradient, 0)
        if step @ grad_diff > 0:
            history.append((step, grad_diff))
        x, gradient = x_new, new_gradient
        costs.append(cost)
    return x


def _apply_inverse_hessian(
    gradient: np.ndarray, history: deque[tuple[np.ndarray, np.ndarray]]
) -> np.ndarray:
    """Multiply ``gradient`` by the approximate inverse Hessian (L-BFGS two-loop recursion)."""
    if not history:
        return gradient / max(np.linalg.norm(gradient), 1e-12)
    result, alphas = gradient.copy(), []
    for step, grad_diff in reversed(history):
        alphas.append(step @ result / (step @ grad_diff))
        result -= alphas[-1] * grad_diff
    step, grad_diff = history[-1]
    result *= step @ grad_diff / (grad_diff @ grad_diff)
    for (step, grad_diff), alpha in zip(history, reversed(alphas)):
        result += (alpha - grad_diff @ result / (step @ grad_diff)) * step
    return result

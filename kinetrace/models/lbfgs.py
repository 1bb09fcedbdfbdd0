"""L-BFGS (Nocedal, 1980) for objectives that require a full pass over the data. Takes the same steps as MLlib."""

from collections import deque
from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np

Preconditioner = Callable[[np.ndarray], np.ndarray]

# Strong Wolfe constants: c1 for the sufficient decrease condition and c2 for the curvature condition.
_DECREASE, _FLATTENING = 1e-4, 0.9
_MAX_LINE_SEARCH_TRIALS = 10


class Point(NamedTuple):
    """The objective's ``value`` and ``gradient`` at the given ``weights``."""

    weights: np.ndarray
    value: float
    gradient: np.ndarray


class _Trial(NamedTuple):
    length: float
    slope: float
    point: Point


def descend(
    objective: Callable[[np.ndarray], Point],
    point: Point,
    precondition: Preconditioner | None = None,
    memory: int = 10,
) -> Iterator[Point]:
    """Yield improving iterates after ``point`` until the line search fails even with the history cleared."""
    history: deque[tuple[np.ndarray, np.ndarray]] = deque(maxlen=memory)
    step_size = 1.0 if precondition else 1 / (np.linalg.norm(point.gradient) or 1)
    while True:
        direction = -apply_inverse_hessian(
            point.gradient, history, precondition or np.copy
        )
        if next_point := _line_search(objective, point, direction, step_size):
            history.append(
                (
                    next_point.weights - point.weights,
                    next_point.gradient - point.gradient,
                )
            )
            point, step_size = next_point, 1.0
            yield point
        elif history:
            history.clear()
        else:
            return


def apply_inverse_hessian(
    gradient: np.ndarray, history: deque, precondition: Preconditioner
) -> np.ndarray:
    """Apply the approximate inverse Hessian by two-loop recursion over recent steps and gradient differences."""
    alphas = []
    for step, grad_diff in reversed(history):
        alphas.append(np.vdot(step, gradient) / np.vdot(step, grad_diff))
        gradient = gradient - alphas[-1] * grad_diff
    direction = precondition(gradient)
    if history:
        step, grad_diff = history[-1]
        direction *= np.vdot(step, grad_diff) / np.vdot(
            grad_diff, precondition(grad_diff)
        )
    for (step, grad_diff), alpha in zip(history, reversed(alphas)):
        direction += (
            alpha - np.vdot(grad_diff, direction) / np.vdot(step, grad_diff)
        ) * step
    return direction


def _line_search(
    objective: Callable[[np.ndarray], Point],
    start: Point,
    direction: np.ndarray,
    step_size: float,
) -> Point | None:
    """Run a strong Wolfe line search: increase the step until a minimum is bracketed, then zoom in."""
    slope = np.vdot(start.gradient, direction)
    low = _Trial(0.0, slope, start)
    high = None
    trials_left = _MAX_LINE_SEARCH_TRIALS
    while trials_left and slope < 0:
        point = objective(start.weights + step_size * direction)
        trial = _Trial(step_size, np.vdot(point.gradient, direction), point)
        was_unbracketed = high is None
        if (
            not point.value <= start.value + _DECREASE * step_size * slope
            or point.value >= low.point.value
        ):
            high = trial
        elif abs(trial.slope) <= -_FLATTENING * slope:
            return point
        else:
            has_overshot = (
                trial.slope * (1 if was_unbracketed else high.length - low.length) >= 0
            )
            low, high = trial, low if has_overshot else high
        trials_left = (
            _MAX_LINE_SEARCH_TRIALS if was_unbracketed and high else trials_left - 1
        )
        step_size = (
            _cubic_minimum(*sorted((low, high), key=lambda t: t.length))
            if high
            else 1.5 * step_size
        )
    return None


def _cubic_minimum(left: _Trial, right: _Trial) -> float:
    """Return the minimiser of the cubic through two trials, clamped away from both, or the midpoint if it has none."""
    width = right.length - left.length
    with np.errstate(all="ignore"):
        d1 = (
            left.slope
            + right.slope
            - 3 * (right.point.value - left.point.value) / width
        )
        d2 = np.sqrt(d1 * d1 - left.slope * right.slope)
        fraction = (right.slope + d2 - d1) / (right.slope - left.slope + 2 * d2)
    return right.length - width * np.clip(np.nan_to_num(fraction, nan=0.5), 0.1, 0.9)

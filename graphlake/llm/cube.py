"""Flight and landing phases of the cube method (Deville and Tillé, 2004) for one block.

A sample is balanced if it has the expected number of documents and the expected total size.
"""

from itertools import product

import numpy as np

# The flight phase leaves at most one undecided document per balancing constraint (count and size).
NUM_CONSTRAINTS = 2
_TOLERANCE = 1e-9


def is_undecided(probs: np.ndarray) -> np.ndarray:
    """Return a mask of the inclusion probabilities that are neither 0 nor 1."""
    return (probs > _TOLERANCE) & (probs < 1 - _TOLERANCE)


def run_flight_phase(
    probs: np.ndarray, sizes: np.ndarray, draws: np.ndarray
) -> np.ndarray:
    """Update the probabilities until at most two are undecided, preserving both constraints.

    Each step moves forward or backward in the constraints' null space until a probability reaches
    0 or 1. The uniform ``draws`` choose the sign of the step so that expectations are preserved.
    Documents are decided roughly in input order, so the largest should come first.
    """
    probs, sizes = probs.copy(), sizes.astype(float)
    undecided = np.flatnonzero(is_undecided(probs))
    for draw in draws:
        if len(undecided) <= NUM_CONSTRAINTS:
            break
        current = probs[undecided]
        direction = _null_space_direction(current, sizes[undecided])
        rate_to_one = direction / (1 - current)
        rate_to_zero = direction / current
        forward_step = 1 / max(rate_to_one.max(), -rate_to_zero.min())
        backward_step = 1 / max(rate_to_zero.max(), -rate_to_one.min())
        is_forward = draw * (forward_step + backward_step) < backward_step
        current += direction * (forward_step if is_forward else -backward_step)
        probs[undecided] = current
        undecided = undecided[is_undecided(current)]
    return np.where(is_undecided(probs), probs, probs.round())


def run_landing_phase(probs: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Round the undecided probabilities, minimising the size error and then the count error."""
    undecided = is_undecided(probs)
    roundings = np.array(list(product((0.0, 1.0), repeat=undecided.sum())))
    errors = roundings - probs[undecided]
    best_index = np.lexsort((abs(errors.sum(axis=1)), abs(errors @ sizes[undecided])))[
        0
    ]
    rounded = probs.round()
    rounded[undecided] = roundings[best_index]
    return rounded


def _null_space_direction(probs: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Return a direction that raises one probability and offsets it across the others by variance.

    This is the residual of a weighted regression on count and size, so it preserves both totals.
    The pivot is the first document whose probability is not fully determined by the constraints.
    """
    variances = probs * (1 - probs)
    total_variance = variances.sum()
    deviations = sizes - sizes[-1]
    deviations -= variances @ deviations / total_variance
    slopes = deviations / (variances @ deviations**2 or 1.0)
    for pivot in range(len(probs)):
        direction = -variances * (1 / total_variance + slopes * deviations[pivot])
        direction[pivot] += 1
        if direction[pivot] > 1e-3:
            break
    return direction

"""Temperature scaling: minimize cross-entropy using a fixed set of samples of each group's loss curve.

With ``s = 1 / T``, a row's loss is ``s * max(-margin, 0) + log1p(exp(-s * |logit|))``. The first term is linear in
``s``. The second is analytic in ``log s`` within a strip of half-width pi/2 for any logit, so its Chebyshev
interpolant converges geometrically (Trefethen, 2013) and 65 samples approximate it to about 1e-14.
"""

import numpy as np
from numpy.polynomial import chebyshev

# Temperatures range from 1 / MAX_TEMPERATURE to MAX_TEMPERATURE.
# Position -1 maps to the highest temperature, 0 to T = 1, and 1 to the lowest.
MAX_TEMPERATURE = 20.0
CHEBYSHEV_NODES = np.sin(np.linspace(-np.pi / 2, np.pi / 2, 65))
INVERSE_TEMPERATURES = MAX_TEMPERATURE**CHEBYSHEV_NODES
_BISECTION_STEPS = 52


def find_best_temperatures(
    linear_loss: np.ndarray, samples: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return each group's optimal temperature, its loss at temperature 1, and its loss at the optimum.

    ``linear_loss`` is the group's mean linear term at ``s = 1``, and ``samples`` holds its mean smooth term at each of
    ``INVERSE_TEMPERATURES``. The loss is convex in ``s``, so bisecting on the sign of its slope finds the minimum.
    """
    coeffs = chebyshev.chebfit(CHEBYSHEV_NODES, samples.T, len(CHEBYSHEV_NODES) - 1)
    derivative_coeffs = chebyshev.chebder(coeffs)

    def compute_slope(position: np.ndarray) -> np.ndarray:
        linear_slope = linear_loss * np.log(MAX_TEMPERATURE) * MAX_TEMPERATURE**position
        return linear_slope + chebyshev.chebval(
            position, derivative_coeffs, tensor=False
        )

    low = np.full(len(samples), -1.0)
    high = np.full(len(samples), 1.0)
    at_bounds = [
        (linear_loss == 0) | (compute_slope(high) <= 0),
        compute_slope(low) >= 0,
    ]
    for _ in range(_BISECTION_STEPS):
        midpoint = (low + high) / 2
        is_increasing = compute_slope(midpoint) > 0
        low = np.where(is_increasing, low, midpoint)
        high = np.where(is_increasing, midpoint, high)

    inv_temperature = np.select(
        at_bounds, [MAX_TEMPERATURE, 1 / MAX_TEMPERATURE], MAX_TEMPERATURE**low
    )
    smooth_loss = np.select(
        at_bounds,
        [samples[:, -1], samples[:, 0]],
        chebyshev.chebval(low, coeffs, tensor=False),
    )
    baseline_loss = linear_loss + samples[:, len(CHEBYSHEV_NODES) // 2]
    return (
        1 / inv_temperature,
        baseline_loss,
        np.minimum(linear_loss * inv_temperature + smooth_loss, baseline_loss),
    )

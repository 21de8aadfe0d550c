"""The Adam optimiser (Kingma and Ba, 2015), used to train the small neural networks in this package."""

from collections.abc import Callable

import numpy as np

Weights = dict[str, np.ndarray]

_MEAN_DECAY = 0.9
_SQUARE_DECAY = 0.999
_EPSILON = 1e-8


def init_layer_weights(
    rng: np.random.Generator, fan_in: int, fan_out: int
) -> np.ndarray:
    """Return layer weights with LeCun normal initialisation, which preserves the input variance."""
    return rng.normal(0, fan_in**-0.5, (fan_in, fan_out)).astype(np.float32)


def minimise(
    weights: Weights,
    compute_gradients: Callable[[], Weights],
    num_steps: int,
    learning_rate: float,
) -> None:
    """Update `weights` in place with Adam, one batch per step, decaying the learning rate linearly to zero."""
    first_moments = {name: np.zeros_like(values) for name, values in weights.items()}
    second_moments = {name: np.zeros_like(values) for name, values in weights.items()}
    for step in range(1, num_steps + 1):
        step_size = (
            learning_rate
            * (1 - (step - 1) / num_steps)
            * (1 - _SQUARE_DECAY**step) ** 0.5
            / (1 - _MEAN_DECAY**step)
        )
        for name, gradient in compute_gradients().items():
            first_moments[name] += (1 - _MEAN_DECAY) * (gradient - first_moments[name])
            second_moments[name] += (1 - _SQUARE_DECAY) * (
                gradient**2 - second_moments[name]
            )
            weights[name] -= (
                step_size
                * first_moments[name]
                / (np.sqrt(second_moments[name]) + _EPSILON)
            )

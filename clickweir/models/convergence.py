"""Convergence checks. Fits stop on tolerance; the iteration limit is only a safeguard and warns when reached."""

import warnings

MAX_ITERATIONS = 1_000


class ConvergenceWarning(UserWarning):
    """A model reached its iteration limit before converging."""


def warn_if_not_converged(model_name: str, iterations: int, limit: int) -> None:
    if iterations >= limit:
        warnings.warn(
            f"The {model_name} had not settled after {iterations} iterations.",
            ConvergenceWarning,
            stacklevel=2,
        )

"""Convergence checks for iterative fits. A fit that does not converge raises instead of returning a result."""

MOST_PASSES = 1000


def require_convergence(model_name: str, iterations: int) -> None:
    """Raise `ArithmeticError` if a fit has reached the iteration limit."""
    if iterations >= MOST_PASSES:
        raise ArithmeticError(f"{model_name} did not converge in {MOST_PASSES} passes")

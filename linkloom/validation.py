"""Job parameter validation, run before any processing starts."""


def require_damping(damping: float) -> None:
    """Raise ``ValueError`` if the damping factor is outside [0, 1]."""
    if not 0 <= damping <= 1:
        raise ValueError(f"damping must be between 0 and 1, got {damping}")


def require_at_least_one(**counts: int) -> None:
    """Raise ``ValueError`` if any named count is below 1."""
    for name, count in counts.items():
        if not count >= 1:
            raise ValueError(f"{name} must be at least 1, got {count}")


def require_fraction(**fractions: float) -> None:
    """Raise ``ValueError`` if any named fraction is not strictly between 0 and 1."""
    for name, fraction in fractions.items():
        if not 0 < fraction < 1:
            raise ValueError(f"{name} must be above 0 and below 1, got {fraction}")

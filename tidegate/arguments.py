"""Argument validation that fails with a clear error before any Spark job starts."""


def require_positive(**values: int | None) -> None:
    """Raise ``ValueError`` if any value is less than 1. Unset options (``None``) are skipped."""
    for name, value in values.items():
        if value is not None and value < 1:
            raise ValueError(f"{name} must be at least 1, got {value}")


def require_non_negative(**values: int) -> None:
    """Raise ``ValueError`` if any value is negative."""
    for name, value in values.items():
        if value < 0:
            raise ValueError(f"{name} must not be negative, got {value}")

"""Fatal job errors. Record-level errors are reported as rows in a failures table instead."""


class SpecError(ValueError):
    """Invalid job configuration. Raised before any source or target is accessed."""


def require(condition: object, message: str) -> None:
    """Raise a ``SpecError`` with ``message`` unless ``condition`` holds."""
    if not condition:
        raise SpecError(message)

"""Plugin registry for the sources, transformers and sinks that job specs reference by name."""

from __future__ import annotations

from collections.abc import Callable
from typing import Generic, TypeVar

from recordlift.errors import require

T = TypeVar("T")


class Registry(Generic[T]):
    """Maps names to factories for one kind of plugin. Registering an existing name replaces its factory."""

    def __init__(self, kind: str, factories: dict[str, Callable[..., T]]):
        self._kind = kind
        self._factories = dict(factories)

    def register(self, name: str, factory: Callable[..., T]) -> None:
        self._factories[name] = factory

    def names(self) -> list[str]:
        return sorted(self._factories)

    def create(self, name: str | None, *args: object) -> T:
        require(
            name in self._factories,
            f"{self._kind} '{name}' not found; known: {', '.join(self.names())}",
        )
        return self._factories[name](*args)

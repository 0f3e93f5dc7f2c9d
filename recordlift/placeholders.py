"""``${NAME}`` placeholders, which keep secrets and paths out of job specs."""

from __future__ import annotations

import re
from collections.abc import Mapping

PLACEHOLDER = re.compile(r"\$\{(\w+)\}")


def fill_placeholders(text: str, variables: Mapping[str, str]) -> str:
    """Substitute placeholders with values from ``variables``, leaving undefined placeholders unchanged."""
    return PLACEHOLDER.sub(lambda match: variables.get(match[1], match[0]), text)

"""Typed content parts of a chat turn, the chat template, and the visitor that formats turns with it."""

from __future__ import annotations

import math
import re
from collections.abc import Callable, Iterable, Iterator, Mapping
from dataclasses import dataclass, fields
from functools import cached_property


@dataclass(frozen=True)
class ChatTemplate:
    """Template that formats a turn as ``turn_start``, role, ``role_end``, content and ``turn_end``.

    These delimiters, the placeholders and the ``reserved`` strings are control strings. A control string inside a role
    or text is escaped by inserting a backslash after its first character, in addition to any backslashes already
    there. All other text is unchanged.
    """

    turn_start: str = "<s>"
    role_end: str = "<|content|>"
    turn_end: str = "</s>"
    image: str = "<|image|>"
    audio: str = "<|audio|>"
    document: str = "<|document|>"
    reserved: tuple[str, ...] = (
        "[INST]",
        "[/INST]",
        "<|im_start|>",
        "<|im_end|>",
        "<|endoftext|>",
    )

    def __post_init__(self) -> None:
        # Reject ambiguous control strings: escaping one, or placing text next to a delimiter, could form another.
        special_chars = {control[:1] for control in self.controls} | {"\\"}
        for control in self.controls:
            has_prefix_conflict = (
                sum(control.startswith(other) for other in self.controls) > 1
            )
            if (
                len(control) < 2
                or control[0] == "\\"
                or has_prefix_conflict
                or special_chars & set(control[1:])
            ):
                raise ValueError(
                    f"The control string '{control}' cannot be told apart from the others or from text"
                )

    @property
    def placeholders(self) -> tuple[str, ...]:
        return self.image, self.audio, self.document

    @property
    def controls(self) -> tuple[str, ...]:
        return (
            self.turn_start,
            self.role_end,
            self.turn_end,
            *self.placeholders,
            *self.reserved,
        )

    def escape(self, text: str) -> str:
        return self._control_like.sub(
            lambda match: f"{match[0][0]}\\{match[0][1:]}", text
        )

    def unescape(self, text: str) -> str:
        return self._control_like.sub(lambda match: match[0].replace("\\", "", 1), text)

    def restore(self, content: str, references: Iterator[str | None]) -> str:
        """Unescape formatted content and replace each placeholder with the next item from ``references``."""
        first, *rest = map(
            self.unescape,
            re.split("|".join(map(re.escape, self.placeholders)), content),
        )
        return first + "".join(f"{next(references) or ''}{text}" for text in rest)

    def read_turns(
        self, formatted: str, references: Iterable[str | None] = ()
    ) -> Iterator[tuple[str, str]]:
        """Parse formatted text and yield the role and restored content of each turn."""
        references = iter(references)
        for turn in formatted.split(self.turn_end)[:-1]:
            role, content = turn.removeprefix(self.turn_start).split(self.role_end)
            yield self.unescape(role), self.restore(content, references)

    @cached_property
    def _control_like(self) -> re.Pattern:
        return re.compile(
            "|".join(
                rf"{re.escape(control[0])}\\*{re.escape(control[1:])}"
                for control in self.controls
            )
        )


@dataclass(frozen=True)
class AttachmentTokenConfig:
    """Settings that determine how many tokens an attachment expands to. Images are downscaled to at most
    ``max_pixels`` per side."""

    patch_pixels: int = 28
    max_pixels: int = 1344
    tokens_per_second: float = 25.0
    tokens_per_page: int = 600


@dataclass(frozen=True)
class Text:
    text: str = ""

    def accept(self, visitor: TurnFormatter) -> None:
        visitor.visit_text(self)


@dataclass(frozen=True)
class Image:
    reference: str | None = None
    width: int = 448
    height: int = 448

    def accept(self, visitor: TurnFormatter) -> None:
        visitor.visit_image(self)


@dataclass(frozen=True)
class Audio:
    reference: str | None = None
    seconds: float = 30.0

    def accept(self, visitor: TurnFormatter) -> None:
        visitor.visit_audio(self)


@dataclass(frozen=True)
class Document:
    """A file attachment. Its token count comes from the extracted ``text`` if provided, otherwise from ``pages``."""

    reference: str | None = None
    pages: int = 1
    text: str | None = None

    def accept(self, visitor: TurnFormatter) -> None:
        visitor.visit_document(self)


Part = Text | Image | Audio | Document


def read_part(values: Mapping | None) -> Part:
    """Convert a struct to a ``Part``. A null part or ``type`` maps to ``Text``, and an unknown type to ``Document``.

    Null fields, and sizes that are not positive numbers below ``2**31``, fall back to the part type's defaults.
    """
    items = (values or {}).items()
    valid_values = {
        name: value
        for name, value in items
        if isinstance(value, str) or 0 < (value or 0) < 2**31
    }
    part_cls = {"text": Text, "image": Image, "audio": Audio}.get(
        valid_values.get("type", "text"), Document
    )
    return part_cls(
        **{
            field.name: valid_values[field.name]
            for field in fields(part_cls)
            if field.name in valid_values
        }
    )


class TurnFormatter:
    """Visitor that builds the formatted text, loss spans and attachment list for a sequence of turns.

    Offsets are in Unicode code points. ``n_tokens`` sums the text tokens from ``count_tokens``, one token per
    delimiter, and the expanded token count of each attachment.
    """

    def __init__(
        self,
        template: ChatTemplate,
        token_config: AttachmentTokenConfig,
        count_tokens: Callable[[str], int],
    ):
        self._template = template
        self._expansion = token_config
        self._count_tokens = count_tokens
        self._written: list[str] = []
        # Buffer adjacent text parts and escape them together, since a control string may span multiple parts.
        self._pending: list[str] = []
        self.length = self.n_turns = self.n_tokens = 0
        self.loss_spans: list[dict] = []
        self.attachments: list[dict] = []

    @property
    def formatted(self) -> str:
        return "".join(self._written)

    def add_turn(self, role: str, parts: Iterable[Part], trained: bool) -> None:
        """Append a turn. If ``trained`` is true, record its content as a loss span."""
        self._write_control(self._template.turn_start)
        self.visit_text(Text(role))
        self._write_control(self._template.role_end)
        start = self.length
        for part in parts:
            part.accept(self)
        end = self._write_control(self._template.turn_end)
        if trained:
            self.loss_spans.append({"start": start, "end": end})
        self.n_turns += 1

    def visit_text(self, part: Text) -> None:
        self._pending.append(part.text)

    def visit_image(self, part: Image) -> None:
        scale_divisor = max(part.width, part.height, self._expansion.max_pixels)
        scaled_sides = [
            side * self._expansion.max_pixels / scale_divisor
            for side in (part.width, part.height)
        ]
        self._attach(
            "image",
            part,
            math.prod(
                math.ceil(side / self._expansion.patch_pixels) for side in scaled_sides
            ),
        )

    def visit_audio(self, part: Audio) -> None:
        self._attach(
            "audio", part, math.ceil(part.seconds * self._expansion.tokens_per_second)
        )

    def visit_document(self, part: Document) -> None:
        page_tokens = part.pages * self._expansion.tokens_per_page
        self._attach(
            "document",
            part,
            page_tokens if part.text is None else self._count_tokens(part.text),
        )

    def _attach(self, part_type: str, part: Part, n_tokens: int) -> None:
        position = self._write_control(getattr(self._template, part_type), n_tokens)
        self.attachments.append(
            {
                "type": part_type,
                "reference": part.reference,
                "position": position,
                "n_tokens": n_tokens,
            }
        )

    def _write_control(self, control: str, n_tokens: int = 1) -> int:
        """Flush the buffered text, append a control string, and return the control string's start offset."""
        text = self._template.escape("".join(self._pending))
        self._pending.clear()
        self._written += [text, control]
        self.length += len(text) + len(control)
        self.n_tokens += n_tokens + (self._count_tokens(text) if text else 0)
        return self.length - len(control)

"""Format multimodal conversations (text, image, audio, document) for training, and parse them back for validation."""

from __future__ import annotations

import hashlib
from collections.abc import Collection, Iterable, Iterator
from itertools import chain

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from recordlift.llm.chat_parts import (
    ChatTemplate,
    AttachmentTokenConfig,
    TurnFormatter,
    read_part,
)
from recordlift.llm.texts import sanitize_text
from recordlift.llm.tokenizer import Tokenizer
from recordlift.operators.keyed import to_arrow_batches, map_groups, iter_row_tuples

PARTS_SCHEMA = "array<struct<type string, text string, reference string, width int, height int, seconds double, pages int>>"

# File extensions that identify a URL in plain text as an attachment.
MEDIA_EXTENSIONS = {
    "image": "png|jpe?g|gif|webp",
    "audio": "wav|mp3|flac|ogg",
    "document": "pdf|docx?|pptx?",
}

SECTION_TURNS = 4096
SEGMENT_CHARS = 1 << 20
SEGMENTS_PER_BATCH = 128

_SEGMENT_SCHEMA = """
    section bigint, segment int, whole boolean, n_turns bigint, formatted string,
    loss_spans array<struct<start bigint, end bigint>>,
    attachments array<struct<type string, reference string, position bigint, n_tokens bigint>>, n_tokens bigint"""
_DIGEST_SCHEMA = """
    n_turns bigint, turns_sha256 string, loss_chars bigint, loss_sha256 string, formatted_chars bigint,
    n_attachments bigint, n_tokens bigint"""


def format_conversations(
    turns: DataFrame,
    tokenizer: Tokenizer,
    template: ChatTemplate = ChatTemplate(),
    token_config: AttachmentTokenConfig = AttachmentTokenConfig(),
    trained_roles: Collection[str] = ("assistant",),
    section_turns: int = SECTION_TURNS,
    segment_chars: int = SEGMENT_CHARS,
) -> DataFrame:
    """Apply the chat template to the turns of each conversation.

    ``turns`` has ``conv_id``, ``turn``, ``role``, and ``parts`` with any subset of the fields in ``PARTS_SCHEMA``.
    Each output row has ``conv_id``, ``n_turns``, the ``formatted`` text, ``loss_spans`` covering the content of
    ``trained_roles``, ``attachments`` in placeholder order, and ``n_tokens`` including attachment tokens.

    A typical conversation produces one row. To bound task and row size, long conversations are split across rows
    ordered by ``section`` and ``segment``: each range of ``section_turns`` turn numbers is formatted independently,
    and a segment ends after the turn that reaches ``segment_chars``. ``whole`` marks conversations that fit in the
    first section and stay below that length, so consumers do not need to look for additional rows.

    Turns are not deduplicated. Ties on turn number are broken by role and parts, and null turn numbers sort last. Null
    roles and parts are treated as empty, and rows with a null ``conv_id`` form one conversation.
    """

    def format_section(key: tuple, rows: Iterator[tuple]) -> Iterator[tuple]:
        first_row = next(rows)
        has_sentinel = first_row[0] is None
        for segment, formatter in enumerate(
            iter_segments(rows if has_sentinel else chain([first_row], rows))
        ):
            is_whole = (
                key[1] == segment == 0
                and not has_sentinel
                and formatter.length < segment_chars
            )
            yield *key, segment, is_whole, formatter.n_turns, formatter.formatted, formatter.loss_spans, formatter.attachments, formatter.n_tokens

    def iter_segments(rows: Iterator[tuple]) -> Iterator[TurnFormatter]:
        formatter = None
        for _turn, role, parts in rows:
            formatter = formatter or TurnFormatter(
                template, token_config, lambda text: len(tokenizer.encode(text))
            )
            formatter.add_turn(role, map(read_part, parts or ()), role in trained_roles)
            if formatter.length >= segment_chars:
                yield formatter
                formatter = None
        if formatter:
            yield formatter

    turn = F.coalesce(F.col("turn").cast("bigint"), F.lit(2**63 - 1)).alias("turn")
    rows = turns.select("conv_id", turn, sanitize_text("role").alias("role"), "parts")
    rows = rows.withColumn("section", F.expr(f"turn div {section_turns}"))
    # A sentinel row with a null turn sorts first in section 0 and signals that the conversation has other sections.
    sentinels = (
        rows.where("section != 0").selectExpr("conv_id", "0L AS section").distinct()
    )
    sections = rows.unionByName(sentinels, allowMissingColumns=True).repartition(
        "conv_id", "section"
    )
    sort_columns = ["turn", "role", "parts"]
    return map_groups(
        sections,
        ["conv_id", "section"],
        format_section,
        _build_output_schema(turns, _SEGMENT_SCHEMA),
        sort_columns,
        SEGMENTS_PER_BATCH,
    )


def text_to_parts(text: Column | str, with_links: Column | bool = True) -> Column:
    """Convert plain text to an array of parts. When ``with_links`` is true, media URLs become attachments."""

    def build_part(
        part_type: Column, text: Column | None = None, reference: Column | None = None
    ) -> Column:
        fields = {"type": part_type, "text": text, "reference": reference}
        return F.struct(
            *[F.lit(value).cast("string").alias(name) for name, value in fields.items()]
        )

    def build_text_and_attachment(preceding_text: Column, url: Column) -> Column:
        part_type = F.coalesce(
            *[
                F.when(url.rlike(rf"(?i)\.({extensions})$"), media_type)
                for media_type, extensions in MEDIA_EXTENSIONS.items()
            ]
        )
        return F.array_compact(
            F.array(
                build_part(F.lit("text"), preceding_text),
                F.when(url.isNotNull(), build_part(part_type, None, url)),
            )
        )

    text = sanitize_text(text)
    url_pattern = rf"(?i)https?://[\w./%~+-]{{1,2000}}\.(?:{'|'.join(MEDIA_EXTENSIONS.values())})(?![\w/?%~+-]|\.\w)"
    parts = F.flatten(
        F.zip_with(
            F.split(text, url_pattern),
            F.regexp_extract_all(text, F.lit(url_pattern), 0),
            build_text_and_attachment,
        )
    )
    return F.when(F.lit(with_links) & text.contains("://"), parts).otherwise(
        F.array(build_part(F.lit("text"), text))
    )


def digest_conversations(
    segments: DataFrame, template: ChatTemplate = ChatTemplate()
) -> DataFrame:
    """Parse formatted conversations and return one row of counts and checksums each, to reconcile with the source.

    ``turns_sha256`` hashes each turn's role and restored content, each followed by a newline. ``loss_chars`` and
    ``loss_sha256`` cover the restored text within the loss spans.

    Conversations marked ``whole`` are hashed map-side, so their text is not shuffled. Partial hashes cannot be merged,
    so the segments of any other conversation are streamed sequentially through a single task.
    """
    content_columns = "formatted", "loss_spans", "attachments", "n_tokens"
    rows = segments.select("conv_id", "section", "segment", *content_columns, "whole")
    intermediate_schema = rows.drop("whole").schema.add(
        "digest", StructType.fromDDL(_DIGEST_SCHEMA)
    )
    arrow_schema = to_arrow_schema(intermediate_schema)

    def digest_map_side(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return to_arrow_batches(
            map(digest_if_whole, iter_row_tuples(batches)),
            arrow_schema,
            SEGMENTS_PER_BATCH,
        )

    def digest_if_whole(row: tuple) -> tuple:
        conv_id, section, segment, *content, is_whole = row
        if is_whole:
            return (
                conv_id,
                section,
                segment,
                *[None] * len(content),
                _compute_digest([content], template),
            )
        return conv_id, section, segment, *content, None

    def finalize_digest(key: tuple, rows: Iterator[tuple]) -> Iterator[tuple]:
        first_row = next(rows)
        contents = (
            content for _section, _segment, *content, _ in chain([first_row], rows)
        )
        yield *key, *(
            first_row[-1].values()
            if first_row[-1]
            else _compute_digest(contents, template)
        )

    repartitioned = rows.mapInArrow(digest_map_side, intermediate_schema).repartition(
        "conv_id"
    )
    return map_groups(
        repartitioned,
        ["conv_id"],
        finalize_digest,
        _build_output_schema(rows, _DIGEST_SCHEMA),
        ["section", "segment"],
    )


def _compute_digest(segments: Iterable[list], template: ChatTemplate) -> tuple:
    """Compute the ``_DIGEST_SCHEMA`` values from one conversation's ordered segments."""
    turns_hash = hashlib.sha256()
    loss_hash = hashlib.sha256()
    n_turns = loss_chars = formatted_chars = n_attachments = total_tokens = 0
    for formatted, loss_spans, attachments, n_tokens in segments:
        for role, content in template.read_turns(
            formatted, (attachment["reference"] for attachment in attachments)
        ):
            turns_hash.update(f"{role}\n{content}\n".encode())
            n_turns += 1
        for start, end in (span.values() for span in loss_spans):
            span_references = (
                attachment["reference"]
                for attachment in attachments
                if start <= attachment["position"] < end
            )
            loss_text = template.restore(formatted[start:end], span_references)
            loss_hash.update(loss_text.encode())
            loss_chars += len(loss_text)
        formatted_chars += len(formatted)
        n_attachments += len(attachments)
        total_tokens += n_tokens
    return (
        n_turns,
        turns_hash.hexdigest(),
        loss_chars,
        loss_hash.hexdigest(),
        formatted_chars,
        n_attachments,
        total_tokens,
    )


def _build_output_schema(df: DataFrame, columns_ddl: str) -> StructType:
    return StructType([df.schema["conv_id"], *StructType.fromDDL(columns_ddl)])

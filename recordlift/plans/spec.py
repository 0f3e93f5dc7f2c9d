"""The job spec: source, transformation, target and run tracking settings."""

from __future__ import annotations

import json
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field, fields
from pathlib import Path
from typing import TypeVar

from pyspark.sql import DataFrame

from recordlift.errors import SpecError, require
from recordlift.operators.batching import DEFAULT_BATCH_SIZE
from recordlift.operators.records import Transformer
from recordlift.operators.sync import SyncStrategy
from recordlift.placeholders import PLACEHOLDER, fill_placeholders
from recordlift.sinks.responses import RetryPolicy

T = TypeVar("T")


@dataclass(frozen=True)
class AuditSettings:
    """Audit settings. ``id_field`` identifies a record in the audit log and ledger, and defaults to the sync key."""

    enabled: bool = True
    path: str | None = None
    include_record_data: bool = False
    id_field: str | None = None


@dataclass(frozen=True)
class CheckpointSettings:
    """Checkpoint settings. An API load saves its progress after every batch, or every ``interval`` records.
    ``range_size`` splits each job into separately checkpointed ranges. Once no job has work remaining, a resume
    starts from the beginning unless ``keep`` is set."""

    enabled: bool = True
    path: str | None = None
    interval: int | None = None
    range_size: int | None = None
    keep: bool = False


@dataclass(frozen=True)
class JobSpec:
    """A validated job spec with defaults applied. Sources, transformers and sinks validate their own settings.

    For a source with multiple jobs, the ``batch_sizes`` table can override ``batch_size`` per job.
    ``sync_state`` is the directory where an incremental sync tracks loaded records to avoid reloading them.
    """

    job_id: str
    name: str
    source: Mapping = field(repr=False)
    steps: Sequence[Mapping | Transformer]
    target: Mapping = field(repr=False)
    batch_size: int = DEFAULT_BATCH_SIZE
    batch_sizes: DataFrame | None = None
    sync: SyncStrategy = SyncStrategy()
    sync_state: str | None = None
    retry: RetryPolicy = RetryPolicy()
    audit: AuditSettings = AuditSettings()
    checkpoint: CheckpointSettings = CheckpointSettings()
    state_dir: str | None = None

    def __post_init__(self) -> None:
        require(self.job_id, "job.id cannot be empty")
        require(self.name, "job.name cannot be empty")
        require(self.steps, "At least one field mapping is required")
        require(self.batch_size >= 1, "Batch size must be > 0")
        require(
            not self.sync_state or self.sync.mode == "incremental",
            "A state_file needs an incremental sync",
        )
        range_size = self.checkpoint.range_size
        is_batch_aligned = range_size is None or (
            range_size >= 1 and range_size % self.batch_size == 0
        )
        require(
            is_batch_aligned,
            "checkpoint.range_size must be a positive multiple of the batch size",
        )

    @classmethod
    def from_dict(cls, config: Mapping) -> JobSpec:
        """Parse a spec in the README's format. Sync, audit and checkpoint may also be nested under ``operations``."""
        job, target, operations = (
            config.get(key) or {} for key in ("job", "target", "operations")
        )
        options = target.get("options") or {}
        sync = config.get("sync") or operations.get("sync_mode") or {}
        sync = {**sync, **(sync.get("incremental") or {})}
        audit = config.get("audit") or operations.get("audit_log") or {}
        checkpoint = config.get("checkpoint") or operations.get("checkpoint") or {}
        mapper = (
            [{**config["mapping"], "type": "field_mapper"}]
            if config.get("mapping")
            else []
        )
        return cls(
            job_id=job.get("id"),
            name=job.get("name"),
            source=config.get("source") or {},
            steps=[*mapper, *(config.get("transform") or [])],
            target=target,
            batch_size=(
                DEFAULT_BATCH_SIZE
                if options.get("batch_size") is None
                else options["batch_size"]
            ),
            batch_sizes=options.get("batch_sizes"),
            sync=from_settings(
                SyncStrategy,
                sync,
                on_conflict=sync.get("conflict") or sync.get("conflict_strategy"),
            ),
            sync_state=sync.get("state_file"),
            retry=from_settings(
                RetryPolicy,
                config.get("retry") or {},
                max_attempts=options.get("max_retries"),
            ),
            audit=from_settings(AuditSettings, audit, path=audit.get("file")),
            checkpoint=from_settings(
                CheckpointSettings, checkpoint, path=checkpoint.get("file")
            ),
            state_dir=config.get("state_dir"),
        )

    @property
    def part(self) -> list[str]:
        """The key columns of a work unit: a job or range with its own checkpoint."""
        return ["job_id", "range_number"] if self.checkpoint.range_size else ["job_id"]


def from_settings(
    dataclass_type: type[T], settings: Mapping, /, **fallbacks: object
) -> T:
    """Build a dataclass from the settings matching its fields, defaulting to ``fallbacks``. None means unset."""
    field_names = {item.name for item in fields(dataclass_type)}
    candidates = [*fallbacks.items(), *settings.items()]
    return dataclass_type(
        **{
            name: value
            for name, value in candidates
            if name in field_names and value is not None
        }
    )


def load_spec(path: str, variables: Mapping[str, str] | None = None) -> dict:
    """Load a JSON or YAML spec file, resolving ``${NAME}`` placeholders in its strings from ``variables``, if given."""
    require(Path(path).is_file(), f"Job spec {path} not found")
    text = Path(path).read_text(encoding="utf-8")
    config = (
        _parse_json(text, path) if path.endswith(".json") else _parse_yaml(text, path)
    )
    require(isinstance(config, dict), f"{path} holds no job spec")
    return config if variables is None else _resolve_placeholders(config, variables)


def _parse_json(text: str, path: str) -> object:
    try:
        return json.loads(text)
    except ValueError as error:
        raise SpecError(f"{path} is not valid JSON: {error}") from None


def _parse_yaml(text: str, path: str) -> object:
    try:
        import yaml
    except ImportError:
        raise SpecError(
            "Reading a YAML spec needs PyYAML; a JSON spec does not"
        ) from None
    try:
        return yaml.safe_load(text)
    except yaml.YAMLError as error:
        # Omit the parser's message: it quotes the offending line, which may contain an access token.
        mark = getattr(error, "problem_mark", None)
        raise SpecError(
            f"{path} is not valid YAML" + (f" at line {mark.line + 1}" if mark else "")
        ) from None


def _resolve_placeholders(value: object, variables: Mapping[str, str]) -> object:
    if isinstance(value, dict):
        return {
            key: _resolve_placeholders(item, variables) for key, item in value.items()
        }
    if isinstance(value, list):
        return [_resolve_placeholders(item, variables) for item in value]
    if not isinstance(value, str):
        return value
    for name in PLACEHOLDER.findall(value):
        require(name in variables, f"Variable {name} is not set")
    return fill_placeholders(value, variables)

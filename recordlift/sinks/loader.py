"""Load records with a user-defined Python loader that runs on the executors, one batch at a time."""

from __future__ import annotations

import json
from abc import ABC, abstractmethod
from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from recordlift.operators.batching import BATCH_KEYS, build_payloads
from recordlift.operators.keyed import join_lookup, map_groups
from recordlift.operators.records import LOAD, Records
from recordlift.sinks.base import Load, Sink
from recordlift.storage import materialize

_RESULTS_SCHEMA = "job_id string, batch_number bigint, total bigint, rejected map<int,string>, receipts array<string>"


@dataclass(frozen=True)
class BatchResult:
    """``rejected`` maps a record's batch index to its rejection reason. ``receipts`` holds data for ``finalize``."""

    rejected: Mapping[int, str] = field(default_factory=dict)
    receipts: Sequence[str] = ()


class BatchLoader(ABC):
    """A custom loader, which is validated with its spec, initialized, serialized to the executors, and finalized once.

    Spark may call ``load_batch`` again for the same batch when it retries a task, but keeps only one result per batch.
    A loader that defers its commit to ``finalize`` therefore gets exactly-once semantics.
    """

    def __init__(self, settings: Mapping):
        self.settings = dict(settings)

    def validate(self) -> None:
        """Raise a ``SpecError`` if the settings are invalid."""

    def initialize(self) -> None:
        """Prepare the target before the first batch."""

    @abstractmethod
    def load_batch(
        self, job_id: str, batch_number: int, records: list[dict]
    ) -> BatchResult:
        """Load one batch. A rejected record does not fail the others."""

    def finalize(self, receipts: DataFrame) -> None:
        """Commit the load after the last batch. ``receipts`` has ``job_id``, ``batch_number`` and ``receipt``."""


class LoaderSink(Sink):
    """Runs a ``BatchLoader``. After a run, ``results`` has one row per batch with ``total`` and ``rejected``."""

    def __init__(self, loader: BatchLoader):
        loader.validate()
        self.loader = loader
        self.results: DataFrame | None = None

    def initialize(self, spark: SparkSession) -> None:
        self.loader.initialize()

    def load(self, load: Load) -> Records:
        loader = self.loader

        def load_batch(
            batch_key: tuple[str, int], rows: Iterator[tuple]
        ) -> Iterator[tuple]:
            for total, payload in rows:
                result = loader.load_batch(*batch_key, json.loads(payload)["records"])
                yield *batch_key, total, list(result.rejected.items()), list(
                    result.receipts
                )

        results = map_groups(
            build_payloads(load.records),
            BATCH_KEYS,
            load_batch,
            _RESULTS_SCHEMA,
            rows_per_batch=256,
        )
        with load.lasting():
            self.results = materialize(results, "loader-results")
        rejected = self.results.selectExpr(
            *BATCH_KEYS, "explode(rejected) AS (batch_index, _reason)"
        )
        processed = Records(
            join_lookup(load.records.frame, rejected, [*BATCH_KEYS, "batch_index"])
        ).reject(F.col("_reason"), LOAD)
        return processed.drop("_reason")

    def finalize(self, spark: SparkSession) -> None:
        self.loader.finalize(
            self.results.selectExpr(*BATCH_KEYS, "explode(receipts) AS receipt")
        )

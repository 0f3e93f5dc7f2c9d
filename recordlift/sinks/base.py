"""The sink interface and the input that a migration passes to it."""

from __future__ import annotations

from abc import ABC, abstractmethod
from collections.abc import Callable
from contextlib import AbstractContextManager
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from recordlift.operators.records import Records


@dataclass(frozen=True)
class Load:
    """The input to a sink for a single run.

    ``records`` are materialized, so rereading them is cheap. They have ``record_index``, ``batch_number`` and
    ``batch_index``, and include records that already failed, which a sink must skip. ``restarted`` lists the jobs, or
    job ranges, that this run loads from their first record; a full sync overwrites exactly these.

    An interrupted run resumes with the same ``run_id`` and ``journal``, a folder where the sink may checkpoint its
    progress. Scratch tables are deleted when the run ends, except those created inside ``with lasting()``.
    """

    records: Records
    restarted: DataFrame
    run_id: str
    journal: str
    lasting: Callable[[], AbstractContextManager]


class Sink(ABC):
    """Base class for sinks. Validate settings in the constructor so an invalid spec fails before the source is read."""

    def initialize(self, spark: SparkSession) -> None:
        """Called once, before any batch."""

    @abstractmethod
    def load(self, load: Load) -> Records:
        """Load the valid records. Return the processed records, with those rejected by the target marked as failed."""

    def finalize(self, spark: SparkSession) -> None:
        """Called once, after the last batch."""

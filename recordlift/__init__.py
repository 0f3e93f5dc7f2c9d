"""Record migration on Spark: read files, tables and APIs, map their fields, and load or sync them into a target."""

import sys

from pyspark import cloudpickle

from recordlift.errors import SpecError
from recordlift.operators.records import Records
from recordlift.operators.sync import SyncStrategy, sync
from recordlift.operators.transforms import (
    FieldFilter,
    FieldMap,
    FieldMapper,
    per_record,
    register_transformer,
)
from recordlift.plans.connectors import Extract, register_loader, register_source
from recordlift.plans.job_state import JobState
from recordlift.plans.migration import migrate, read_records, validate
from recordlift.plans.spec import JobSpec, load_spec
from recordlift.session import build_session
from recordlift.sinks.loader import BatchLoader, BatchResult
from recordlift.sinks.table import read_target

__all__ = [
    "BatchLoader",
    "BatchResult",
    "Extract",
    "FieldFilter",
    "FieldMap",
    "FieldMapper",
    "JobSpec",
    "JobState",
    "Records",
    "SpecError",
    "SyncStrategy",
    "build_session",
    "load_spec",
    "migrate",
    "per_record",
    "read_records",
    "read_target",
    "register_loader",
    "register_source",
    "register_transformer",
    "sync",
    "validate",
]

# Pickle the few functions that run in Python workers by value, so executors don't need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

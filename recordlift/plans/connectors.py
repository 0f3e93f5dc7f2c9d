"""Built-in source and target connectors for job specs, and registration of custom connectors.

A factory takes the ``JobSpec``, validates the settings it needs, and returns the source or sink without reading data.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import IntegralType

from recordlift.errors import SpecError, require
from recordlift.operators.keyed import quoted
from recordlift.operators.ordinals import add_global_index
from recordlift.operators.records import Records
from recordlift.plans.spec import JobSpec, from_settings
from recordlift.registry import Registry
from recordlift.sinks.api import ApiSink
from recordlift.sinks.base import Sink
from recordlift.sinks.folder import FolderSink
from recordlift.sinks.loader import BatchLoader, LoaderSink
from recordlift.sinks.sender import ApiTarget
from recordlift.sinks.table import TableSink
from recordlift.sources.csv_folder import CsvOptions, estimate_records, read_csv
from recordlift.sources.delimited import inspect_files, read_files
from recordlift.sources.live import LiveApi
from recordlift.sources.paging import (
    Endpoint,
    Paging,
    StoredResponses,
    extract_paged,
    extract_unpaged,
)


@dataclass(frozen=True)
class Extract:
    """The result of reading a source.

    ``records`` may span multiple jobs, identified by a ``job_id`` column; without one they belong to the spec's job.
    ``order`` lists the metadata columns that define source order within a job, as expected by ``add_running_totals``.
    If ``parsed`` is set, the records required parsing and are materialized before reuse. ``latest_only`` is a SQL
    predicate selecting jobs that load only their latest usable input. The first ``order`` column identifies the input.

    Progress is measured against the number of records read, or against the sum of ``estimated_records`` in
    ``estimates``, which may have a ``job_id``.
    """

    records: Records
    order: Sequence[str]
    parsed: bool = False
    latest_only: str | None = None
    estimates: DataFrame | None = None


Source = Callable[[SparkSession], Extract]


def csv_source(spec: JobSpec) -> Source:
    """Create a source for files at ``path``, or a table of landed ``files``, each with a ``file_id`` and read options.

    Each landed file is a separate input, so a full sync loads only a job's latest usable file, unless ``all_files``
    is set. A malformed record rejects its whole file, unless ``on_malformed`` is 'quarantine'. With ``estimate``,
    progress is measured against the line count of all files, including rejected ones.
    """
    settings = spec.source
    options = {**(settings.get("options") or {}), **(settings.get("csv") or {})}
    on_malformed = options.get("on_malformed") or "fail"
    require(
        on_malformed in ("fail", "quarantine"),
        "on_malformed must be fail or quarantine",
    )
    strict = on_malformed == "fail"

    def read_landed_files(spark: SparkSession) -> Extract:
        files_df = _table(spark, settings["files"])
        latest_only = (
            "false" if settings.get("all_files") else _get_full_sync_predicate(spec)
        )
        estimates_df = inspect_files(files_df) if settings.get("estimate") else None
        return Extract(
            read_files(files_df, strict),
            ["file_id", "source_line"],
            True,
            latest_only,
            estimates_df,
        )

    def read_path(spark: SparkSession) -> Extract:
        estimates_df = (
            estimate_records(spark, path, dialect) if settings.get("estimate") else None
        )
        return Extract(
            read_csv(spark, path, dialect, strict),
            ["source_file", "source_line"],
            True,
            None,
            estimates_df,
        )

    if settings.get("files") is not None:
        return read_landed_files
    path = settings.get("path")
    require(path, "CSV file path cannot be empty")
    delimiter = "\t" if settings["type"] == "tsv" else None
    dialect = from_settings(
        CsvOptions, options, delimiter=delimiter, has_header=options.get("has_headers")
    )
    return read_path


def api_source(spec: JobSpec) -> Source:
    """Create a source for the JSON API at ``url``, read live or from a table of stored ``responses``.

    Each stored pull is a separate input, while the live ``pulls``, one per set of query parameters, together make
    up one extraction. A ``response_path`` of "." means that the response body itself is the record array.
    """
    settings = spec.source
    endpoint = from_settings(
        Endpoint, settings, url="", timeout_secs=settings.get("timeout")
    )
    pagination = settings.get("pagination") or {"type": "none"}
    paging_type, path = pagination.get("type") or "", pagination.get(
        "response_path"
    ) or settings.get("response_path")
    require(paging_type == "none" or path, "Pagination response_path cannot be empty")
    path = "" if path == "." else path
    pagination = {
        "next_cursor_path": pagination.get("cursor_path"),
        **pagination,
        "kind": paging_type,
        "response_path": path,
    }
    paging = None if paging_type == "none" else from_settings(Paging, pagination)
    responses = settings.get("responses")
    latest_only = None if responses is None else _get_full_sync_predicate(spec)

    def read(spark: SparkSession) -> Extract:
        api = (
            _build_live_api(spark, spec)
            if responses is None
            else StoredResponses(_table(spark, responses))
        )
        if paging:
            records = extract_paged(api, endpoint, paging).records_and_failures()
            order_columns = ["pull_id", "pull_index"]
        else:
            records = extract_unpaged(api, endpoint, path)
            order_columns = ["fetch_id", "element_index"]
        return Extract(records, order_columns, parsed=True, latest_only=latest_only)

    return read


def table_source(spec: JobSpec) -> Source:
    """Create a source for ``table``, or the table at ``path`` in ``format``, ordered by the ``order_by`` column.

    All columns become fields except those listed in ``metadata`` and ``job_column``, which identifies each row's job
    in a multi-job table. If ``document`` names a JSON string column, the fields are parsed from it and all other
    columns are metadata.
    """
    settings = spec.source
    location = (
        settings.get("path") if settings.get("table") is None else settings["table"]
    )
    order_by = settings.get("order_by")
    metadata_columns = settings.get("metadata") or ()
    require(isinstance(location, DataFrame) or location, "Table path cannot be empty")
    require(
        order_by, "A table source needs order_by, since a table has no order of its own"
    )

    def read(spark: SparkSession) -> Extract:
        df = _table(spark, location, settings.get("format") or "parquet")
        job_column = settings.get("job_column")
        if settings.get("document"):
            records = Records.from_json(df, settings["document"])
        else:
            records = Records.from_table(
                df,
                [
                    name
                    for name in df.columns
                    if name in (job_column, *metadata_columns)
                ],
            )
        order_column = (
            order_by
            if order_by in records.metadata and order_by != "job_id"
            else "source_index"
        )
        sort_key = (
            F.col(quoted(order_by))
            if order_by in records.metadata
            else records.fields.get(order_by).column
        )
        if isinstance(df.schema[order_by].dataType, IntegralType):
            records = records.with_metadata(**{order_column: sort_key})
        else:
            records = Records(
                add_global_index(records.frame, [sort_key], "source_index")
            )
            order_column = "source_index"
        job_id = F.col(quoted(job_column)) if job_column else F.lit(None)
        records = records.with_metadata(job_id=job_id.cast("string"))
        return Extract(records, [order_column], parsed=bool(settings.get("document")))

    return read


def excel_source(_spec: JobSpec) -> Source:
    raise SpecError("Excel sources are not supported; export the sheet as CSV")


def api_sink(spec: JobSpec) -> Sink:
    """Create a sink that posts batches to ``<base_url>/api/<app>/<entity>``. ``options`` configures ``ApiTarget``."""
    settings = spec.target
    options = settings.get("options") or {}
    token = (settings.get("auth") or {}).get("token")
    for name in ("base_url", "app", "entity"):
        require(settings.get(name), f"Target {name} cannot be empty")
    require(token is not None, "Access token is required")
    interval = spec.checkpoint.interval
    target = from_settings(
        ApiTarget,
        options,
        url=f"{settings['base_url'].rstrip('/')}/api/{settings['app']}/{settings['entity']}",
        token=token,
        timeout_secs=options.get("timeout"),
        retry=spec.retry,
        save_every=math.ceil(interval / spec.batch_size) if interval else None,
    )
    return ApiSink(target, settings.get("job_settings"), settings.get("context"))


def table_sink(spec: JobSpec) -> Sink:
    """Create a table sink at ``path``, seeded from ``initial``, using ``strategies`` or the spec's sync strategy."""
    settings = spec.target
    strategy = settings.get("strategies", spec.sync)
    changes_only = bool(settings.get("changes_only"))
    return TableSink(
        _get_target_path(spec),
        strategy,
        settings.get("initial"),
        changes_only,
        settings.get("carried"),
    )


def folder_sink(spec: JobSpec) -> Sink:
    return FolderSink(_get_target_path(spec))


SOURCES: Registry[Source] = Registry(
    "Source type",
    {
        "csv": csv_source,
        "tsv": csv_source,
        "rest_api": api_source,
        "restapi": api_source,
        "table": table_source,
        "excel": excel_source,
    },
)
SINKS: Registry[Sink] = Registry(
    "Target type", {"api": api_sink, "table": table_sink, "folder": folder_sink}
)


def register_source(
    name: str, reader: Callable[[SparkSession, Mapping], Extract]
) -> None:
    """Register ``reader(spark, settings)`` as source type ``name``."""
    SOURCES.register(name, lambda spec: lambda spark: reader(spark, spec.source))


def register_loader(
    name: str, loader_factory: Callable[[Mapping], BatchLoader]
) -> None:
    """Register a ``BatchLoader`` factory as target type ``name``. For a ``Sink``, use ``SINKS.register``."""
    SINKS.register(name, lambda spec: LoaderSink(loader_factory(spec.target)))


def _table(
    spark: SparkSession, location: DataFrame | str, file_format: str = "parquet"
) -> DataFrame:
    return (
        location
        if isinstance(location, DataFrame)
        else spark.read.load(location, file_format)
    )


def _build_live_api(spark: SparkSession, spec: JobSpec) -> LiveApi:
    queries = enumerate(spec.source.get("pulls") or [{}], start=1)
    rows = [
        (pull_id, spec.job_id, {name: str(value) for name, value in query.items()})
        for pull_id, query in queries
    ]
    pulls_df = spark.createDataFrame(
        rows, "pull_id bigint, job_id string, query map<string,string>"
    )
    return from_settings(LiveApi, {**spec.source, "pulls": pulls_df})


def _get_full_sync_predicate(spec: JobSpec) -> str | None:
    return "true" if spec.sync.mode == "full" else None


def _get_target_path(spec: JobSpec) -> str:
    require(spec.target.get("path"), "Target path cannot be empty")
    return spec.target["path"]

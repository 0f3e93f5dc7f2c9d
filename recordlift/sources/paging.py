"""Extract from APIs that are paginated by offset, page number or cursor.

Extraction has two steps. An API returns a table of responses, either live or from storage. Then each pull (one
extraction from first page to last) is traced through that table to determine which pages it requests, where it stops
and whether it is complete. Only complete pulls produce records.
"""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass, field
from typing import Protocol

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import MapType, StringType

from recordlift.errors import require
from recordlift.operators.chains import LINKS_PER_TASK, follow_chains
from recordlift.operators.keyed import get_latest_rows
from recordlift.operators.records import REJECTED_INPUT, Records, Value, string_array
from recordlift.sources.pages import (
    locate_by_default,
    locate_by_path,
    page_records,
    with_element_counts,
    with_next_cursor,
)
from recordlift.storage import materialize
from recordlift.transport import DEFAULT_TIMEOUT_SECS, Request

DEFAULT_PAGE_LIMIT = 100

# Required settings for each pagination type.
REQUIRED_PAGING_SETTINGS = {
    "offset": ("offset_param",),
    "page": ("page_param",),
    "cursor": ("cursor_param", "next_cursor_path"),
}

_PULL_KEY = ("pull_id", "paging")
_FIRST_REQUEST = "CASE paging WHEN 'offset' THEN '0' WHEN 'page' THEN '1' ELSE '' END"
_QUERY_TYPE = MapType(StringType(), StringType())


@dataclass(frozen=True)
class Paging:
    """Pagination settings for an API. They are validated on construction, before anything is fetched."""

    kind: str
    limit_param: str | None = "limit"
    offset_param: str | None = None
    page_param: str | None = None
    cursor_param: str | None = None
    limit: int = DEFAULT_PAGE_LIMIT
    response_path: str | None = None
    next_cursor_path: str | None = None

    def __post_init__(self) -> None:
        require(
            self.kind in REQUIRED_PAGING_SETTINGS,
            "Pagination type must be offset, page or cursor",
        )
        require(self.limit >= 1, "Pagination limit must be > 0")
        for setting in ("limit_param", *REQUIRED_PAGING_SETTINGS[self.kind]):
            require(
                getattr(self, setting) is not None,
                f"{setting} required for {self.kind} pagination",
            )

    @property
    def position_param(self) -> str:
        return getattr(self, f"{self.kind}_param")

    def parameters(self, position: int | str | None) -> dict[str, str]:
        """Build the query parameters for the page at an offset, page number or cursor (None for the first page)."""
        position_params = (
            {} if position is None else {self.position_param: str(position)}
        )
        return {self.limit_param: str(self.limit), **position_params}


@dataclass(frozen=True)
class Endpoint:
    """HTTP settings shared by all requests of an extraction."""

    url: str
    method: str = "GET"
    headers: Mapping[str, str] = field(default_factory=dict, repr=False)
    query_params: Mapping[str, str] = field(default_factory=dict, repr=False)
    body: str | None = field(default=None, repr=False)
    timeout_secs: float = DEFAULT_TIMEOUT_SECS

    def __post_init__(self) -> None:
        require(self.url, "API URL cannot be empty")
        require(
            self.method.upper() in ("GET", "POST"),
            f"Unsupported HTTP method: {self.method}",
        )

    def request(self, parameters: Mapping[str, str]) -> Request:
        """Build a request with extra query parameters, which override the endpoint's own."""
        method = self.method.upper()
        body = self.body if method == "POST" else None
        return Request(
            method,
            self.url,
            self.headers,
            {**self.query_params, **parameters},
            body,
            self.timeout_secs,
        )


class Api(Protocol):
    def fetch(self, endpoint: Endpoint, paging: Paging | None) -> DataFrame:
        """Return the responses to an extraction's requests, with the columns of the ``api_pages`` table.

        Extra pages are allowed. If a request has several responses, the one with the highest ``fetch_id`` is used.
        """


@dataclass(frozen=True)
class StoredResponses:
    """An API backed by a table of responses. Each response is read with the limit and paths it was stored with."""

    pages: DataFrame

    def fetch(self, endpoint: Endpoint, paging: Paging | None) -> DataFrame:
        return self.pages.where(F.col("paging") == (paging.kind if paging else "none"))


@dataclass(frozen=True)
class Pulls:
    """Traced pulls. ``requested`` holds the pages each pull visits; ``report`` has one row per pull, with ``outcome``
    ('complete', 'bad_page' or 'missing_page'), ``last_request``, ``good_pages``, ``record_count`` and ``error``.
    """

    pages: DataFrame
    requested: DataFrame
    report: DataFrame

    def failed(self) -> DataFrame:
        return self.report.where("error IS NOT NULL").select(
            "pull_id", "job_id", "outcome", "last_request", "error"
        )

    def records(self) -> Records:
        """Return the records of complete pulls, with ``pull_index`` (zero-based position in the pull), ``page_number``
        and the ``source_offset``, ``source_page`` or ``source_cursor`` they came from.
        """
        complete_df = self.requested.where("is_complete").select(
            "fetch_id", "step", "weight_before"
        )
        pages_df = self.pages.join(complete_df, "fetch_id")
        metadata_cols = [
            "pull_id",
            "job_id",
            "step",
            "weight_before",
            "req_offset",
            "req_page",
            "req_cursor",
        ]
        return Records(
            page_records(locate_by_path(pages_df), metadata_cols).frame.selectExpr(
                "pull_id",
                "job_id",
                "weight_before + object_index AS pull_index",
                "step + 1 AS page_number",
                "req_offset + element_index AS source_offset",
                "req_page AS source_page",
                "req_cursor AS source_cursor",
                "fields",
                "stage",
                "error",
            )
        )

    def records_and_failures(self) -> Records:
        """Return ``records`` plus one row for each failed pull."""
        rejected_df = self.failed().selectExpr(
            "pull_id", "job_id", f"'{REJECTED_INPUT}' AS stage", "error"
        )
        return Records(
            self.records().frame.unionByName(rejected_df, allowMissingColumns=True)
        )


def extract_paged(api: Api, endpoint: Endpoint, paging: Paging) -> Pulls:
    """Fetch the pages from ``api`` and trace each pull through them."""
    return trace_pulls(api.fetch(endpoint, paging))


def extract_unpaged(
    api: Api, endpoint: Endpoint, response_path: str | None = None
) -> Records:
    """Extract records from an unpaginated API, using ``response_path`` if given or the default paths otherwise."""
    pages_df = api.fetch(endpoint, None)
    if response_path is None:
        located_df = locate_by_default(pages_df)
    else:
        located_df = locate_by_path(
            pages_df.withColumn("response_path", F.lit(response_path))
        )
    return page_records(located_df, ["job_id", "fetch_id"]).drop("object_index")


def with_last_request(
    pulls_df: DataFrame, endpoint: Endpoint, paging: Paging
) -> DataFrame:
    """Expand each reported pull's ``last_request`` into ``method``, ``url``, ``query``, ``body`` and ``header_names``,
    so that a failed request can be retried. Header values are omitted because they may contain credentials.
    """
    request = endpoint.request(paging.parameters(None))
    base_query = Value(
        F.create_map(
            *[F.lit(str(text)) for pair in request.query.items() for text in pair]
        ),
        _QUERY_TYPE,
    )
    page_query = base_query.set({paging.position_param: F.col("last_request")})
    return pulls_df.withColumns(
        {
            "method": F.lit(request.method),
            "url": F.lit(request.url),
            "query": F.when(F.col("last_request") == "", base_query.column).otherwise(
                page_query
            ),
            "body": F.lit(request.body).cast("string"),
            "header_names": string_array(sorted(request.headers)),
        }
    )


def trace_pulls(pages_df: DataFrame, links_per_task: int = LINKS_PER_TASK) -> Pulls:
    """Trace the pulls in a table of responses, which may mix all three pagination types.

    Offset and page-number pulls start at 0 and 1 respectively and end after the first empty or short page. Cursor pulls
    start without a cursor and end after an empty page, or when the next cursor is missing, '' or already requested.

    Bodies are parsed in their input partitions. Only one small link row per page is shuffled to traverse the chains.
    """
    links_df = materialize(
        get_latest_rows(
            _build_page_links(pages_df), [*_PULL_KEY, "node"], ["fetch_id"]
        ),
        "page-links",
    )
    requested_df = materialize(
        follow_chains(links_df, _PULL_KEY, links_per_task), "requested"
    )
    started_df = requested_df.where("is_last").selectExpr(
        *_PULL_KEY,
        "job_id",
        "CASE WHEN is_complete THEN 'complete' WHEN is_broken THEN 'bad_page' ELSE 'missing_page' END AS outcome",
        "coalesce(next_node, node) AS last_request",
        "IF(is_broken, step, step + 1) AS good_pages",
        "IF(is_complete, weight_before + weight, 0) AS record_count",
        "error",
    )
    pulls_df = links_df.groupBy(*_PULL_KEY).agg(
        F.min("job_id").alias("job_id"), F.bool_or("is_start").alias("has_start")
    )
    not_started_df = pulls_df.where("NOT has_start").selectExpr(
        *_PULL_KEY, "job_id", "'missing_page'", _FIRST_REQUEST, "0", "0", "NULL"
    )
    missing_page_error = F.format_string(
        "No response for %s '%s'", "paging", "last_request"
    )
    error = F.when(F.col("outcome") == "missing_page", missing_page_error).otherwise(
        F.col("error")
    )
    return Pulls(
        pages_df,
        requested_df,
        started_df.union(not_started_df).withColumn("error", error),
    )


def _build_page_links(pages_df: DataFrame) -> DataFrame:
    """Build one link per response, from its request (``node``) to the next expected request (``next_node``)."""
    is_full_page_sql = f"size(elements) >= coalesce(page_limit, {DEFAULT_PAGE_LIMIT})"
    return with_next_cursor(
        with_element_counts(locate_by_path(pages_df, members=False))
    ).selectExpr(
        *_PULL_KEY,
        "fetch_id",
        "job_id",
        "error",
        "error IS NOT NULL AS is_broken",
        "coalesce(record_count, 0) AS weight",
        """CASE paging WHEN 'offset' THEN string(req_offset) WHEN 'page' THEN string(req_page)
                       ELSE IF(req_cursor IS NULL, '', nullif(req_cursor, '')) END AS node""",
        f"node <=> {_FIRST_REQUEST} AS is_start",
        f"""CASE WHEN error IS NOT NULL OR size(elements) = 0 THEN NULL
                 WHEN paging = 'cursor' THEN nullif(next_cursor, '')
                 WHEN paging = 'offset' AND {is_full_page_sql} THEN string(try_add(req_offset, size(elements)))
                 WHEN paging = 'page' AND {is_full_page_sql} THEN string(try_add(req_page, 1)) END AS next_node""",
    )

"""Fetch pages from a live API on the executors and materialize them as a table of responses."""

from __future__ import annotations

import json
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from decimal import Decimal

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from recordlift.functions.times import utc_now
from recordlift.operators.keyed import map_groups, repartition_by_lane
from recordlift.sources.paging import Endpoint, Paging
from recordlift.storage import materialize
from recordlift.transport import Response, Transport, send_http

Position = int | str | None

_RESPONSE_SCHEMA = (
    "pull_id bigint, job_id string, position string, http_status int, body string"
)


@dataclass(frozen=True)
class LiveApi:
    """An API client that sends requests through ``transport``.

    ``pulls`` has one row per extraction: ``pull_id``, ``job_id`` and ``query``, a map of extra query parameters
    such as an account or a date range. Pulls run in parallel. With offset or page-number pagination, each pull is also
    split across ``lanes`` tasks, where lane i requests pages i, i + lanes and so on until the last page. Cursor
    pagination is sequential, so split a large cursor source into several pulls.
    """

    pulls: DataFrame
    transport: Transport = send_http
    lanes: int = 1

    def fetch(self, endpoint: Endpoint, paging: Paging | None) -> DataFrame:
        transport = self.transport
        kind = paging.kind if paging else "none"
        num_lanes = self.lanes if kind in ("offset", "page") else 1

        def fetch_lane(key: tuple, rows: Iterator[tuple]) -> Iterator[tuple]:
            (pull_id, lane), (job_id, query) = key, next(rows)

            def request_page(position: Position) -> Response:
                parameters = paging.parameters(position) if paging else {}
                return transport(endpoint.request({**dict(query or ()), **parameters}))

            for position, response in _fetch_pages(
                request_page, paging, lane, num_lanes
            ):
                yield pull_id, job_id, (
                    None if position is None else str(position)
                ), response.status, response.body

        lanes_df = self.pulls.selectExpr(
            "pull_id",
            f"explode(sequence(0, {num_lanes - 1})) AS lane",
            "job_id",
            "query",
        )
        partitioned_df = repartition_by_lane(lanes_df, "pull_id")
        responses_df = map_groups(
            partitioned_df,
            ["pull_id", "lane"],
            fetch_lane,
            _RESPONSE_SCHEMA,
            rows_per_batch=16,
        )
        pages_df = responses_df.withColumns(
            {
                "fetch_id": F.monotonically_increasing_id(),
                "fetched_at": utc_now(),
                "paging": F.lit(kind),
                "page_limit": F.lit(paging and paging.limit).cast("int"),
                "response_path": F.lit(paging and paging.response_path).cast("string"),
                "cursor_path": F.lit(paging and paging.next_cursor_path).cast("string"),
                "req_offset": F.expr(
                    "bigint(position)" if kind == "offset" else "bigint(NULL)"
                ),
                "req_page": F.expr(
                    "bigint(position)" if kind == "page" else "bigint(NULL)"
                ),
                "req_cursor": F.expr(
                    "position" if kind == "cursor" else "string(NULL)"
                ),
            }
        )
        # Materialize the responses so that downstream stages and their retries do not call the API again.
        return materialize(pages_df.drop("position"), "responses")


def _fetch_pages(
    request_page: Callable[[Position], Response],
    paging: Paging | None,
    lane: int,
    num_lanes: int,
) -> Iterator[tuple[Position, Response]]:
    """Fetch a lane's pages. Responses are inspected only to determine the next request, if any."""
    if paging is None:
        yield None, request_page(None)
        return
    position = {"offset": lane * paging.limit, "page": lane + 1, "cursor": None}[
        paging.kind
    ]
    seen_cursors = {None, ""}
    while True:
        response = request_page(position)
        yield position, response
        root = _parse_response(response)
        elements = _get_value_at_path(root, paging.response_path)
        if not isinstance(elements, list) or not elements:
            return
        if paging.kind == "cursor":
            position = _format_cursor(_get_value_at_path(root, paging.next_cursor_path))
            if position in seen_cursors:
                return
            seen_cursors.add(position)
        elif len(elements) < paging.limit:
            return
        elif paging.kind == "page":
            position += num_lanes
        else:
            # An oversized page misaligns all later offsets with the other lanes, so fall back to sequential paging.
            num_lanes = num_lanes if len(elements) == paging.limit else 1
            position += len(elements) * num_lanes


def _parse_response(response: Response) -> object:
    try:
        return (
            json.loads(response.body or "")
            if response.status in range(200, 300)
            else None
        )
    except ValueError:
        return None


def _get_value_at_path(value: object, dotted_path: str | None) -> object:
    for key in dotted_path.split(".") if dotted_path else ():
        value = value.get(key) if isinstance(value, dict) else None
    return value


def _format_cursor(value: object) -> str | None:
    if type(value) in (int, float):
        return format(Decimal(repr(value)), "f").removesuffix(".0")
    return value if isinstance(value, str) else None

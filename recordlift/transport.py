"""HTTP requests and responses as value objects, so sources and sinks work with any client or a stub."""

from __future__ import annotations

import http.client
import urllib.error
import urllib.parse
import urllib.request
from collections.abc import Callable, Mapping
from dataclasses import dataclass, field

DEFAULT_TIMEOUT_SECS = 30


@dataclass(frozen=True)
class Request:
    """A single HTTP request attempt. ``context`` is not sent; it passes per-batch data to a stub transport."""

    method: str
    url: str
    headers: Mapping[str, str] = field(default_factory=dict, repr=False)
    query: Mapping[str, str] = field(default_factory=dict, repr=False)
    body: str | None = field(default=None, repr=False)
    timeout_secs: float = DEFAULT_TIMEOUT_SECS
    attempt: int = 1
    context: object = field(default=None, repr=False)


@dataclass(frozen=True)
class Response:
    """An HTTP response. ``status`` is None if no response was received."""

    status: int | None
    body: str | None = None
    retry_after: str | None = None


# Runs on the executors, so it must be picklable.
Transport = Callable[[Request], Response]


def send_http(request: Request) -> Response:
    """Send a request with urllib. This is the default transport.

    Network failures and timeouts return a response with no status instead of raising.
    """
    url = urllib.parse.urlsplit(request.url)
    query = [
        pair
        for pair in urllib.parse.parse_qsl(url.query, keep_blank_values=True)
        if pair[0] not in request.query
    ]
    full_url = url._replace(
        query=urllib.parse.urlencode([*query, *request.query.items()])
    ).geturl()
    body = None if request.body is None else request.body.encode()
    http_request = urllib.request.Request(full_url, body, method=request.method)
    for name, value in request.headers.items():
        # Credentials must not follow a redirect to another host.
        http_request.add_unredirected_header(name, value)
    try:
        try:
            resp = urllib.request.urlopen(http_request, timeout=request.timeout_secs)
        except urllib.error.HTTPError as http_error:
            resp = http_error
        with resp:
            if body is not None and resp.url != full_url:
                # A redirect turns a POST into a GET with no body, so even a successful response means no write.
                return Response(http.client.FOUND.value)
            return Response(
                resp.status,
                resp.read().decode(errors="replace"),
                resp.headers.get("Retry-After"),
            )
    except (OSError, http.client.HTTPException):
        return Response(None)

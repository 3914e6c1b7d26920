"""Client for a paginated open-data API. Runs on executors; see :mod:`meterhouse.sources.paged`."""

import gzip
import json
from collections.abc import Callable, Iterator
from dataclasses import dataclass, field
from datetime import datetime, timedelta
from http.client import HTTPException
from typing import NamedTuple
from urllib.parse import quote, urlencode
from urllib.request import Request, urlopen

from meterhouse.schemas import START_COLUMN

PAGE_SIZE = 10_000
TIMEOUT_SECONDS = 90
TOKEN_HEADER = "X-App-Token"
ROW_ID = ":id"

# Precision of the service's timestamps.
_TIMESTAMP_RESOLUTION = timedelta(milliseconds=1)


class SourceError(RuntimeError):
    """Raised when a request fails, times out or does not return a list of records."""


class Span(NamedTuple):
    """A scan range with start times in ``(after, until]`` and keys in ``(after_key, until_key]``.

    ``None`` means unbounded.
    """

    after: datetime
    until: datetime | None
    after_key: str | None = None
    until_key: str | None = None


def send_over_https(request: Request, timeout: float) -> str:
    """Send a request and return the decoded response body, raising on a non-success status."""
    with urlopen(request, timeout=timeout) as response:
        content = response.read()
        is_gzipped = response.headers.get("Content-Encoding") == "gzip"
    return (gzip.decompress(content) if is_gzipped else content).decode()


@dataclass(frozen=True)
class OpenDataService:
    """Client for the API at ``https://<domain>/resource/<dataset>.json``.

    The token is sent only in a header, keeping it out of URLs, query plans, messages and output
    files. ``sequence_field`` is an optional field that numbers records in publication order;
    without it, the service's row ID is the pagination key. ``send`` performs the request and can
    be overridden, for example to use a proxy.
    """

    domain: str
    token: str | None = field(default=None, repr=False)
    timeout: float = TIMEOUT_SECONDS
    page_size: int = PAGE_SIZE
    sequence_field: str | None = None
    send: Callable[[Request, float], str] = field(default=send_over_https, repr=False)

    def latest_start(self, dataset: str) -> str | None:
        """Return the dataset's latest start timestamp as an unparsed string."""
        _, rows = self._get(dataset, {"$select": f"max({START_COLUMN}) AS last_start"})
        return rows[0].get("last_start") if rows else None

    def divide(self, dataset: str, span: Span, pages: int) -> list[Span]:
        """Bisect a span that exceeds ``pages`` pages; return one span if it fits, or none if empty.

        Splitting by time gives dense periods short spans and skips empty periods. If all records
        share a timestamp, the span is split at the median key. Any split point is valid because
        the halves cover the span. The result is capped at the latest start timestamp, so trips
        that begin during the scan are deferred to the next one.
        """
        aggs = f"min({START_COLUMN}) AS first_start, max({START_COLUMN}) AS last_start, count(*) AS records"
        _, [stats] = self._get(dataset, {"$select": aggs, "$where": self._within(span)})
        if (record_count := int(stats["records"])) == 0:
            return []
        min_ts = _parse_naive_timestamp(stats["first_start"])
        max_ts = _parse_naive_timestamp(stats["last_start"])
        span = span._replace(until=max_ts)
        if record_count <= pages * self.page_size:
            return [span]
        if min_ts < max_ts:
            midpoint = (
                min_ts
                + (max_ts - min_ts)
                // _TIMESTAMP_RESOLUTION
                // 2
                * _TIMESTAMP_RESOLUTION
            )
            return [span._replace(until=midpoint), span._replace(after=midpoint)]
        _, median_rows = self._get(
            dataset, self._page(span, 1) | {"$offset": (record_count - 1) // 2}
        )
        if not median_rows:
            return [span]
        split_key = self._key_of(median_rows[0])
        return [span._replace(until_key=split_key), span._replace(after_key=split_key)]

    def pages(self, dataset: str, span: Span) -> Iterator[tuple[int, str]]:
        """Yield the number of preceding records and the response body for each page of a span.

        Uses keyset pagination rather than offsets, so concurrent inserts, updates and deletes
        cannot cause other records to be skipped or duplicated.
        """
        fetched_count = 0
        while True:
            body, records = self._get(
                dataset, self._page(span, self.page_size), self._key_only
            )
            if not records:
                return
            yield fetched_count, body
            del body
            fetched_count += len(records)
            span = span._replace(after_key=self._key_of(records[-1]))

    @property
    def _key(self) -> str:
        return self.sequence_field or ROW_ID

    def _key_only(self, record: dict) -> dict:
        """Keep only the pagination key; parsed records use several times the memory of raw JSON."""
        return {self._key: record.get(self._key)}

    def _key_of(self, record: dict) -> str:
        if record.get(self._key) is None:
            raise SourceError(f"a record lacks its key {self._key}")
        return str(record[self._key])

    def _page(self, span: Span, limit: int) -> dict:
        query = {"$where": self._within(span), "$order": self._key, "$limit": limit}
        return query if self.sequence_field else query | {"$select": f"{ROW_ID}, *"}

    def _within(self, span: Span) -> str:
        timestamps = [ts and ts.isoformat(timespec="milliseconds") for ts in span[:2]]
        prefixes = (
            f"{START_COLUMN} >",
            f"{START_COLUMN} <=",
            f"{self._key} >",
            f"{self._key} <=",
        )
        bounds = zip(prefixes, (*timestamps, span.after_key, span.until_key))
        return " AND ".join(
            f"{prefix} {_quote_literal(value)}"
            for prefix, value in bounds
            if value is not None
        )

    def _get(
        self,
        dataset: str,
        query: dict,
        object_hook: Callable[[dict], dict] | None = None,
    ) -> tuple[str, list[dict]]:
        url = f"https://{self.domain}/resource/{quote(dataset, safe='')}.json?{urlencode(query)}"
        request = Request(
            url, headers={"Accept": "application/json", "Accept-Encoding": "gzip"}
        )
        if self.token:
            request.add_unredirected_header(TOKEN_HEADER, self.token.strip())
        try:
            body = self.send(request, self.timeout)
            records = json.loads(
                body, object_hook=object_hook, parse_constant=_reject_json_constant
            )
        except (OSError, EOFError, HTTPException, ValueError) as error:
            raise SourceError(f"GET {url} failed: {error}") from error
        if not isinstance(records, list) or not all(
            isinstance(item, dict) for item in records
        ):
            raise SourceError(f"GET {url} did not return a list of records")
        return body, records


def _reject_json_constant(constant: str) -> None:
    raise ValueError(f"{constant} is not JSON")


def _parse_naive_timestamp(text: str) -> datetime:
    return datetime.fromisoformat(text).replace(tzinfo=None)


def _quote_literal(text: str) -> str:
    return "'" + text.replace("'", "''") + "'"

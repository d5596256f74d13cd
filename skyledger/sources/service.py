"""Call the weather API from the executors."""

from __future__ import annotations

from collections.abc import Iterator
from datetime import datetime, timezone
from http.client import HTTPException
from urllib.error import HTTPError
from urllib.parse import quote
from urllib.request import urlopen

import pyarrow as pa
from pyspark.sql import DataFrame

# Sentinel status code for a request that received no HTTP response.
NO_RESPONSE_STATUS = 0

_RESPONSE_SCHEMA = pa.schema(
    {
        "city": pa.string(),
        "fetched_at": pa.timestamp("us"),
        "status_code": pa.int32(),
        "body": pa.string(),
    }
)


def call_service(
    requests_df: DataFrame,
    url_template: str,
    max_connections: int,
    timeout_seconds: int,
) -> DataFrame:
    """Send each request and return its `city`, `fetched_at`, `status_code` and `body`.

    Failed requests are also returned as rows. Every evaluation of the result resends the
    requests, so write it to storage before reusing it.

    Args:
        url_template: URL with placeholders for columns of `requests_df`, such as `{city}`.
        max_connections: maximum number of concurrent requests, one per task.
    """

    # Nested so they are serialized with the tasks and executors don't need this package.
    def http_get(url: str) -> tuple[int, bytes]:
        try:
            try:
                response = urlopen(url, timeout=timeout_seconds)
            except HTTPError as http_error:
                response = http_error
            with response:
                return response.status or 200, response.read()
        except (OSError, HTTPException) as error:
            # Record only the exception type: the message could leak an API key in the URL.
            return NO_RESPONSE_STATUS, type(error).__name__.encode()

    def fetch_response(request: dict) -> dict:
        fetched_at = datetime.now(timezone.utc).replace(tzinfo=None)
        encoded_params = {
            name: quote(str(value), safe="") for name, value in request.items()
        }
        status, body = http_get(url_template.format(**encoded_params))
        values = request["city"], fetched_at, status, body.decode(errors="replace")
        return dict(zip(_RESPONSE_SCHEMA.names, values))

    def fetch_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.RecordBatch.from_pylist(
                list(map(fetch_response, batch.to_pylist())), _RESPONSE_SCHEMA
            )

    schema = "city string, fetched_at timestamp_ntz, status_code int, body string"
    return requests_df.repartition(max_connections, *requests_df.columns).mapInArrow(
        fetch_batches, schema
    )

"""Executor-side transport that sends requests sequentially, with retries.

This module has no playlog imports and is pickled by value, so executors do not need the package installed.
"""

import secrets
import time
from collections.abc import Callable, Iterator
from contextlib import AbstractContextManager, contextmanager, nullcontext

import pyarrow as pa

# Takes a request and an attempt number, and returns the RESPONSE fields available for that attempt.
Send = Callable[[dict, int], dict]
Connect = Callable[[], AbstractContextManager[Send]]

RESPONSE = pa.struct(
    {
        "attempts": pa.int32(),
        "response_id": pa.int64(),
        "fetched_micros": pa.int64(),
        "status": pa.int32(),
        "body": pa.string(),
    }
)

# Limits the number of response bodies a task holds in memory.
REQUESTS_PER_BATCH = 128


@contextmanager
def http_connection(
    url: str, api_key: str, timeout: float, new_session: Callable
) -> Iterator[Send]:
    """Send GET requests over one HTTP session. Timeouts and connection errors produce no status or body."""
    with new_session() as session:

        def send(request: dict, _attempt: int) -> dict:
            try:
                response = session.get(
                    url, params={**request, "api_key": api_key}, timeout=timeout
                )
                response_fields = {
                    "status": response.status_code,
                    "body": response.content.decode("utf-8", "replace"),
                }
            except OSError:
                # Discard the exception: its message contains the URL, which would leak the API key.
                response_fields = {}
            return {
                "response_id": secrets.randbits(63),
                "fetched_micros": time.time_ns() // 1000,
                **response_fields,
            }

        yield send


def replay_connection() -> AbstractContextManager[Send]:
    """Replay a request's nth ``recorded`` response, if any, on its nth attempt."""

    def send(request: dict, attempt: int) -> dict:
        recorded = request["recorded"] or []
        return recorded[attempt - 1] if attempt <= len(recorded) else {}

    return nullcontext(send)


def send_with_retries(
    send: Send, requests: list[dict], max_attempts: int, retry_delay: float
) -> list[dict]:
    """Send each request until it returns HTTP 200 or reaches ``max_attempts``, and return its last response.

    Failed requests are retried together, so the delay applies once per round rather than once per request.
    """
    responses: list[dict] = [{} for _ in requests]
    for attempt in range(1, max_attempts + 1):
        pending = [
            index
            for index, response in enumerate(responses)
            if response.get("status") != 200
        ]
        if pending and attempt > 1:
            time.sleep(retry_delay)
        for index in pending:
            responses[index] = {**send(requests[index], attempt), "attempts": attempt}
    return responses


def send_all(
    batches: Iterator[pa.RecordBatch],
    *,
    connect: Connect,
    max_attempts: int,
    retry_delay: float
) -> Iterator[pa.RecordBatch]:
    """Send all requests over one connection, replacing the ``request`` column with ``response``."""
    with connect() as send:
        for batch in batches:
            for start in range(0, batch.num_rows, REQUESTS_PER_BATCH):
                chunk = batch.slice(start, REQUESTS_PER_BATCH)
                responses = send_with_retries(
                    send, chunk["request"].to_pylist(), max_attempts, retry_delay
                )
                yield chunk.drop_columns("request").append_column(
                    "response", pa.array(responses, RESPONSE)
                )

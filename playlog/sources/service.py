"""Music service API clients that send a DataFrame of requests from Spark tasks and return the responses."""

import math
from abc import ABC, abstractmethod
from collections.abc import Callable, Iterable
from dataclasses import dataclass, field
from functools import partial

import requests as http
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    col,
    collect_list,
    lit,
    pmod,
    sort_array,
    struct,
    timestamp_micros,
    unix_micros,
    xxhash64,
)
from pyspark.sql.pandas.types import from_arrow_type
from pyspark.sql.types import StructField, StructType

from playlog.operators.ranking import top_per_group
from playlog.sources import transport
from playlog.sources.scratch import (
    materialize_partitioned,
    materialize_with_total,
    new_scratch_path,
)

cloudpickle.register_pickle_by_value(transport)

# API method names and default request parameters.
HISTORY_METHOD = "user.getrecenttracks"
ARTIST_METHOD = "artist.getinfo"
PAGE_SIZE = 200
DEFAULT_LANGUAGE = "ru"


@dataclass(frozen=True, kw_only=True)
class ServiceClient(ABC):
    """Base client for the music service API.

    Requests are sent in batches ("waves") of ``max_concurrency`` tasks, each sending about ``requests_per_task``
    requests sequentially. Each batch is persisted before the next starts, so a retried task resends only its
    own requests, and rereading the responses makes no API calls.

    Artist info is requested in ``language``. If ``lookup_user`` is set, it includes that user's play count.
    """

    language: str = DEFAULT_LANGUAGE
    lookup_user: str | None = None
    max_concurrency: int = 8
    requests_per_task: int | None = 1000
    max_attempts: int = 4
    retry_delay: float = 10.0

    def history_pages(self, requests: DataFrame) -> DataFrame:
        """Fetch the requested ``page`` of plays for each ``user_name`` between ``from_epoch`` and ``to_epoch``."""
        params = {
            "user": col("user_name"),
            "from": col("from_epoch"),
            "to": col("to_epoch"),
            "limit": PAGE_SIZE,
            "page": col("page"),
        }
        return self._fetch(requests, HISTORY_METHOD, params)

    def artist_info(self, names: DataFrame) -> DataFrame:
        """Fetch artist info for each ``requested_name``."""
        params = {"artist": col("requested_name"), "lang": self.language}
        if self.lookup_user:
            params["username"] = self.lookup_user
        return self._fetch(names, ARTIST_METHOD, params)

    def _fetch(
        self, requests: DataFrame, method: str, params: dict[str, Column | str | int]
    ) -> DataFrame:
        params = {"method": method, "format": "json", **params}
        request = struct(*(lit(value).alias(name) for name, value in params.items()))
        spark = requests.sparkSession
        folder = new_scratch_path(requests.sparkSession, "responses")
        for batch_id, batch in enumerate(self._waves(requests, request)):
            responses = self._send(batch, requests.schema)
            responses.write.parquet(f"{folder}/{batch_id}")
        return spark.read.schema(responses.schema).parquet(
            folder, recursiveFileLookup=True
        )

    def _waves(self, requests: DataFrame, request: Column) -> Iterable[DataFrame]:
        """Add the prepared ``request`` column and split the rows into one or more independently read batches."""
        keys, n_batches = requests.columns, 1
        if self.requests_per_task:
            requests, n_requests = materialize_with_total(requests)
            n_batches = math.ceil(
                n_requests / (self.max_concurrency * self.requests_per_task)
            )
        prepared = self._prepare(requests.withColumn("request", request)).select(
            *keys, "request"
        )
        if n_batches <= 1:
            return [prepared]
        partitioned = materialize_partitioned(
            prepared.withColumn("wave", pmod(xxhash64(*keys), lit(n_batches))), "wave"
        )
        return (
            partitioned.where(col("wave") == batch_id).drop("wave")
            for batch_id in range(n_batches)
        )

    def _send(self, batch: DataFrame, key_schema: StructType) -> DataFrame:
        send_all = partial(
            transport.send_all,
            connect=self._connection(),
            max_attempts=self.max_attempts,
            retry_delay=self.retry_delay,
        )
        schema = StructType(
            [*key_schema, StructField("response", from_arrow_type(transport.RESPONSE))]
        )
        return (
            batch.repartition(self.max_concurrency, *key_schema.names)
            .mapInArrow(send_all, schema)
            .select(
                *key_schema.names,
                "response.attempts",
                "response.response_id",
                timestamp_micros("response.fetched_micros").alias("fetched_at"),
                "response.status",
                "response.body",
            )
        )

    def _prepare(self, requests: DataFrame) -> DataFrame:
        """Add any transport-specific fields to each ``request``. No-op by default."""
        return requests

    @abstractmethod
    def _connection(self) -> transport.Connect:
        """Return the connection factory used by each task."""


@dataclass(frozen=True, kw_only=True)
class HttpService(ServiceClient):
    """HTTP client for the live API. ``new_session`` can supply sessions with proxies, certificates or adapters.

    The API key is added to each request inside the task, so it never appears in a column, query plan or file.
    """

    url: str
    api_key: str = field(repr=False)
    timeout: float = 30.0
    new_session: Callable[[], http.Session] = http.Session

    def _connection(self) -> transport.Connect:
        return partial(
            transport.http_connection,
            self.url,
            self.api_key,
            self.timeout,
            self.new_session,
        )


@dataclass(frozen=True, kw_only=True)
class ReplayServiceClient(ServiceClient):
    """Client that replays a response ``log``: a request's nth attempt gets its nth recorded response.

    Requests are joined to the log on their common columns, so the log can be arbitrarily large. Replaying
    a request is cheap, so all requests run in a single batch by default.
    """

    log: DataFrame
    requests_per_task: int | None = None
    retry_delay: float = 0.0

    def _prepare(self, requests: DataFrame) -> DataFrame:
        join_keys = [
            column for column in requests.columns if column in self.log.columns
        ]
        attempts = top_per_group(
            self.log, join_keys, ["fetched_at", "response_id"], self.max_attempts
        )
        fetched_micros = unix_micros("fetched_at").alias("fetched_micros")
        sorted_responses = sort_array(
            collect_list(struct(fetched_micros, "response_id", "status", "body"))
        )
        recorded = attempts.groupBy(*join_keys).agg(sorted_responses.alias("recorded"))
        request = col("request").withField("recorded", col("recorded"))
        return requests.join(recorded, join_keys, "left").withColumn("request", request)

    def _connection(self) -> transport.Connect:
        return transport.replay_connection

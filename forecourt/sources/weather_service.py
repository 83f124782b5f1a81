"""Fetch hourly weather over HTTP, one request per location, from the executors."""

import uuid
from collections.abc import Callable, Iterable, Iterator
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass
from datetime import datetime
from http.client import HTTPException
from urllib.error import HTTPError
from urllib.parse import urlencode
from urllib.request import urlopen

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema

from forecourt.functions.timestamps import as_utc
from forecourt.schemas import INT, MEASURES, TEXT, WEATHER_PAYLOADS, build_schema

FORECAST_URL = "https://api.open-meteo.com/v1/forecast"

# Takes a URL and a timeout in seconds. Returns (status, body), or (None, None) for no response.
Transport = Callable[[str, float], tuple[int | None, str | None]]

_RESPONSE_SCHEMA = build_schema(location=TEXT, http_status=INT, payload=TEXT)


def http_get(url: str, timeout_seconds: float) -> tuple[int | None, str | None]:
    """The default `Transport`. Failures are returned instead of raised so they can be saved."""
    try:
        try:
            response = urlopen(url, timeout=timeout_seconds)
        except HTTPError as error:
            response = error
        with response:
            return response.status, response.read().decode(errors="replace")
    except (OSError, HTTPException):
        return None, None


@dataclass(frozen=True)
class WeatherService:
    """Weather API client with a configurable endpoint, date range and concurrency.

    At most `tasks` times `requests_per_task` requests run concurrently. `tasks` defaults to
    one per core; set it to stay within the service's rate limit.
    """

    url: str = FORECAST_URL
    past_days: int = 2
    forecast_days: int = 2
    timeout_seconds: float = 30
    tasks: int | None = None
    requests_per_task: int = 4
    transport: Transport = http_get

    def request_url(self, latitude: float, longitude: float) -> str:
        """Build the URL for one location's four hourly measures, with ISO timestamps in UTC."""
        # The service's query parameters.
        query = {
            "latitude": latitude,
            "longitude": longitude,
            "hourly": ",".join(MEASURES),
            "timezone": "GMT",
            "past_days": self.past_days,
            "forecast_days": self.forecast_days,
            "timeformat": "iso8601",
        }
        return f"{self.url}?{urlencode(query, safe=',')}"

    def _answers(self, batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def fetch_response(row: dict) -> dict:
            url = self.request_url(row["latitude"], row["longitude"])
            status, body = self.transport(url, self.timeout_seconds)
            return {"location": row["location"], "http_status": status, "payload": body}

        with ThreadPoolExecutor(self.requests_per_task) as pool:
            for batch in batches:
                responses = list(pool.map(fetch_response, batch.to_pylist()))
                yield pa.RecordBatch.from_pylist(
                    responses, to_arrow_schema(_RESPONSE_SCHEMA)
                )

    def fetch(
        self, locations: DataFrame, folder: str, run_ts: datetime | None = None
    ) -> DataFrame:
        """Fetch each location's weather, save the responses under `folder` and read them back.

        Saving first ensures that validation and merge see the same responses and that no request
        is repeated. Errors and timeouts are saved too, and fail the load that reads them.
        """
        spark = locations.sparkSession
        run_ts = as_utc(run_ts)
        path = f"{folder}/{run_ts:%Y%m%d_%H%M%S}-{uuid.uuid4().hex}"
        (
            locations.select("location", "latitude", "longitude")
            .repartition(
                self.tasks or spark.sparkContext.defaultParallelism, "location"
            )
            .mapInArrow(self._answers, _RESPONSE_SCHEMA)
            .withColumn("run_ts", F.lit(run_ts))
            .write.parquet(path)
        )
        return spark.read.schema(WEATHER_PAYLOADS).parquet(path)

"""Replay recorded responses to the fetcher, to reproduce a past run without calling the API."""

import hashlib
import json
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from forecourt.functions.timestamps import format_utc_stamp
from forecourt.operators.ranking import latest_per_key
from forecourt.sources.files import open_file_system, write_files
from forecourt.sources.weather_service import WeatherService


def _get_response_file_name(url: str) -> str:
    return f"{hashlib.sha256(url.encode()).hexdigest()}.json"


def write_recorded_responses(
    responses: DataFrame, locations: DataFrame, service: WeatherService, output_dir: str
) -> None:
    """Write each response to its run's subdirectory, in a file named by the request URL's hash.

    Locations with the same coordinates share a URL, so only the response of the location that
    sorts last is written.
    """

    def add_file_names(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            coordinates = zip(
                batch["latitude"].to_pylist(), batch["longitude"].to_pylist()
            )
            file_names = [
                _get_response_file_name(service.request_url(*lat_lon))
                for lat_lon in coordinates
            ]
            yield batch.select([0, 1]).append_column(
                "file_name", pa.array(file_names, pa.string())
            )

    coordinate_cols = ["latitude", "longitude"]
    joined_df = responses.join(locations, "location")
    recordings_df = latest_per_key(
        joined_df, ["run_ts", *coordinate_cols], ["location"]
    ).select(
        format_utc_stamp("run_ts").alias("subfolder"),
        F.expr("to_json(struct(http_status, payload)) AS chunk"),
        *coordinate_cols,
    )
    schema = "subfolder STRING, chunk STRING, file_name STRING"
    write_files(recordings_df.mapInArrow(add_file_names, schema), output_dir)


@dataclass(frozen=True)
class ReplayTransport:
    """A `Transport` that serves recorded responses from one run's subdirectory.

    Returns `(None, None)` for a request that wasn't recorded.
    """

    uri: str

    def __call__(
        self, url: str, timeout_seconds: float
    ) -> tuple[int | None, str | None]:
        fs, root = open_file_system(self.uri)
        try:
            with fs.open_input_file(f"{root}/{_get_response_file_name(url)}") as file:
                response = json.loads(file.read())
        except FileNotFoundError:
            response = {}
        return response.get("http_status"), response.get("payload")

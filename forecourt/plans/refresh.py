"""Scheduled jobs that run both raw loads, optionally followed by a model build."""

from collections.abc import Callable
from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import DataFrame

from forecourt.functions.timestamps import as_utc
from forecourt.plans.loads import LoadReport, load_listings, load_weather
from forecourt.plans.models import ModelBuild, rebuild_models
from forecourt.plans.upkeep import update_models
from forecourt.session import run_concurrently
from forecourt.sources.warehouse import Warehouse

# Returns the saved responses for a run timestamp, fetching them first if needed.
ResponseSource = Callable[[datetime], DataFrame]


@dataclass(frozen=True)
class DropFolders:
    """The inbox for incoming files and the archive they move to once their rows are published."""

    inbox: str
    archive: str


@dataclass(frozen=True)
class RefreshReport:
    """Load reports and model build result for one refresh. `models` is None if a load failed."""

    loads: list[LoadReport]
    models: ModelBuild | None

    @property
    def succeeded(self) -> bool:
        """Whether both feeds loaded and a new fact table version was published."""
        return self.models is not None and self.models.passed


def load_feeds(
    warehouse: Warehouse,
    folders: DropFolders | None = None,
    responses: ResponseSource | None = None,
    run_ts: datetime | None = None,
) -> list[LoadReport]:
    """Create the raw tables if absent and load the given feeds concurrently.

    Each feed is published independently, so a failure in one doesn't block the other.
    """
    run_ts = as_utc(run_ts)
    warehouse.create_raw_tables()
    tasks = []
    if folders:
        tasks.append(
            lambda: load_listings(
                warehouse.listings, folders.inbox, folders.archive, run_ts
            )
        )
    if responses:
        tasks.append(lambda: load_weather(warehouse.weather, responses(run_ts), run_ts))
    reports = run_concurrently(warehouse.spark, *tasks)
    for table, feed in ((warehouse.listings, folders), (warehouse.weather, responses)):
        if feed:
            table.fold_changes()
    return reports


def refresh_warehouse(
    warehouse: Warehouse,
    folders: DropFolders,
    responses: ResponseSource,
    run_ts: datetime | None = None,
    incremental: bool = False,
) -> RefreshReport:
    """Load both feeds and, only if both succeed, validate the models and publish the fact table.

    The checks cover all staged rows. The fact table is then fully rebuilt or, with `incremental`,
    updated from the changed rows. Both modes produce the same result.
    """
    reports = load_feeds(warehouse, folders, responses, run_ts)
    if not all(report.succeeded for report in reports):
        return RefreshReport(reports, None)
    build_result = (
        update_models(warehouse) if incremental else rebuild_models(warehouse)
    )
    warehouse.fact.fold_changes()
    return RefreshReport(reports, build_result)

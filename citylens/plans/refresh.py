"""Daily job that turns raw API responses into merged tables, the analysis table and a validated star schema."""

import datetime as dt
import logging
from dataclasses import dataclass, fields

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from citylens.functions.dates import timestamp_ntz_literal
from citylens.operators.reconcile import descending
from citylens.plans.extract import (
    Extraction,
    extract_current,
    extract_history,
    read_landed_after,
)
from citylens.plans.merge import rebuild_analysis, merge_folders
from citylens.plans.publish import get_star_paths, write_merged_star
from citylens.plans.validate import InvalidOutput, validate_outputs
from citylens.session import run_concurrently
from citylens.sources.dataset import load
from citylens.sources.lock import exclusive_run
from citylens.sources.services import ARCHIVE, CURRENT
from citylens.sources.warehouse import Draft, Warehouse
from citylens.tables import (
    CURRENT_GLOBAL,
    CURRENT_LANDING,
    HISTORICAL_GLOBAL,
    HISTORY_LANDING,
)

log = logging.getLogger(__name__)

# Keys for the job state stored in the warehouse's version metadata (``marks``).
_PROGRESS_KEY = "daily_refresh"
_MERGED_VERSION_KEY = "version_merged"
_CITY_COUNT_KEYS = {CURRENT: "cities_with_current", ARCHIVE: "cities_with_archive"}


@dataclass(frozen=True)
class DailyInputs:
    """Input tables that a daily run reads from outside the warehouse."""

    city_list: DataFrame
    city_locations: DataFrame
    current_responses: DataFrame
    archive_responses: DataFrame

    @classmethod
    def from_folder(cls, spark: SparkSession, data_dir: str) -> "DailyInputs":
        """Load each field from the table of the same name in ``data_dir``."""
        return cls(*[load(spark, data_dir, field.name) for field in fields(cls)])


@dataclass(frozen=True)
class LandingFolders:
    """The folders of ``<run day>_<ville>.csv`` and of ``<slug>_historical.csv`` files."""

    current: str
    history: str


@dataclass(frozen=True)
class DailyRunResult:
    """Per-source extraction results and star schema table paths for a daily run."""

    extractions: dict[str, Extraction]
    star: dict[str, list[str]]


def extract_all_sources(
    draft: Draft, inputs: DailyInputs, folders: LandingFolders | None = None
) -> dict[str, Extraction]:
    """Extract both sources into the landing tables, also writing CSV files if ``folders`` is given."""
    city_tables = inputs.city_list, inputs.city_locations
    current_result, archive_result = run_concurrently(
        draft.spark,
        lambda: extract_current(
            draft, inputs.current_responses, folders and folders.current
        ),
        lambda: extract_history(
            draft, inputs.archive_responses, *city_tables, folders and folders.history
        ),
    )
    return {CURRENT: current_result, ARCHIVE: archive_result}


def _extract(draft: Draft, inputs: DailyInputs, folders: LandingFolders | None) -> None:
    for source, result in extract_all_sources(draft, inputs, folders).items():
        draft.marks[_CITY_COUNT_KEYS[source]] = str(result.n_cities)


def _merge(draft: Draft, run_time: dt.datetime, folders: LandingFolders | None) -> None:
    """Merge each landed extract only once, so stale data cannot overwrite a later revision."""
    if folders:
        merge_folders(draft, folders.current, folders.history, run_time)
    else:
        last_merged_version = int(draft.marks.get(_MERGED_VERSION_KEY, 0))
        history_updates = read_landed_after(
            draft, HISTORY_LANDING, last_merged_version
        ).select(
            "ville",
            timestamp_ntz_literal(run_time).alias("date_import"),
            F.inline("days"),
        )
        run_concurrently(
            draft.spark,
            lambda: draft.upsert(
                CURRENT_GLOBAL,
                read_landed_after(draft, CURRENT_LANDING, last_merged_version),
            ),
            lambda: draft.upsert(
                HISTORICAL_GLOBAL, history_updates, descending("day_index")
            ),
        )
    draft.marks[_MERGED_VERSION_KEY] = str(draft.number)


def _publish(draft: Draft, locations: DataFrame) -> None:
    run_concurrently(
        draft.spark,
        lambda: rebuild_analysis(draft),
        lambda: write_merged_star(draft, locations),
    )
    validate_outputs(draft, strict=True)


def daily_refresh(
    warehouse: Warehouse,
    inputs: DailyInputs,
    run_time: dt.datetime,
    folders: LandingFolders | None = None,
) -> DailyRunResult:
    """Run the extract, merge and publish stages. A source with no cities is a no-op, as reported in the result.

    If ``folders`` is given, extracts are written there as CSV files and the merge reads all files in those folders.

    Each stage commits its tables together with a progress checkpoint. Retrying an incomplete run resumes
    from that checkpoint and reuses the landed extracts. Rerunning a completed run is idempotent unless
    there are new responses. A star schema that fails validation is never published, and only one run can
    be active per warehouse.
    """
    stages = {
        "extract": lambda draft: _extract(draft, inputs, folders),
        "merge": lambda draft: _merge(draft, run_time, folders),
        "publish": lambda draft: _publish(draft, inputs.city_locations),
    }
    checkpoints = [f"{name} finished for {run_time.isoformat()}" for name in stages]
    with exclusive_run(warehouse):
        last_checkpoint = warehouse.latest().marks.get(_PROGRESS_KEY)
        start_index = (
            checkpoints.index(last_checkpoint) + 1
            if last_checkpoint in checkpoints[:-1]
            else 0
        )
        try:
            for checkpoint, stage in list(zip(checkpoints, stages.values()))[
                start_index:
            ]:
                with warehouse.update() as draft:
                    stage(draft)
                    draft.marks[_PROGRESS_KEY] = checkpoint
                log.info(checkpoint)
        except InvalidOutput:
            # The same extracts would fail again, so clear the checkpoint to restart from the raw responses.
            with warehouse.update() as draft:
                del draft.marks[_PROGRESS_KEY]
            raise
    extractions = {
        source: Extraction(int(draft.marks[key]))
        for source, key in _CITY_COUNT_KEYS.items()
    }
    return DailyRunResult(extractions, get_star_paths(draft))

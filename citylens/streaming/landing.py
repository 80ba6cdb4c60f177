"""Streaming ingestion jobs for raw responses and snapshot files."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from citylens import schemas, tables
from citylens.model.daily import get_null_key_rows
from citylens.operators.reconcile import has_key
from citylens.schemas import LONG, struct
from citylens.session import cached, run_concurrently, create_empty_df
from citylens.sources.folders import TextFolder, resolve_file_aliases
from citylens.sources.landing_files import (
    SNAPSHOT_FILES,
    audit_files,
    split_files,
    parse_records,
)
from citylens.sources.responses import filter_accepted, parse_current, filter_rejected
from citylens.sources.warehouse import Draft, Table, Warehouse
from citylens.streaming.inbox import TextInbox
from citylens.streaming.sink import start_warehouse_sink

ACCEPTED_RESPONSES = Table(
    "accepted_current_responses",
    struct(struct(response_id=LONG), schemas.SNAPSHOTS),
    key=("response_id",),
    partition="date_donnees",
)

_SKIPPED_FILES = tables.SKIPPED_FILES[SNAPSHOT_FILES.label]
_REJECTED_RECORDS = tables.REJECTED_RECORDS[SNAPSHOT_FILES.label]


def stream_response_ingest(
    warehouse: Warehouse, responses: DataFrame, interval: str | None = None
) -> StreamingQuery:
    """Append each current-weather response exactly once to the accepted or rejected table.

    Duplicates of a response share its run date, so each batch is deduplicated against those dates only.
    This catches arbitrarily late duplicates without unbounded streaming state.
    """

    def process_batch(draft: Draft, parsed_df: DataFrame) -> None:
        with cached(parsed_df):
            run_concurrently(
                draft.spark,
                lambda: draft.append_new(
                    ACCEPTED_RESPONSES, filter_accepted(parsed_df)
                ),
                lambda: draft.append_new(
                    tables.REJECTED_CURRENT, filter_rejected(parsed_df)
                ),
            )

    return start_warehouse_sink(
        warehouse, "response_ingest", parse_current(responses), process_batch, interval
    )


def _record_skipped_files(
    draft: Draft, file_names_df: DataFrame, files_df: DataFrame
) -> None:
    audit_df = audit_files(file_names_df, files_df, SNAPSHOT_FILES)
    draft.append_new(_SKIPPED_FILES, audit_df.filter(F.isnotnull("reason")))


def stream_merge_current(
    warehouse: Warehouse, inbox: TextInbox, interval: str | None = None
) -> StreamingQuery:
    """Upsert a stream of snapshot files into ``current_global``, reading each file once."""

    def process_batch(draft: Draft, batch_df: DataFrame) -> None:
        files_df = resolve_file_aliases(batch_df, inbox.folder)
        records_df = parse_records(files_df, SNAPSHOT_FILES)
        valid_df = records_df.filter(has_key(SNAPSHOT_FILES.required))
        with cached(files_df):
            run_concurrently(
                draft.spark,
                lambda: draft.keep_best(tables.CURRENT_GLOBAL, valid_df),
                lambda: draft.append_new(
                    _REJECTED_RECORDS,
                    get_null_key_rows(records_df, SNAPSHOT_FILES.required),
                ),
                lambda: _record_skipped_files(
                    draft, files_df.select("file_name"), files_df
                ),
            )

    # Read only the names of non-snapshot files, so that a very large one cannot block the stream.
    is_snapshot_file = SNAPSHOT_FILES.wanted(F.col("file_name"))
    unmatched_df = inbox.stream.filter(~is_snapshot_file).select("file_name")
    incoming_df = split_files(inbox.stream.filter(is_snapshot_file)).unionByName(
        unmatched_df, allowMissingColumns=True
    )
    return start_warehouse_sink(
        warehouse, "merge_current", incoming_df, process_batch, interval
    )


def record_unscanned_files(warehouse: Warehouse, folder: str) -> None:
    """Record a folder's empty and hidden files as skipped, since the stream emits no rows for them."""
    file_names_df = TextFolder(warehouse.spark, folder).unscanned_names()
    empty_df = split_files(create_empty_df(warehouse.spark, schemas.PACKED_FILES))
    with warehouse.update() as draft:
        _record_skipped_files(draft, file_names_df, empty_df)

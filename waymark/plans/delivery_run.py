"""Delivery runs: find new addresses, record them, export them, report on them.

The order of writes makes a run safe to retry. The current delivery is written
first and read back as the run's snapshot. History is appended next, then the
files are exported, and the metadata ledger, which decides what counts as
delivered, is appended last. Each append only adds the rows its ledger still
lacks for the delivery id, so a retry after any failure records nothing twice.
A single writer per ledger is assumed.
"""

from __future__ import annotations

import datetime as dt
import logging
import os
import uuid
from collections.abc import Mapping
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from waymark import slots as SL
from waymark.functions.time import as_utc, delivery_id_of
from waymark.operators.delivery import new_addresses
from waymark.operators.reports import summary_statistics
from waymark.operators.standardize import address_view
from waymark.schema import DELIVERY_COLUMNS, DELIVERY_SCHEMA
from waymark.sources.csv_export import export_csv, export_folder, read_csv
from waymark.sources.ledger import LedgerStore

log = logging.getLogger(__name__)

PUBLISHED_VIEW = "addresses_all"


def publish_address_view(
    participants: DataFrame, questionnaire: DataFrame, as_of: dt.datetime, slots=SL.QUESTIONNAIRE_SLOTS
) -> DataFrame:
    """Make today's addresses of everyone eligible available to the session's SQL as ``addresses_all``."""
    view = address_view(participants, questionnaire, as_of, slots)
    view.createOrReplaceTempView(PUBLISHED_VIEW)
    return view.sparkSession.table(PUBLISHED_VIEW)


def find_new_addresses(
    store: LedgerStore,
    participants: DataFrame,
    questionnaire: DataFrame,
    as_of: dt.datetime,
    delivery_id: str | None = None,
    slots=SL.QUESTIONNAIRE_SLOTS,
    metadata: DataFrame | None = None,
) -> DataFrame:
    """Replace the current delivery with the undelivered view rows and return it as stored.

    ``metadata`` defaults to the store's metadata ledger.
    """
    delivery_id = delivery_id or delivery_id_of(as_of)
    metadata = store.metadata() if metadata is None else metadata
    view = address_view(participants, questionnaire, as_of, slots)
    return store.replace_current(new_addresses(view, metadata, delivery_id, as_of))


def _as_delivery_rows(appended: DataFrame, ledger: str) -> DataFrame:
    columns = set(appended.columns)
    return appended.select(
        F.lit(ledger).alias("ledger"),
        *[
            (F.col(c) if c in columns else F.lit(None)).cast(t).alias(c)
            for c, t in (
                (c, "timestamp" if c in ("ts_user_profile_updated", "ts_address_delivered", "delivery_date")
                 else "bigint" if c == "historical_order" else "string")
                for c in DELIVERY_COLUMNS
            )
        ],
    )


def record_delivery(store: LedgerStore) -> DataFrame:
    """Bring both ledgers up to date with the current delivery; history first, metadata last.

    Returns one row per appended row: ``ledger`` ('history' or 'metadata') and the
    21 current columns. Rows of other delivery ids are never touched; a second call
    appends nothing.
    """
    current = store.current()
    history = store.append_missing(store.history_table, current)
    metadata = store.append_missing(store.metadata_table, current)
    return _as_delivery_rows(history, "history").unionByName(_as_delivery_rows(metadata, "metadata"))


def write_reports(store: LedgerStore, delivery_id: str, report_root: str) -> str:
    """Write the summary reports of one delivery to ``<report_root>/<delivery_id>``."""
    folder = os.path.join(report_root, delivery_id)
    report = summary_statistics(store.history(), delivery_id)
    report.write.mode("overwrite").parquet(folder)
    log.info("summary reports for %s written to %s", delivery_id, folder)
    return folder


def _current_ids(current: DataFrame) -> list[str]:
    ids = current.select("delivery_id").where(F.col("delivery_id").isNotNull()).distinct()
    return sorted(r[0] for r in ids.toLocalIterator())


def _unfinished_run_time(store: LedgerStore, delivery_id: str) -> dt.datetime | None:
    """When the run began that recorded rows of this id in the history but not yet in the metadata.

    Repeated under its own time, the run yields the rows it already recorded, and none twice.
    A run that was rolled back has left no history, so the next one takes its own time.
    """
    recorded = store.history().where(F.col("delivery_id") == delivery_id).select("delivery_date").distinct()
    current = store.current()
    if recorded.isEmpty() or not {"delivery_date", "address_hash"} <= set(current.columns):
        return None
    started = current.where(F.col("delivery_id") == delivery_id).join(recorded, "delivery_date", "left_semi")
    if started.isEmpty():
        return None
    open_rows = store.missing_rows(store.metadata_table, started)
    micros = open_rows.agg(F.max(F.unix_micros("delivery_date"))).first()[0]
    return None if micros is None else dt.datetime(1970, 1, 1, tzinfo=dt.timezone.utc) + dt.timedelta(microseconds=micros)


def run_delivery(
    store: LedgerStore,
    participants: DataFrame,
    questionnaire: DataFrame,
    as_of: dt.datetime,
    export_root: str,
    report_root: str,
    slots=SL.QUESTIONNAIRE_SLOTS,
) -> DataFrame:
    """One full run. Returns the new rows as stored in the current delivery table.

    The address view is published as ``addresses_all``.

    With no new rows the current table is emptied and nothing else happens. Rows
    already recorded under the run's id (a retry, or an earlier run the same day)
    are not recorded again: a retry, however late, takes the time of the run it repeats, and the export holds every row of the id.
    """
    as_of = as_utc(as_of)
    delivery_id = delivery_id_of(as_of)
    store.create_tables()
    as_of = _unfinished_run_time(store, delivery_id) or as_of
    publish_address_view(participants, questionnaire, as_of, slots)
    current = find_new_addresses(store, participants, questionnaire, as_of, delivery_id, slots)
    if current.isEmpty():
        log.info("no new addresses for %s", delivery_id)
        return current
    store.append_missing(store.history_table, current)
    location = export_csv(store.history(), delivery_id, export_root)
    log.info("delivery %s exported to %s", delivery_id, location)
    store.append_missing(store.metadata_table, current)
    write_reports(store, delivery_id, report_root)
    return current


def deliver(
    participants: DataFrame,
    questionnaire: DataFrame,
    location: str,
    as_of: dt.datetime | None = None,
    start_from: Mapping[str, DataFrame] | None = None,
) -> DataFrame:
    """Make a delivery on the lasting ledgers in the folder ``location``, for a scheduler to call.

    The ledgers begin as copies of ``start_from``, or empty, and each run finds what earlier
    programs left there. Exports and reports go to folders beside them. Without ``as_of`` the
    run takes the current time. Returns one row about the run.
    """
    spark = participants.sparkSession
    as_of = as_utc(as_of or dt.datetime.now(dt.timezone.utc))
    location = location.rstrip("/")
    # The name is new each time, since all that lasts is in the folder.
    store = LedgerStore.open(spark, f"deliveries_{uuid.uuid4().hex[:12]}", f"{location}/ledgers")
    store.start_from(start_from or {})
    new = run_delivery(store, participants, questionnaire, as_of, f"{location}/exports", f"{location}/reports")
    row = (as_of, delivery_id_of(as_of), spark.table(PUBLISHED_VIEW).count(), new.count(), store.metadata().count())
    return spark.createDataFrame([row], "as_of timestamp, delivery_id string, view_rows bigint, new_rows bigint, metadata_rows bigint")


def resume_delivery(store: LedgerStore, export_root: str, report_root: str) -> DataFrame:
    """Finish a stopped run from its saved current table, without rebuilding the view.

    Completes both ledgers for the current delivery's ids, exports each id whole and
    writes its reports. Returns the exported rows: every history row of the ids,
    with the fingerprint recomputed, in the current delivery's 21 columns.
    """
    store.create_tables()
    current = store.current()
    ids = _current_ids(current)
    store.append_missing(store.history_table, current)
    for delivery_id in ids:
        export_csv(store.history(), delivery_id, export_root)
    store.append_missing(store.metadata_table, current)
    for delivery_id in ids:
        write_reports(store, delivery_id, report_root)
    spark = current.sparkSession
    exported = [read_csv(spark, export_folder(export_root, i)).where(F.col("delivery_id") == i) for i in ids]
    if not exported:
        return spark.createDataFrame([], DELIVERY_SCHEMA)
    return union_all(exported)


def rollback_and_redeliver(
    store: LedgerStore,
    participants: DataFrame,
    questionnaire: DataFrame,
    rollback_id: str,
    as_of: dt.datetime,
    slots=SL.QUESTIONNAIRE_SLOTS,
) -> DataFrame:
    """Remove one delivery from both ledgers, then find new addresses again.

    The rolled-back addresses that the view still yields come back as new rows.
    """
    store.delete_delivery(rollback_id)
    return find_new_addresses(store, participants, questionnaire, as_of, delivery_id_of(as_of), slots)


def union_all(frames):
    return reduce(DataFrame.unionByName, frames)

"""Runnable jobs over a folder of tables.

Each job takes a Spark session and a tables folder holding ``participants``,
``questionnaire`` and the three ledger tables as ``<name>.parquet`` and returns a
DataFrame. Run parameters come from the session's configuration so a scheduler
can set them with ``--conf``:

* ``waymark.as_of``: the run instant (ISO text, UTC), default 2025-12-31T15:00:00Z.
  The run's delivery id is ``DELIVERY_`` and the instant's UTC date.
* ``waymark.delivery_id``: the delivery a report, export or rollback is about,
  default DELIVERY_20250101. For reports, '' means all deliveries.

The tables folder is only read. Jobs that write (runs, appends, rollbacks,
exports, streams) keep what they change in a fresh ledger database under the
session's shared checkpoint folder, beside the given ledgers, and return what they
wrote, read back. Deliveries on lasting ledgers are made by
:func:`waymark.plans.delivery_run.deliver`, or ``python -m waymark deliver``.
"""

from __future__ import annotations

import datetime as dt
import os
import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from waymark import schema as S
from waymark import slots as SL
from waymark.functions import fingerprint as FP
from waymark.functions import time as TM
from waymark.functions.ids import connect_id_text
from waymark.functions.text import blank_to_null as clean_value
from waymark.operators import conform as CF
from waymark.operators import delivery as DL
from waymark.operators import eligibility as EL
from waymark.operators import pending as PE
from waymark.operators import places as PL
from waymark.operators import profile as PR
from waymark.operators import quality as QA
from waymark.operators import questionnaire as QN
from waymark.operators import reports as RP
from waymark.operators import standardize as ST
from waymark.plans import delivery_run as RUN
from waymark.plans import upkeep as UP
from waymark.sources import csv_export as CSV
from waymark.sources import inputs as IN
from waymark.sources.ledger import LedgerStore
from waymark.sources.workspace import new_workspace
from waymark.streaming import ledger_summary as SUMMARY
from waymark.streaming import new_addresses as STREAM

AS_OF_KEY = "waymark.as_of"
DELIVERY_KEY = "waymark.delivery_id"
DEFAULT_AS_OF = "2025-12-31T15:00:00Z"
DEFAULT_DELIVERY_ID = "DELIVERY_20250101"


# -- parameters -----------------------------------------------------------------------
def run_as_of(spark: SparkSession) -> dt.datetime:
    """The run instant from ``waymark.as_of``, as an aware UTC datetime."""
    return TM.as_utc(dt.datetime.fromisoformat(spark.conf.get(AS_OF_KEY, DEFAULT_AS_OF)))


def chosen_delivery(spark: SparkSession) -> str:
    """The delivery id from ``waymark.delivery_id``; '' asks reports for all deliveries."""
    return spark.conf.get(DELIVERY_KEY, DEFAULT_DELIVERY_ID)


def _report_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    return RP.filter_delivery(IN.read_history(spark, tables_dir), chosen_delivery(spark) or None)


def _view(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ST.address_view(
        IN.read_participants(spark, tables_dir), IN.read_questionnaire(spark, tables_dir), run_as_of(spark)
    )


def _new_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    as_of = run_as_of(spark)
    return DL.new_addresses(
        _view(spark, tables_dir), IN.read_metadata(spark, tables_dir), TM.delivery_id_of(as_of), as_of
    )


def _raw_union(spark: SparkSession, tables_dir: str) -> DataFrame:
    participants = IN.read_participants(spark, tables_dir)
    as_of = run_as_of(spark)
    return ST.union_sources(
        QN.questionnaire_addresses(IN.read_questionnaire(spark, tables_dir), participants, as_of),
        PR.profile_addresses(participants, as_of),
    )


def _try_read(spark: SparkSession, tables_dir: str, name: str) -> DataFrame | None:
    try:
        df = IN.read_table(spark, tables_dir, name)
        df.schema  # resolve now: a missing table raises here
        return df
    except AnalysisException:
        return None


def _store(spark: SparkSession, tables_dir: str, tables=(S.METADATA_TABLE, S.HISTORY_TABLE, S.CURRENT_TABLE)):
    """A fresh ledger database under the shared folder that stands on the given ``tables``, read in place."""
    workspace = new_workspace(spark, "ledger")
    given = {name: df for name in tables if (df := _try_read(spark, tables_dir, name)) is not None}
    store = LedgerStore.open(spark, f"waymark_{uuid.uuid4().hex[:12]}", os.path.join(workspace, "tables"), given=given)
    store.create_tables()
    return store, workspace


# -- the address view and its parts -----------------------------------------------------
def address_view(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All eligible participants' cleaned, fingerprinted addresses."""
    return _view(spark, tables_dir)


def unpivot_questionnaire(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each questionnaire response as 25 slot rows with raw primary, backup and cross-street values."""
    return QN.unpivot_questionnaire(IN.read_questionnaire(spark, tables_dir))


def fallback_fields(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each slot's city, state, zip and country, taken from the backup question where the primary is NULL."""
    rows = QN.slot_addresses(IN.read_questionnaire(spark, tables_dir))
    return rows.select("Connect_ID", "address_nickname", "city", "state", "zip_code", "country")


def any_field_nonempty(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Whether each slot holds any value before cleaning."""
    return QN.any_field_nonempty(IN.read_questionnaire(spark, tables_dir))


def eligible_participants(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Participants rows that may give addresses: id present, verified, no destruction request."""
    return EL.eligible_participants(IN.read_participants(spark, tables_dir))


def questionnaire_eligible(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Eligible participants rows whose questionnaire is complete."""
    return EL.questionnaire_eligible(IN.read_participants(spark, tables_dir))


def join_eligible(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Slot rows paired with every questionnaire-eligible participants row of the same person."""
    return QN.join_eligible(IN.read_questionnaire(spark, tables_dir), IN.read_participants(spark, tables_dir))


def questionnaire_addresses(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Canonical raw address rows from the questionnaires of eligible, complete participants."""
    return QN.questionnaire_addresses(
        IN.read_questionnaire(spark, tables_dir), IN.read_participants(spark, tables_dir), run_as_of(spark)
    )


def _profile(extract):
    def job(spark: SparkSession, tables_dir: str) -> DataFrame:
        return extract(IN.read_participants(spark, tables_dir), run_as_of(spark))

    job.__name__ = extract.__name__
    job.__doc__ = extract.__doc__
    return job


current_physical = _profile(PR.current_physical)
current_mailing = _profile(PR.current_mailing)
current_alternative = _profile(PR.current_alternative)
history_physical = _profile(PR.history_physical)
history_mailing = _profile(PR.history_mailing)
history_alternative = _profile(PR.history_alternative)
profile_addresses = _profile(PR.profile_addresses)


def unnest_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per profile history element with its 0-based position and raw update text."""
    return PR.unnest_history(IN.read_participants(spark, tables_dir))


def cast_canonical(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every history element's update time read strictly as a UTC instant."""
    return PR.history_update_times(IN.read_participants(spark, tables_dir))


def union_sources(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Questionnaire and profile address rows together, raw."""
    return _raw_union(spark, tables_dir)


def standardize_addresses(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All raw address rows with the 11 fields trimmed and blanks made NULL."""
    return ST.standardize_addresses(_raw_union(spark, tables_dir))


def drop_empty_addresses(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cleaned address rows that still hold at least one address field."""
    return ST.drop_empty_addresses(ST.standardize_addresses(_raw_union(spark, tables_dir)))


def blank_to_null(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 15 current profile address columns cleaned, one row per participants row."""
    participants = IN.read_participants(spark, tables_dir)
    columns = [c for kind in SL.PROFILE_KINDS for c in kind.columns]
    return participants.select(
        connect_id_text(participants).alias("Connect_ID"), *[clean_value(c).alias(c) for c in columns]
    )


def address_fingerprint(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The fingerprint of every history ledger row, recomputed from its hash inputs."""
    history = IN.read_history(spark, tables_dir)
    return history.select(
        "delivery_id", "Connect_ID", "address_nickname", "historical_order",
        FP.address_fingerprint().alias("address_hash"),
    )


def run_timestamp(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The run time stamped on the view rows, with its row count: one instant per run."""
    return QA.run_time_check(_view(spark, tables_dir))


# -- finding new addresses --------------------------------------------------------------
def delivered_hashes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every fingerprint in the metadata ledger, once."""
    return DL.delivered_hashes(IN.read_metadata(spark, tables_dir))


def anti_join_delivered(spark: SparkSession, tables_dir: str) -> DataFrame:
    """View rows whose fingerprint is in no metadata row."""
    return DL.anti_join_delivered(_view(spark, tables_dir), IN.read_metadata(spark, tables_dir))


def stamp_delivery(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every view row stamped with the run's delivery id and time."""
    as_of = run_as_of(spark)
    return DL.stamp_delivery(_view(spark, tables_dir), TM.delivery_id_of(as_of), as_of)


def count_new_addresses(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many rows the next run would deliver; 0 means it stops."""
    return DL.count_rows(_new_rows(spark, tables_dir))


def pending_by_source(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Dry run: what the next run would deliver, by source and nickname. Writes nothing."""
    return QA.pending_by_source(_new_rows(spark, tables_dir))


def new_address_reasons(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Why each address of the next run would be sent, compared with earlier deliveries. Writes nothing."""
    return PE.new_address_reasons(_new_rows(spark, tables_dir), IN.read_history(spark, tables_dir))


def new_addresses(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Undelivered view rows made the current delivery; returns the stored rows."""
    store, _ = _store(spark, tables_dir, tables=())
    return RUN.find_new_addresses(
        store, IN.read_participants(spark, tables_dir), IN.read_questionnaire(spark, tables_dir),
        run_as_of(spark), metadata=IN.read_metadata(spark, tables_dir),
    )


def replace_current_delivery(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Replace the current delivery table with the new rows; returns it read back."""
    store, _ = _store(spark, tables_dir, tables=(S.CURRENT_TABLE,))
    return RUN.find_new_addresses(
        store, IN.read_participants(spark, tables_dir), IN.read_questionnaire(spark, tables_dir),
        run_as_of(spark), metadata=IN.read_metadata(spark, tables_dir),
    )


# -- ledgers ------------------------------------------------------------------------
def create_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ensure the three ledger tables exist and describe their columns."""
    store, _ = _store(spark, tables_dir)
    store.create_tables()
    return store.describe()


def conform_to_schema(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The current delivery shaped to the history ledger's columns and types."""
    target = IN.read_history(spark, tables_dir).schema
    return CF.conform_to_schema(IN.read_current(spark, tables_dir), target)


def append_metadata(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Append to the metadata ledger the current rows it lacks; returns the appended rows."""
    store, _ = _store(spark, tables_dir, tables=(S.METADATA_TABLE, S.CURRENT_TABLE))
    appended = store.append_missing(store.metadata_table, store.current())
    return appended.select(*store.metadata().columns)


def append_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Append to the history ledger the current rows it lacks; returns the appended rows."""
    store, _ = _store(spark, tables_dir, tables=(S.HISTORY_TABLE, S.CURRENT_TABLE))
    appended = store.append_missing(store.history_table, store.current())
    return appended.select(*store.history().columns)


def record_delivery(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Bring both ledgers up to date with the current delivery; returns what was appended."""
    store, _ = _store(spark, tables_dir)
    return RUN.record_delivery(store)


def delete_delivery(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Roll back one delivery; returns the metadata afterwards."""
    store, _ = _store(spark, tables_dir, tables=(S.METADATA_TABLE, S.HISTORY_TABLE))
    store.delete_delivery(chosen_delivery(spark))
    return store.metadata()


def rollback_and_redeliver(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Roll back the chosen delivery, then find new addresses again."""
    store, _ = _store(spark, tables_dir)
    return RUN.rollback_and_redeliver(
        store, IN.read_participants(spark, tables_dir), IN.read_questionnaire(spark, tables_dir),
        chosen_delivery(spark), run_as_of(spark),
    )


def run_delivery(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A full delivery run on the given ledgers; returns the delivered rows."""
    store, workspace = _store(spark, tables_dir)
    return RUN.run_delivery(
        store, IN.read_participants(spark, tables_dir), IN.read_questionnaire(spark, tables_dir),
        run_as_of(spark), os.path.join(workspace, "exports"), os.path.join(workspace, "reports"),
    )


def resume_delivery(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Finish a stopped run from the saved current delivery; returns the exported rows."""
    store, workspace = _store(spark, tables_dir)
    return RUN.resume_delivery(store, os.path.join(workspace, "exports"), os.path.join(workspace, "reports"))


def lasting_delivery(spark: SparkSession, tables_dir: str, location: str, as_of: dt.datetime | None = None) -> DataFrame:
    """One delivery on the lasting ledgers at ``location``, which start from those given; without ``as_of``, now."""
    new_workspace(spark, "delivery")  # sets up checkpoints
    ledgers = (S.METADATA_TABLE, S.HISTORY_TABLE, S.CURRENT_TABLE)
    given = {name: df for name in ledgers if (df := _try_read(spark, tables_dir, name)) is not None}
    return RUN.deliver(IN.read_participants(spark, tables_dir), IN.read_questionnaire(spark, tables_dir), location, as_of, given)


def scheduled_delivery(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Two scheduled deliveries, two weeks apart, on lasting ledgers that start from the given ones.

    The second run opens the ledgers anew from their folder, as a later program does.
    """
    location = new_workspace(spark, "deliveries")
    days = (dt.timedelta(), dt.timedelta(days=14))
    return RUN.union_all([lasting_delivery(spark, tables_dir, location, run_as_of(spark) + later) for later in days])


def repair_ledgers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Restore rows that only one ledger holds; returns them, and those whose address text is lost."""
    store, _ = _store(spark, tables_dir)
    return UP.repair_ledgers(
        store, IN.read_participants(spark, tables_dir), IN.read_questionnaire(spark, tables_dir), run_as_of(spark)
    )


def purge_destroyed_participants(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Erase people who asked for their data to be destroyed; returns what each table and delivery lost."""
    store, _ = _store(spark, tables_dir)
    return UP.purge_destroyed_participants(store, IN.read_participants(spark, tables_dir))


# -- exports --------------------------------------------------------------------------
def export_csv(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Export one delivery as CSV for the geocoder; returns the files read back."""
    root = os.path.join(new_workspace(spark, "export"), "exports")
    folder = CSV.export_csv(IN.read_history(spark, tables_dir), chosen_delivery(spark), root)
    return CSV.read_csv(spark, folder)


def export_review_extract(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the sorted review extract of one delivery; returns it read back in file order."""
    folder = os.path.join(new_workspace(spark, "review"), TM.export_folder_of(chosen_delivery(spark)))
    CSV.export_review_extract(IN.read_history(spark, tables_dir), chosen_delivery(spark), folder)
    return CSV.read_in_file_order(spark, folder, CSV.review_schema())


def strip_timezone(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The current delivery with zone-free UTC wall-clock timestamps."""
    return TM.strip_timezone(IN.read_current(spark, tables_dir).select(*S.DELIVERY_COLUMNS))


def order_export(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The current delivery ordered by person, nickname and history position, NULLs last."""
    current = IN.read_current(spark, tables_dir).select(*S.DELIVERY_COLUMNS)
    return current.orderBy(*[F.col(c).asc_nulls_last() for c in CSV.REVIEW_ORDER])


# -- places -----------------------------------------------------------------------------
def distinct_addresses(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each delivered address once, to geocode; also writes a table that links fingerprints to them."""
    history = IN.read_history(spark, tables_dir)
    PL.places_of_fingerprints(history).write.parquet(os.path.join(new_workspace(spark, "places"), "places_of_fingerprints"))
    return PL.distinct_addresses(history)


def shared_home_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """People grouped by the delivered home addresses they share, directly or through others."""
    new_workspace(spark, "homes")  # sets up checkpoints
    return PL.shared_home_groups(IN.read_history(spark, tables_dir))


def misspelled_addresses(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pairs of delivered addresses in one zip code that are probably one, spelled in two ways."""
    new_workspace(spark, "places")  # sets up checkpoints
    return PL.misspelled_addresses(IN.read_history(spark, tables_dir))


def address_at_delivery(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The physical profile address each delivered person had at each delivery."""
    return PE.address_at_delivery(IN.read_history(spark, tables_dir), IN.read_participants(spark, tables_dir), run_as_of(spark))


# -- reports --------------------------------------------------------------------------
def filter_delivery(spark: SparkSession, tables_dir: str) -> DataFrame:
    """History ledger rows of the chosen delivery (all rows for '')."""
    return _report_rows(spark, tables_dir)


def summary_statistics(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All summary reports of the chosen delivery as one long table."""
    return RP.summary_statistics(IN.read_history(spark, tables_dir), chosen_delivery(spark) or None)


def summary_overview(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows, people and rows per person of the chosen delivery."""
    return RP.summary_overview(_report_rows(spark, tables_dir))


def summary_by_nickname(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows and shares per nickname of the chosen delivery, largest first."""
    return RP.summary_by_nickname(_report_rows(spark, tables_dir))


def summary_by_source(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows and shares per source of the chosen delivery, largest first."""
    return RP.summary_by_source(_report_rows(spark, tables_dir))


def summary_distribution(spark: SparkSession, tables_dir: str) -> DataFrame:
    """People per number of rows in the chosen delivery, ascending."""
    return RP.summary_distribution(_report_rows(spark, tables_dir))


def completeness_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Filled values of each address field in the chosen delivery, in one row."""
    return RP.completeness_counts(_report_rows(spark, tables_dir))


def field_completeness(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Filled count and share of each address field in the chosen delivery."""
    return RP.field_completeness(_report_rows(spark, tables_dir))


def percent_of_total(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each delivery's share of all metadata rows."""
    return RP.delivery_shares(IN.read_metadata(spark, tables_dir))


def order_by_frequency(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Nicknames over all deliveries, most frequent first."""
    history = IN.read_history(spark, tables_dir)
    return RP.summary_by_nickname(history).select("address_nickname", "count")


def order_histogram(spark: SparkSession, tables_dir: str) -> DataFrame:
    """People per number of rows over all deliveries, ascending."""
    return RP.summary_distribution(IN.read_history(spark, tables_dir))


def address_format_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How delivered zip codes and states are written, per delivery."""
    return RP.address_format_report(IN.read_history(spark, tables_dir))


def delivery_lag(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Days from a profile update to its delivery, per delivery."""
    return RP.delivery_lag(IN.read_history(spark, tables_dir))


def per_delivery_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows, people, rows per person and run times of every delivery."""
    return RP.per_delivery_summary(IN.read_history(spark, tables_dir))


def approx_participants_per_delivery(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct people per delivery, estimated."""
    return RP.approx_participants_per_delivery(IN.read_history(spark, tables_dir))


def approx_address_count_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Median, 90th and 99th percentile of rows per person, estimated."""
    return RP.approx_address_count_quantiles(IN.read_history(spark, tables_dir))


# -- checks and coverage ----------------------------------------------------------------
def orphan_responses(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Questionnaire ids with no participants row, and their responses."""
    return QA.orphan_responses(IN.read_questionnaire(spark, tables_dir), IN.read_participants(spark, tables_dir))


def input_quality_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Counts of each input problem that drops, multiplies or breaks address rows."""
    return QA.input_quality_report(IN.read_participants(spark, tables_dir), IN.read_questionnaire(spark, tables_dir))


def repeated_participants(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ids on several participants rows, and whether the rows are identical."""
    return QA.repeated_participants(IN.read_participants(spark, tables_dir))


def history_time_order_breaks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """History elements updated earlier than an element before them."""
    return QA.history_time_order_breaks(IN.read_participants(spark, tables_dir))


def repeated_metadata_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Metadata rows recorded more than once."""
    return QA.repeated_metadata_rows(IN.read_metadata(spark, tables_dir))


def ledger_reconciliation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per delivery, rows in one ledger without a partner in the other."""
    return QA.ledger_reconciliation(IN.read_metadata(spark, tables_dir), IN.read_history(spark, tables_dir))


def delivered_now_ineligible(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Delivered rows of people who are not eligible today."""
    return QA.delivered_now_ineligible(IN.read_metadata(spark, tables_dir), IN.read_participants(spark, tables_dir))


def superseded_ledger_hashes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Delivered fingerprints that today's view no longer yields."""
    return QA.superseded_ledger_hashes(IN.read_metadata(spark, tables_dir), _view(spark, tables_dir))


def eligible_without_address(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Eligible people with no usable address."""
    return QA.eligible_without_address(IN.read_participants(spark, tables_dir), _view(spark, tables_dir))


def eligible_coverage(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row: eligible people, people with addresses, delivered, new rows, people waiting."""
    return QA.eligible_coverage(
        IN.read_participants(spark, tables_dir), _view(spark, tables_dir), IN.read_metadata(spark, tables_dir)
    )


def fingerprint_collisions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fingerprints shared by different hash inputs."""
    return QA.fingerprint_collisions(_view(spark, tables_dir))


def address_changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How each eligible person's physical profile address changed across their history."""
    return QA.address_changes(IN.read_participants(spark, tables_dir))


def delivery_reach(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per delivery, people delivered for the first time and returning people."""
    return QA.delivery_reach(IN.read_metadata(spark, tables_dir))


def delivery_id_from_date(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Recorded delivery ids checked against the ids their run times imply."""
    return QA.delivery_id_check(IN.read_metadata(spark, tables_dir))


# -- streams --------------------------------------------------------------------------
def _stream_source(tables_dir: str, name: str) -> str:
    # A file stream reads a folder or a pattern; the pattern also matches a single file.
    return IN.table_path(tables_dir, name) + "*"


def stream_new_addresses(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stream the raw inputs to the end, delivering as they arrive; returns the delivered rows."""
    store, workspace = _store(spark, tables_dir, tables=(S.METADATA_TABLE,))
    output = os.path.join(workspace, "stream_output")
    query = STREAM.start_new_address_stream(
        spark,
        _stream_source(tables_dir, S.PARTICIPANTS),
        _stream_source(tables_dir, S.QUESTIONNAIRE),
        store,
        TM.delivery_id_of(run_as_of(spark)),
        checkpoint=os.path.join(workspace, "stream_checkpoint"),
        output=output,
        snapshot_table=store.name("delivered_snapshot"),
    )
    query.awaitTermination()
    return STREAM.streamed_rows(spark, output)


def stream_ledger_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stream the history ledger to the end; returns the running counts."""
    workspace = new_workspace(spark, "summary-stream")
    output = os.path.join(workspace, "partials")
    query = SUMMARY.start_ledger_summary_stream(
        spark, _stream_source(tables_dir, S.HISTORY_TABLE), os.path.join(workspace, "checkpoint"), output
    )
    query.awaitTermination()
    return SUMMARY.ledger_summary(spark, output)

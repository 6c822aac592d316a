"""Checks on the inputs and the ledgers, and coverage reports.

These answer the questions a data team asks before and after a run: which rows
will be dropped or multiplied, which ledger rows disagree, who is still waiting.
"""

from __future__ import annotations


from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from waymark import slots as SL
from waymark.functions.fingerprint import address_fingerprint
from waymark.functions.ids import connect_id_text
from waymark.functions.time import delivery_id_for, parse_utc_sql, try_parse_utc, try_parse_utc_sql, utc_date_text
from waymark.operators.eligibility import eligible_ids, eligible_participants, eligible_rows
from waymark.functions.sql_text import ident
from waymark.functions.text import blank_to_null_sql
from waymark.schema import HASH_INPUTS, METADATA_COLUMNS
from waymark.operators.reports import percent_of_total


def participant_ids(participants: DataFrame) -> DataFrame:
    """Distinct non-NULL participants ids as text."""
    return (
        participants.select(connect_id_text(participants).alias("Connect_ID"))
        .where(F.col("Connect_ID").isNotNull())
        .distinct()
    )


def orphan_responses(questionnaire: DataFrame, participants: DataFrame) -> DataFrame:
    """Questionnaire ids matching no participants row, with their number of responses."""
    responses = (
        questionnaire.select(connect_id_text(questionnaire).alias("Connect_ID"))
        .where(F.col("Connect_ID").isNotNull())
        .groupBy("Connect_ID")
        .agg(F.count(F.lit(1)).alias("responses"))
    )
    return responses.join(participant_ids(participants), "Connect_ID", "left_anti")


def repeated_participants(participants: DataFrame) -> DataFrame:
    """Ids on two or more participants rows; ``identical`` when all their rows are equal.

    All rows of a person are equal exactly when the smallest and the largest are, and
    those two are found map-side first, so no person's rows meet in one task.
    """
    row = F.struct(*[F.col(ident(c)) for c in participants.columns])
    return (
        participants.select(connect_id_text(participants).alias("Connect_ID"), row.alias("_row"))
        .where(F.col("Connect_ID").isNotNull())
        .groupBy("Connect_ID")
        .agg(F.count(F.lit(1)).alias("rows"), F.min("_row").alias("_least"), F.max("_row").alias("_most"))
        .where(F.col("rows") >= 2)
        .select("Connect_ID", "rows", F.col("_least").eqNullSafe(F.col("_most")).alias("identical"))
    )


def _timed_elements_sql() -> str:
    """A row's history elements that have an update time, as (position, time), in order.

    Text that is no time fails the job; the input report counts such text beforehand.
    """
    time = parse_utc_sql(f"e.{ident(SL.HISTORY_TIME_FIELD)}")
    return (
        f"filter(transform(coalesce({ident(SL.HISTORY_COLUMN)}, array()), "
        f"(e, i) -> named_struct('position', CAST(i + 1 AS BIGINT), 'time', {time})), x -> x.time IS NOT NULL)"
    )


def _order_breaks_sql(timed: str) -> str:
    """Elements updated earlier than the nearest earlier element with a time.

    For an element with a time, that nearest earlier element is the previous entry of
    the timed elements, so pairing each timed element with the one before it finds
    every break in one pass, inside the row's own array, with no shuffle.
    """
    pairs = f"greatest(size({timed}) - 1, 0)"
    return (
        f"filter(zip_with(slice({timed}, 2, {pairs}), slice({timed}, 1, {pairs}), "
        "(later, earlier) -> named_struct('historical_order', later.position, "
        "'ts_user_profile_updated', later.time, 'previous_updated', earlier.time)), "
        "b -> b.ts_user_profile_updated < b.previous_updated)"
    )


def _time_order_break_count_sql() -> str:
    """SQL text counting a row's order breaks in one pass over its history array."""
    time = try_parse_utc_sql(f"e.{ident(SL.HISTORY_TIME_FIELD)}")
    return (
        f"aggregate(coalesce({ident(SL.HISTORY_COLUMN)}, array()), "
        "named_struct('last', CAST(NULL AS TIMESTAMP), 'breaks', 0L), "
        f"(acc, e) -> named_struct('last', coalesce({time}, acc.last), "
        f"'breaks', acc.breaks + CASE WHEN {time} < acc.last THEN 1L ELSE 0L END), "
        "acc -> acc.breaks)"
    )


def history_time_order_breaks(participants: DataFrame) -> DataFrame:
    """History elements whose update time is earlier than that of an element before them."""
    rows = participants.select(
        connect_id_text(participants).alias("Connect_ID"), F.expr(_timed_elements_sql()).alias("_timed")
    ).where(F.col("Connect_ID").isNotNull())
    return rows.select("Connect_ID", F.expr(f"inline({_order_breaks_sql('_timed')})"))


def input_quality_report(participants: DataFrame, questionnaire: DataFrame) -> DataFrame:
    """Counts of each input problem that drops, multiplies or breaks address rows.

    Eight checks, always all present: participants_null_id, participants_extra_rows,
    questionnaire_null_id, questionnaire_extra_rows, questionnaire_orphan_rows,
    history_null_time, history_bad_time, history_out_of_order.
    """
    pid = connect_id_text(participants)
    history = F.col(SL.HISTORY_COLUMN)
    # The size of a missing array depends on the session's ANSI mode, that of an empty one doesn't.
    texts = F.coalesce(history[SL.HISTORY_TIME_FIELD], F.array().cast("array<string>"))
    p = participants.select(
        pid.alias("Connect_ID"),
        F.size(F.filter(texts, lambda t: t.isNull())).alias("null_time"),
        F.size(F.filter(texts, lambda t: t.isNotNull() & try_parse_utc(t).isNull())).alias("bad_time"),
        F.when(pid.isNotNull(), F.expr(_time_order_break_count_sql())).otherwise(F.lit(0)).alias("out_of_order"),
    ).agg(
        F.count(F.when(F.col("Connect_ID").isNull(), 1)).alias("participants_null_id"),
        (F.count("Connect_ID") - F.count_distinct("Connect_ID")).alias("participants_extra_rows"),
        F.sum("null_time").alias("history_null_time"),
        F.sum("bad_time").alias("history_bad_time"),
        F.sum("out_of_order").alias("history_out_of_order"),
    )
    qid = connect_id_text(questionnaire)
    q = questionnaire.select(qid.alias("Connect_ID")).agg(
        F.count(F.when(F.col("Connect_ID").isNull(), 1)).alias("questionnaire_null_id"),
        (F.count("Connect_ID") - F.count_distinct("Connect_ID")).alias("questionnaire_extra_rows"),
    )
    orphans = orphan_responses(questionnaire, participants).agg(
        F.coalesce(F.sum("responses"), F.lit(0)).alias("questionnaire_orphan_rows")
    )

    def long(df: DataFrame) -> DataFrame:
        return df.select(F.inline(F.array(*[
            F.struct(F.lit(c).alias("check_name"), F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias("count"))
            for c in df.columns
        ])))

    ordered = ("participants_null_id", "participants_extra_rows", "questionnaire_null_id",
               "questionnaire_extra_rows", "questionnaire_orphan_rows", "history_null_time",
               "history_bad_time", "history_out_of_order")
    report = long(p).unionByName(long(q)).unionByName(long(orphans))
    position = F.array_position(F.array(*[F.lit(c) for c in ordered]), F.col("check_name"))
    return report.orderBy(position)


def repeated_metadata_rows(metadata: DataFrame) -> DataFrame:
    """Metadata rows recorded more than once (all 10 columns equal), with their copies."""
    return (
        metadata.groupBy(*METADATA_COLUMNS)
        .agg(F.count(F.lit(1)).alias("copies"))
        .where(F.col("copies") >= 2)
    )


def ledger_reconciliation(metadata: DataFrame, history: DataFrame) -> DataFrame:
    """Per delivery, rows recorded in one ledger but not the other, matched by hash.

    History hashes are recomputed from the 15 hash inputs. Each side is counted per
    (delivery, hash) before the join, so repeated rows do not grow the shuffle.
    """
    m = metadata.groupBy("delivery_id", "address_hash").agg(F.count(F.lit(1)).alias("m"))
    h = (
        history.select("delivery_id", address_fingerprint().alias("address_hash"))
        .groupBy("delivery_id", "address_hash")
        .agg(F.count(F.lit(1)).alias("h"))
    )
    both = m.join(h, ["delivery_id", "address_hash"], "full_outer").select(
        "delivery_id", F.coalesce("m", F.lit(0)).alias("m"), F.coalesce("h", F.lit(0)).alias("h")
    )
    return both.groupBy("delivery_id").agg(
        F.sum("m").cast("bigint").alias("metadata_rows"),
        F.sum("h").cast("bigint").alias("history_rows"),
        F.sum(F.greatest(F.col("m") - F.col("h"), F.lit(0))).cast("bigint").alias("metadata_only"),
        F.sum(F.greatest(F.col("h") - F.col("m"), F.lit(0))).cast("bigint").alias("history_only"),
    )


def delivered_now_ineligible(metadata: DataFrame, participants: DataFrame) -> DataFrame:
    """Delivered rows of people who are not eligible today, or no longer in participants."""
    eligible = eligible_participants(participants).select("Connect_ID")
    return metadata.join(eligible, "Connect_ID", "left_anti").select(*metadata.columns)


def superseded_ledger_hashes(metadata: DataFrame, view: DataFrame) -> DataFrame:
    """Delivered (person, nickname, hash) triples that today's address view no longer yields."""
    triples = metadata.groupBy("Connect_ID", "address_nickname", "address_hash").agg(
        F.max("delivery_id").alias("last_delivery_id")
    )
    current_hashes = view.select("address_hash").distinct()
    return triples.join(current_hashes, "address_hash", "left_anti").select(
        "Connect_ID", "address_nickname", "address_hash", "last_delivery_id"
    )


def eligible_without_address(participants: DataFrame, view: DataFrame) -> DataFrame:
    """Eligible people with no usable address in either source."""
    with_address = view.select("Connect_ID").distinct()
    return eligible_ids(participants).join(with_address, "Connect_ID", "left_anti")


def eligible_coverage(participants: DataFrame, view: DataFrame, metadata: DataFrame) -> DataFrame:
    """One row: eligible people, people with addresses, delivered, new rows, people waiting.

    The view is worked out once. Its rows are counted per person and fingerprint before they
    meet the delivered fingerprints, and per person before they meet the eligible people.
    """
    counted = view.groupBy("Connect_ID", "address_hash").agg(F.count(F.lit(1)).alias("rows"))
    known = metadata.where("address_hash IS NOT NULL").select("address_hash").distinct().withColumn("known", F.lit(True))
    new_rows = F.sum(F.when(F.col("known").isNull(), F.col("rows")).otherwise(0)).alias("new_rows")
    with_addresses = counted.join(known, "address_hash", "left").groupBy("Connect_ID").agg(new_rows)
    delivered = metadata.select("Connect_ID").distinct().withColumn("delivered", F.lit(True))
    people = eligible_ids(participants).join(with_addresses, "Connect_ID", "left").join(delivered, "Connect_ID", "left")
    return people.agg(
        F.count(F.lit(1)).alias("eligible_people"),
        F.count("new_rows").alias("people_with_addresses"),
        F.count("delivered").alias("people_delivered"),
        F.coalesce(F.sum("new_rows"), F.lit(0)).cast("bigint").alias("new_rows"),
        F.count_if(F.col("new_rows") > 0).alias("people_waiting"),
    )


def pending_by_source(new_rows: DataFrame) -> DataFrame:
    """Dry run: rows the next run would deliver per (source, nickname), with shares."""
    grouped = new_rows.groupBy("address_source", "address_nickname").agg(F.count(F.lit(1)).alias("count"))
    return grouped.select("address_source", "address_nickname", "count", percent_of_total().alias("percentage"))


def fingerprint_collisions(view: DataFrame) -> DataFrame:
    """Fingerprints shared by different hash inputs (possible since inputs have no separator)."""
    variants = view.groupBy("address_hash", *HASH_INPUTS).agg(F.count(F.lit(1)).alias("_n"))
    return (
        variants.groupBy("address_hash")
        .agg(F.count(F.lit(1)).alias("variants"), F.sum("_n").cast("bigint").alias("rows"))
        .where(F.col("variants") > 1)
    )


def delivery_id_check(metadata: DataFrame) -> DataFrame:
    """Each recorded (delivery_id, delivery_date) with the id and folder its run time implies."""
    pairs = metadata.select("delivery_id", "delivery_date").distinct()
    return pairs.select(
        "delivery_id",
        "delivery_date",
        delivery_id_for("delivery_date").alias("derived_id"),
        utc_date_text("delivery_date").alias("folder"),
        (delivery_id_for("delivery_date") == F.col("delivery_id")).alias("matches"),
    )


def run_time_check(view: DataFrame) -> DataFrame:
    """Distinct run times stamped on the view rows, with their row counts."""
    return view.groupBy("ts_address_delivered").agg(F.count(F.lit(1)).alias("n"))


def address_changes(participants: DataFrame, kind: SL.ProfileKind = SL.PROFILE_KINDS[0]) -> DataFrame:
    """Per eligible participants row, how its profile address of one kind changed over time.

    ``history_elements`` counts the history array; ``distinct_addresses`` counts the
    distinct cleaned addresses among the current one and every element's;
    ``changes`` counts how often the cleaned text differs from one history element with
    an address to the next such element, whatever blank ones lie between. Everything is computed inside the row's own arrays, so it
    needs no shuffle. Repeated participants rows repeat their rows.
    """
    fields = ", ".join(blank_to_null_sql(f"x.{ident(c)}") for c in kind.columns)
    current = "struct(" + ", ".join(blank_to_null_sql(ident(c)) for c in kind.columns) + ")"
    history = f"transform(coalesce({ident(SL.HISTORY_COLUMN)}, array()), x -> struct({fields}))"
    filled = "a -> coalesce(" + ", ".join(f"a.col{i + 1}" for i in range(len(kind.columns))) + ") IS NOT NULL"
    pairs = "greatest(size(_addresses) - 1, 0)"
    changes = (
        f"size(filter(zip_with(slice(_addresses, 2, {pairs}), slice(_addresses, 1, {pairs}), "
        f"(later, earlier) -> NOT (later <=> earlier)), changed -> changed))"
    )
    rows = eligible_rows(participants).select(
        "Connect_ID",
        F.greatest(F.size(SL.HISTORY_COLUMN), F.lit(0)).cast("bigint").alias("history_elements"),
        F.expr(current).alias("_current"),
        F.expr(f"filter({history}, {filled})").alias("_addresses"),
    )
    return rows.select(
        "Connect_ID",
        "history_elements",
        F.expr(f"size(array_distinct(filter(concat(array(_current), _addresses), {filled})))")
        .cast("bigint").alias("distinct_addresses"),
        F.expr(changes).cast("bigint").alias("changes"),
    )


def delivery_reach(metadata: DataFrame) -> DataFrame:
    """Per delivery, people delivered for the first time and people with an earlier delivery.

    A person's first delivery is their smallest delivery id (ids carry the date as
    yyyyMMdd, so text order is time order). Person and delivery pairs are made
    distinct map-side first, so a person recorded many times is one row per delivery.
    """
    pairs = metadata.select("Connect_ID", "delivery_id").distinct()
    first = pairs.groupBy("Connect_ID").agg(F.min("delivery_id").alias("_first"))
    marked = pairs.join(first, "Connect_ID")
    return marked.groupBy("delivery_id").agg(
        F.count(F.lit(1)).alias("people"),
        F.count(F.when(F.col("delivery_id") == F.col("_first"), 1)).alias("first_time"),
        F.count(F.when(F.col("delivery_id") != F.col("_first"), 1)).alias("returning"),
    )

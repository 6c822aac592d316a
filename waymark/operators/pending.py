"""Why addresses are about to be delivered, and which address applied when they were."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from waymark.functions.normal_form import same_fields_key, same_spelling_key
from waymark.operators.eligibility import eligible_ids
from waymark.operators.profile import current_physical, history_physical
from waymark.operators.standardize import drop_empty_addresses, standardize_addresses

SLOT = ("Connect_ID", "address_nickname")
PROFILE_FIELDS = ("address_line_1", "address_line_2", "city", "state", "zip_code")


def new_address_reasons(new_rows: DataFrame, history: DataFrame) -> DataFrame:
    """What each new row has in common with earlier deliveries of the same person and nickname.

    ``reason`` is the first that applies: ``first`` (none were delivered), ``unrecorded`` (the
    same fields were), ``respelled`` (the same but for case and white space) or ``changed``.
    ``last_delivery_id`` is the latest delivery that gives the reason. The earlier rows are
    summed up by slot, spelling and fields before they meet the new ones, so no two rows pair up.
    """
    keyed = history.select(*SLOT, "delivery_id", same_fields_key().alias("same"), same_spelling_key().alias("alike"))
    latest = F.max("delivery_id")
    rows = new_rows.select(
        *SLOT, "historical_order", "address_hash", same_fields_key().alias("same"), same_spelling_key().alias("alike")
    )
    rows = (
        rows.join(keyed.groupBy(*SLOT).agg(latest.alias("in_slot"), F.lit(True).alias("known")), [*SLOT], "left")
        .join(keyed.groupBy(*SLOT, "alike").agg(latest.alias("with_alike"), F.lit(True).alias("is_alike")), [*SLOT, "alike"], "left")
        .join(keyed.groupBy(*SLOT, "same").agg(latest.alias("with_same"), F.lit(True).alias("is_same")), [*SLOT, "same"], "left")
    )
    pick = lambda same, alike, slot, none: F.when(F.col("is_same"), same).when(F.col("is_alike"), alike).when(F.col("known"), slot).otherwise(none)
    return rows.select(
        *SLOT,
        "historical_order",
        "address_hash",
        pick(F.lit("unrecorded"), F.lit("respelled"), F.lit("changed"), F.lit("first")).alias("reason"),
        pick(F.col("with_same"), F.col("with_alike"), F.col("in_slot"), F.lit(None)).alias("last_delivery_id"),
    )


def address_at_delivery(history: DataFrame, participants: DataFrame, as_of: dt.datetime) -> DataFrame:
    """The physical profile address each delivered, eligible person had when each delivery was made.

    It is the one updated last before or at the delivery. Someone whose history has no dated
    address gets the current one, with position 0. A person's updates and deliveries are put in
    the order of time once, and each delivery takes what came last, so no pairs are made.
    """
    clean = lambda rows: drop_empty_addresses(standardize_addresses(rows))
    fields = F.struct(*PROFILE_FIELDS).alias("fields")
    updates = clean(history_physical(participants, as_of)).where("ts_user_profile_updated IS NOT NULL").select(
        "Connect_ID", F.col("ts_user_profile_updated").alias("time"), F.col("historical_order").alias("position"), fields
    ).distinct()
    current = clean(current_physical(participants, as_of)).groupBy("Connect_ID").agg(F.max(fields).alias("now"))
    deliveries = history.groupBy("delivery_id", "Connect_ID").agg(F.max("delivery_date").alias("delivered_at"))
    deliveries = deliveries.join(eligible_ids(participants), "Connect_ID", "left_semi")
    events = deliveries.select("Connect_ID", F.col("delivered_at").alias("time"), "delivery_id", F.lit(True).alias("delivered")).unionByName(
        updates.withColumn("delivered", F.lit(False)), allowMissingColumns=True
    )
    person = Window.partitionBy("Connect_ID")
    # Updates made at the very time of a delivery come before it; of equal times the larger position and text win.
    order = person.orderBy("time", "delivered", "position", "fields").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    update = F.when(~F.col("delivered"), F.struct("time", "position", "fields"))
    dated = events.select("*", F.last(update, ignorenulls=True).over(order).alias("found"), F.bool_or(~F.col("delivered")).over(person).alias("has_updates"))
    rows = dated.where("delivered").join(current, "Connect_ID", "left")
    fallback = ~F.col("has_updates") & F.col("now").isNotNull()
    return rows.select(
        "delivery_id",
        "Connect_ID",
        F.col("time").alias("delivered_at"),
        F.col("found.time").alias("ts_user_profile_updated"),
        F.when(fallback, F.lit(0)).otherwise(F.col("found.position")).cast("bigint").alias("historical_order"),
        *[F.when(fallback, F.col(f"now.{f}")).otherwise(F.col(f"found.fields.{f}")).alias(f) for f in PROFILE_FIELDS],
    )

"""Delivered addresses as places: each one once, who shares a home, and which are probably misspelled."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from waymark.functions.fingerprint import address_fingerprint
from waymark.functions.normal_form import PLACE_COLUMNS, exact_key, joined_text, normal_text, place
from waymark.functions.text import any_not_null
from waymark.operators.groups import connected_groups

MOST_EDITS = 2


def distinct_addresses(history: DataFrame) -> DataFrame:
    """Each place that the history ledger holds, with its rows, its people and its first delivery.

    Geocoding these instead of the ledger's rows asks for each place once. Rows without any
    value belong to no place.
    """
    rows = history.select("Connect_ID", "delivery_id", *place()).where(any_not_null(PLACE_COLUMNS))
    return rows.groupBy(*PLACE_COLUMNS).agg(
        F.count(F.lit(1)).alias("delivered_rows"),
        F.count_distinct("Connect_ID").alias("participants"),
        F.min("delivery_id").alias("first_delivery_id"),
    )


def places_of_fingerprints(history: DataFrame) -> DataFrame:
    """The place of every delivered fingerprint, to bring a place's coordinates back to the rows."""
    rows = history.select(address_fingerprint().alias("address_hash"), *place())
    return rows.where(any_not_null(PLACE_COLUMNS)).distinct()


def shared_home_groups(history: DataFrame) -> DataFrame:
    """People grouped by the homes they share, directly or through others.

    A home is a physical profile address or a home address of the questionnaire that names a
    street and a city or zip code. Each person is linked only to the first one of each home,
    so a home that very many people gave costs one link for each of them.
    """
    is_home = (F.col("address_nickname") == "user_profile_physical_address") | F.col("address_nickname").startswith("home_address_")
    line, number, name = map(normal_text, ("address_line_1", "street_num", "street_name"))
    located = (line.isNotNull() | (number.isNotNull() & name.isNotNull())) & (
        normal_text("city").isNotNull() | normal_text("zip_code").isNotNull()
    )
    rows = history.where(is_home & located).select("Connect_ID", *place())
    homes = rows.select("Connect_ID", exact_key([*map(F.col, ("street", "unit", "city", "state")), F.substring("zip_code", 1, 5)]).alias("home"))
    homes = homes.distinct().checkpoint()
    first = homes.groupBy("home").agg(F.min("Connect_ID").alias("first"), F.count(F.lit(1)).alias("people"))
    shared = first.where("people > 1").checkpoint()
    links = homes.join(shared, "home").select(F.col("Connect_ID").alias("a"), F.col("first").alias("b"))
    groups = connected_groups(links).withColumnRenamed("node", "Connect_ID").checkpoint()
    in_group = groups.groupBy("group_id").agg(F.count(F.lit(1)).alias("group_people"))
    of_group = shared.join(groups, F.col("first") == F.col("Connect_ID")).groupBy("group_id").agg(F.count(F.lit(1)).alias("shared_homes"))
    return (
        homes.select("Connect_ID").distinct()
        .join(groups.join(in_group.join(of_group, "group_id"), "group_id"), "Connect_ID", "left")
        .select(
            "Connect_ID",
            F.coalesce("group_id", "Connect_ID").alias("group_id"),
            F.coalesce("group_people", F.lit(1)).cast("bigint").alias("group_people"),
            F.coalesce("shared_homes", F.lit(0)).cast("bigint").alias("shared_homes"),
        )
    )


def misspelled_addresses(history: DataFrame) -> DataFrame:
    """Pairs of addresses in one zip code that are one or two edits apart, house numbers being equal.

    Cut in three, an address has at least one part that two edits leave as it was. So only addresses that share such a part are compared, within one zip
    code and with the same words that hold a digit. Addresses that are alone with those are left out before they are cut.
    """
    rows = history.select(*place()).where("street IS NOT NULL AND zip_code IS NOT NULL").select(
        F.substring("zip_code", 1, 5).alias("zip"), joined_text(*map(F.col, ("street", "unit", "city", "state"))).alias("address")
    )
    counted = rows.groupBy("zip", "address").agg(F.count(F.lit(1)).alias("rows")).checkpoint()
    numbers = F.array_join(F.filter(F.split("address", " "), lambda word: word.rlike("[0-9]")), " ")
    own = counted.select("zip", "address", "rows", numbers.alias("numbers"), F.length("address").alias("size"))
    # Sizes are estimated from the files, which hold far less than the rows made here. The hints keep those from being broadcast.
    several = own.groupBy("zip", "numbers").agg(F.count(F.lit(1)).alias("addresses")).where("addresses > 1")
    own = own.join(several.hint("merge"), ["zip", "numbers"], "left_semi").checkpoint()
    parts = MOST_EDITS + 1
    starts = f"CAST(floor(part * base / {parts}) AS INT)"
    ends = f"CAST(floor((part + 1) * base / {parts}) AS INT)"
    every_part = F.explode(F.sequence(F.lit(0), F.lit(parts - 1)))
    shorter = own.withColumn("part", every_part).withColumn("base", F.col("size")).selectExpr(
        "zip", "numbers", "base", "part", f"substring(address, {starts} + 1, {ends} - {starts}) AS piece", "address AS other", "rows AS other_rows"
    )
    # Some equal part has at most as many edits before it as there are parts there, and the rest after it.
    # That bounds how far it can have moved.
    added, left = F.col("size") - F.col("base"), F.lit(MOST_EDITS) - F.col("part")
    longer = (
        own.withColumn("part", every_part)
        .withColumn("base", F.explode(F.sequence(F.greatest(F.col("size") - MOST_EDITS, F.lit(1)), F.col("size"))))
        .withColumn("moved", F.explode(F.sequence(F.greatest(-F.col("part"), added - left), F.least("part", added + left))))
        .where(f"{starts} + moved >= 0 AND {ends} + moved <= size")
        .selectExpr("zip", "numbers", "base", "part", f"substring(address, {starts} + moved + 1, {ends} - {starts}) AS piece", "address", "rows", "size")
    )
    pairs = longer.join(shorter.hint("merge"), ["zip", "numbers", "base", "part", "piece"]).where("base < size OR address > other")
    pairs = pairs.withColumn("edits", F.levenshtein("address", "other", MOST_EDITS).cast("bigint")).where("edits > 0").dropDuplicates(
        ["zip", "address", "other"]
    )
    first = F.col("address") < F.col("other")
    return pairs.select(
        "zip",
        F.least("address", "other").alias("address_a"),
        F.greatest("address", "other").alias("address_b"),
        "edits",
        F.when(first, F.col("rows")).otherwise(F.col("other_rows")).alias("rows_a"),
        F.when(first, F.col("other_rows")).otherwise(F.col("rows")).alias("rows_b"),
    )

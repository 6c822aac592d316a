"""Summary reports over the history ledger, for one delivery or for all of them.

Every report first narrows the ledger to one delivery (a partition filter), then
aggregates with partial, map-side aggregation, so only small grouped results are
shuffled. Shares of a total use a window over an already grouped result, which
has one row per label and so stays small whatever the data size.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from waymark.schema import ADDRESS_FIELDS, COMPLETENESS_ORDER

ALL_DELIVERIES = "All deliveries"


def filter_delivery(history: DataFrame, delivery_id: str | None = None) -> DataFrame:
    """Rows of one delivery id (exact match); ``None`` or '' keeps every delivery."""
    if delivery_id is None or delivery_id == "":
        return history
    return history.where(F.col("delivery_id") == F.lit(delivery_id))


def percent_of_total(count_column: str = "count") -> Column:
    """count * 100 / the sum of counts over the whole grouped result, unrounded."""
    return F.col(count_column) * F.lit(100.0) / F.sum(count_column).over(Window.partitionBy())


def order_by_frequency(df: DataFrame, label: str) -> DataFrame:
    """Count descending; equal counts by label so the order is repeatable."""
    return df.orderBy(F.col("count").desc(), F.col(label).asc_nulls_last())


def order_histogram(df: DataFrame) -> DataFrame:
    return df.orderBy(F.col("address_count").asc())


def summary_overview(rows: DataFrame) -> DataFrame:
    """Rows, distinct people and their ratio; the ratio is NULL when there are no people."""
    agg = rows.agg(
        F.count(F.lit(1)).alias("total_addresses"),
        F.count_distinct("Connect_ID").alias("total_participants"),
    )
    return agg.select(
        "total_addresses",
        "total_participants",
        F.try_divide(F.col("total_addresses").cast("double"), F.col("total_participants").cast("double"))
        .alias("avg_addresses_per_participant"),
    )


def counts_by(rows: DataFrame, label: str) -> DataFrame:
    """Rows and share of all rows per value of ``label``, largest first."""
    grouped = rows.groupBy(label).agg(F.count(F.lit(1)).alias("count"))
    return order_by_frequency(grouped.select(label, "count", percent_of_total().alias("percentage")), label)


def summary_by_nickname(rows: DataFrame) -> DataFrame:
    return counts_by(rows, "address_nickname")


def summary_by_source(rows: DataFrame) -> DataFrame:
    return counts_by(rows, "address_source")


def per_person_counts(rows: DataFrame) -> DataFrame:
    return rows.groupBy("Connect_ID").agg(F.count(F.lit(1)).alias("address_count"))


def summary_distribution(rows: DataFrame) -> DataFrame:
    """How many people have each number of rows, with the share of people."""
    histogram = per_person_counts(rows).groupBy("address_count").agg(F.count(F.lit(1)).alias("participant_count"))
    return order_histogram(histogram.select(
        F.col("address_count").cast("bigint").alias("address_count"),
        "participant_count",
        percent_of_total("participant_count").alias("percentage"),
    ))


def completeness_counts(rows: DataFrame) -> DataFrame:
    """Total rows and the non-NULL count of each of the 11 address fields, in one pass."""
    return rows.agg(
        F.count(F.lit(1)).alias("total_addresses"),
        *[F.count(f).alias(f"{f}_count") for f in ADDRESS_FIELDS],
    )


def field_completeness(rows: DataFrame) -> DataFrame:
    """completeness_counts as one row per field, with count / total * 100; none when empty."""
    counts = completeness_counts(rows)
    long = counts.unpivot(
        "total_addresses", [f"{f}_count" for f in COMPLETENESS_ORDER], "field_column", "count"
    )
    ordinal = {f"{f}_count": i for i, f in enumerate(COMPLETENESS_ORDER)}
    position = F.create_map(*[x for k, v in ordinal.items() for x in (F.lit(k), F.lit(v))])[F.col("field_column")]
    return (
        long.where(F.col("total_addresses") > 0)
        .select(
            F.regexp_replace("field_column", "_count$", "").alias("field"),
            F.col("count").cast("bigint").alias("count"),
            (F.col("count") / F.col("total_addresses") * F.lit(100.0)).alias("percentage"),
            position.alias("_position"),
        )
        .orderBy("_position")
        .drop("_position")
    )


def summary_statistics(history: DataFrame, delivery_id: str | None = None) -> DataFrame:
    """All five reports for one delivery (or all) as one long table.

    Columns: delivery_id, report, label, count, percentage, average. Reports are
    'overview' (count = rows, average = rows per person), 'participants',
    'nickname', 'source', 'distribution' (label = rows per person) and
    'completeness' (label = field). An unknown id gives an overview of 0 rows with a
    NULL average, 0 participants and nothing else.
    """
    label_id = delivery_id if delivery_id else ALL_DELIVERIES
    rows = filter_delivery(history, delivery_id)
    # The reports are derived from the ledger grouped to (person, nickname, source),
    # a much smaller result. Spark prunes each branch to the columns it needs and
    # reuses the grouped exchange across branches that need the same ones, so the
    # ledger is scanned a few times, each time for a few columns, and shuffled small.
    grain = rows.groupBy("Connect_ID", "address_nickname", "address_source").agg(
        F.count(F.lit(1)).alias("n"), *[F.count(f).alias(f) for f in ADDRESS_FIELDS]
    )
    total = grain.agg(
        F.coalesce(F.sum("n"), F.lit(0)).cast("bigint").alias("rows"),
        F.count_distinct("Connect_ID").alias("people"),
    )

    def shaped(df: DataFrame, report: str, label: Column, count: Column, percentage: Column, average: Column):
        return df.select(
            F.lit(label_id).alias("delivery_id"),
            F.lit(report).alias("report"),
            label.cast("string").alias("label"),
            count.cast("bigint").alias("count"),
            percentage.cast("double").alias("percentage"),
            average.cast("double").alias("average"),
        )

    null = F.lit(None)
    overview = shaped(total, "overview", null, F.col("rows"), null,
                      F.try_divide(F.col("rows").cast("double"), F.col("people").cast("double")))
    participants = shaped(total, "participants", null, F.col("people"), null, null)

    def by(label: str, report: str) -> DataFrame:
        g = grain.groupBy(label).agg(F.sum("n").alias("count"))
        return shaped(g, report, F.col(label), F.col("count"), percent_of_total("count"), null)

    per_person = grain.groupBy("Connect_ID").agg(F.sum("n").alias("n"))
    histogram = per_person.groupBy("n").agg(F.count(F.lit(1)).alias("count"))
    distribution = shaped(histogram, "distribution", F.col("n"), F.col("count"), percent_of_total("count"), null)

    field_sums = grain.agg(F.sum("n").alias("_total"), *[F.sum(f).alias(f) for f in ADDRESS_FIELDS])
    long = field_sums.unpivot("_total", list(COMPLETENESS_ORDER), "field", "count").where(F.col("_total") > 0)
    completeness = shaped(long, "completeness", F.col("field"), F.col("count"),
                          F.col("count") / F.col("_total") * F.lit(100.0), null)

    return (
        overview.unionByName(participants)
        .unionByName(by("address_nickname", "nickname"))
        .unionByName(by("address_source", "source"))
        .unionByName(distribution)
        .unionByName(completeness)
    )


def per_delivery_summary(history: DataFrame) -> DataFrame:
    """Rows, people, rows per person and recorded run times for every delivery id."""
    agg = history.groupBy("delivery_id").agg(
        F.count(F.lit(1)).alias("total_addresses"),
        F.count_distinct("Connect_ID").alias("total_participants"),
        F.min("delivery_date").alias("first_run"),
        F.max("delivery_date").alias("last_run"),
        F.count_distinct("delivery_date").alias("runs"),
    )
    return agg.select(
        "delivery_id",
        "total_addresses",
        "total_participants",
        F.try_divide(F.col("total_addresses").cast("double"), F.col("total_participants").cast("double"))
        .alias("avg_addresses_per_participant"),
        "first_run",
        "last_run",
        "runs",
    )


def delivery_shares(metadata: DataFrame) -> DataFrame:
    """Rows per delivery id and their share of all metadata rows."""
    grouped = metadata.groupBy("delivery_id").agg(F.count(F.lit(1)).alias("count"))
    return grouped.select("delivery_id", "count", percent_of_total().alias("percentage"))


def approx_participants_per_delivery(history: DataFrame, relative_error: float = 0.01) -> DataFrame:
    """Distinct people per delivery estimated with HyperLogLog++ (mergeable sketches).

    The standard error is ``relative_error``; the estimate stays well within five of
    them. The set of delivery ids is exact.
    """
    return history.groupBy("delivery_id").agg(
        F.approx_count_distinct("Connect_ID", rsd=relative_error).cast("double").alias("participants")
    )


def approx_address_count_quantiles(
    history: DataFrame, quantiles=(0.5, 0.9, 0.99), accuracy: int = 10000
) -> DataFrame:
    """Median, 90th and 99th percentile of rows per person, within 1/accuracy in rank.

    Per-person counts are exact (a grouped count); only the quantiles over people
    are estimated, with a mergeable summary rather than a global sort.
    """
    counts = per_person_counts(history)
    estimates = counts.agg(F.percentile_approx("address_count", list(quantiles), accuracy).alias("q"))
    pairs = F.arrays_zip(F.array(*[F.lit(float(q)) for q in quantiles]).alias("quantile"), F.col("q").alias("address_count"))
    return estimates.select(F.inline(pairs)).select(
        F.col("quantile").cast("double"), F.col("address_count").cast("bigint")
    )


# Formats a geocoder accepts or rejects, checked in this order; the first match wins.
ZIP_FORMATS = (
    ("five_digit", r"^[0-9]{5}$"),
    ("zip_plus_four", r"^[0-9]{5}-[0-9]{4}$"),
    ("four_digit", r"^[0-9]{4}$"),
)
STATE_FORMATS = (
    ("two_letter_upper", r"^[A-Z]{2}$"),
    ("two_letter_lower", r"^[a-zA-Z]{2}$"),
)


def _format_class(column: str, formats) -> Column:
    value = F.col(column)
    result = F.when(value.isNull(), F.lit("missing"))
    for name, pattern in formats:
        result = result.when(value.rlike(pattern), F.lit(name))
    return result.otherwise(F.lit("other"))


def address_format_report(history: DataFrame) -> DataFrame:
    """Per delivery, how delivered zip codes and states are written, with shares of rows.

    Zip codes are five digits, ZIP+4, four digits (a lost leading zero), missing or
    other; states are two upper-case letters, two letters in another case, missing
    or other. Rows the geocoder is likely to reject show up before they are sent.
    """
    classes = history.select(
        "delivery_id",
        F.inline(F.array(
            F.struct(F.lit("zip_code").alias("field"), _format_class("zip_code", ZIP_FORMATS).alias("format")),
            F.struct(F.lit("state").alias("field"), _format_class("state", STATE_FORMATS).alias("format")),
        )),
    )
    counts = classes.groupBy("delivery_id", "field", "format").agg(F.count(F.lit(1)).alias("count"))
    share = F.col("count") * F.lit(100.0) / F.sum("count").over(Window.partitionBy("delivery_id", "field"))
    return counts.select("delivery_id", "field", "format", "count", share.alias("percentage"))


def delivery_lag(history: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Per delivery, how long profile history addresses waited: delivery time minus update time.

    Only rows with an update time count. The median and 90th percentile are in days,
    estimated with a mergeable quantile summary; the maximum is exact.
    """
    lag_days = (F.unix_micros("delivery_date") - F.unix_micros("ts_user_profile_updated")) / F.lit(86400e6)
    rows = history.where(F.col("ts_user_profile_updated").isNotNull()).select("delivery_id", lag_days.alias("lag"))
    agg = rows.groupBy("delivery_id").agg(
        F.count(F.lit(1)).alias("rows"),
        F.percentile_approx("lag", [0.5, 0.9], accuracy).alias("_q"),
        F.max("lag").alias("max_days"),
    )
    return agg.select(
        "delivery_id", "rows", F.col("_q")[0].alias("median_days"), F.col("_q")[1].alias("p90_days"), "max_days"
    )

"""The physical plans have the shape the design relies on."""

import contextlib
import datetime as dt
import io
import os
import uuid

from waymark.operators import reports as R
from waymark.operators.delivery import new_addresses
from waymark.operators.standardize import address_view
from waymark.plans import jobs
from waymark.sources import inputs as IN
from waymark.sources.ledger import LedgerStore

AS_OF = dt.datetime(2025, 12, 31, 15, tzinfo=dt.timezone.utc)


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def _formatted(df):
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain("formatted")
    return out.getvalue()


def test_view_scans_the_questionnaire_once_without_python(spark, data_dir):
    tables = os.path.join(data_dir, "sf0.01")
    view = address_view(IN.read_participants(spark, tables), IN.read_questionnaire(spark, tables), AS_OF)
    text = _formatted(view)
    assert text.count("questionnaire.parquet") == 1
    assert "EvalPython" not in text and "PythonUDF" not in text


def test_coverage_scans_the_questionnaire_once(spark, data_dir):
    text = _formatted(jobs.eligible_coverage(spark, os.path.join(data_dir, "sf0.01")))
    assert text.count("questionnaire.parquet") == 1


def test_eligibility_filters_reach_the_participants_scan(spark, data_dir):
    tables = os.path.join(data_dir, "sf0.01")
    view = address_view(IN.read_participants(spark, tables), IN.read_questionnaire(spark, tables), AS_OF)
    text = _formatted(view)
    assert "EqualTo(d_821247024,197316935)" in text and "EqualTo(d_831041022,104430631)" in text


def test_new_addresses_is_an_anti_join(spark, data_dir):
    tables = os.path.join(data_dir, "sf0.01")
    view = address_view(IN.read_participants(spark, tables), IN.read_questionnaire(spark, tables), AS_OF)
    plan = _plan(new_addresses(view, IN.read_metadata(spark, tables), "DELIVERY_20251231", AS_OF))
    assert "LeftAnti" in plan


def test_delivery_filter_prunes_the_ledger_partitions(spark, data_dir, scratch):
    tables = os.path.join(data_dir, "sf0.001")
    store = LedgerStore.open(spark, f"plans_{uuid.uuid4().hex[:10]}", os.path.join(scratch, "db"))
    store.create_tables()
    store.append(store.history_table, IN.read_history(spark, tables))
    rows = R.filter_delivery(store.history(), "DELIVERY_20250101")
    text = _formatted(R.summary_overview(rows))
    assert "PartitionFilters: [isnotnull(delivery_id" in text and "DELIVERY_20250101" in text
    assert rows.count() == IN.read_history(spark, tables).where("delivery_id = 'DELIVERY_20250101'").count()


def test_report_reads_only_the_columns_it_needs(spark, data_dir):
    tables = os.path.join(data_dir, "sf0.01")
    text = _formatted(R.summary_overview(R.filter_delivery(IN.read_history(spark, tables), "DELIVERY_20250101")))
    assert "ReadSchema: struct<delivery_id:string,Connect_ID:string>" in text
    assert "EqualTo(delivery_id,DELIVERY_20250101)" in text


def test_bucketed_ledger_is_not_shuffled_by_the_anti_join(spark, data_dir, scratch):
    tables = os.path.join(data_dir, "sf0.001")
    store = LedgerStore.open(spark, f"plans_{uuid.uuid4().hex[:10]}", os.path.join(scratch, "db"),
                             fingerprint_buckets=4)
    store.create_tables()
    store.append(store.metadata_table, IN.read_metadata(spark, tables))
    view = address_view(IN.read_participants(spark, tables), IN.read_questionnaire(spark, tables), AS_OF)
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        plan = _plan(new_addresses(view, store.metadata(), "DELIVERY_20251231", AS_OF))
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    assert "Bucketed: true" in plan
    anti_joins = plan.count("LeftAnti")
    # One exchange per anti join: the view side. The ledger side keeps its buckets.
    assert anti_joins > 0 and plan.count("Exchange hashpartitioning(address_hash") == anti_joins


def test_joins_on_hot_keys_are_split(spark):
    """Adaptive execution splits the join on a fingerprint that most rows share."""
    from waymark.operators.delivery import anti_join_delivered
    from waymark.schema import VIEW_COLUMNS

    settings = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "16k",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "16k",
        "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "1.5",
    }
    for key, value in settings.items():
        spark.conf.set(key, value)
    try:
        key = "CASE WHEN id % 5 = 0 THEN cast(id AS string) ELSE 'hot' END"
        rows = spark.range(0, 40000, 1, 8)
        view = rows.selectExpr(f"{key} AS address_hash", *[f"cast(id AS string) AS {c}" for c in VIEW_COLUMNS if c != "address_hash"])
        delivered = spark.range(100).selectExpr("concat('other', id) AS address_hash")
        found = anti_join_delivered(view, delivered)
        assert len(found.collect()) == 40000
        assert "skew=true" in found._jdf.queryExecution().executedPlan().toString()
    finally:
        for key in settings:
            spark.conf.unset(key)

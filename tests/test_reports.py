"""Reports over the history ledger against plain pandas computations."""

import os

import pandas as pd
import pytest
from compare import assert_same_rows

from waymark.operators import reports as R
from waymark.schema import ADDRESS_FIELDS, COMPLETENESS_ORDER

DELIVERY = "DELIVERY_20250101"


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def tables(request, data_dir):
    folder = os.path.join(data_dir, request.param)
    if not os.path.isdir(folder):
        pytest.skip(f"{folder} is absent")
    return folder


@pytest.fixture(scope="module")
def history(spark, tables):
    return spark.read.parquet(f"{tables}/address_deliveries.parquet")


@pytest.fixture(scope="module")
def pdf(tables):
    return pd.read_parquet(f"{tables}/address_deliveries.parquet")


@pytest.mark.parametrize("delivery", [DELIVERY, None, "DELIVERY_19990101"])
def test_overview(history, pdf, delivery):
    rows = pdf if delivery is None else pdf[pdf.delivery_id == delivery]
    people = rows.Connect_ID.dropna().nunique()
    expected = [{
        "total_addresses": len(rows), "total_participants": people,
        "avg_addresses_per_participant": len(rows) / people if people else None,
    }]
    assert_same_rows(R.summary_overview(R.filter_delivery(history, delivery)), expected)


@pytest.mark.parametrize("label", ["address_nickname", "address_source"])
def test_counts_by_label_are_ordered_and_sum_to_100(history, pdf, label):
    rows = pdf[pdf.delivery_id == DELIVERY]
    counts = rows.groupby(label, dropna=False).size()
    expected = [{label: k, "count": v, "percentage": v * 100 / len(rows)} for k, v in counts.items()]
    result = R.counts_by(R.filter_delivery(history, DELIVERY), label)
    assert_same_rows(result, expected)
    got = [r["count"] for r in result.collect()]
    assert got == sorted(got, reverse=True)
    assert abs(sum(r.percentage for r in result.collect()) - 100) < 1e-9


def test_distribution(history, pdf):
    per_person = pdf.groupby("Connect_ID").size()
    hist = per_person.value_counts()
    expected = [{"address_count": k, "participant_count": v, "percentage": v * 100 / len(per_person)}
                for k, v in hist.items()]
    result = R.summary_distribution(history)
    assert_same_rows(result, expected)
    got = [r.address_count for r in result.collect()]
    assert got == sorted(got)


def test_completeness(history, pdf):
    rows = pdf[pdf.delivery_id == DELIVERY]
    expected = [{"total_addresses": len(rows), **{f"{f}_count": rows[f].notna().sum() for f in ADDRESS_FIELDS}}]
    assert_same_rows(R.completeness_counts(R.filter_delivery(history, DELIVERY)), expected)
    fields = R.field_completeness(R.filter_delivery(history, DELIVERY)).collect()
    assert [r.field for r in fields] == list(COMPLETENESS_ORDER)
    for r in fields:
        assert r["count"] == rows[r.field].notna().sum()
        assert abs(r.percentage - r["count"] / len(rows) * 100) < 1e-9


def test_field_completeness_is_empty_without_rows(history):
    assert R.field_completeness(R.filter_delivery(history, "DELIVERY_19990101")).count() == 0


def test_summary_statistics_long_table(history, pdf):
    rows = pdf[pdf.delivery_id == DELIVERY]
    report = R.summary_statistics(history, DELIVERY).collect()
    by_report = {}
    for r in report:
        assert r.delivery_id == DELIVERY
        by_report.setdefault(r.report, {})[r.label] = r
    assert by_report["overview"][None]["count"] == len(rows)
    assert by_report["participants"][None]["count"] == rows.Connect_ID.nunique()
    assert {k: v["count"] for k, v in by_report["nickname"].items()} == rows.address_nickname.value_counts().to_dict()
    assert {k: v["count"] for k, v in by_report["source"].items()} == rows.address_source.value_counts().to_dict()
    hist = rows.groupby("Connect_ID").size().value_counts()
    assert {int(k): v["count"] for k, v in by_report["distribution"].items()} == hist.to_dict()
    assert {k: v["count"] for k, v in by_report["completeness"].items()} == {
        f: rows[f].notna().sum() for f in ADDRESS_FIELDS}
    everything = R.summary_statistics(history, None).collect()
    assert {r.delivery_id for r in everything} == {R.ALL_DELIVERIES}


def test_per_delivery_summary(history, pdf):
    g = pdf.groupby("delivery_id")
    expected = [{
        "delivery_id": k, "total_addresses": len(v), "total_participants": v.Connect_ID.nunique(),
        "avg_addresses_per_participant": len(v) / v.Connect_ID.nunique(),
        "first_run": v.delivery_date.min().to_pydatetime(), "last_run": v.delivery_date.max().to_pydatetime(),
        "runs": v.delivery_date.nunique(),
    } for k, v in g]
    assert_same_rows(R.per_delivery_summary(history), expected)


def test_approximate_reports_stay_within_their_bounds(history, pdf):
    exact = pdf.groupby("delivery_id").Connect_ID.nunique().to_dict()
    for r in R.approx_participants_per_delivery(history).collect():
        assert abs(r.participants - exact[r.delivery_id]) <= 0.05 * exact[r.delivery_id]
    counts = sorted(pdf.groupby("Connect_ID").size().tolist())
    n = len(counts)
    for r in R.approx_address_count_quantiles(history).collect():
        ranks = [i + 1 for i, c in enumerate(counts) if c == r.address_count]
        assert ranks, r
        assert min(abs(k - r.quantile * n) for k in ranks) <= 0.01 * n + 1


def test_address_format_report(history, pdf):
    import re

    def zip_class(v):
        if v is None:
            return "missing"
        for name, pattern in R.ZIP_FORMATS:
            if re.search(pattern, v):
                return name
        return "other"

    def state_class(v):
        if v is None:
            return "missing"
        if re.fullmatch("[A-Z]{2}", v):
            return "two_letter_upper"
        if re.fullmatch("[a-zA-Z]{2}", v):
            return "two_letter_lower"
        return "other"

    expected = []
    for delivery, rows in pdf.groupby("delivery_id"):
        for field, classify in (("zip_code", zip_class), ("state", state_class)):
            counts = rows[field].map(lambda v: classify(None if pd.isna(v) else v)).value_counts()
            expected += [dict(delivery_id=delivery, field=field, format=k, count=v, percentage=v * 100 / len(rows))
                         for k, v in counts.items()]
    assert_same_rows(R.address_format_report(history), expected)


def test_delivery_lag(history, pdf):
    rows = pdf[pdf.ts_user_profile_updated.notna()]
    got = {r.delivery_id: r for r in R.delivery_lag(history).collect()}
    for delivery, g in rows.groupby("delivery_id"):
        lags = sorted(((g.delivery_date - g.ts_user_profile_updated).dt.total_seconds() / 86400).tolist())
        r = got[delivery]
        assert r.rows == len(lags)
        assert abs(r.max_days - lags[-1]) < 1e-6
        assert r.median_days in [pytest.approx(x) for x in lags]

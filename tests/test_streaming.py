"""Streams read to the end equal the batch results, across a stop and restart."""

import datetime as dt
import os
import uuid

import pyarrow.parquet as pq
from compare import assert_same_rows

from waymark.operators.delivery import new_addresses
from waymark.operators.reports import filter_delivery
from waymark.operators.standardize import address_view
from waymark.sources import inputs as IN
from waymark.sources.ledger import LedgerStore
from waymark.streaming import ledger_summary as SUMMARY
from waymark.streaming import new_addresses as STREAM

AS_OF = dt.datetime(2025, 12, 31, 15, tzinfo=dt.timezone.utc)


def _split(source, folder, parts, order=None):
    """Write a table as ``parts`` files; ``order`` picks which part lands first."""
    os.makedirs(folder, exist_ok=True)
    table = pq.read_table(source)
    size = -(-table.num_rows // parts)
    chunks = [table.slice(i * size, size) for i in range(parts)]
    return [(i, chunks[i]) for i in (order or range(parts))]


def _land(folder, chunk, index):
    pq.write_table(chunk, os.path.join(folder, f"part-{index:03d}.parquet"))


def test_stream_delivers_like_a_batch_run_across_restarts(spark, data_dir, scratch):
    tables = os.path.join(data_dir, "sf0.001")
    p_dir, q_dir = os.path.join(scratch, "participants"), os.path.join(scratch, "questionnaire")
    p_parts = _split(f"{tables}/participants.parquet", p_dir, 3)
    # Responses arrive in the opposite order, some before their participants rows.
    q_parts = _split(f"{tables}/questionnaire.parquet", q_dir, 3, order=[2, 1, 0])
    store = LedgerStore.open(spark, f"stream_{uuid.uuid4().hex[:10]}", os.path.join(scratch, "db"))
    store.create_tables()
    store.append(store.metadata_table, IN.read_metadata(spark, tables))
    args = dict(store=store, delivery_id="DELIVERY_20251231", checkpoint=os.path.join(scratch, "checkpoint"),
                output=os.path.join(scratch, "output"), snapshot_table=store.name("snapshot"))

    _land(p_dir, p_parts[0][1], p_parts[0][0])
    _land(q_dir, q_parts[0][1], q_parts[0][0])
    STREAM.start_new_address_stream(spark, p_dir, q_dir, **args).awaitTermination()
    for (pi, pc), (qi, qc) in zip(p_parts[1:], q_parts[1:]):
        _land(p_dir, pc, pi)
        _land(q_dir, qc, qi)
    STREAM.start_new_address_stream(spark, p_dir, q_dir, max_files_per_trigger=1, **args).awaitTermination()

    view = address_view(IN.read_participants(spark, tables), IN.read_questionnaire(spark, tables), AS_OF)
    expected = new_addresses(view, IN.read_metadata(spark, tables), "DELIVERY_20251231", AS_OF)
    got = STREAM.streamed_rows(spark, args["output"])
    assert_same_rows(got, expected.collect(), list(STREAM.STREAM_COLUMNS))
    delivered = filter_delivery(store.history(), "DELIVERY_20251231")
    assert delivered.count() == expected.count()
    assert filter_delivery(store.metadata(), "DELIVERY_20251231").count() == expected.count()

    # A restart with nothing new delivers nothing and records nothing twice.
    STREAM.start_new_address_stream(spark, p_dir, q_dir, **args).awaitTermination()
    assert STREAM.streamed_rows(spark, args["output"]).count() == expected.count()
    assert filter_delivery(store.history(), "DELIVERY_20251231").count() == expected.count()


def test_ledger_summary_stream_equals_batch_counts(spark, data_dir, scratch):
    tables = os.path.join(data_dir, "sf0.01")
    h_dir = os.path.join(scratch, "history")
    parts = _split(f"{tables}/address_deliveries.parquet", h_dir, 4)
    checkpoint, output = os.path.join(scratch, "checkpoint"), os.path.join(scratch, "partials")
    for index, chunk in parts[:2]:
        _land(h_dir, chunk, index)
    SUMMARY.start_ledger_summary_stream(spark, h_dir, checkpoint, output).awaitTermination()
    for index, chunk in parts[2:]:
        _land(h_dir, chunk, index)
    SUMMARY.start_ledger_summary_stream(spark, h_dir, checkpoint, output, max_files_per_trigger=1).awaitTermination()
    history = pq.read_table(f"{tables}/address_deliveries.parquet").to_pandas()
    grouped = history.groupby(["delivery_id", "address_source"])
    want = [dict(delivery_id=k[0], address_source=k[1], rows=len(g), participants=g.Connect_ID.nunique())
            for k, g in grouped]
    assert_same_rows(SUMMARY.ledger_summary(spark, output), want)

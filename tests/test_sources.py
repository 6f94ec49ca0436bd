"""Readers: raw CSV feed files and the command-line runner."""

from __future__ import annotations

import os

from cartwheel import __main__ as cli
from cartwheel.operators import validation
from cartwheel.sources.tables import read_feed_files


def test_feed_files_keep_line_numbers(spark, scratch):
    os.makedirs(f"{scratch}/orders")
    with open(f"{scratch}/orders/a.csv", "w", newline="") as fh:
        # Made-up feed file with carriage returns, a blank line and a trailing line break.
        fh.write("OrderID,CustomerID,OrderDate,TotalAmount,Status\r\n1,7,2025-03-04,5,Pending\r\n\r\n2,8,2025-03-04,x,Pending\r\n")
    with open(f"{scratch}/orders/b.csv", "w") as fh:
        fh.write("OrderID,CustomerID,OrderDate,TotalAmount,Status\n3,9,2025-03-05,1.5,Shipped")
    lines = read_feed_files(spark, f"{scratch}/orders/*.csv", "orders")
    got = sorted((os.path.basename(r.file_name), r.line_no, r.line) for r in lines.collect())
    assert got == [
        ("a.csv", 1, "OrderID,CustomerID,OrderDate,TotalAmount,Status\r"),
        ("a.csv", 2, "1,7,2025-03-04,5,Pending\r"),
        ("a.csv", 3, "\r"),
        ("a.csv", 4, "2,8,2025-03-04,x,Pending\r"),
        ("b.csv", 1, "OrderID,CustomerID,OrderDate,TotalAmount,Status"),
        ("b.csv", 2, "3,9,2025-03-05,1.5,Shipped"),
    ]
    checks = {(os.path.basename(r.file_name), r.line_no): r.failed_check
              for r in validation.check_feed(lines, "orders").collect()}
    assert checks == {("a.csv", 2): None, ("a.csv", 3): "OrderID", ("a.csv", 4): "TotalAmount", ("b.csv", 2): None}


def test_cli_lists_every_job():
    names = cli.job_names()
    assert "fact_orders" in names and "stream_to_facts" in names and "Inputs" not in names


def test_connector_rows_map_to_stream_records(spark):
    import datetime as dt

    from cartwheel.operators import decode
    from cartwheel.sources.connectors import kafka_records, kinesis_records

    payload = bytearray(b'{"OrderID": "1", "TotalAmount": 5.5, "record_type": "orders"}')
    ts = dt.datetime(2026, 1, 1, 10, 0)
    # Made-up connector rows in the columns Kafka and Kinesis sources produce.
    kafka = spark.createDataFrame(
        [(bytearray(b"7"), payload, "shop", 3, 42, ts)],
        "key binary, value binary, topic string, partition int, offset long, timestamp timestamp",
    )
    rec = kafka_records(kafka).first()
    assert rec.sequence_number == "00003" + "42".rjust(19, "0") and len(rec.sequence_number) == 24
    assert rec.partition_key == "7"
    kinesis = spark.createDataFrame(
        [("7", payload, "4955", ts)],
        "partitionKey string, data binary, sequenceNumber string, approximateArrivalTimestamp timestamp",
    )
    orders = decode.entity(kinesis_records(kinesis), "orders").collect()
    assert [(o.OrderID, o.TotalAmount, o.sequence_number) for o in orders] == [("1", 5.5, "4955")]

"""Lines that arrive before their delivery's record, and very long numbers."""

from sunscore.plans import incremental
from sunscore.sources.lines import ingest_lines
from sunscore.streaming import jobs

DELIVERY = "delivery_id long, station_id long, kind string, channel int"


def lines(spark):
    return spark.createDataFrame([(1, 1, "5,0.5,1.5,0.01"), (2, 1, "6,0.5,2.5,0.01")], jobs.RAW_LINES_SCHEMA)


def deliveries(spark, *ids):
    return spark.createDataFrame([(i, 7, "ratio", 1) for i in ids], DELIVERY)


def test_stored_lines_wait_for_their_record(spark, scratch):
    incremental.ingest_new_lines(spark, scratch, lines(spark), deliveries(spark, 1))
    assert [r["day"] for r in incremental.read_ingested_lines(spark, scratch).collect()] == [5.0]
    for _ in range(2):
        incremental.ingest_new_lines(spark, scratch, lines(spark), deliveries(spark, 1, 2))
    assert sorted(r["day"] for r in incremental.read_ingested_lines(spark, scratch).collect()) == [5.0, 6.0]


def test_streamed_lines_wait_for_their_record(spark, scratch):
    source, records, out, checkpoint = (f"{scratch}/{n}" for n in ("lines", "records", "out", "checkpoint"))
    lines(spark).write.parquet(source)
    deliveries(spark, 1).write.parquet(records)
    jobs.start_line_ingest(spark, source, records, out, checkpoint).awaitTermination()
    deliveries(spark, 2).write.mode("append").parquet(records)
    spark.createDataFrame([(1, 2, "7,0.5,1.5,0.01")], jobs.RAW_LINES_SCHEMA).write.mode("append").parquet(source)
    jobs.start_line_ingest(spark, source, records, out, checkpoint).awaitTermination()
    assert sorted(r["day"] for r in jobs.read_ingested(spark, out).collect()) == [5.0, 6.0, 7.0]


def test_number_of_any_length(spark):
    long_number = "9." + "0" * 70
    rows = spark.createDataFrame([(1, 1, f"{long_number},0.5,1.5,0.01"), (1, 2, "9" * 50_000 + "x,0,0,0")], jobs.RAW_LINES_SCHEMA)
    good, bad = ingest_lines(rows, deliveries(spark, 1))
    assert [r["day"] for r in good.collect()] == [9.0]
    assert [r["line_no"] for r in bad.collect()] == [2]

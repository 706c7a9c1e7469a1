"""Streaming jobs restart from their checkpoints without losing or repeating rows."""

import os

import pytest
from pyspark.sql import functions as F

from mercato.streaming import jobs

SCHEMA = "order_id string, order_item_id int, product_id string, seller_id string, price double"


def test_dedup_survives_restart_and_far_apart_copies(spark, tmp_path):
    landing = str(tmp_path / "landing")
    out, checkpoint = jobs.job_paths(str(tmp_path), "clean")
    schema = spark.createDataFrame([], SCHEMA).schema
    first = [("o1", 1, "p1", "s1", 10.0), ("o1", 1, "p1", "s1", 10.0), ("o2", 1, None, "s2", None)]
    later = [("o1", 1, "p1", "s1", 10.0), ("o2", 1, None, "s2", None), ("o3", 1, "p3", "s3", 5.0)]
    spark.createDataFrame(first, SCHEMA).write.mode("append").parquet(landing)
    jobs.drain(jobs.dedup_rows(spark, landing, schema, out, checkpoint))
    spark.createDataFrame(later, SCHEMA).write.mode("append").parquet(landing)
    jobs.drain(jobs.dedup_rows(spark, landing, schema, out, checkpoint))
    jobs.drain(jobs.dedup_rows(spark, landing, schema, out, checkpoint))
    got = [tuple(r) for r in jobs.read_table(spark, out).collect()]
    assert len(got) == 3 and set(got) == {*first, *later}


def test_payment_totals_upsert_counts_repeats_once_per_row(spark, tmp_path):
    schema_ddl = "order_id string, payment_value double"
    landing = str(tmp_path / "landing")
    out, checkpoint = jobs.job_paths(str(tmp_path), "totals")
    schema = spark.createDataFrame([], schema_ddl).schema
    waves = [[("o1", 10.0), ("o1", 10.0), ("o2", None)], [("o1", 5.0), (None, 7.0), ("o3", 1.25)]]
    for wave in waves:
        spark.createDataFrame(wave, schema_ddl).write.mode("append").parquet(landing)
        jobs.drain(jobs.payment_totals(spark, landing, schema, out, checkpoint))
    got = {r.order_id: r.total_order_value for r in jobs.read_table(spark, out).collect()}
    assert got == {"o1": 25.0, "o2": 0.0, "o3": 1.25}


def test_bronze_append_records_source_files(spark, tmp_path):
    landing = tmp_path / "landing"
    landing.mkdir()
    out, checkpoint = jobs.job_paths(str(tmp_path), "bronze")
    (landing / "a.csv").write_text("order_id,customer_id\n01,c1\n02,c2\n")
    jobs.drain(jobs.bronze_append(spark, str(landing), out, checkpoint, ["order_id", "customer_id"]))
    (landing / "b.csv").write_text("order_id,customer_id\n03,c3\n")
    jobs.drain(jobs.bronze_append(spark, str(landing), out, checkpoint, ["order_id", "customer_id"]))
    counts = {r.source_file: r.rows for r in jobs.bronze_file_counts(spark, out).collect()}
    assert counts == {"a.csv": 2, "b.csv": 1}
    ids = sorted(r.order_id for r in spark.read.parquet(out).select("order_id").collect())
    assert ids == ["01", "02", "03"]
    assert os.path.isdir(checkpoint)
    assert spark.read.parquet(out).where(F.col("ingestion_timestamp").isNull()).count() == 0


def test_keyed_upsert_keeps_untouched_keys(spark, tmp_path):
    from mercato.streaming.sinks import read_keyed, upsert

    path = str(tmp_path / "table")
    first = spark.createDataFrame([(f"k{i}", float(i)) for i in range(600)], "k string, v double")
    upsert(spark, first, path, ["k"])
    second = spark.createDataFrame([(f"k{i}", -1.0) for i in range(0, 600, 2)] + [(None, 7.0)],
                                   "k string, v double")
    upsert(spark, second, path, ["k"])
    upsert(spark, second, path, ["k"])  # a replayed micro-batch changes nothing
    got = {r.k: r.v for r in read_keyed(spark, path).collect()}
    want = {f"k{i}": (-1.0 if i % 2 == 0 else float(i)) for i in range(600)}
    want[None] = 7.0
    assert got == want


def test_a_stop_before_a_batch_counts_loses_no_key(spark, tmp_path, monkeypatch):
    from mercato.sources import snapshots
    from mercato.streaming.sinks import read_keyed, upsert

    path = str(tmp_path / "table")
    upsert(spark, spark.range(600).selectExpr("id AS k", "1 AS v"), path, ["k"])
    batch = spark.range(0, 600, 7).selectExpr("id AS k", "2 AS v")

    def stop(*_args):
        raise KeyboardInterrupt
    with monkeypatch.context() as patched:
        patched.setattr(snapshots, "overwrite_text_file", stop)
        with pytest.raises(KeyboardInterrupt):
            upsert(spark, batch, path, ["k"])
    assert read_keyed(spark, path).agg(F.count("k"), F.sum("v")).first()[:] == (600, 600)
    upsert(spark, batch, path, ["k"])
    assert read_keyed(spark, path).agg(F.count("k"), F.sum("v")).first()[:] == (600, 686)


def test_a_small_batch_leaves_the_files_of_a_large_table_alone(spark, tmp_path):
    from mercato.sources.snapshots import part_folders
    from mercato.streaming.sinks import read_keyed, upsert

    def files(folder):
        return {name: os.stat(os.path.join(folder, name)).st_mtime_ns for name in os.listdir(folder)}

    path = str(tmp_path / "table")
    upsert(spark, spark.range(5000).selectExpr("id AS k", "-1L AS v"), path, ["k"])
    (large,) = part_folders(spark, path).values()
    before, want = files(large), dict.fromkeys(range(5000), -1)
    for batch in range(9):
        keys = range(batch * 3, batch * 3 + 20)  # neighbouring batches share most keys
        upsert(spark, spark.createDataFrame([(k, batch) for k in keys], "k long, v long"), path, ["k"])
        want |= dict.fromkeys(keys, batch)
    assert files(large) == before
    assert len(part_folders(spark, path)) <= 4
    rows = read_keyed(spark, path).collect()
    assert len(rows) == 5000 and {r.k: r.v for r in rows} == want


def test_daily_revenue_counts_late_and_repeated_orders_once(spark, tmp_path):
    schema_ddl = "order_id string, customer_id string, order_purchase_timestamp string"
    landing = str(tmp_path / "landing")
    out, checkpoint = jobs.job_paths(str(tmp_path), "revenue")
    schema = spark.createDataFrame([], schema_ddl).schema
    payments = spark.createDataFrame([("o1", 10.0), ("o1", 5.0), ("o2", 7.0), ("o3", 1.0), ("o4", 9.0)],
                                     "order_id string, payment_value double")
    waves = [[("o4", "c4", None)],  # a wave without a valid purchase
             [("o1", "c1", "2021-03-01 10:00:00"), ("o2", "c2", "2021-04-01 10:00:00"),
              ("o4", "c4", "no date"), ("o4", None, "2021-03-01 10:00:00")],
             [("o1", "c1", "2021-03-01 11:00:00"), ("o3", "c3", "2021-03-01T12:00:00"),
              ("o5", "c5", "2021-03-02")]]
    for wave in waves:
        spark.createDataFrame(wave, schema_ddl).write.mode("append").parquet(landing)
        jobs.drain(jobs.revenue_daily_stream(spark, landing, schema, payments, out + "_seen", out,
                                             checkpoint))
    got = {str(r.order_date): r.revenue for r in jobs.read_table(spark, out).collect()}
    assert got == {"2021-03-01": 16.0, "2021-03-02": 0.0, "2021-04-01": 7.0}

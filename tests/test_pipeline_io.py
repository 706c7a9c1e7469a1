"""Raw files, bronze, exports and the full refresh, on CSV files written by the tests."""

import datetime as dt
import os

import pytest
from py4j.protocol import Py4JJavaError
from mercato.plans import pipeline
from mercato.sources import exports, raw_files
from mercato.sources.storage import layer_scan, table_overwrite
from tests.golden import GOLDEN

AT = dt.datetime(2021, 4, 1, 6, 0, 0)
FILE_NAMES = {"orders": "orders.csv", "customers": "customers.csv",
              "order_payments": "order_payments.csv", "order_items": "order_items.csv",
              "products": "mkt_products_dataset.csv", "sellers": "sellers.csv",
              "geolocation": "geolocation.csv"}


def write_raw(folder, **changes):
    os.makedirs(folder, exist_ok=True)
    texts = {**GOLDEN, **changes}
    for entity, text in texts.items():
        if text is None:
            continue
        with open(os.path.join(folder, FILE_NAMES[entity]), "w", encoding="utf-8") as f:
            f.write(text + "\n")
    return folder


def test_manifest_prefers_short_name_and_reports_missing(spark, tmp_path):
    raw = write_raw(str(tmp_path / "raw"))
    with open(os.path.join(raw, "mkt_orders_dataset.csv"), "w") as f:
        f.write(GOLDEN["orders"].split("\n")[0] + "\n")
    m = {r.entity: r for r in raw_files.raw_manifest(raw_files.list_files(spark, raw), AT).collect()}
    assert m["orders"].source_file == "orders.csv"
    assert m["products"].source_file == "mkt_products_dataset.csv"
    assert m["orders"].generated_at == "2021-04-01T06:00:00"
    os.remove(os.path.join(raw, "sellers.csv"))
    with pytest.raises(raw_files.MissingRawFileError, match="sellers.csv or mkt_sellers_dataset.csv"):
        raw_files.require_complete(raw_files.raw_manifest(raw_files.list_files(spark, raw), AT))


def test_bronze_keeps_rows_text_and_lineage(spark, tmp_path):
    raw, lake = write_raw(str(tmp_path / "raw")), str(tmp_path / "lake")
    report = {r.table_name: r for r in raw_files.bronze_ingest(spark, raw, lake, AT).collect()}
    assert report["orders"].row_count == 8 and report["products"].source_file == "mkt_products_dataset.csv"
    geo = layer_scan(spark, lake, "bronze", "geolocation")
    assert dict(geo.dtypes)["geolocation_zip_code_prefix"] == "string"
    assert sorted(r[0] for r in geo.select("geolocation_zip_code_prefix").collect()) == ["01001", "02002"]
    row = layer_scan(spark, lake, "bronze", "orders").select("ingestion_timestamp", "source_file").distinct().collect()
    assert [(r.ingestion_timestamp, r.source_file) for r in row] == [(AT, "orders.csv")]


def test_quoted_fields_round_trip(spark, tmp_path):
    path = str(tmp_path / "q.csv")
    with open(path, "w") as f:
        f.write('a,b\n"x, ""y""",\n"",z\n')
    rows = raw_files.read_raw_csv(spark, path).collect()
    assert [tuple(r) for r in rows] == [('x, "y"', None), ("", "z")] or \
        [tuple(r) for r in rows] == [('x, "y"', None), (None, "z")]


def test_folder_ingest_names_and_later_file_wins(spark, tmp_path):
    folder = tmp_path / "drop"
    folder.mkdir()
    for name, body in {"Sales Q1-2021.csv": "a\n1\n2\n", "sales_q1_2021.csv": "a\n3\n",
                       "2021 data.csv": "x,y\n1,2\n", "notes.txt": "x\n", "UPPER.CSV": "a\n1\n"}.items():
        (folder / name).write_text(body)
    lake = str(tmp_path / "lake")
    got = [tuple(r) for r in raw_files.csv_folder_ingest(spark, str(folder), lake).collect()]
    assert got == [("2021 data.csv", "t_2021_data", 1), ("Sales Q1-2021.csv", "sales_q1_2021", 2),
                   ("sales_q1_2021.csv", "sales_q1_2021", 1)]
    assert layer_scan(spark, lake, "bronze", "sales_q1_2021").count() == 1
    empty = tmp_path / "empty"
    empty.mkdir()
    with pytest.raises(FileNotFoundError):
        raw_files.csv_folder_ingest(spark, str(empty), lake)


def test_second_run_on_same_lake_is_refused(spark, tmp_path):
    raw, lake = write_raw(str(tmp_path / "raw")), str(tmp_path / "lake")
    with pipeline.RunLock(spark, lake):
        with pytest.raises(pipeline.ConcurrentRunError):
            pipeline.full_refresh(spark, raw, lake, AT)
    assert not os.path.exists(os.path.join(lake, "_run.lock"))


@pytest.mark.parametrize("left_behind", ["", '{"owner": "gone", "heartbeat": 0}'])
def test_lock_of_a_dead_run_is_taken_over(spark, tmp_path, left_behind):
    (tmp_path / "_run.lock").write_text(left_behind)
    with pipeline.RunLock(spark, str(tmp_path), beat_seconds=0.5):
        with pytest.raises(pipeline.ConcurrentRunError):
            pipeline.RunLock(spark, str(tmp_path), beat_seconds=1).__enter__()
    assert not list(tmp_path.glob("_run.lock*"))


def test_a_paused_run_stops_once_its_lock_was_taken_over(spark, tmp_path):
    lake = str(tmp_path)
    paused = pipeline.RunLock(spark, lake, beat_seconds=0.3).__enter__()
    table_overwrite(spark.range(5), lake, "gold", "t", before_write=paused.check)
    paused._stop.set()  # as if the whole process stood still: no heartbeat
    paused._thread.join()
    with pipeline.RunLock(spark, lake, beat_seconds=0.3) as owner:
        with pytest.raises(pipeline.LostLockError):
            table_overwrite(spark.range(9), lake, "gold", "t", before_write=paused.check)
        paused.__exit__()
        table_overwrite(spark.range(7), lake, "gold", "t", before_write=owner.check)
    assert layer_scan(spark, lake, "gold", "t").count() == 7


def test_a_failed_heartbeat_does_not_lose_the_lock(spark, tmp_path, monkeypatch):
    write, failed = pipeline.overwrite_text_file, []

    def fail_once(*args):
        if not failed:
            failed.append(args)
            raise Py4JJavaError("made-up failure of the file system", spark._jvm.java.io.IOException("gone"))
        write(*args)
    monkeypatch.setattr(pipeline, "overwrite_text_file", fail_once)
    with pipeline.RunLock(spark, str(tmp_path), beat_seconds=0.5) as owner:
        with pytest.raises(pipeline.ConcurrentRunError):
            pipeline.RunLock(spark, str(tmp_path), beat_seconds=1.5).__enter__()
        assert failed
        owner.check()


def test_a_write_that_fails_leaves_the_table_as_it_was(spark, tmp_path):
    lake = str(tmp_path)
    table_overwrite(spark.range(5), lake, "gold", "t")
    table_overwrite(layer_scan(spark, lake, "gold", "t").where("id > 1"), lake, "gold", "t")
    with pytest.raises(Exception, match="stopped"):
        table_overwrite(spark.range(9).where("id < 4 OR raise_error('stopped') IS NULL"), lake, "gold", "t")
    assert sorted(r.id for r in layer_scan(spark, lake, "gold", "t").collect()) == [2, 3, 4]


def test_a_half_written_snapshot_leaves_the_table_as_it_was(spark, tmp_path):
    lake = str(tmp_path)
    for n in (3, 4, 5):
        table_overwrite(spark.range(n), lake, "gold", "t")
    (tmp_path / "gold" / "t" / "_snapshot.0").write_text('{"turn": 4, "parts": {"')
    assert layer_scan(spark, lake, "gold", "t").count() == 5
    table_overwrite(spark.range(6), lake, "gold", "t")
    assert layer_scan(spark, lake, "gold", "t").count() == 6


def test_manifest_from_listing_with_odd_names(spark):
    # Made-up landing listing: both names, only the long name, case and space variants.
    rows = [("a/orders.csv", "orders.csv", "a", 10), ("a/mkt_orders_dataset.csv", "mkt_orders_dataset.csv", "a", 20),
            ("a/mkt_customers_dataset.csv", "mkt_customers_dataset.csv", "a", 0),
            ("b/Orders.csv", "Orders.csv", "b", 5), ("b/orders.csv ", "orders.csv ", "b", 5)]
    listing = spark.createDataFrame([(p, f, d, n, AT) for p, f, d, n in rows],
                                    raw_files.LISTING_SCHEMA)
    got = {(r.folder, r.entity): (r.source_file, r.size_bytes)
           for r in raw_files.raw_manifest(listing, AT).collect()}
    assert got[("a", "orders")] == ("orders.csv", 10)
    assert got[("a", "customers")] == ("mkt_customers_dataset.csv", 0)
    assert got[("a", "sellers")] == (None, None)
    assert got[("b", "orders")] == (None, None)
    assert len(got) == 14

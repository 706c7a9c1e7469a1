"""Packed ids come back as they were and take less room where rows move."""

from pyspark.sql import functions as F

from mercato.operators.ids import pack_ids, packed_id, plain_id, plain_ids, split_by_orders


def test_every_id_comes_back_and_stays_distinct(spark):
    hexed = "0123456789abcdef" * 2
    ids = [hexed, hexed.upper(), hexed[:31], hexed + "0", hexed + "\n", "", "o1", "x" * 16, "é", "\0", None]
    rows = spark.createDataFrame([(i,) for i in ids], "order_id string")
    got = rows.select("order_id", packed_id("order_id").alias("p")).withColumn("back", plain_id("p")).collect()
    assert [r.back for r in got] == ids
    assert len({bytes(r.p) for r in got if r.p is not None}) == len(ids) - 1
    assert len(got[0].p) == 16


def test_only_text_ids_are_packed(spark):
    rows = spark.createDataFrame([("a", 1, "b")], "order_id string, line_id int, city string")
    packed = pack_ids(rows)
    assert dict(packed.dtypes) == {"order_id": "binary", "line_id": "int", "city": "string"}
    assert plain_ids(packed, rows).collect() == rows.collect()


def test_rows_split_by_orders_keep_copies_and_nulls(spark):
    rows = spark.createDataFrame([(1, "a"), (1, "a"), (2, "b"), (3, None)], "n int, order_id string")
    listed = spark.createDataFrame([("a",), ("c",)], "order_id string")
    inside, outside = (split_by_orders(rows, listed, side) for side in (True, False))
    assert inside.columns == rows.columns
    assert sorted(r.n for r in inside.collect()) == [1, 1]
    assert sorted(r.n for r in outside.orderBy(F.col("n")).collect()) == [2, 3]

import io
from hashlib import sha256

import zstandard
from pyspark.sql import functions as F

from mercato.llm.warc import DICTIONARY_FRAME, read_archives, records_of, write_archives

LONG = "<p>" + "text of a page, " * 20
# Made up: NULLs, shared payloads long and short, non-ASCII and an address with a line break.
PAGES = [(1, "http://a.example/1", LONG), (2, None, LONG), (3, "http://a.example/3", None),
         (4, "http://a.example/\n4", "short"), (5, "x", "short"), (6, "é", "ü\r\n\r\n" * 70), (7, "", LONG),
         (8, "http://a.example/8", "z" * 3_000_000)]


def test_round_trip(spark, tmp_path):
    pages = spark.createDataFrame(PAGES, "page_id long, url string, html string").withColumn("size", F.lit("x"))
    write_archives(pages.repartition(2), str(tmp_path / "a"))
    rows = {r["page_id"]: r for r in read_archives(spark, str(tmp_path / "a"), payload=True).collect()}
    assert len(rows) == len(PAGES)
    for page, _, html in PAGES:
        payload, row, first = (html or "").encode(), rows[page], 1 if page in (2, 7) else None
        assert (row["payload_bytes"], row["payload_digest"]) == (len(payload), sha256(payload).hexdigest())
        assert (row["record_type"], row["refers_to"]) == ("revisit" if first else "response", first)
        assert row["payload"] is None if first else bytes(row["payload"]) == payload


def test_any_decoder_can_read_the_frames(spark, tmp_path):
    pages = spark.createDataFrame([(i, "u", f"{LONG} {i}") for i in range(200)], "page_id long, url string, html string")
    write_archives(pages.coalesce(1), str(tmp_path / "a"))
    data = next((tmp_path / "a").glob("part-*")).read_bytes()
    assert int.from_bytes(data[:4], "little") == DICTIONARY_FRAME
    size = int.from_bytes(data[4:8], "little")
    reader = zstandard.ZstdDecompressor(dict_data=zstandard.ZstdCompressionDict(data[8:8 + size]))
    plain = reader.stream_reader(io.BytesIO(data[8 + size:]), read_across_frames=True).read()
    assert plain == b"".join(records_of(data)) and plain.count(b"WARC-Type: response") == 200


def test_no_pages(spark, tmp_path):
    pages = spark.createDataFrame([], "page_id long, url string, html string")
    write_archives(pages, str(tmp_path / "a"))
    assert read_archives(spark, str(tmp_path / "a")).count() == 0


def test_loose_page_ids(spark, tmp_path):
    # Made up: pages without an id, and one id with two payloads and a repeated row.
    rows = [(None, "a", LONG), (None, "b", LONG), (1, "c", LONG), (2, "d", LONG), (2, "d", LONG), (2, "e", LONG + "!")]
    write_archives(spark.createDataFrame(rows, "page_id long, url string, html string"), str(tmp_path / "a"))
    found = read_archives(spark, str(tmp_path / "a")).select("page_id", "url", "refers_to").collect()
    assert sorted(map(tuple, found), key=str) == sorted(
        [(None, "a", None), (None, "b", None), (1, "c", None), (2, "d", 1), (2, "d", 1), (2, "e", None)], key=str)

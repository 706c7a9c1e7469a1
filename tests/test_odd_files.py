"""Raw folders with odd file names, and without files."""

import datetime as dt

import pytest

from mercato.plans.pipeline import full_refresh
from mercato.sources.raw_files import MissingRawFileError, csv_folder_ingest


def test_every_csv_name_loads_its_own_rows(spark, tmp_path):
    sizes = {"_orders.csv": 3, "[a].csv": 2, "a.csv": 1, "a b.csv": 4}
    (tmp_path / "raw").mkdir()
    for name, rows in sizes.items():
        (tmp_path / "raw" / name).write_text("x\n" + "1\n" * rows)
    got = csv_folder_ingest(spark, str(tmp_path / "raw"), str(tmp_path / "lake")).collect()
    assert {r.file: r.rows for r in got} == sizes


def test_an_empty_raw_folder_names_what_is_missing(spark, tmp_path):
    (tmp_path / "raw").mkdir()
    (tmp_path / "lake").mkdir()
    with pytest.raises(MissingRawFileError, match="customers.csv"):
        full_refresh(spark, str(tmp_path / "raw"), str(tmp_path / "lake"), dt.datetime(2021, 4, 1))

"""Quality gate and model tests on the golden data and failing variants."""

import pytest

from mercato.operators.quality import QualityGateError
from mercato.plans.gates import bronze_quality_gate, bronze_quality_report
from tests.golden import GOLDEN, golden_tables


def failed(report):
    return sorted((r.table_name, r.column_name, r.check_name, r.violations)
                  for r in report.where("not passed").collect())


def test_golden_data_passes_all_47_checks(spark):
    report = bronze_quality_gate(spark, golden_tables(spark))
    assert report.count() == 47
    assert failed(report) == []


def test_every_failure_is_reported_before_stopping(spark):
    items = GOLDEN["order_items"].replace("o2,1,p2,s2,30,", "o2,1,p2,,-1,")
    geo = GOLDEN["geolocation"].replace("01001,-90,180", "01001,90.5,180")
    tables = golden_tables(spark, order_items=items, geolocation=geo)
    assert failed(bronze_quality_report(spark, tables)) == [
        ("geolocation", "geolocation_lat", "range", 1),
        ("order_items", "price", "non_negative", 1),
        ("order_items", "seller_id", "not_null", 1)]
    with pytest.raises(QualityGateError) as err:
        bronze_quality_gate(spark, tables)
    assert len(err.value.failures) == 3


def test_text_that_is_not_a_number_fails_non_negative(spark):
    items = GOLDEN["order_items"].replace("o2,1,p2,s2,30,", "o2,1,p2,s2,abc,")
    assert failed(bronze_quality_report(spark, golden_tables(spark, order_items=items))) == [
        ("order_items", "price", "non_negative", 1)]


def test_bad_item_number_passes_the_gate(spark):
    items = GOLDEN["order_items"].replace("o2,1,p2,s2,30,", "o2,x,p2,s2,30,")
    assert failed(bronze_quality_report(spark, golden_tables(spark, order_items=items))) == []


def test_missing_column_skips_its_value_checks(spark):
    customers = "\n".join(",".join(line.split(",")[1:]) for line in GOLDEN["customers"].split("\n"))
    report = bronze_quality_report(spark, golden_tables(spark, customers=customers))
    assert failed(report) == [("customers", "customer_id", "column_present", 1)]
    assert report.where("table_name = 'customers' and check_name = 'not_null'").count() == 0
    assert report.count() == 46


def test_missing_table_gives_only_its_presence_row(spark):
    report = bronze_quality_report(spark, golden_tables(spark, sellers=None))
    assert failed(report) == [("sellers", None, "table_present", 1)]
    assert report.where("table_name = 'sellers'").count() == 1


def test_nan_and_null_coordinates_are_ignored(spark):
    geo = GOLDEN["geolocation"] + "\n03003,NaN,"
    assert failed(bronze_quality_report(spark, golden_tables(spark, geolocation=geo))) == []

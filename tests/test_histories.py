"""Address and price histories, payment reconciliation and the revenue bridge, worked out by hand."""

import datetime as dt

from mercato.plans.histories import customer_address_history, product_price_history
from mercato.plans.reconciliation import order_payment_reconciliation
from tests.golden import frame

D = dt.datetime

PURCHASES = """order_id,customer_id,order_purchase_timestamp
o1,c1,2021-01-05 10:00:00
o1,c1,2021-02-01 10:00:00
o2,c1,2021-03-01 09:00:00
o3,c2,2021-03-01 09:00:00
o4,c1,2021-05-01 00:00:00
o5,c1,no date
o6,c3,2021-01-01 00:00:00"""


def rows(df):
    return sorted(tuple(r) for r in df.collect())


def test_moving_back_starts_a_new_address_version(spark):
    customers = frame(spark, """customer_id,customer_unique_id,customer_zip_code_prefix
c1,u1,01000
c1,u1,01000
c2,u1,02000
c3,u2,""")
    # o1 shows up in two months and counts once; o2 and o3 are simultaneous, so zip order decides.
    assert rows(customer_address_history(frame(spark, PURCHASES), customers)) == [
        ("u1", 1, "01000", D(2021, 1, 5, 10), D(2021, 3, 1, 9), 2),
        ("u1", 2, "02000", D(2021, 3, 1, 9), D(2021, 5, 1), 1),
        ("u1", 3, "01000", D(2021, 5, 1), None, 1)]


def test_returning_price_starts_a_new_version(spark):
    items = frame(spark, """order_id,order_item_id,product_id,seller_id,price
o1,1,p1,s1,10
o1,1,p1,s1,10
o1,2,p1,s1,10
o2,1,p1,s1,10
o3,1,p1,s1,12
o4,1,p1,s1,10
o4,2,p1,s1,
o5,1,p1,s1,99
o6,1,p1,s2,7""")
    got = product_price_history(items, frame(spark, PURCHASES)).collect()
    assert sorted((tuple(r) for r in got), key=lambda r: r[:3]) == [
        ("p1", "s1", 1, 10.0, D(2021, 1, 5, 10), D(2021, 3, 1, 9), 3),
        ("p1", "s1", 2, 12.0, D(2021, 3, 1, 9), D(2021, 5, 1), 1),
        ("p1", "s1", 3, 10.0, D(2021, 5, 1), None, 1),
        ("p1", "s2", 1, 7.0, D(2021, 1, 1), None, 1)]


def test_orders_by_outcome_of_payment(spark):
    items = frame(spark, """order_id,order_item_id,price,freight_value
a,1,10,0.5
a,1,10,0.5
b,1,10,1
c,1,10,1
d,1,10,
e,1,3,0""")
    payments = frame(spark, """order_id,payment_sequential,payment_value
a,1,5
a,2,5.51
b,1,12
c,1,10.9
d,1,10
f,1,""")
    assert rows(order_payment_reconciliation(items, payments)) == [
        ("a", 10.5, 10.51, 1, "balanced"), ("b", 11.0, 12.0, 100, "overpaid"),
        ("c", 11.0, 10.9, -10, "underpaid"), ("d", 10.0, 10.0, 0, "missing_amount"),
        ("e", 3.0, None, None, "no_payment"), ("f", None, 0.0, None, "no_items")]

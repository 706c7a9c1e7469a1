"""A small hand-worked marketplace data set covering the cleaning rules.

Values are text, as a raw CSV drop delivers them; an empty field is NULL.  The
expected results in the tests were worked out by hand from the rules.
"""

GOLDEN = {
    "orders": """order_id,customer_id,order_status,order_purchase_timestamp,order_approved_at,order_delivered_customer_date,order_estimated_delivery_date
o1,c1, Delivered ,2021-03-01 23:50:00,2021-03-01 23:55:00,2021-03-02 00:10:00,2021-03-05 00:00:00
o1,c1,DELIVERED,2021-03-01 23:50:00,2021-03-01 23:55:00,2021-03-02 00:10:00,2021-03-05 00:00:00
o2,c1,delivered,2021-03-05 08:00:00,,2021-03-10 09:00:00,2021-03-10 00:00:00
o3,c2,delivered,2021-03-01 10:00:00,,2021-03-10 00:00:00,2021-03-10 00:00:00
o4,c3,canceled,2021-03-05 12:00:00,,,2021-03-20 00:00:00
o5,c9,shipped,2021-03-06 07:00:00,,,
o6,c1,delivered,not-a-date,,,
o7,c1,shipped,2021-03-05 20:00:00,,,2021-03-15 00:00:00""",
    "customers": """customer_id,customer_unique_id,customer_city,customer_state
c1,u1,recife,PE
c1,u1,recife,PE
c2,u1,santos,SP
c3,u3,manaus,AM""",
    "order_payments": """order_id,payment_type,payment_value
o1,card,45
o1,card,45
o2,card,40
o3,card,60
o3,voucher,
o4,card,15
o6,card,1000
o7,card,20""",
    "order_items": """order_id,order_item_id,product_id,seller_id,price,freight_value
o1,1,p1,s1,40,5
o1,1,p1,s1,40,5
o1,2,p1,s1,40,5
o2,1,p2,s2,30,
o3,1,p1,s2,50,10
o5,1,p9,s9,8,0
o6,1,p1,s1,999,1""",
    "products": """product_id,product_category_name
p1,toys
p2,""",
    "sellers": """seller_id,seller_city,seller_state
s1,natal,RN
s2,belem,PA""",
    "geolocation": """geolocation_zip_code_prefix,geolocation_lat,geolocation_lng
01001,-90,180
02002,,-46.5""",
}


def frame(spark, text: str):
    """A DataFrame of text columns from CSV-like lines (empty field = NULL)."""
    lines = text.strip("\n").split("\n")
    header = lines[0].split(",")
    rows = [tuple(v if v != "" else None for v in line.split(",")) for line in lines[1:]]
    schema = ", ".join(f"`{c}` string" for c in header)
    return spark.createDataFrame(rows, schema)


def golden_tables(spark, **changes):
    """The golden tables as DataFrames; ``changes`` replaces or removes (None) entries."""
    texts = {**GOLDEN, **changes}
    return {k: (frame(spark, v) if v is not None else None) for k, v in texts.items()}

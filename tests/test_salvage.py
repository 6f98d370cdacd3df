"""Sound lines of rejected deliveries are staged, the others quarantined."""

from __future__ import annotations

import os
from datetime import date

from quayside.plans import salvage, staging
from quayside.sources.raw import date_dir
from quayside.specs import CUSTOMERS, ORDER_ITEMS, STAGED

D1, D2 = date(2025, 12, 1), date(2025, 12, 2)
HEADER = "order_id,order_item_id,product_id,seller_id,shipping_limit_date,price,freight_value"


def _deliver(raw, spec, day, text):
    folder = date_dir(raw, spec, day)
    os.makedirs(folder, exist_ok=True)
    with open(os.path.join(folder, spec.file_name), "w", newline="") as f:
        f.write(text)


def _items(stg, spark):
    return sorted((r.order_id, r.order_item_id, r.ingest_date) for r in staging.read_staged(spark, stg, ORDER_ITEMS).collect())


def _salvage(spark, scratch):
    report = salvage.salvage_rejected_dates(spark, f"{scratch}/raw", f"{scratch}/stg", f"{scratch}/quarantine")
    held = salvage.read_quarantine(spark, f"{scratch}/quarantine").collect()
    return sorted(map(tuple, report.collect())), sorted(((r.table_name, r.ingest_date, r.fields.get("order_id"), r.reason) for r in held), key=str)


def test_each_fault_goes_to_quarantine_and_the_rest_is_staged(spark, scratch):
    raw, stg = f"{scratch}/raw", f"{scratch}/stg"
    lines = [
        "ok,1,p,s,2025-01-01 00:00:00,1.00,0.50", "ok,2,p,s,,1.00,",
        "twice,1,p,s,,1.00,", "twice,1,p,s,,1.00,", "twice,1,p,s,,1.00,",  # repeats of a sound line
        "clash,1,p,s,,1.00,", "clash,01,p,s,,2.00,", "clash,1,p,s,,1.00,",  # one number, two lines
        ",1,p,s,,1.00,", "price,1,p,s,,much,", "number,x,p,s,,1.00,", "short,1,p", "long,1,p,s,,1.00,,,",
    ]
    _deliver(raw, ORDER_ITEMS, D1, "\n".join([HEADER, *lines]) + "\n")
    _deliver(raw, ORDER_ITEMS, D2, f"{HEADER}\nfine,1,p,s,,1.00,\n")
    staging.stage_all(spark, raw, stg, STAGED)
    assert _items(stg, spark) == [("fine", 1, D2)]
    before = os.listdir(f"{stg}/order_items/ingest_date={D2}")
    report, held = _salvage(spark, scratch)
    assert report == [("order_items", D1, 13, 3, 7, 3)]
    assert _items(stg, spark) == [("fine", 1, D2), ("ok", 1, D1), ("ok", 2, D1), ("twice", 1, D1)]
    clash, malformed = "different lines have this key", "malformed line"
    assert sorted((order or "", reason) for _, _, order, reason in held) == [
        ("", "order_id is part of the key and empty"), ("clash", clash), ("clash", clash), ("long", malformed),
        ("number", "order_item_id does not hold a int"), ("price", "price does not hold a decimal(12,2)"), ("short", malformed)]
    assert os.listdir(f"{stg}/order_items/ingest_date={D2}") == before
    assert (report, held) == _salvage(spark, scratch)
    staging.stage_all(spark, raw, stg, STAGED)
    assert len(_items(stg, spark)) == 4


def test_fields_that_span_lines_and_open_quotes(spark, scratch):
    raw, stg = f"{scratch}/raw", f"{scratch}/stg"
    head = "customer_id,customer_unique_id,customer_zip_code_prefix,customer_city,customer_state"
    _deliver(raw, CUSTOMERS, D1, f'{head}\r\na,u,1,"two\r\nlines, ""here""",SP\r\nb,u,1,c,SP\r\nb,u,2,c,SP\r\n   \r\nc,u,1,c,"open\r\n')
    staging.stage_all(spark, raw, stg, STAGED)
    report, held = _salvage(spark, scratch)
    assert report == [("customers", D1, 5, 0, 4, 1)]
    (row,) = staging.read_staged(spark, stg, CUSTOMERS).collect()
    assert row.customer_city == 'two\r\nlines, "here"'


def test_nothing_sound_leaves_the_date_empty(spark, scratch):
    _deliver(f"{scratch}/raw", ORDER_ITEMS, D1, f"{HEADER}\nbad\n")
    staging.stage_all(spark, f"{scratch}/raw", f"{scratch}/stg", STAGED)
    report, held = _salvage(spark, scratch)
    assert report == [("order_items", D1, 1, 0, 1, 0)] and len(held) == 1
    assert _items(f"{scratch}/stg", spark) == []


def test_nothing_rejected(spark, scratch):
    assert _salvage(spark, scratch) == ([], [])

"""Strict CSV reading: text kept exactly, fields bound by position, bad lines fail."""

from __future__ import annotations

import os
from datetime import date, datetime
from decimal import Decimal

import pytest

from quayside.sources.csv_strict import read_csv_strict
from quayside.sources.raw import as_delivery_text, is_delivery_file, write_delivery
from quayside.specs import ORDER_ITEMS, ORDER_REVIEWS, CUSTOMERS


def _write(path: str, text: str, bom: bool = False) -> str:
    os.makedirs(os.path.dirname(path), exist_ok=True)
    with open(path, "wb") as f:
        if bom:
            f.write(b"\xef\xbb\xbf")
        f.write(text.encode("utf-8"))
    return path


# Review texts below are made up for the test.
REVIEWS = (
    'a,b,c,d,e,f,g\r\n'
    'r1,o1,5,"Title, with comma","He said ""great""\r\nsecond line\nthird",2024-01-01 10:00:00,2024-01-02 10:00:00\r\n'
    'r2,o2,1,,"",2024-01-01 00:00:00,\r\n'
    'r3,o3,3,"  padded  ","ends with backslash \\",2024-02-29 23:59:59,2024-03-01 00:00:00\r\n'
)


def test_text_is_preserved_and_fields_bind_by_position(spark, scratch):
    path = _write(os.path.join(scratch, "reviews", "ingest_date=2025-12-03", "r.csv"), REVIEWS, bom=True)
    df = read_csv_strict(spark, [path], ORDER_REVIEWS, base_path=os.path.join(scratch, "reviews"))
    rows = {r["review_id"]: r for r in df.collect()}
    assert set(rows) == {"r1", "r2", "r3"}
    assert rows["r1"]["review_comment_title"] == "Title, with comma"
    assert rows["r1"]["review_comment_message"] == 'He said "great"\r\nsecond line\nthird'
    assert rows["r2"]["review_comment_title"] is None
    assert rows["r2"]["review_comment_message"] == ""
    assert rows["r2"]["review_answer_timestamp"] is None
    assert rows["r3"]["review_comment_title"] == "  padded  "
    assert rows["r3"]["review_comment_message"] == "ends with backslash \\"
    assert rows["r1"]["review_score"] == 5
    assert rows["r1"]["review_creation_date"] == datetime(2024, 1, 1, 10, 0, 0)
    assert rows["r1"]["ingest_date"] == date(2025, 12, 3)


def test_header_only_file_gives_no_rows(spark, scratch):
    path = _write(os.path.join(scratch, "c.csv"), "x,y,z,u,v\n")
    assert read_csv_strict(spark, [path], CUSTOMERS).count() == 0


def test_zip_keeps_leading_zero(spark, scratch):
    path = _write(os.path.join(scratch, "c.csv"), "h1,h2,h3,h4,h5\nc1,u1,01037,sao paulo,SP\n")
    row = read_csv_strict(spark, [path], CUSTOMERS).first()
    assert row["customer_zip_code_prefix"] == "01037"


@pytest.mark.parametrize("line", [
    "o1,1,p,s,2024-01-01 00:00:00,10.00",                 # too few fields
    "o1,1,p,s,2024-01-01 00:00:00,10.00,1.00,extra",      # too many fields
    "o1,1.5,p,s,2024-01-01 00:00:00,10.00,1.00",          # not an integer
    "o1,1,p,s,2024-01-01 00:00:00,123456789012.00,1.00",  # beyond decimal(12,2)
    "o1,1,p,s,2024-02-03 junk,10.00,1.00",                # junk timestamp
    "o1,1,p,s,2024,10.00,1.00",                           # year only
    'o1,1,p,s,2024-01-01 00:00:00,"",1.00',               # empty string in a money column
])
def test_malformed_line_fails_whatever_is_selected(spark, scratch, line):
    good = "o0,1,p,s,2024-01-01 00:00:00,10.00,1.00"
    path = _write(os.path.join(scratch, "i.csv"), f"h1,h2,h3,h4,h5,h6,h7\n{good}\n{line}\n")
    df = read_csv_strict(spark, [path], ORDER_ITEMS)
    with pytest.raises(Exception):
        df.select("order_id").collect()
    with pytest.raises(Exception):
        df.count()


def test_money_keeps_two_decimals(spark, scratch):
    path = _write(os.path.join(scratch, "i.csv"), "h\no1,1,p,s,2024-01-01 00:00:00,10.5,0\n")
    row = read_csv_strict(spark, [path], ORDER_ITEMS).first()
    assert row["price"] == Decimal("10.50") and row["freight_value"] == Decimal("0.00")


def test_written_delivery_round_trips_exactly(spark, scratch):
    # made-up review rows with every awkward text shape
    rows = [
        ("r1", "o1", 5, None, 'quote " and, comma', datetime(2024, 1, 1, 1, 2, 3), None, date(2025, 12, 1)),
        ("r2", "o2", None, "", "multi\r\nline\nend \\", None, datetime(2024, 1, 2), date(2025, 12, 1)),
        ("r3", "o3", 2, "  pad ", "emoji \U0001F600 ção", datetime(2024, 3, 1), datetime(2024, 3, 2), date(2025, 12, 1)),
    ]
    df = spark.createDataFrame(rows, ORDER_REVIEWS.schema())
    folder = os.path.join(scratch, "reviews", "ingest_date=2025-12-01")
    assert write_delivery(spark, as_delivery_text(df, ORDER_REVIEWS), folder, ORDER_REVIEWS.file_name) == 3
    files = [f for f in os.listdir(folder) if not f.startswith(".")]
    assert files and all(is_delivery_file(ORDER_REVIEWS, f) for f in files)
    single = os.path.join(scratch, "one")
    write_delivery(spark, as_delivery_text(df.coalesce(1), ORDER_REVIEWS), single, ORDER_REVIEWS.file_name)
    assert [f for f in os.listdir(single) if not f.startswith(".")] == [ORDER_REVIEWS.file_name]
    back = read_csv_strict(spark, [os.path.join(folder, f) for f in files], ORDER_REVIEWS,
                           base_path=os.path.join(scratch, "reviews"))
    assert sorted(back.collect()) == sorted(df.collect())


@pytest.fixture()
def tiny_splits(spark):
    """Split files every 2000 bytes, as large files are split every 128 MB."""
    settings = {"spark.sql.files.maxPartitionBytes": "2000", "spark.sql.files.openCostInBytes": "0"}
    old = {k: spark.conf.get(k, None) for k in settings}
    for k, v in settings.items():
        spark.conf.set(k, v)
    yield
    for k, v in old.items():
        spark.conf.unset(k) if v is None else spark.conf.set(k, v)


@pytest.mark.parametrize("separator", ["\n", "\r\n"])
def test_many_tasks_read_one_file_with_fields_that_span_lines(spark, scratch, tiny_splits, separator):
    # made-up reviews: some span lines, one spans several splits
    messages = [f'"line {i}\r\n""quoted"", and\n\nmore"' if i % 3 == 0 else f"plain {i}" for i in range(400)]
    messages[200] = '"' + "long, text\n" * 900 + '"'
    lines = [f"r{i},o{i},5,,{m},2024-01-01 10:00:00," for i, m in enumerate(messages)]
    path = _write(os.path.join(scratch, "r.csv"), separator.join(["a,b,c,d,e,f,g", *lines, ""]))
    df = read_csv_strict(spark, [path], ORDER_REVIEWS)
    want = {f"r{i}": m[1:-1].replace('""', '"') if m[0] == '"' else m for i, m in enumerate(messages)}
    rows = df.collect()
    assert len(rows) == 400 and {r["review_id"]: r["review_comment_message"] for r in rows} == want


def test_many_tasks_read_one_plain_file(spark, scratch, tiny_splits):
    lines = [f"c{i},u{i},01037,sao paulo,SP" for i in range(2000)]
    path = _write(os.path.join(scratch, "c.csv"), "\n".join(["h1,h2,h3,h4,h5", *lines, ""]))
    df = read_csv_strict(spark, [path], CUSTOMERS)
    assert df.count() == 2000 and df.rdd.getNumPartitions() > 10


@pytest.mark.parametrize("line", ['c2,u2,01037,"never closed,SP', "   "])
def test_open_quotes_and_lines_of_spaces_fail(spark, scratch, line):
    path = _write(os.path.join(scratch, "c.csv"), f"h1,h2,h3,h4,h5\nc1,u1,01037,a,SP\n{line}\nc3,u3,01037,b,SP\n")
    with pytest.raises(Exception, match="QUAYSIDE_BAD_VALUE|MALFORMED"):
        read_csv_strict(spark, [path], CUSTOMERS).select("customer_id").collect()

"""Landing deliveries into RAW and the manifest of what arrived."""

from __future__ import annotations

import os
from datetime import date

from pyspark.sql import functions as F

from quayside.sources import csv_strict
from quayside.sources.raw import batch_manifest
from quayside.specs import CUSTOMERS, LANDED


def _source(folder: str, files: dict[str, str]) -> str:
    os.makedirs(folder, exist_ok=True)
    for name, text in files.items():
        with open(os.path.join(folder, name), "w", newline="") as f:
            f.write(text)
    return folder


def test_manifest_lists_dates_of_folders_without_expected_files(spark, scratch):
    os.makedirs(f"{scratch}/raw/orders/ingest_date=2025-12-01")
    os.makedirs(f"{scratch}/raw/customers")
    with open(f"{scratch}/raw/orders/ingest_date=2025-12-01/notes.txt", "w") as f:
        f.write("not a delivery")
    rows = batch_manifest(spark, f"{scratch}/raw").collect()
    assert len(rows) == len(LANDED) and not any(r["present"] for r in rows)
    assert {r["ingest_date"] for r in rows} == {date(2025, 12, 1)}
    assert batch_manifest(spark, f"{scratch}/nothing-here").count() == 0


def test_records_that_span_lines_are_counted_without_moving_their_text(spark, scratch, monkeypatch):
    # made-up reviews: breaks inside quotes, an empty line, a line of blanks, a quote that is never closed
    texts = ['a,b\n1,"two\n\nlines ""here"""\n\n2,x\n   \n3,"y\n', 'a,b\r\n1,"long text\r\nof a review"\r\n2,\r\n', '"a\nb",c\n1,2']
    moved, records = [], csv_strict._records

    def watched(lines, separator, strict):
        moved.append(lines.agg(F.max(F.length("value"))).first()[0])
        return records(lines, separator, strict)

    for k, text in enumerate(texts):
        path = f"{_source(f'{scratch}/{k}', {'reviews.csv': text})}/reviews.csv"
        want = csv_strict.read_csv_text(spark, path, CUSTOMERS, mode="PERMISSIVE", one_line_records=False).count()
        with monkeypatch.context() as patch:
            patch.setattr(csv_strict, "_records", watched)
            assert csv_strict.read_csv_text(spark, path, CUSTOMERS, mode="PERMISSIVE", one_line_records=False, only_count=True).count() == want
    assert moved == [1, 1, 1]

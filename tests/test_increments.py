"""Full snapshots staged from deliveries that hold only what changed."""

from __future__ import annotations

from datetime import date

import pytest

from quayside.operators.quality import KeyViolation
from quayside.plans import increments
from quayside.plans.staging import read_staged, staged_dates
from quayside.specs import SELLERS

D = [date(2025, 12, n) for n in range(1, 6)]
SCHEMA = SELLERS.schema(with_batch=False)


def _rows(spark, *rows):
    return spark.createDataFrame([(s, None, city, "SP") for s, city in rows], SCHEMA)


def _staged(spark, root):
    return {(r.ingest_date, r.seller_id): r.seller_city for r in read_staged(spark, root, SELLERS).collect()}


def test_each_date_becomes_a_full_snapshot(spark, scratch):
    root, stg = f"{scratch}/in", f"{scratch}/stg"
    increments.write_increment(spark, root, SELLERS, D[0], _rows(spark, ("a", "x"), ("b", None), ("c", "x")))
    increments.write_increment(spark, root, SELLERS, D[2], _rows(spark, ("b", "y"), ("d", None)), _rows(spark, ("c", None), ("never", None)), D[0])
    increments.write_increment(spark, root, SELLERS, D[3], _rows(spark), None, D[2])
    _rows(spark, ("z", "z")).write.parquet(f"{root}/sellers/ingest_date={D[4]}/changed")  # still being delivered
    expected = {(D[0], "a"): "x", (D[0], "b"): None, (D[0], "c"): "x", **{(d, k): v for d in D[2:4] for k, v in [("a", "x"), ("b", "y"), ("d", None)]}}
    for _ in range(2):  # applied again, nothing changes
        report = increments.stage_from_increments(spark, root, stg, (SELLERS,))
        assert [tuple(r) for r in report.collect()] == [("sellers", D[0], 3, 0, 3), ("sellers", D[2], 2, 2, 3), ("sellers", D[3], 0, 0, 3)]
        assert _staged(spark, stg) == expected


def test_refused_increments_leave_staging_as_it_was(spark, scratch):
    root, stg = f"{scratch}/in", f"{scratch}/stg"
    increments.write_increment(spark, root, SELLERS, D[0], _rows(spark, ("a", "x")))
    increments.write_increment(spark, root, SELLERS, D[3], _rows(spark, ("b", "x")), None, D[2])
    with pytest.raises(increments.MissingSnapshot):
        increments.stage_from_increments(spark, root, stg, (SELLERS,))
    increments.write_increment(spark, root, SELLERS, D[1], _rows(spark, ("b", "x"), ("b", "y")), None, D[0])
    with pytest.raises(KeyViolation):
        increments.stage_from_increments(spark, root, stg, (SELLERS,))
    assert staged_dates(spark, stg, SELLERS) == [D[0]]

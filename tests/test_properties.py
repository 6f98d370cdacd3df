"""Property tests: exact rounding and exact CSV round trips on generated input."""

from __future__ import annotations

import os
from decimal import ROUND_HALF_UP, Decimal
from fractions import Fraction

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from quayside.functions.numeric import rounded_ratio
from quayside.sources.csv_strict import read_csv_strict
from quayside.sources.raw import as_delivery_text, write_delivery
from quayside.specs import SELLERS

SLOW = settings(max_examples=8, deadline=None, suppress_health_check=list(HealthCheck))


def _half_away(q: Fraction, scale: int) -> Decimal:
    sign = -1 if q < 0 else 1
    scaled = abs(q) * 10 ** scale
    whole = int(scaled)
    if scaled - whole >= Fraction(1, 2):
        whole += 1
    return (Decimal(sign * whole) / Decimal(10 ** scale)).quantize(Decimal(1).scaleb(-scale), ROUND_HALF_UP)


@SLOW
@given(st.lists(st.tuples(st.integers(-10**12, 10**12), st.integers(1, 10**6)), min_size=1, max_size=40),
       st.integers(0, 4))
def test_rounded_ratio_matches_exact_fractions(spark, pairs, scale):
    df = spark.createDataFrame(pairs, "a long, b long")
    got = [r[0] for r in df.select(rounded_ratio("a", "b", scale)).collect()]
    assert got == [_half_away(Fraction(a, b), scale) for a, b in pairs]


# Text with every awkward shape a delivered field can have; generated, not real data.
AWKWARD = st.text(alphabet=st.sampled_from(list('ab ,"\\\r\n\tçã😀;\'x')), min_size=0, max_size=12)


@SLOW
@given(st.lists(st.tuples(st.one_of(st.none(), AWKWARD), st.one_of(st.none(), AWKWARD),
                          st.one_of(st.none(), AWKWARD)), min_size=0, max_size=25))
def test_delivery_text_round_trips_exactly(spark, tmp_path_factory, rows):
    folder = str(tmp_path_factory.mktemp("roundtrip"))
    data = [(f"s{i}",) + r for i, r in enumerate(rows)]
    df = spark.createDataFrame(data, SELLERS.schema(with_batch=False))
    target = os.path.join(folder, "sellers", "ingest_date=2025-12-01")
    assert write_delivery(spark, as_delivery_text(df, SELLERS), target, SELLERS.file_name) == len(data)
    files = [os.path.join(target, f) for f in os.listdir(target) if not f.startswith(".")]
    back = read_csv_strict(spark, files, SELLERS).select(*SELLERS.column_names)
    assert sorted(map(tuple, back.collect())) == sorted(data)


@SLOW
@given(st.lists(st.tuples(st.one_of(st.none(), AWKWARD), st.one_of(st.none(), AWKWARD),
                          st.one_of(st.none(), AWKWARD)), min_size=1, max_size=25))
def test_crlf_files_keep_inner_line_breaks(spark, tmp_path_factory, rows):
    folder = str(tmp_path_factory.mktemp("crlf"))
    data = [(f"s{i}",) + r for i, r in enumerate(rows)]

    def field(v):
        if v is None:
            return ""
        return '"' + v.replace('"', '""') + '"'

    text = "h1,h2,h3,h4\r\n" + "".join(",".join([s] + [field(v) for v in rest]) + "\r\n" for s, *rest in data)
    path = os.path.join(folder, "s.csv")
    with open(path, "w", newline="", encoding="utf-8") as f:
        f.write(text)
    back = read_csv_strict(spark, [path], SELLERS).select(*SELLERS.column_names).where(F.lit(True))
    assert sorted(map(tuple, back.collect())) == sorted(data)

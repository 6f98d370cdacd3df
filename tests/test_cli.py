"""The command line runs the same jobs and reports rejections in its exit code."""

from __future__ import annotations

import os

from quayside.cli import run
from quayside.plans.staging import read_staged
from quayside.specs import CUSTOMERS, ORDERS


def _source(folder: str, files: dict[str, str]) -> str:
    os.makedirs(folder, exist_ok=True)
    for name, text in files.items():
        with open(os.path.join(folder, name), "w", newline="") as f:
            f.write(text)
    return folder


def test_land_stage_and_daily_commands(spark, scratch, capsys):
    wh = f"{scratch}/wh"
    good = _source(f"{scratch}/d1", {CUSTOMERS.file_name: "a,b,c,d,e\nc1,u1,01037,x,SP\n"})
    assert run(spark, ["land", "--source", good, "--warehouse", wh, "--date", "2025-12-01"]) == 0
    assert run(spark, ["stage", "--warehouse", wh]) == 0
    assert read_staged(spark, f"{wh}/stg", CUSTOMERS).count() == 1
    bad = _source(f"{scratch}/d2", {CUSTOMERS.file_name: "a,b,c,d,e\nc1,u1,1,x,SP\nc1,u1,1,x,SP\n",
                                    ORDERS.file_name: "a,b,c,d,e,f,g,h\no1,c1,delivered,,,,,\n"})
    code = run(spark, ["daily", "--source", bad, "--warehouse", wh, "--date", "2025-12-02"])
    out = capsys.readouterr().out
    assert code == 1 and "customers\t2025-12-02\trejected\t2" in out
    assert read_staged(spark, f"{wh}/stg", CUSTOMERS).count() == 1
    assert read_staged(spark, f"{wh}/stg", ORDERS).count() == 1


def test_core_and_as_of_commands_on_a_small_warehouse(spark, scratch, small_dir, capsys):
    from tests.test_jobs_by_law import _sources

    sources = _sources(spark, small_dir, f"{scratch}/src")
    wh = f"{scratch}/wh"
    for day in sorted(sources):
        run(spark, ["daily", "--source", sources[day], "--warehouse", wh, "--date", str(day)])
    capsys.readouterr()
    assert run(spark, ["core", "--warehouse", wh]) == 0
    out = capsys.readouterr().out
    assert "fact_orders\t" in out and "dim_product\t" in out
    assert run(spark, ["as-of", "--warehouse", wh, "--cutoff", "2025-12-01", "--output", f"{scratch}/as_of"]) == 0
    assert "fact_orders\t" in capsys.readouterr().out

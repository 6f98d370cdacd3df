"""Jobs survive failed task attempts: retried tasks never duplicate, lose or renumber rows.

Runs in its own Spark process, because task retries in local mode are set
when the context starts (``local[N,F]``).
"""

from __future__ import annotations

import os
import subprocess
import sys
import tempfile
import textwrap

SCRIPT = textwrap.dedent('''
    import sys
    from datetime import date
    from pyspark import TaskContext
    from pyspark.sql import functions as F, types as T
    from quayside.session import build_session
    from quayside.sinks.tables import read_table, replace_by_date

    spark = build_session(master="local[2,3]", shuffle_partitions=2,
                          conf={"spark.ui.showConsoleProgress": "false"})
    spark.sparkContext.setLogLevel("OFF")

    @F.udf(T.LongType())
    def fail_first_attempt(v):
        # a made-up fault: the first attempt of every task dies, as on a lost executor
        if TaskContext.get().attemptNumber() == 0:
            raise RuntimeError("injected task failure")
        return v

    root = sys.argv[1]
    day = date(2025, 12, 1)
    rows = spark.range(0, 1000, numPartitions=4).select(
        F.col("id").cast("string").alias("k"), fail_first_attempt("id").alias("v"))
    result = replace_by_date(spark, rows, root, day, keys=["k"])
    back = read_table(spark, root, T.StructType([T.StructField("k", T.StringType()),
                                                 T.StructField("v", T.LongType()),
                                                 T.StructField("ingest_date", T.DateType())]))
    print("ROWS", result.rows, back.count(), back.select("k").distinct().count())

    from quayside.operators.keys import surrogate_key
    keys = sorted(r[0] for r in surrogate_key(rows, ["k"], "sk", 3).select("sk").collect())
    print("DENSE", keys == list(range(1, 1001)))
''')


def test_writes_and_numbering_survive_failed_attempts():
    work = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    script = os.path.join(work, "retry.py")
    with open(script, "w") as f:
        f.write(SCRIPT)
    repo = os.path.dirname(os.path.dirname(os.path.abspath(__file__)))
    env = dict(os.environ, PYTHONPATH=repo + os.pathsep + os.environ.get("PYTHONPATH", ""))
    out = subprocess.run([sys.executable, script, os.path.join(work, "t")], capture_output=True, text=True,
                         env=env, timeout=600)
    lines = [line for line in out.stdout.splitlines() if line.startswith("ROWS")]
    assert lines, out.stderr[-2000:]
    assert lines[0].split()[1:] == ["1000", "1000", "1000"]
    assert "DENSE True" in out.stdout, out.stderr[-2000:]

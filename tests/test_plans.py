"""Plan checks over every job: no nested-loop or Cartesian joins, no row-at-a-time Python, no global windows."""

import contextlib
import inspect
import io
import os
import re

import pytest

from aqualedger.plans import jobs, reports

EAGER = {"export_report"}   # writes files when called
FORBIDDEN = ("BroadcastNestedLoopJoin", "CartesianProduct", "BatchEvalPython")
# A window over all rows reads a single-partition exchange, possibly through sorts or projections.
GLOBAL_WINDOW = re.compile(r"Window \[[^\n]*\n(?:\s*\+- (?:Sort|Project|WindowGroupLimit)[^\n]*\n)*\s*\+- Exchange SinglePartition")


def _jobs():
    for module in (reports, jobs):
        for name, fn in inspect.getmembers(module, inspect.isfunction):
            sig = inspect.signature(fn)
            if (fn.__module__ == module.__name__ and list(sig.parameters) == ["spark", "root"]
                    and sig.return_annotation in ("DataFrame", "'DataFrame'") and name not in EAGER):
                yield name, fn


@pytest.mark.parametrize("name,fn", list(_jobs()), ids=[n for n, _ in _jobs()])
def test_plan_shape(spark, name, fn):
    df = fn(spark, os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001"))
    buf = io.StringIO()
    with contextlib.redirect_stdout(buf):
        df.explain()
    plan = buf.getvalue()
    assert not [op for op in FORBIDDEN if op in plan], plan
    assert not GLOBAL_WINDOW.search(plan), plan


def test_global_window_pattern_is_recognised(spark):
    from pyspark.sql import Window
    from pyspark.sql import functions as F
    df = spark.range(10).withColumn("rn", F.row_number().over(Window.orderBy("id")))
    buf = io.StringIO()
    with contextlib.redirect_stdout(buf):
        df.explain()
    assert GLOBAL_WINDOW.search(buf.getvalue())

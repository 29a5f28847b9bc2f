"""Delivering stage to its consumer, and runs that last in one folder."""

import json
from datetime import timedelta

from pyspark.sql import functions as F

from tributary.jobs import cdc_jobs
from tributary.jobs.common import DEFAULT_RUN_TS, tables
from tributary.session import new_work_dir
from tributary.sources.landing import read_landing_lines

# Made-up payloads and the fields they give.
PAYLOADS = {
    '{"b":"x \\"y\\" é","A":null,"c":""}': {("b", 'x "y" é'), ("A", None), ("c", "")},
    '{"n":1.50,"big":123456789012345678901234567890123456789012,"e":1e2,"t":true}': {("n", "1.5"), ("big", "123456789012345678901234567890123456789012"), ("e", "100"), ("t", "true")},
    '{"o": {"z": 1, "a": [1, "é", 0.10]}, "s": "{\\"a\\": 1}", "": 0}': {("o", '{"a":[1,"é",0.1],"z":1}'), ("s", '{"a": 1}'), ("", "0")},
    "{}": {(None, None)},
    "[1]": {(None, None)},
    '"x"': {(None, None)},
    '{"a":1,"a":2}': {(None, None)},
    '{"a":1} x': {(None, None)},
}


def test_scheduled_runs_go_on_from_each_other(spark, odd_dir):
    lines = read_landing_lines(tables(spark, odd_dir, "landing_lines")[0])
    whole = cdc_jobs.load_object_run(spark, odd_dir, txn_id=9).read("log", 9)
    names = sorted(r[0] for r in whole.select("file_name").distinct().collect())
    first = F.col("file_name").isin(names[: len(names) // 2])
    root = new_work_dir(spark, "schedule-test")
    loaded = []
    for k, landed in enumerate((lines.where(first), lines, lines), 1):
        # Every run opens the folder anew, as a new program would.
        wh = cdc_jobs.scheduled_run(spark, odd_dir, root, landed, k, DEFAULT_RUN_TS + timedelta(seconds=k))
        loaded.append(wh.read("log", k).count())
    assert loaded[1] > 0 and loaded[2] == 0 and sum(loaded) == whole.count()
    assert wh.finished_runs() == [1, 2, 3]

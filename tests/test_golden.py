"""Small golden cases: a landing file, a CDC batch in both modes, bucket bounds and watermarks.

Every line, payload and key below is made up for the test.
"""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from tributary.operators import cdc, slicing
from tributary.operators.parsing import classify_lines
from tributary.operators.watermarks import JobSpec, next_watermark
from tributary.sources.landing import read_landing_lines

LANDING = [
    'CUSTOMER|1|ERP|ADDR|K1|20190502131415|{NAME: "Ann", CITY: "Oslo"}|N|UnProcessed',
    'CUSTOMER|2|ERP|ADDR|K2|20190502131415|{"NAME": "Bo"}|N|UnProcessed',
    'CUSTOMER|3|ERP|ADDR|K3|20190502131415|{"NAME": "A|B"}|Y|UnProcessed',
    'CUSTOMER|4|ERP|ADDR|K4|20190502131415|{NAME: "A|B"}|N|UnProcessed',
    'CUSTOMER|5|ERP|ADDR|K5|20190502131415|{NAME: "Zoë"}|N|UnProcessed',
    "CUSTOMER|6|ERP|ADDR|K6|20190502131415|{}|N|UnProcessed",
    'CUSTOMER|7|ERP|ADDR|K7|20190502131415|{"NAME": "Cy"}|X|UnProcessed',
    'CUSTOMER|8|ERP|ADDR|K8|20190502131415|{"NAME": "Di"}|N|Done',
    'VENDOR|9|ERP|ADDR|K9|20190502131415|{"NAME": "Ed"}|N|UnProcessed',
    'CUSTOMER|10|ERP|ADDR|K10|20190502131415|{"NAME": "Fa',
    'CUSTOMER|11|ERP|ADDR|K11|20190502131415|{NAME: "Gus"}|N|UNPROCESSED',
]
EXPECTED_LINES = {
    1: (1, '{"CITY":"Oslo","NAME":"Ann"}'),
    2: (2, '{"NAME":"Bo"}'),
    3: (2, '{"NAME":"A|B"}'),
    4: (None, None),
    5: (1, '{"NAME":"Zo"}'),
    6: (None, None),
    7: (None, None),
    8: (None, None),
    9: (None, None),
    10: (None, None),
    11: (1, '{"NAME":"Gus"}'),
}


def test_landing_file(spark):
    rows = [("/x/customer/inbound/CUSTOMER_Current_20190502_000000_1.dat", i + 1, line) for i, line in enumerate(LANDING)]
    lines = read_landing_lines(spark.createDataFrame(rows, "file_path string, line_number bigint, line string"))
    got = {r["line_number"]: (r["load_pass"], r["payload_json"], r["reason"]) for r in classify_lines(lines, [], "CUSTOMER").collect()}
    for number, (load_pass, payload) in EXPECTED_LINES.items():
        assert got[number][:2] == (load_pass, payload), number
        assert (got[number][2] is None) == (load_pass is not None)
    assert {r["file_name"] for r in lines.collect()} == {"CUSTOMER__20190502_000000_1.dat"}


T0 = dt.datetime(2026, 1, 1)
A, B = '{"v":"A"}', '{"v":"B"}'
BATCH = [
    (1, "k1", A, "N", 20), (2, "k1", A, "N", 21), (3, "k1", B, "N", 22), (4, "k2", A, "N", 30), (5, "k3", B, "N", 30),
    (6, "k4", B, "N", 30), (7, "k5", B, "N", 20), (8, "k5", A, "N", 30), (9, "k6", B, "N", 30), (10, "k7", A, "Y", 30),
    (11, "k8", A, "N", 30), (12, "k8", B, "N", 30), (13, "k9", B, "N", 20),
]
STAGE = [
    ("k2", A, "N", 10, "Completed"), ("k3", A, "N", 50, "Completed"), ("k4", A, "N", 10, "UnProcessed"),
    ("k5", A, "N", 10, "Completed"), ("k6", A, "Y", 10, "Completed"), ("k7", A, "N", 10, "Completed"),
    ("k9", A, "N", 20, "Completed"),
]
DEFAULT = ["Passed_Dup_PreStg", "Passed", "Completed", "Passed_Dup_Stg", "Passed", "Deferred", "Completed",
           "Passed_Dup_Stg", "Completed", "Completed", "Completed", "Completed", "Passed"]
FIFO = ["Passed_Dup_PreStg", "Completed", "Deferred", "Passed_Dup_Stg", "Passed", "Deferred", "Completed",
        "Passed_Dup_Stg", "Completed", "Completed", "Completed", "Deferred", "Passed"]


def _frames(spark):
    batch = spark.createDataFrame(
        [(s, "CUSTOMER", "1", "ERP", "ADDR", k, T0 + dt.timedelta(seconds=t), p, d, "UnProcessed") for s, k, p, d, t in BATCH],
        "record_sequence_id bigint, object_name string, object_id string, source string, table_name string, "
        "table_key string, source_ts timestamp_ntz, payload_json string, deleted string, status string",
    )
    stage = spark.createDataFrame(
        [("ERP", "CUSTOMER", "1", "ADDR", k, T0 + dt.timedelta(seconds=t), p, st, d, T0, T0, 7) for k, p, d, t, st in STAGE],
        "source string, object_name string, object_id string, table_name string, table_key string, source_ts timestamp_ntz, "
        "payload_json string, status string, deleted string, created_ts timestamp_ntz, last_updated timestamp_ntz, txn_id bigint",
    )
    return batch, stage


@pytest.mark.parametrize("mode,expected", [("latest", DEFAULT), ("fifo", FIFO)])
def test_cdc_case(spark, mode, expected):
    batch, stage = _frames(spark)
    got = {r["record_sequence_id"]: r["status"] for r in cdc.classify_batch(batch, stage, mode).collect()}
    assert [got[i] for i in range(1, 14)] == expected


def test_cdc_case_merge(spark):
    batch, stage = _frames(spark)
    run_ts = dt.datetime(2026, 7, 1)
    merged = cdc.upsert_stage(stage, cdc.merge_candidates(cdc.classify_batch(batch, stage)), "CUSTOMER", 99, run_ts)
    got = {r["table_key"]: (r["payload_json"], r["deleted"], int((r["source_ts"] - T0).total_seconds()), r["status"]) for r in merged.collect()}
    changed = {"k1": (B, "N", 22), "k5": (B, "N", 20), "k6": (B, "N", 30), "k7": (A, "Y", 30), "k8": (B, "N", 30)}
    for key, (p, d, t) in changed.items():
        assert got[key] == (p, d, t, "UnProcessed")
    for key, p, d, t, st in STAGE:
        if key not in changed:
            assert got[key] == (p, d, t, st)
    assert merged.count() == len(STAGE) + 2


BOUNDS = [
    ([1, 2, 3, 3, 3, 4, 5, 6, 7], [(1, 3), (3, 4), (5, 7)], [(1, 3), (4, 4), (5, 7)], [(None, 3), (3, 4), (4, None)]),
    ([1] * 7 + [2, 3], [(1, 1), (1, 1), (1, 3)], [(1, 1), (2, 3)], [(None, 1), (1, None)]),
    ([1, 2, 3, 3, 3.5, 4, 5, 6, 7], [(1, 3), (3, 4), (5, 7)], [(1, 3), (3.5, 4), (5, 7)], [(None, 3), (3, 4), (4, None)]),
]


@pytest.mark.parametrize("values,ntile,rank,ranges", BOUNDS)
def test_bounds(spark, values, ntile, rank, ranges):
    df = spark.createDataFrame([(float(v),) for v in values], "q double")
    nt = slicing.ntile_bounds(df, "q", 3).orderBy("bucket")
    assert [(r["min_value"], r["max_value"]) for r in nt.collect()] == ntile
    rk = slicing.rank_bounds(df, "q", 3).orderBy("bucket")
    assert [(r["min_value"], r["max_value"]) for r in rk.collect()] == rank
    rg = slicing.disjoint_ranges(slicing.ntile_bounds(df, "q", 3)).orderBy("slice_id")
    assert [(r["lower_exclusive"], r["upper_inclusive"]) for r in rg.collect()] == ranges


def test_watermark_sequence():
    first = next_watermark(JobSpec(1, "entry_id", "ID", None, False, None, None, {}), 100)
    assert first[6:] == (100, 100, None, None)
    old = dict(zip(["from_ts", "to_ts", "prev_from_ts", "prev_to_ts", "from_id", "to_id", "prev_from_id", "prev_to_id"], first[2:]))
    second = next_watermark(JobSpec(1, "entry_id", "ID", None, True, None, 100, old), 150)
    assert second[6:] == (100, 150, 100, 100)


def test_protect_reverts_keeps_the_revert(spark):
    batch, stage = _frames(spark)
    got = {r["record_sequence_id"]: r["status"] for r in cdc.classify_batch(batch, stage, protect_reverts=True).collect()}
    assert (got[7], got[8]) == ("Passed", "Passed_Dup_Stg")
    assert [got[i] for i in range(1, 7)] == DEFAULT[:6]


def test_keep_unicode(spark):
    rows = [("/x/customer/inbound/C_1.dat", 1, LANDING[4])]
    lines = read_landing_lines(spark.createDataFrame(rows, "file_path string, line_number bigint, line string"))
    got = classify_lines(lines, [], "CUSTOMER", keep_unicode=True).first()
    assert (got["load_pass"], got["payload_json"]) == (1, '{"NAME":"Zoë"}')


def test_classification_shuffles_digests_at_most_four_times(spark, small_dir):
    from tributary.tables import read_table

    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        batch = cdc.pending_batch(read_table(spark, small_dir, "prestage_log"), "CUSTOMER")
        result = cdc.classify_batch(batch, read_table(spark, small_dir, "stage_rows")).select("record_sequence_id", "status")
        result.collect()
        plan = result._jdf.queryExecution().executedPlan().toString().split("Initial Plan")[0].splitlines()
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    shuffles = [line for line in plan if "Exchange hashpartitioning" in line and "ReusedExchange" not in line]
    assert 0 < len(shuffles) <= 4


def test_rows_without_payload_or_flag_equal_no_other_row(spark):
    rows = [(1, None, "N"), (2, None, "N"), (3, "{}", None), (4, "{}", None), (5, "{}", "N"), (6, "{}", "N")]
    batch = spark.createDataFrame(
        [(seq, "S", "T", "K", None, payload, flag, "UnProcessed") for seq, payload, flag in rows],
        "record_sequence_id bigint, source string, table_name string, table_key string, source_ts timestamp_ntz, payload_json string, deleted string, status string",
    )
    stage = batch.where("record_sequence_id in (1, 3)").withColumn("status", F.lit("Completed"))
    got = {r["record_sequence_id"]: r["status"] for r in cdc.classify_batch(batch, stage).collect()}
    assert got == {1: "Completed", 2: "Completed", 3: "Completed", 4: "Completed", 5: "Passed_Dup_PreStg", 6: "Completed"}

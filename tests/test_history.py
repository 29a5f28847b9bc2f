"""Record histories from the change log, on small made-up rows and against a walk in Python."""

import datetime as dt
import json
from collections import defaultdict
from decimal import Decimal

from tributary.jobs import cdc_jobs
from tributary.tables import read_table

LOG = "record_sequence_id bigint, object_name string, source string, table_name string, table_key string, payload_json string, txn_id bigint, status string"


def test_field_changes_equal_a_walk_over_the_log(spark, small_dir, odd_dir):
    for folder in (small_dir, odd_dir):
        runs = defaultdict(dict)
        for r in read_table(spark, folder, "prestage_log").where("status = 'Completed'").collect():
            of_record = runs[r["object_name"], r["source"], r["table_name"], r["table_key"]]
            txn = -1 if r["txn_id"] is None else r["txn_id"]
            of_record[txn] = max(of_record.get(txn, (-1, None)), (r["record_sequence_id"], r["payload_json"]), key=lambda v: v[0])
        expected = {}
        for of_record in runs.values():
            ordered = [of_record[txn] for txn in sorted(of_record)]
            for (_, old), (seq, new) in zip(ordered, ordered[1:]):
                old, new = _fields(old), _fields(new)
                expected |= {(seq, f): (old.get(f), new.get(f)) for f in old.keys() | new.keys() if old.get(f) != new.get(f)}
        got = {(r["record_sequence_id"], r["field"]): (r["old_value"], r["new_value"]) for r in cdc_jobs.field_change_log(spark, folder).collect()}
        assert got == expected


def _fields(payload):
    try:
        value = json.loads(payload or "", parse_float=Decimal)
    except ValueError:
        return {}
    if not isinstance(value, dict):
        return {}
    return {k: json.dumps(v, sort_keys=True, separators=(",", ":"), ensure_ascii=False, default=float) for k, v in value.items()}

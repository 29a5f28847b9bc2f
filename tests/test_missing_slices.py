"""Finding slices that did not land exactly, on planned and landed rows built here."""

from tributary.plans.replication import missing_slices


def test_missing_slices(spark):
    planned = [(k, 1) for k in range(10)] + [(k, 2) for k in range(10, 20)] + [(k, 3) for k in range(20, 25)] + [(99, 4)]
    landed = (
        [(k, 1) for k in range(10)]  # slice 1 complete
        + [(k, 2) for k in range(10, 19)]  # slice 2 misses key 19
        + [(k, 3) for k in range(20, 25)] + [(20, 3)]  # slice 3 lands key 20 twice
    )  # slice 4 never landed
    schema = "entry_id bigint, slice_id int"
    got = {
        r["slice_id"]: (r["planned_rows"], r["landed_rows"])
        for r in missing_slices(spark.createDataFrame(planned, schema), spark.createDataFrame(landed, schema), "entry_id").collect()
    }
    assert got == {2: (10, 9), 3: (5, 6), 4: (1, 0)}


def test_wrong_rows_in_a_slice_count_as_missing(spark):
    schema = "entry_id bigint, slice_id int"
    planned = spark.createDataFrame([(1, 1), (2, 1)], schema)
    landed = spark.createDataFrame([(1, 1), (3, 1)], schema)
    got = [tuple(r) for r in missing_slices(planned, landed, "entry_id").collect()]
    assert got == [(1, 2, 2)]

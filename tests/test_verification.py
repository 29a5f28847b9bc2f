"""Row checks of a copy and gaps between read and replicated tables, on rows made up for the test."""

from tributary.operators.catalog import replication_gaps
from tributary.operators.verification import row_differences


def test_row_differences(spark):
    schema = "note string, id bigint, amount decimal(9,2)"
    source = spark.createDataFrame([("a", 1, None), ("b", 2, None), (None, 3, None), ("é", 4, None), ("e", 5, None), ("f", None, None)], schema)
    target = spark.createDataFrame([("a", 1, None), ("b ", 2, None), ("", 3, None), ("é", 4, None), ("e", 5, None), ("e", 5, None), ("g", 6, None), ("g", 6, None)], schema)
    got = {r["id"]: (r["finding"], r["changed_columns"]) for r in row_differences(source, target, "id").collect()}
    changed = ("CHANGED", "note")
    assert got == {2: changed, 3: changed, 4: changed, 5: ("REPEATED", None), 6: ("EXTRA", None), None: ("MISSING", None)}
    assert row_differences(source, source, "id").isEmpty()
    assert row_differences(source, source.withColumn("amount", source["id"].cast("decimal(9,2)")), "id").count() == 5


def test_replication_gaps(spark):
    catalog = spark.createDataFrame(
        [("PROD", db, s, t) for db, s, t in [("D", "FIN", "A"), ("D", "LOG", "A"), ("D", "FIN", "B"), ("D", "FIN", "C"), ("D", "FIN", "E")]] * 2 + [("QA", "D", "FIN", "Q")],
        "environment string, db_instance string, schema_name string, table_name string",
    )
    jobs = spark.createDataFrame(
        [("PROD", "D", "FIN_V", "A"), ("PROD", "D", "FIN", "C"), ("QA", "D", "FIN", "B")], "env string, source_db string, source_schema string, source_table string"
    )
    views = spark.createDataFrame([("FIN_V", "FIN")], "view_schema_name string, db_schema_name string")
    read = spark.createDataFrame([(1, 1, "A"), (1, 2, "FIN.A"), (2, 1, "FIN_V.B"), (2, 2, "X.FIN.B"), (3, 1, "OTHER.C"), (4, 1, "Q")], "query_id bigint, position int, table_name string")
    got = {(r["schema_name"], r["table_name"]): (r["queries"], r["jobs"], r["gap"]) for r in replication_gaps(read, catalog, jobs, views).collect()}
    assert got == {("LOG", "A"): (1, 0, "NOT_REPLICATED"), ("FIN", "B"): (1, 0, "NOT_REPLICATED"), ("FIN", "C"): (0, 1, "NOT_READ")}

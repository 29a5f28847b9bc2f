"""Reading landed text files with exact line numbers, also when a file is split across tasks."""

import os
import tempfile

from tributary.sources.landing import read_landed_text


def test_line_numbers_across_splits(spark):
    folder = tempfile.mkdtemp(prefix="landed-")
    inbound = os.path.join(folder, "customer", "inbound")
    os.makedirs(inbound)
    # Made-up change lines for the test, including an empty and a non-ASCII line.
    lines = [f"CUSTOMER|{i}|ERP|ADDR|K{i}|20190502131415|{{\"N\": \"{'x' * (i % 50)}\"}}|N|UnProcessed" for i in range(3000)]
    lines[10] = ""
    lines[20] = "Zoë|ünïcode"
    with open(os.path.join(inbound, "CUSTOMER_Current_20190502_000000_1.dat"), "w", encoding="utf-8") as fh:
        fh.write("\n".join(lines) + "\n")
    with open(os.path.join(inbound, "CUSTOMER_20190503_000000_2.dat"), "w", encoding="utf-8") as fh:
        fh.write("a\nb\n")
    old = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "16k")
    try:
        got = read_landed_text(spark, inbound).collect()
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", old)
    big = sorted((r["line_number"], r["full_string"]) for r in got if r["file_name"] == "CUSTOMER__20190502_000000_1.dat")
    assert big == [(i + 1, line) for i, line in enumerate(lines)]
    small = sorted((r["line_number"], r["full_string"]) for r in got if r["file_name"] == "CUSTOMER_20190503_000000_2.dat")
    assert small == [(1, "a"), (2, "b")]

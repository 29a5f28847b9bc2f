"""Archive listing files (``zip_logs/*.lst``): which member came from which archive, when."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tributary.functions.timestamps import parse_exact14_ts


def read_manifest(lines: DataFrame, folder: str = "/zip_logs/") -> DataFrame:
    """Listing lines ``member_file,archive_file,yyyyMMddHHmmss`` as columns.

    Lines with fewer than three fields are dropped; a bad time gives NULL and the
    row is kept. Fields are not trimmed.
    """
    parts = F.split(F.col("full_string"), ",", -1)
    return (
        lines.where(F.col("file_path").contains(folder))
        .select("file_path", "line_number", parts.alias("_p"))
        .where(F.size("_p") >= 3)
        .select(
            "file_path",
            "line_number",
            F.try_element_at("_p", F.lit(1)).alias("member_file"),
            F.try_element_at("_p", F.lit(2)).alias("archive_file"),
            parse_exact14_ts(F.try_element_at("_p", F.lit(3))).alias("listed_at"),
        )
    )

"""Unpacking of landed archives, made up for the test or read with Python's own modules."""

import gzip
import io
import tarfile

from pyspark.sql import functions as F

from tributary.jobs import landing_jobs
from tributary.tables import read_table


def _tar(files, mode="w"):
    out = io.BytesIO()
    with tarfile.open(fileobj=out, mode=mode) as tar:
        folder = tarfile.TarInfo("data")
        folder.type = tarfile.DIRTYPE
        tar.addfile(folder)
        for name, text in files.items():
            info = tarfile.TarInfo(name)
            info.size = len(text)
            tar.addfile(info, io.BytesIO(text))
    return out.getvalue()


FILES = {"data/a.dat": b"one\ntwo\r\n\nlast", "empty.dat": b"", "b.dat": "é x\n".encode()}
LINES = {("data/a.dat", 1, "one"), ("data/a.dat", 2, "two\r"), ("data/a.dat", 3, ""), ("data/a.dat", 4, "last"), ("b.dat", 1, "é x")}
MEMBERS = {(name, None, None) for name in FILES}


def test_archived_changes_load_like_landed_ones(spark, odd_dir, tmp_path):
    got = landing_jobs.load_archived_changes(spark, odd_dir, str(tmp_path))
    lines, unreadable = 0, set()
    for r in read_table(spark, odd_dir, "landing_archives").collect():
        path, content = r["archive_path"], bytes(r["content"])
        try:
            if path.endswith(".dat.gz"):
                texts = [gzip.decompress(content)]
            else:
                content = gzip.decompress(content) if path.endswith(".gz") else content
                with tarfile.open(fileobj=io.BytesIO(content)) as tar:
                    texts = [tar.extractfile(m).read() for m in tar if m.isfile()]
        except (EOFError, OSError):
            unreadable.add(path)
            continue
        lines += sum(len(text.removesuffix(b"\n").split(b"\n")) for text in texts if text)
    assert unreadable == {r["archive_path"] for r in spark.read.parquet(f"{tmp_path}/unreadable").collect()} != set()
    assert got.count() + spark.read.parquet(f"{tmp_path}/quarantine").count() == lines
    assert spark.read.parquet(f"{tmp_path}/members").agg(F.sum("lines")).first()[0] == lines
    assert got.count() > lines / 2 and got.where("object_name is null or source_ts is null").isEmpty()
    assert got.select("archive_path", "member_file", "line_number").distinct().count() == got.count()

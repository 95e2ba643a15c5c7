"""Loads from landed archives against plain Python that reads the same bytes."""

import io
import posixpath
import re
import zipfile
from collections import Counter

import pytest

from microlake.plans import archives
from microlake.sources.archives import unpack_archives, unpacked_rows
from microlake.sources.lake import store


def number(text, pattern=r"[0-9]+(\.[0-9]+)?"):
    return float(text) if text is not None and re.fullmatch(pattern, text) else None


def landed(rows, needle):
    """(archive, file name, row by column) of every data line."""
    for r in rows:
        try:
            archive = zipfile.ZipFile(io.BytesIO(r["CONTENT"]))
        except zipfile.BadZipFile:
            continue
        for name in archive.namelist():
            base = posixpath.basename(name)
            if needle in base.lower() and base.lower().endswith(".csv"):
                header, *lines = archive.read(name).decode("iso-8859-1").split("\n")
                for line in filter(None, lines):
                    fields = line.split(";") + [""] * 200
                    yield r["FILE_NAME"], base, {c: v or None for c, v in zip(header.split(";"), fields)}


def zipped(**files):
    out = io.BytesIO()
    with zipfile.ZipFile(out, "w", zipfile.ZIP_DEFLATED) as z:
        for name, text in files.items():
            z.writestr(name.replace("__", "/"), text.encode("iso-8859-1"))
    return out.getvalue()


@pytest.fixture
def unpacked(spark, scratch):
    """Made-up archives: two of one name with files of one name, a damaged member, no archive at all, and nothing."""
    broken = bytearray(zipped(**{"enem_c.csv": "A;B\n" + "".join(f"{k * k * 7919 % 99991};{k}\n" for k in range(2000))}))
    broken[2000:2010] = b"\xff" * 10
    rows = [
        (1, "Ex ã=1.zip", zipped(**{"x__enem a.csv": "A;B\n1;é\n\n;2\n3", "y__enem a.csv": "B;A\n7;8\n", "y__leia-me.txt": "no", "other.csv": "A\n1"})),
        (2, "Ex ã=1.zip", zipped(**{"x__enem a.csv": "A;B\n1;é\n", "enem_empty.csv": ""})),
        (3, "broken.zip", bytes(broken)), (4, "page.zip", b"<html>503</html>"), (5, "none.zip", None),
    ]
    archive = spark.createDataFrame(rows, "id long, name string, content binary")
    return store(unpack_archives(archive, f"{scratch}/bronze"), f"{scratch}/log"), f"{scratch}/bronze"


def test_files_of_one_name_survive_and_failures_are_logged(spark, unpacked):
    log, bronze = unpacked
    rows = log.collect()
    assert len({r.target for r in rows if r.target}) == 4
    assert {(r.archive_id, r.member) for r in rows if r.error} == {(1, "other.csv"), (3, "enem_c.csv"), (4, None), (5, None)}
    found = Counter()
    for df in unpacked_rows(spark, bronze, log, "enem", ["A"]):
        found += Counter((r.archive, r.source_file, r.A, r.B) for r in df.collect() if {"A", "B"} <= set(df.columns))
    name = ("Ex ã=1.zip", "enem a.csv")
    assert found == {(*name, 1.0, "é"): 2, (*name, None, "2"): 1, (*name, 3.0, None): 1, (*name, 8.0, "7"): 1}

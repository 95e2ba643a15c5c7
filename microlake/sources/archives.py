"""Landed archives that a table holds as bytes: unpacked to bronze inside tasks, and scanned from there as text.

An unpacked file lies at ``<bronze>/<dataset>/layout=<l>/archive=<a>/source_file=<f>/<id>-<k>.csv``. The layout stands for
the file's header line, so all files below one layout folder bind their fields alike. The archive's id and the member's
number in it keep files of one name apart. Spark reads a layout folder in splits of its own size, so a large file is parsed
by many tasks.
"""

from __future__ import annotations

import hashlib
import io
import posixpath
import re
import zipfile
import zlib
from collections.abc import Collection, Iterator, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from microlake.session import ship_package
from microlake.sources.landing import DEFAULT_ROUTES, _filesystem
from microlake.sources.text import parse_delimited_lines

UNPACKED = "archive_id long, archive string, member string, dataset string, layout string, header string, target string, bytes long, error string"
_DAMAGED = (zipfile.BadZipFile, zlib.error, EOFError, NotImplementedError, RuntimeError)


def _folder_value(name: str) -> str:
    """A name as the value of a partition folder; Spark turns the escapes back."""
    return re.sub(r"[^\w .()+-]", lambda m: f"%{ord(m[0]):02X}" if m[0] < "\x80" else m[0], name)


def _dataset(name: str, routes: Sequence[tuple[str, str]]) -> str | None:
    return next((dataset for needle, dataset in routes if needle in name.lower()), None)


def _copy_member(archive: zipfile.ZipFile, member: zipfile.ZipInfo, place: str, last: str, filesystem) -> tuple[bytes, str, int]:
    """Copies a member under its layout's folder; returns its header line, target and size.

    It streams into a temporary file first, so that neither a failed task nor a damaged member leaves half a file.
    """
    with archive.open(member) as source:
        header = source.readline()
        target = f"{place}/layout={hashlib.sha256(header.rstrip(b'\n')).hexdigest()[:12]}/{last}"
        filesystem.create_dir(posixpath.dirname(target), recursive=True)
        part, size = f"{posixpath.dirname(target)}/_{posixpath.basename(target)}.part", 0
        with filesystem.open_output_stream(part) as out:
            chunk = header
            while chunk:
                out.write(chunk)
                size, chunk = size + len(chunk), source.read(1 << 20)
        filesystem.move(part, target)
    return header.rstrip(b"\n"), target, size


def unpack_archives(archives: DataFrame, bronze: str, routes: Sequence[tuple[str, str]] = DEFAULT_ROUTES) -> DataFrame:
    """Copies the CSV files of landed archives (id, name, content) to their dataset's folder and returns a log of it.

    The log has one row for each CSV file, and one with ``error`` set for an archive or file that can't be read or that no
    route fits; the load goes on without them. It does its work when it is written, which should happen once. ``bronze``
    must be storage that every executor can reach.
    """

    def unpack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        filesystem, root = _filesystem(bronze)
        for batch in batches:
            for archive_id, name, content in zip(*(batch[c] for c in ("id", "name", "content")), strict=True):
                rows, own = [], {"archive_id": archive_id.as_py(), "archive": name.as_py()}
                try:
                    archive = zipfile.ZipFile(pa.BufferReader(content.as_buffer()) if content.is_valid else io.BytesIO())
                except _DAMAGED as e:
                    rows.append(own | {"error": str(e)})
                    archive = None
                for k, member in enumerate(archive.infolist() if archive else ()):
                    base = posixpath.basename(member.filename)
                    if not base.lower().endswith(".csv"):
                        continue
                    row = own | {"member": member.filename, "dataset": _dataset(base, routes)}
                    try:
                        if row["dataset"] is None:
                            raise zipfile.BadZipFile("no dataset for this file name")
                        last = f"archive={_folder_value(own['archive'])}/source_file={_folder_value(base)}/{own['archive_id']}-{k}.csv"
                        header, target, size = _copy_member(archive, member, f"{root.rstrip('/')}/{row['dataset']}", last, filesystem)
                        row |= {"layout": target.split("/layout=")[1].split("/")[0], "header": header.decode("iso-8859-1"), "target": target, "bytes": size}
                    except _DAMAGED as e:
                        row["error"] = str(e)
                    rows.append(row)
                if rows:
                    yield pa.RecordBatch.from_pylist(rows, schema)

    kinds = {"long": pa.int64(), "string": pa.string()}
    schema = pa.schema([(c, kinds[t]) for c, t in (field.split() for field in UNPACKED.split(", "))])
    ship_package(archives.sparkSession)
    # Archives are dealt out by themselves; adaptive execution joins small ones into one task and leaves large ones apart.
    return archives.select("id", "name", "content").repartition("id").mapInArrow(unpack, UNPACKED)


def unpacked_rows(spark: SparkSession, bronze: str, log: DataFrame, dataset: str, doubles: Collection[str] = ()) -> list[DataFrame]:
    """Rows of a dataset's unpacked files: one frame for each header line that occurs, with its fields, ``archive`` and ``source_file``.

    ``log`` is the written result of :func:`unpack_archives`. Every line but the header and empty ones is a row. Empty and
    missing fields are NULL, and so are values in ``doubles`` that are no numbers; all other columns are strings.
    """
    frames = []
    for r in log.where((F.col("dataset") == dataset) & F.col("error").isNull()).select("layout", "header").distinct().orderBy("layout").toLocalIterator():
        reader = spark.read.schema("value string, archive string, source_file string").option("lineSep", "\n")
        line = reader.text(f"{bronze}/{dataset}/layout={r['layout']}").withColumn("value", F.col("value").cast("binary"))
        rows = line.where((F.octet_length("value") > 0) & (F.col("value") != F.lit(bytearray(r["header"].encode("iso-8859-1")))))
        fields = [(c, "double" if c in doubles else "string") for c in r["header"].split(";")]
        frames.append(parse_delimited_lines(rows, "value", fields, keep=["archive", "source_file"]))
    return frames

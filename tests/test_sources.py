import os
import zipfile

import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

from microlake.sources.lake import lake_path, partition_schema, read_partitioned, replace_partition
from microlake.sources.landing import extract_archives, file_manifest, route_files
from microlake.sources.text import align_layouts, csv_string_scan, csv_typed_scan, parse_delimited_lines


def test_lake_path_rejects_unknown_layer():
    assert lake_path("s3://b", "ns", "silver", "enem") == "s3://b/ns/silver/enem"
    with pytest.raises(ValueError):
        lake_path("s3://b", "ns", "platinum", "enem")


def test_replace_partition_guards(spark, scratch):
    path = os.path.join(scratch, "t")
    df = spark.createDataFrame([("a", "2019"), ("b", "2020")], "v string, ano string")
    replace_partition(df.where("ano = '2019'"), path, "ano", "2019")
    replace_partition(df.where("ano = '2020'"), path, "ano", "2020")
    new2020 = spark.createDataFrame([("c", "2020"), ("d", "2020")], "v string, ano string")
    replace_partition(new2020, path, "ano", "2020")
    replace_partition(new2020, path, "ano", "2020")
    schema = partition_schema(df, "ano")
    read = lambda: sorted(tuple(r) for r in read_partitioned(spark, path, schema).select("v", "ano").collect())
    assert read() == [("a", "2019"), ("c", "2020"), ("d", "2020")]
    assert dict(read_partitioned(spark, path, schema).dtypes)["ano"] == "string"
    with pytest.raises(ValueError):
        replace_partition(new2020.limit(0), path, "ano", "2020")
    with pytest.raises(Exception):
        replace_partition(new2020.unionByName(df.where("ano = '2019'")), path, "ano", "2020")
    with pytest.raises(ValueError):
        replace_partition(new2020.withColumn("extra", F.lit(1)), path, "ano", "2020")
    assert read() == [("a", "2019"), ("c", "2020"), ("d", "2020")]


def test_csv_scans(spark, scratch):
    path = os.path.join(scratch, "x_2018.csv")
    with open(path, "wb") as fh:
        fh.write("A;B;C\n1;São;2.5\nx;;\n3;Ré\n".encode("iso-8859-1"))
    schema = T.StructType([T.StructField("A", T.IntegerType()), T.StructField("B", T.StringType()), T.StructField("C", T.DoubleType())])
    got = [tuple(r) for r in csv_typed_scan(spark, path, schema).collect()]
    assert got == [(1, "São", 2.5), (None, None, None), (3, "Ré", None)]
    text = csv_string_scan(spark, path)
    assert text.dtypes == [("A", "string"), ("B", "string"), ("C", "string")]


def test_align_layouts_by_name(spark):
    new = spark.createDataFrame([("1", 10.0, 20.0)], "id string, CN double, CH double")
    old = spark.createDataFrame([("2", 30.0, 40.0, "x")], "id string, CH double, CN double, extra string")
    got = sorted(tuple(r) for r in align_layouts([new, old], ["id", "CN", "CH"]).collect())
    assert got == [("1", 10.0, 20.0), ("2", 40.0, 30.0)]


def test_parse_delimited_lines(spark):
    rows = [("f", 2, "1;AB;2,5;n/d".encode("iso-8859-1")), ("f", 3, "2;Ação;3.5;x;extra".encode("iso-8859-1")), ("f", 4, ";;".encode())]
    df = spark.createDataFrame(rows, "FILE_NAME string, LINE_NO long, LINE binary")
    cols = [("P", "string"), ("S", "string"), ("X", "double"), ("Y", "string")]
    got = [tuple(r) for r in parse_delimited_lines(df, "LINE", cols, keep=["LINE_NO"]).orderBy("LINE_NO").collect()]
    assert got == [(2, "1", "AB", None, "n/d"), (3, "2", "Ação", 3.5, "x"), (4, None, None, None, None)]


def test_route_files(spark):
    names = ["MICRODADOS_ENEM_2018.csv", "ITENS_PROVA_2018.csv", "enem_itens.csv", "microdados_ed_basica_2019.CSV", "Notas  ENEM\t2019.csv"]
    df = spark.createDataFrame([(n,) for n in names], "FILE_NAME string")
    got = {r.FILE_NAME: (r.dataset, r.target) for r in route_files(df, "FILE_NAME").collect()}
    assert got["MICRODADOS_ENEM_2018.csv"] == ("enem", "enem/microdados_enem_2018.csv")
    assert got["ITENS_PROVA_2018.csv"][0] == "itens-prova"
    assert got["enem_itens.csv"][0] == "enem"
    assert got["microdados_ed_basica_2019.CSV"] == ("censo-escolar", "censo-escolar/microdados_ed_basica_2019.csv")
    assert got["Notas  ENEM\t2019.csv"][1] == "enem/notas_enem_2019.csv"
    with pytest.raises(Exception):
        route_files(spark.createDataFrame([("x.csv",)], "FILE_NAME string"), "FILE_NAME").collect()
    with pytest.raises(Exception):
        route_files(spark.createDataFrame([("a enem.csv",), ("A  ENEM.csv",)], "FILE_NAME string"), "FILE_NAME").collect()


def test_extract_archives(spark, scratch):
    src = os.path.join(scratch, "landing")
    os.makedirs(src)
    archive = os.path.join(src, "dump.zip")
    with zipfile.ZipFile(archive, "w") as zf:
        zf.writestr("D/", "")
        zf.writestr("D/A.CSV", "a;b\n1;2\n")
        zf.writestr("D/r.txt", "readme")
    manifest = file_manifest(spark, src, r"\.zip$")
    assert [r.file_name for r in manifest.collect()] == ["dump.zip"]
    dest = os.path.join(scratch, "bronze")
    got = extract_archives(manifest.withColumn("local", F.regexp_replace("path", "^file:", "")), "local", dest, suffix="csv").collect()
    assert [(os.path.basename(r.target), r.bytes) for r in got] == [("A.CSV", 8)]
    assert sorted(os.listdir(dest)) == ["A.CSV"]
    clash = os.path.join(src, "clash.zip")
    with zipfile.ZipFile(clash, "w") as zf:
        zf.writestr("x/A.csv", "1")
        zf.writestr("y/A.csv", "2")
    with pytest.raises(Exception):
        extract_archives(spark.createDataFrame([(clash,)], "p string"), "p", os.path.join(scratch, "b2")).collect()
    again = os.path.join(src, "again.zip")
    with zipfile.ZipFile(again, "w") as zf:
        zf.writestr("E/A.CSV", "other rows")
    with pytest.raises(ValueError, match="A.CSV"):
        extract_archives(spark.createDataFrame([(archive,), (again,)], "p string"), "p", os.path.join(scratch, "b3"))
    assert not os.path.exists(os.path.join(scratch, "b3"))


def test_find_files_and_footprint(spark, scratch):
    from microlake.sources.landing import find_files, folder_footprint

    folder = os.path.join(scratch, "bronze")
    os.makedirs(os.path.join(folder, "sub"))
    for name, size in (("a_2018.csv", 1024), ("b_2018.csv", 2048), ("c_2019.csv", 10)):
        with open(os.path.join(folder, name), "wb") as fh:
            fh.write(b"x" * size)
    with open(os.path.join(folder, "sub", "d_2018.csv"), "wb") as fh:
        fh.write(b"y" * 5)
    got = [os.path.basename(p) for p in find_files(spark, folder, "2018")]
    assert got == ["a_2018.csv", "b_2018.csv", "d_2018.csv"]
    with pytest.raises(FileNotFoundError):
        find_files(spark, folder, "2031")
    assert folder_footprint(spark, folder, "kb") == pytest.approx((1024 + 2048 + 10) / 1024)
    with pytest.raises(ValueError):
        folder_footprint(spark, folder, "tb")


def test_partitions_are_written_without_sorting_whole_tasks(spark, scratch):
    from microlake.sources.lake import OPEN_PARTITIONS, store_by

    runs = lambda n, name: store_by(spark.range(0, 600, 1, 1).selectExpr("id", f"cast(id % {n} as string) as part"), f"{scratch}/{name}", "part")
    before = spark.conf.get("spark.sql.maxConcurrentOutputFileWriters")
    for n in (2, 3 * OPEN_PARTITIONS):  # the second has more partitions than a task keeps open
        assert sorted((r.id, r.part) for r in runs(n, f"by{n}").collect()) == [(i, str(i % n)) for i in range(600)]
    assert spark.conf.get("spark.sql.maxConcurrentOutputFileWriters") == before

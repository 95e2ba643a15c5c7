import pytest
from pyspark.sql import Row
from pyspark.sql import functions as F

from microlake.functions.codes import count_equal, sum_nullsafe
from microlake.operators.aggregates import map_by_group, mean_composite, median_composite
from microlake.operators.clean import cast_by_prefix, sentinel_to_max, sentinel_to_null
from microlake.operators.codes import apply_codebook, one_hot
from microlake.operators.profile import column_catalog, storage_footprint
from microlake.operators.shape import flatten_structs, nest_columns, rename_columns, replicate, union_by_name
from microlake.operators.windows import change_versions, dense_renumber, keep_first


def test_sentinel_to_max_per_group(spark):
    df = spark.createDataFrame([("a", 3), ("a", 7), ("a", 88888), ("a", None), ("b", 88888), ("b", None)], "y string, q int")
    got = sorted(sentinel_to_max(df, ["q"], 88888, by="y").collect(), key=lambda r: (r.y, r.q is None, r.q))
    assert [(r.y, r.q) for r in got] == [("a", 3), ("a", 7), ("a", 8), ("a", None), ("b", None), ("b", None)]


def test_sentinel_to_null(spark):
    df = spark.createDataFrame([("99999999999999",), ("123",), (None,)], "c string")
    assert [r.c for r in sentinel_to_null(df, ["c"], "99999999999999").collect()] == [None, "123", None]


def test_row_counts_and_sums(spark):
    df = spark.createDataFrame([("Sim", "Não", None, "Sim", 2, None, 5), (None, None, None, None, None, None, None)], "a string, b string, c string, d string, x int, y int, z int")
    got = df.select(count_equal(["a", "b", "c", "d"], "Sim").alias("n"), sum_nullsafe(["x", "y", "z"]).alias("s")).collect()
    assert [(r.n, r.s) for r in got] == [(2, 7), (0, 0)]


def test_one_hot_sorted_with_null_last(spark):
    df = spark.createDataFrame([("b",), ("a",), (None,)], "c string")
    out = one_hot(df, "c")
    assert out.columns == ["c", "c_0", "c_1", "c_2"]
    assert [tuple(r)[1:] for r in out.collect()] == [(0, 1, 0), (1, 0, 0), (0, 0, 1)]
    with pytest.raises(ValueError):
        one_hot(df, "c", max_categories=2)


def test_median_and_mean_composite(spark):
    df = spark.createDataFrame([("g", 1.0, 4.0), ("g", 2.0, None), ("g", 3.0, 6.0), ("g", 10.0, None), ("h", 1.0, None)], "k string, a double, b double")
    med = {r.k: r.nota for r in median_composite(df, ["k"], ["a", "b"]).collect()}
    assert med["g"] == pytest.approx(3.75) and med["h"] is None
    mean = {r.k: r.nota for r in mean_composite(df, ["k"], ["a", "b"]).collect()}
    assert mean["g"] == pytest.approx((4.0 + 5.0) / 2)


def test_dense_renumber_and_keep_first_in_string_order(spark):
    df = spark.createDataFrame([("9", "1"), ("10", "2"), ("10", "10"), ("100", "3")], "item string, pos string").withColumn("g", F.lit("x"))
    ranked = dense_renumber(df, "item", ["g"])
    firsts = keep_first(ranked, ["g", "item"], [F.col("pos")])
    got = sorted((r.item, r.pos) for r in firsts.collect())
    assert got == [("1", "10"), ("2", "3"), ("3", "1")]


def test_nest_then_flatten_is_identity(spark):
    df = spark.createDataFrame([(1, "a", 2.0)], "k int, x string, y double")
    nested = nest_columns(df, ["k"], {"G": ["x", "y"]})
    assert nested.columns == ["k", "G"]
    assert flatten_structs(nested, ["k", "G.*"]).collect() == df.collect()


def test_rename_and_union(spark):
    a = spark.createDataFrame([(1, "x")], "A int, B string")
    b = spark.createDataFrame([("y", 2)], "B string, A int")
    assert rename_columns(a, {"A": "Z", "Q": "W"}, lower=True).columns == ["z", "b"]
    assert sorted(tuple(r) for r in union_by_name(a, b).collect()) == [(1, "x"), (2, "y")]


def test_replicate_multiplicity(spark):
    df = spark.createDataFrame([(1,), (1,), (2,)], "v int")
    out = replicate(df, 3)
    assert sorted(r.v for r in out.collect()) == [1] * 6 + [2] * 3


def test_change_versions(spark):
    rows = [("s", 2016, "A"), ("s", 2017, "A"), ("s", 2018, "B"), ("s", 2020, "A"), ("t", 2019, None), ("t", 2020, None)]
    df = spark.createDataFrame(rows, "k string, y int, name string")
    got = sorted(tuple(r) for r in change_versions(df, ["k"], "y", ["name"]).select("k", "inicio", "fim", "name", "atual").collect())
    assert got == [("s", 2016, 2017, "A", False), ("s", 2018, 2018, "B", False), ("s", 2020, 2020, "A", True), ("t", 2019, 2020, None, True)]


def test_cast_by_prefix_and_codebook_keep_order(spark):
    df = spark.createDataFrame([("3", "x", "1")], "QT_A string, NO_B string, IN_C string")
    typed = cast_by_prefix(df, [("QT_", lambda c: c.cast("int"))])
    assert typed.dtypes == [("QT_A", "int"), ("NO_B", "string"), ("IN_C", "string")]
    decoded = apply_codebook(typed, {"IN_C": {"1": "Sim"}})
    assert decoded.columns == ["QT_A", "NO_B", "IN_C"] and decoded.first().IN_C == "Sim"


def test_column_catalog_any_depth(spark):
    df = spark.createDataFrame([Row(a="x", s=Row(b=1, c=None)), Row(a=None, s=Row(b=None, c=2.0))], "a string, s struct<b:int,c:double>")
    got = sorted(tuple(r) for r in column_catalog(df, "t").collect())
    assert got == [("t", "a", "", "string", 2, 1), ("t", "s", "b", "integer", 2, 1), ("t", "s", "c", "double", 2, 1)]


def test_storage_footprint_units(spark):
    df = spark.createDataFrame([("x", 1024), ("x", 1024), ("y", 512)], "t string, n long")
    got = [tuple(r) for r in storage_footprint(df, "t", "n", "kb").collect()]
    assert got == [("x", 2.0), ("y", 0.5)]
    with pytest.raises(ValueError):
        storage_footprint(df, "t", "n", "tb")


def test_map_by_group(spark):
    df = spark.createDataFrame([("b", "2", "x"), ("b", "1", "y"), ("c", "1", "z")], "g string, k string, v string")
    got = {r.g: r.m for r in map_by_group(df, ["g"], "k", "v", "m").collect()}
    assert got == {"b": {"1": "y", "2": "x"}, "c": {"1": "z"}}


def test_configure_for_scale(spark, small_dir):
    from microlake.session import configure_for_scale, input_bytes

    before = spark.conf.get("spark.sql.shuffle.partitions")
    try:
        size = input_bytes(spark, small_dir)
        assert size > 0
        got = configure_for_scale(spark, 100 * 1024**4)
        assert int(got["spark.sql.shuffle.partitions"]) == 819200
        assert spark.conf.get("spark.sql.adaptive.skewJoin.enabled") == "true"
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
        spark.conf.set("spark.sql.files.maxPartitionBytes", str(128 * 1024**2))


def test_job_catalogue_runs_from_the_command_line(spark, small_dir, scratch, capsys):
    import os

    from microlake.__main__ import main
    from microlake.jobs import JOBS

    assert "report_phones" in JOBS and all(callable(f) for f in JOBS.values())
    out = os.path.join(scratch, "phones")
    assert main(["report_phones", small_dir, "--out", out]) == 0
    assert spark.read.parquet(out).columns == ["ano_prova_celular", "celular", "nota"]


def test_report_template_without_dimension(spark, small_dir):
    from microlake.plans.reports import report_template

    df = report_template(spark, small_dir, dimension=None, question="Q022", metric="mean")
    assert df.columns == ["ano_prova", "possui_celular", "nota"]
    assert df.count() > 0

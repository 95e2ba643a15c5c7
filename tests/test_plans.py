"""Physical-plan checks: native expressions only, filters at the scan, pruned columns."""

from microlake.plans import census, reports, star
from microlake.plans.dictionary import codebooks


def plan(df) -> str:
    mode = df.sparkSession._jvm.org.apache.spark.sql.execution.ExplainMode.fromString("formatted")
    return df._jdf.queryExecution().explainString(mode)


def test_silver_exam_has_no_python(spark, small_dir):
    text = plan(star.silver_exam_rows(spark, small_dir))
    assert "BatchEvalPython" not in text and "ArrowEvalPython" not in text


def test_silver_census_has_no_python(spark, small_dir):
    text = plan(census.silver_census(census.census(spark, small_dir), codebooks(spark, small_dir, "school_census")))
    assert "BatchEvalPython" not in text and "ArrowEvalPython" not in text


def test_report_pushes_filters_and_prunes_columns(spark, small_dir):
    text = plan(reports.report_phones(spark, small_dir))
    scans = [line for line in text.splitlines() if line.startswith("PushedFilters:")]
    assert len(scans) == 2
    for line in scans:
        for f in ("IsNotNull(NO_MUNICIPIO_ESC)", "IsNotNull(SG_UF_ESC)", "EqualTo(TP_PRESENCA_CN,1)", "EqualTo(TP_PRESENCA_MT,1)"):
            assert f in line
    schemas = [line for line in text.splitlines() if line.startswith("ReadSchema:")]
    assert all("TX_RESPOSTAS_CN" not in s and "Q001" not in s for s in schemas)
    assert "ObjectHashAggregate" in text


def test_city_year_totals_ignore_column_order(spark, small_dir):
    df = census.census(spark, small_dir)
    shuffled = df.select(*sorted(df.columns, reverse=True))
    whole = census.gold_city_year(census.silver_census(shuffled, codebooks(spark, small_dir, "school_census")))
    assert sorted(map(str, census.city_year_totals(shuffled).collect())) == sorted(map(str, whole.collect()))


def test_clashing_targets_fail_whatever_column_is_kept(spark):
    import pytest

    from microlake.sources.landing import route_files

    # Two made-up names that lead to one target.
    files = spark.createDataFrame([("microdados_enem_2019.csv", 1), ("MICRODADOS_ENEM_2019.csv", 2)], "name string, size long")
    with pytest.raises(Exception, match="two files route to"):
        route_files(files, "name").groupBy("dataset").sum("size").collect()

"""Building blocks whose result no SQL states."""

import pytest
from pyspark.sql import functions as F

from microlake.plans import archives, blocks, census
from microlake.session import read_table


def test_rebuild_with_a_wider_schema_keeps_the_sums(spark, small_dir):
    wide = blocks.schema_overwrite(spark, small_dir)
    narrow = census.census_city_year_build(spark, small_dir)
    natural = {"ANO_CENSO", "NO_MUNICIPIO", "SG_UF"}
    assert set(wide.columns) - set(narrow.columns) == natural
    assert sorted(map(str, wide.select(narrow.columns).collect())) == sorted(map(str, narrow.collect()))
    keys = read_table(spark, small_dir, "school_census").select("NU_ANO_CENSO", "NO_MUNICIPIO", "SG_UF").distinct()
    assert wide.select("ANO_CENSO").distinct().count() == keys.select("NU_ANO_CENSO").distinct().count()


def test_forest_predicts_better_than_the_mean_and_repeats(spark, small_dir):
    found = blocks.rf_regression(spark, small_dir)
    error = F.sqrt(F.avg((F.col("prediction") - F.col("label")) ** 2)).alias("error")
    first = found.agg(error, F.stddev_pop("label").alias("spread"), F.count("prediction").alias("n")).first()
    assert first.error < 0.7 * first.spread
    assert first.n == sum(read_table(spark, small_dir, t).count() for t in ("exam_entries", "exam_entries_legacy"))
    assert blocks.rf_regression(spark, small_dir).agg(error).first().error == pytest.approx(first.error)


def test_every_landed_csv_file_is_unpacked(spark, mid_dir):
    rows = archives.unpacked_archives(spark, mid_dir).collect()
    assert {r.dataset for r in rows if not r.error} == {"enem", "itens-prova", "censo-escolar"}
    assert [r.archive for r in rows if r.error] == ["microdados_enem_2020_009999.zip"]
    stored = spark.read.format("binaryFile").load([r.target for r in rows if r.target]).select("length").collect()
    assert sorted(r.length for r in stored) == sorted(r.bytes for r in rows if r.bytes)

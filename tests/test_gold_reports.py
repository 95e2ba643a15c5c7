"""Stored stars, correlations and table sizes against independent counts."""

import datetime as dt
import os
import re

import numpy as np
import pytest
from microlake.plans import gold_reports, star
from microlake.plans.census import silver_census
from microlake.plans.dictionary import codebooks
from microlake.plans.exam import EXAM_TABLES
from microlake.session import read_table
from microlake.testing import duckdb_rows


def test_correlation_matches_numpy(spark, mid_dir):
    cities = star.exam_census_city_join(spark, mid_dir).where("QT_DIURNO is not null and nota_media is not null").collect()
    _, counted = duckdb_rows(mid_dir, "SELECT NU_ANO_CENSO, upper(strip_accents(NO_MUNICIPIO)), SG_UF, count(*) FROM school_census GROUP BY ALL")
    schools = {tuple(r[:3]): r[3] for r in counted}
    got = gold_reports.score_infrastructure_correlation(spark, mid_dir).collect()
    assert len(got) == 7 * len({r.ANO_PROVA for r in cities})
    for r in got:
        own = [c for c in cities if c.ANO_PROVA == r.ANO_PROVA]
        value = [c[r.medida] / schools[c.ANO_PROVA, c.NO_MUNICIPIO_ESC, c.SG_UF_ESC] for c in own]
        score = [c.nota_media for c in own]
        assert r.cidades == len(own)
        fixed = len(set(value)) < 2 or len(set(score)) < 2
        assert r.correlacao == (None if fixed else pytest.approx(np.corrcoef(score, value)[0, 1]))


def test_footprint_counts_live_files(spark, small_dir, monkeypatch):
    built = {}
    build = star.build_lake
    monkeypatch.setattr(star, "build_lake", lambda *a: built.update(build(*a)) or built)
    rows = star.lake_footprint(spark, small_dir).collect()
    assert [r.size for r in rows] == sorted((r.size for r in rows), reverse=True) and len(rows) == 7
    for r in rows:
        path = built[r.camada, r.tabela].removeprefix("file:")
        files = [os.path.join(d, f) for d, _, names in os.walk(path) for f in names if f.endswith(".parquet")]
        assert r["size"] * 1024**3 == pytest.approx(sum(map(os.path.getsize, files)))
        assert r.linhas == spark.read.parquet(built[r.camada, r.tabela]).count()


def test_silver_rows_carry_the_labels_of_their_layout(spark, mid_dir):
    silver = star.silver_exam_rows(spark, mid_dir).select("NU_INSCRICAO", "ANO_PROVA", "PARTICIPANTE.TP_ST_CONCLUSAO", "QUESTIONARIO_SOCIO_ECONOMICO.Q006", "QUESTIONARIO_SOCIO_ECONOMICO.Q005", "REDACAO.TP_STATUS_REDACAO")
    want = []
    for table in EXAM_TABLES:
        books = codebooks(spark, mid_dir, table)
        for r in read_table(spark, mid_dir, table).collect():
            want.append((r.NU_INSCRICAO, r.NU_ANO, *(books[c].get(r[c]) for c in ("TP_ST_CONCLUSAO", "Q006")), r.Q005, books["TP_STATUS_REDACAO"].get(r.TP_STATUS_REDACAO)))
    order = lambda rows: sorted(map(tuple, rows), key=str)
    assert order(silver.collect()) == order(want)
    assert len({r[2] for r in want if r[1] == "2016"} - {r[2] for r in want if r[1] != "2016"}) == 2

"""Checks of queries whose result is not stated by SQL: brute force, round trips and laws."""

import re

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from microlake.plans import census, exam, items, landing, reports, star
from microlake.testing import duckdb_rows


def _exam_pd(d):
    return pd.concat([pd.read_parquet(f"{d}/exam_entries.parquet"), pd.read_parquet(f"{d}/exam_entries_legacy.parquet")], ignore_index=True)


def test_column_catalog_counts(spark, small_dir):
    got = {(r.Tabela, r.Coluna_1): (r.Tipo, r.linhas, r.preenchidos) for r in landing.column_catalog(spark, small_dir).collect()}
    for t in ("exam_entries", "exam_items", "school_census"):
        df = pd.read_parquet(f"{small_dir}/{t}.parquet")
        for c in df.columns:
            assert got[(t, c)][1:] == (len(df), int(df[c].notna().sum()))
    assert got[("exam_entries", "Q005")][0] == "integer"


def test_distinct_profiles_approx_within_five_percent(spark, mid_dir):
    exact = {r.NU_ANO: r.perfis for r in exam.distinct_profiles(spark, mid_dir).collect()}
    approx = {r.NU_ANO: r.perfis for r in exam.distinct_profiles_approx(spark, mid_dir).collect()}
    assert exact.keys() == approx.keys()
    assert all(abs(approx[k] - exact[k]) <= 0.05 * exact[k] for k in exact)


def _rank_window_ok(values, v, q, n):
    vals = np.sort(np.asarray(values))
    lo, hi = np.searchsorted(vals, v, "left") + 1, np.searchsorted(vals, v, "right")
    return hi >= lo and min(abs(r - q * n) for r in range(lo, hi + 1)) <= 0.01 * n + 1


def test_score_deciles_rank_window(spark, mid_dir):
    ex = _exam_pd(mid_dir)
    areas = {"CN": "NU_NOTA_CN", "CH": "NU_NOTA_CH", "LC": "NU_NOTA_LC", "MT": "NU_NOTA_MT", "REDACAO": "NU_NOTA_REDACAO"}
    rows = exam.score_deciles_approx(spark, mid_dir).collect()
    assert len(rows) == 9 * len({(y, a) for y in ex.NU_ANO.unique() for a in areas if ex.loc[ex.NU_ANO == y, areas[a]].notna().any()})
    for r in rows:
        vals = ex.loc[(ex.NU_ANO == r.NU_ANO), areas[r.area]].dropna().values
        assert _rank_window_ok(vals, r.valor, r.q, len(vals))


def test_report_phones_approx_within_rank_bounds(spark, mid_dir):
    exact = {(r[0], r[1]): r[2] for r in reports.report_phones(spark, mid_dir).collect()}
    approx = {(r[0], r[1]): r[2] for r in reports.report_phones_approx(spark, mid_dir).collect()}
    assert exact.keys() == approx.keys()
    ex = _exam_pd(mid_dir)
    el = ex[ex.NO_MUNICIPIO_ESC.notna() & ex.SG_UF_ESC.notna() & (ex.TP_PRESENCA_CN == "1") & (ex.TP_PRESENCA_CH == "1") & (ex.TP_PRESENCA_LC == "1") & (ex.TP_PRESENCA_MT == "1")]
    bucket = {"A": "0", "B": "1", "C": "2", "D": "3", "E": "4"}
    for (year, b), nota in approx.items():
        g = el[(el.NU_ANO == year) & (el.Q022.map(bucket) == b)]
        lo = hi = 0.0
        for c in ("NU_NOTA_CN", "NU_NOTA_CH", "NU_NOTA_LC", "NU_NOTA_MT", "NU_NOTA_REDACAO"):
            v = np.sort(g[c].dropna().values)
            n = len(v)
            mid = (n + 1) / 2
            ranks = [k for k in range(1, n + 1) if abs(k - mid) <= 0.01 * n + 1]
            lo += v[ranks[0] - 1]
            hi += v[ranks[-1] - 1]
        assert lo / 5 - 1e-9 <= nota <= hi / 5 + 1e-9


def test_item_map_sizes(spark, small_dir):
    silver = items.items_silver_build(spark, small_dir)
    sizes = {(r.ANO_PROVA, r.CO_PROVA): r.n for r in silver.groupBy("ANO_PROVA", "CO_PROVA").agg(F.count(F.lit(1)).alias("n")).collect()}
    maps = {(r.ANO_PROVA, r.CO_PROVA): len(r.INFO_ITEM) for r in items.item_map(spark, small_dir).collect()}
    assert maps == sizes


def test_one_hot_rows_have_one_indicator(spark, small_dir):
    df = exam.one_hot_encode(spark, small_dir)
    ind = [c for c in df.columns if c.startswith("TP_COR_RACA_")]
    assert df.where(sum(F.col(c) for c in ind) != 1).count() == 0


def test_school_history_incremental_equals_batch(spark, small_dir):
    inc = sorted(tuple(r) for r in census.school_history_scd(spark, small_dir).collect())
    batch = sorted(tuple(r) for r in census.school_history_batch(census.census(spark, small_dir)).collect())
    assert inc == batch


def test_gold_star_keys_and_fact_count(spark, small_dir, scratch):
    joined = star.exam_gold_star(spark, small_dir)
    cols, rows = duckdb_rows(small_dir, """
        SELECT count(*) FROM (SELECT * FROM exam_entries UNION ALL BY NAME SELECT * FROM exam_entries_legacy)
        WHERE NO_MUNICIPIO_ESC IS NOT NULL AND SG_UF_ESC IS NOT NULL AND TP_PRESENCA_CN = '1' AND TP_PRESENCA_CH = '1'
          AND TP_PRESENCA_LC = '1' AND TP_PRESENCA_MT = '1'""")
    assert joined.count() == rows[0][0]
    keys = star.city_year_key_exam(spark, small_dir).select("ID_CIDADE_ANO")
    assert joined.select("ID_CIDADE_ANO").distinct().join(keys, "ID_CIDADE_ANO", "left_anti").count() == 0
    fact, participants, questionnaire = (spark.read.parquet(p) for p in star.write_gold_star(star.exam_silver_build(spark, small_dir), scratch).values())
    for dim, key in ((participants, "ID_PARTICIPANTE"), (questionnaire, "ID_QUESTIONARIO_SOCIO_ECONOMICO")):
        assert dim.count() == dim.select(key).distinct().count()
    assert fact.join(questionnaire, "ID_QUESTIONARIO_SOCIO_ECONOMICO").count() == fact.count()


def test_city_keys_agree_between_sources(spark):
    from microlake.functions.keys import surrogate_key
    from microlake.functions.text import fold_accents

    df = spark.createDataFrame([("2019", "São Paulo", "SP"), ("2019", "SAO PAULO", "SP")], "y string, c string, s string")
    keys = {r[0] for r in df.select(surrogate_key([F.col("y"), fold_accents("c"), F.col("s")], "wU0bRB")).collect()}
    assert len(keys) == 1


def test_irt_ability_brute_force(spark, small_dir):
    import math

    out = items.irt_ability_estimate(spark, small_dir).collect()
    got = {}
    for r in out:
        got.setdefault((r.NU_INSCRICAO, r.NU_ANO, r.area), []).append((r.itens, r.proficiencia))
    ex = _exam_pd(small_dir)
    it = pd.read_parquet(f"{small_dir}/exam_items.parquet").drop_duplicates(["CO_ITEM", "CO_POSICAO", "CO_PROVA", "SOURCE_FILE"])
    it["year"] = it.SOURCE_FILE.str.extract(r"(\d{4})")[0]
    first = {"CN": 91, "CH": 46, "MT": 136}
    grid = np.round(np.arange(-400, 401) / 100, 2)
    checked = 0
    single = ex.groupby(["NU_INSCRICAO", "NU_ANO"]).NU_INSCRICAO.transform("size") == 1
    for r in ex[single].itertuples(index=False):
        for s in ("CN", "CH", "LC", "MT"):
            sheet = getattr(r, f"TX_RESPOSTAS_{s}")
            if getattr(r, f"TP_PRESENCA_{s}") != "1" or sheet is None:
                continue
            bk = it[(it.CO_PROVA == getattr(r, f"CO_PROVA_{s}")) & (it.year == r.NU_ANO)]
            used = []
            for i, ch in enumerate(sheet, start=1):
                if s == "LC":
                    pos, lang = (i, "0") if i <= 5 else (i - 5, "1") if i <= 10 else (i - 5, None)
                    m = bk[(bk.CO_POSICAO == str(pos)) & ((bk.TP_LINGUA == lang) if lang else True)]
                else:
                    m = bk[bk.CO_POSICAO == str(first[s] + i - 1)]
                if len(m) == 0 or ch == "9":
                    continue
                m = m.iloc[0]
                if m.IN_ITEM_ABAN != "0" or pd.isna(m.NU_PARAM_A) or pd.isna(m.NU_PARAM_B) or pd.isna(m.NU_PARAM_C):
                    continue
                used.append((ch == m.TX_GABARITO, m.NU_PARAM_A, m.NU_PARAM_B, m.NU_PARAM_C))
            (n, prof), = set(got[(r.NU_INSCRICAO, r.NU_ANO, s)])
            assert n == len(used)
            if not used:
                assert prof is None
                continue
            def ll(t):
                total = 0.0
                for u, a, b, c in used:
                    p = c + (1 - c) / (1 + math.exp(-a * (t - b)))
                    q = p if u else 1 - p
                    total += math.log(q) if q > 0 else -math.inf
                return total
            lls = np.array([ll(t) for t in grid])
            k = int(np.argmax(lls))
            gk = int(round(prof - 500)) + 400
            assert gk == k or (abs(gk - k) == 1 and abs(lls[gk] - lls[k]) <= 1e-9)
            checked += 1
            if checked >= 150:
                return
    pytest.fail("too few candidates to check")


def test_item_calibration_tracks_bank_parameters(spark, mid_dir):
    from microlake.plans.calibration import item_parameter_calibration

    fits = item_parameter_calibration(spark, mid_dir).where("NU_PARAM_A IS NOT NULL AND respostas >= 100").toPandas()
    assert len(fits) > 100
    assert fits[["b", "NU_PARAM_B"]].corr().iloc[0, 1] > 0.8
    assert fits[["a", "NU_PARAM_A"]].corr().iloc[0, 1] > 0.4
    assert ((fits.c >= 0) & (fits.c <= 0.5)).all()


def test_multi_year_rebuild_counts(spark, small_dir):
    counts = {(r.layer, r.table): r.linhas for r in star.multi_year_rebuild(spark, small_dir).collect()}
    exam_n = exam.exam_rows(spark, small_dir, ["NU_ANO"]).count()
    assert counts[("silver", "enem")] == exam_n
    assert counts[("silver", "itens-prova")] == items.items_silver_build(spark, small_dir).count()
    assert counts[("silver", "censo-escolar")] == census.census(spark, small_dir).count()
    assert counts[("gold", "enem-fact")] == star.exam_gold_star(spark, small_dir).count()
    assert counts[("gold", "censo-escolar-dimension")] == census.census_city_year_build(spark, small_dir).count()


def test_written_layouts_keep_source_order(spark, small_dir):
    from microlake.session import read_table

    new = read_table(spark, small_dir, "exam_entries")
    assert exam.exam_rows(spark, small_dir).columns == new.columns
    raw = census.census(spark, small_dir)
    typed = census.typed_census(raw)
    assert typed.columns == raw.columns
    kinds = dict(typed.dtypes)
    assert all(kinds[c] == "int" for c in raw.columns if c.startswith("QT_"))
    assert all(kinds[c] == "date" for c in raw.columns if c.startswith("DT_"))
    assert all(kinds[c] == "string" for c in raw.columns if not c.startswith(("QT_", "DT_")))

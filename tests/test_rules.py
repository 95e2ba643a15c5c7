"""Rule-level checks on small rows the tests build (all values are made up for the tests)."""

import pytest
from microlake.plans.census import merge_history
from microlake.plans.landing import csv_candidates, land_to_bronze
from microlake.plans.loads import latest_delivery_state, split_conflicts, with_file_order


def test_upsert_latest_file_wins_and_conflicts_are_quarantined(spark):
    rows = [
        ("1", "a", "MICRODADOS_ENEM_2018.csv"), ("1", "b", "MICRODADOS_ENEM_2019.csv"),
        ("2", "x", "MICRODADOS_ENEM_2019.csv"), ("2", "y", "MICRODADOS_ENEM_2019.csv"),
        ("3", "p", "MICRODADOS_ENEM_2019.csv"), ("3", "p", "MICRODADOS_ENEM_2019.csv"),
        ("4", "q", "MICRODADOS_ENEM_2018.csv"),
    ]
    df = with_file_order(spark.createDataFrame(rows, "NU_INSCRICAO string, v string, SOURCE_FILE string"))
    first = latest_delivery_state(None, df.where("SOURCE_FILE LIKE '%2018%'"), "NU_INSCRICAO")
    state = latest_delivery_state(first, df.where("SOURCE_FILE LIKE '%2019%'"), "NU_INSCRICAO")
    again = latest_delivery_state(state, df, "NU_INSCRICAO")
    table, quarantine = split_conflicts(again, "NU_INSCRICAO")
    assert sorted((r.NU_INSCRICAO, r.v) for r in table.collect()) == [("1", "b"), ("3", "p"), ("4", "q")]
    assert sorted(r.NU_INSCRICAO for r in quarantine.collect()) == ["2", "2"]
    assert sorted(tuple(r) for r in again.collect()) == sorted(tuple(r) for r in state.collect())


def test_history_merge_closes_changed_versions(spark):
    attrs = "CO_ENTIDADE string, NO_ENTIDADE string, TP_DEPENDENCIA string, TP_SITUACAO_FUNCIONAMENTO string"
    y1 = spark.createDataFrame([("s", "A", "1", "1"), ("t", None, "2", "1")], attrs)
    y2 = spark.createDataFrame([("s", "A", "1", "1"), ("t", None, "2", "2")], attrs)
    y3 = spark.createDataFrame([("s", "B", "1", "1")], attrs)
    h = merge_history(None, y1, "2016")
    h = merge_history(h, y2, "2017")
    h = merge_history(h, y3, "2018")
    got = sorted(tuple(r) for r in h.select("CO_ENTIDADE", "inicio", "fim", "NO_ENTIDADE", "TP_SITUACAO_FUNCIONAMENTO", "atual").collect())
    assert got == [
        ("s", "2016", "2017", "A", "1", False), ("s", "2018", "2018", "B", "1", True),
        ("t", "2016", "2016", None, "1", False), ("t", "2017", "2017", None, "2", True),
    ]


def test_landing_candidates_on_the_listing(spark, small_dir):
    from microlake.session import read_table

    listing = read_table(spark, small_dir, "landing_files")
    names = {r.FILE_NAME for r in csv_candidates(listing).collect()}
    assert not any(n.lower().endswith((".zip", ".bak", ".pdf", ".xlsx", ".r", ".txt")) for n in names)
    routed = {r.FILE_NAME: r.dataset for r in land_to_bronze(spark, small_dir).collect()}
    stray = [n for n in routed if "itens" in n.lower() and "enem" in n.lower()]
    assert stray and all(routed[n] == "enem" for n in stray)
    assert set(routed.values()) == {"enem", "itens-prova", "censo-escolar"}


def test_only_the_load_of_a_missing_edition_fails(spark, small_dir):
    from microlake.plans.landing import discover_edition_files, files_for

    found = discover_edition_files(spark, small_dir, ["2019", "2035"])
    assert {r.ano for r in found.collect()} == {"2019"} and files_for(found, "enem", "2019")
    with pytest.raises(FileNotFoundError, match="enem 2035"):
        files_for(found, "enem", "2035")


def test_null_differs_from_text_in_row_hashes(spark):
    from microlake.functions.keys import row_hash

    rows = [(None, "a"), ("a", None), ("a", ""), ("", "a"), ("null", "a"), (None, None), ("", None)]
    df = spark.createDataFrame(rows * 2, "a string, b string")
    assert df.select(row_hash(["a", "b"])).distinct().count() == len(rows)


def test_files_without_a_year_come_first(spark):
    rows = [("1", "old", "enem.csv"), ("1", "new", "enem_2018.csv"), ("2", "only", "enem.csv")]
    df = with_file_order(spark.createDataFrame(rows, "NU_INSCRICAO string, v string, SOURCE_FILE string"))
    table, _ = split_conflicts(latest_delivery_state(None, df, "NU_INSCRICAO"), "NU_INSCRICAO")
    assert sorted((r.NU_INSCRICAO, r.v) for r in table.collect()) == [("1", "new"), ("2", "only")]

"""The catalogue of runnable jobs: name -> function of (spark, data_dir)."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from microlake.plans import archives, blocks, calibration, candidates, cities, census, dictionary, exam, gold_reports, item_models, items, landing, loads, ml, reports, star
from microlake.streaming import exam_counts, exam_upsert

Job = Callable[[SparkSession, str], DataFrame]

JOBS: dict[str, Job] = {
    # Silver and gold builds
    "lake_footprint": star.lake_footprint,
    "lake_rebuild_from_archives": archives.lake_rebuild_from_archives,
    "exam_silver_build": star.exam_silver_build,
    "census_silver_build": census.census_silver_build,
    "items_silver_build": items.items_silver_build,
    "exam_gold_star": star.exam_gold_star,
    "census_city_year_build": census.census_city_year_build,
    "multi_year_rebuild": star.multi_year_rebuild,
    "exam_layout_union": exam.exam_layout_union,
    "census_typed_scan": census.census_typed_scan,
    "items_csv_parse": items.items_csv_parse,
    # Cleaning steps
    "fold_city_names": star.fold_city_names,
    "decode_attendance": exam.decode_attendance,
    "decode_household_assets": exam.decode_household_assets,
    "census_school_registry": census.census_school_registry,
    "census_sentinel_repair": census.census_sentinel_repair,
    "score_answer_sheets": exam.score_answer_sheets,
    "one_hot_encode": exam.one_hot_encode,
    # Reports
    "gold_questionnaire_reports": gold_reports.gold_questionnaire_reports,
    "report_phones": reports.report_phones,
    "report_computers": reports.report_computers,
    "report_internet": reports.report_internet,
    "report_income": reports.report_income,
    "report_template": reports.report_template,
    "report_school_type": reports.report_school_type,
    "report_by_school_state": reports.report_by_school_state,
    "report_phones_approx": reports.report_phones_approx,
    "report_by_race_and_sex": reports.report_by_race_and_sex,
    # Distributions and rankings
    "attendance_by_state": exam.attendance_by_state,
    "essay_status_breakdown": exam.essay_status_breakdown,
    "essay_competence_means": exam.essay_competence_means,
    "score_histogram": exam.score_histogram,
    "score_deciles_approx": exam.score_deciles_approx,
    "booklet_stats": exam.booklet_stats,
    "distinct_profiles": exam.distinct_profiles,
    "distinct_profiles_approx": exam.distinct_profiles_approx,
    "top_cities_by_score": cities.top_cities_by_score,
    "city_rank_within_state": cities.city_rank_within_state,
    "city_trend_yoy": cities.city_trend_yoy,
    "candidate_ranking": candidates.candidate_ranking,
    "reidentification_risk": candidates.reidentification_risk,
    "score_factor_effects": candidates.score_factor_effects,
    # Items
    "item_bias_by_sex": item_models.item_bias_by_sex,
    "item_parameter_calibration_fixed": item_models.item_parameter_calibration_fixed,
    "item_correct_rates": items.item_correct_rates,
    "answer_key_check": items.answer_key_check,
    "items_abandoned_summary": items.items_abandoned_summary,
    "item_reuse_across_editions": items.item_reuse_across_editions,
    "item_map": items.item_map,
    "irt_ability_estimate": items.irt_ability_estimate,
    "item_parameter_calibration": calibration.item_parameter_calibration,
    # Census
    "census_flag_profile": census.census_flag_profile,
    "census_internet_coverage": census.census_internet_coverage,
    "census_enrolment_by_city": census.census_enrolment_by_city,
    "school_churn": census.school_churn,
    "school_latest_snapshot": census.school_latest_snapshot,
    "school_history_scd": census.school_history_scd,
    # Conformed key
    "unmatched_city_years": star.unmatched_city_years,
    "score_infrastructure_correlation": gold_reports.score_infrastructure_correlation,
    "city_year_key_exam": star.city_year_key_exam,
    "exam_census_city_join": star.exam_census_city_join,
    # Landing and monitoring
    "unpacked_archives": archives.unpacked_archives,
    "unmapped_codes": dictionary.unmapped_codes,
    "edition_drift": dictionary.edition_drift,
    "land_to_bronze": landing.land_to_bronze,
    "discover_edition_files": landing.discover_edition_files,
    "bronze_footprint": landing.bronze_footprint,
    "raw_row_counts": landing.raw_row_counts,
    "column_catalog": landing.column_catalog,
    "duplicate_registration_audit": exam.duplicate_registration_audit,
    "exam_row_validation": exam.exam_row_validation,
    # Loads
    "exam_archives_load": archives.exam_archives_load,
    "exam_registration_upsert": loads.exam_registration_upsert,
    "exam_stream_year_counts": exam_counts.exam_stream_year_counts,
    "exam_stream_upsert": exam_upsert.exam_stream_upsert,
    # Regression
    "forest_scaling_run": ml.forest_scaling_run,
    "ml_features": ml.ml_features,
    "replicate_rows": ml.replicate_rows,
    "essay_forest_cv": ml.essay_forest_cv,
    "essay_forest_score": ml.essay_forest_score,
    "rf_regression": blocks.rf_regression,
}

"""Every report job against its DuckDB statement, on the test tables and on the odd rows."""

from __future__ import annotations

import os

import pytest

from tests.compare import compare
from transit_risk.plans import collisions, explore, model_steps, models, quality, ridership, risk, safety_feeds
from transit_risk.plans.model_sql import MONTHLY_TRIPS_SQL, over_models

TRIPS = MONTHLY_TRIPS_SQL

CASES = {
    "project_columns": (model_steps.run_project_columns, model_steps.PROJECTED_RIDERSHIP_SQL),
    "filter_date_window": (model_steps.run_filter_date_window, model_steps.WINDOWED_RIDERSHIP_SQL),
    "filter_values": (model_steps.run_filter_values, model_steps.MEASURED_MODE_ROWS_SQL),
    "recode_category": (model_steps.run_recode_category, model_steps.RECODED_LABELS_SQL),
    "explode_modes": (model_steps.run_explode_modes, model_steps.EXPLODED_MODES_SQL),
    "filter_month_range": (model_steps.run_filter_month_range, over_models(model_steps.DEFAULT_RANGE_FLAGSHIP_SQL)),
    "left_join_month": (model_steps.run_left_join_month, model_steps.MEASURED_WITH_TOTAL_SQL),
    "left_join_month_mode": (model_steps.run_left_join_month_mode, model_steps.RATES_WITH_TRIPS_SQL),
    "join_facts": (model_steps.run_join_facts, over_models(model_steps.JOINED_FACTS_SQL)),
    "monthly_sum": (model_steps.run_monthly_sum, model_steps.MEASURED_MONTHLY_SQL),
    "monthly_count": (model_steps.run_monthly_count, model_steps.STREET_COUNTS_SQL),
    "total_across_modes": (model_steps.run_total_across_modes, model_steps.MEASURED_MONTH_TOTAL_SQL),
    "sort_month_mode": (model_steps.run_sort_month_mode, over_models(model_steps.SORTED_FLAGSHIP_SQL)),
    "union_all": (model_steps.run_union_all, model_steps.RATES_AND_COUNTS_SQL),
    "truncate_month": (model_steps.run_truncate_month, model_steps.CRASH_DAY_MONTHS_SQL),
    "conditional_arithmetic": (model_steps.run_conditional_arithmetic, model_steps.ESTIMATED_TRIPS_SQL),
    "fill_missing": (model_steps.run_fill_missing, over_models(model_steps.FILLED_FACTS_SQL)),
    "round_measures": (model_steps.run_round_measures, over_models(model_steps.ROUNDED_INJURIES_SQL)),
    "incident_rate": (model_steps.run_incident_rate, over_models(model_steps.INCIDENT_RATES_SQL)),
    "monthly_ridership_by_mode": (ridership.run_monthly_ridership_by_mode, ridership.MONTHLY_ENTRIES_BY_MODE_SQL),
    "daily_ridership_by_mode": (ridership.run_daily_ridership_by_mode, ridership.DAILY_ENTRIES_BY_MODE_SQL),
    "ridership_by_fare_class": (ridership.run_ridership_by_fare_class, ridership.FARE_CLASS_ENTRIES_SQL),
    "point_row_share": (ridership.run_point_row_share, ridership.POINT_ROW_SHARE_SQL),
    "ridership_by_point_month": (ridership.run_ridership_by_point_month, ridership.POINT_MONTH_ENTRIES_SQL),
    "top_points_by_ridership": (ridership.run_top_points_by_ridership, ridership.TOP_POINTS_SQL),
    "borough_ridership_month": (ridership.run_borough_ridership_month, ridership.BOROUGH_ENTRIES_SQL),
    "subway_trips_by_line": (ridership.run_subway_trips_by_line, ridership.LINE_ENTRIES_SQL),
    "monthly_total_trips": (ridership.run_monthly_total_trips, ridership.MEASURED_TOTAL_SQL),
    "estimate_by_share": (ridership.run_estimate_by_share, ridership.DAILY_SHARE_ESTIMATE_SQL),
    "ridership_latest_counts": (ridership.run_ridership_latest_counts, ridership.LATEST_RIDERSHIP_SQL),
    "ridership_revisions_summary": (ridership.run_ridership_revisions_summary, ridership.REVISIONS_SUMMARY_SQL),
    "ridership_publication_lag": (ridership.run_ridership_publication_lag, ridership.PUBLICATION_LAG_SQL),
    "crashes_per_month": (collisions.run_crashes_per_month, collisions.CRASHES_PER_MONTH_SQL),
    "crash_party_injuries": (collisions.run_crash_party_injuries, collisions.CRASH_PARTY_INJURIES_SQL),
    "persons_per_crash_distribution": (collisions.run_persons_per_crash_distribution, collisions.PERSONS_PER_CRASH_SQL),
    "injuries_by_hour_of_day": (collisions.run_injuries_by_hour_of_day, collisions.INJURIES_BY_HOUR_SQL),
    "injuries_by_weekday": (collisions.run_injuries_by_weekday, collisions.INJURIES_BY_WEEKDAY_SQL),
    "age_band_injuries": (collisions.run_age_band_injuries, collisions.AGE_BAND_INJURIES_SQL),
    "injuries_by_factor": (collisions.run_injuries_by_factor, collisions.INJURIES_BY_FACTOR_SQL),
    "injuries_by_severity": (collisions.run_injuries_by_severity, collisions.INJURIES_BY_SEVERITY_SQL),
    "fatality_rate_per_million": (collisions.run_fatality_rate_per_million, collisions.fatality_rate_sql(TRIPS)),
    "monthly_persons_by_type": (collisions.run_monthly_persons_by_type, collisions.PERSONS_BY_TYPE_SQL),
    "late_report_summary": (collisions.run_late_report_summary, collisions.LATE_REPORTS_SQL),
    "collision_persons_latest": (collisions.run_collision_persons_latest, collisions.LATEST_PERSONS_SQL),
    "felonies_by_type": (safety_feeds.run_felonies_by_type, safety_feeds.FELONIES_BY_TYPE_SQL),
    "felony_rate_by_type": (safety_feeds.run_felony_rate_by_type, safety_feeds.felony_rate_sql(TRIPS)),
    "forward_fill_missing_months": (safety_feeds.run_forward_fill_missing_months, safety_feeds.FORWARD_FILLED_METRICS_SQL),
    "carry_forward_period": (safety_feeds.run_carry_forward_period, safety_feeds.CARRIED_METRICS_SQL),
    "coerce_date": (safety_feeds.run_coerce_date, safety_feeds.COERCED_MONTHS_SQL),
    "swap_day_month": (safety_feeds.run_swap_day_month, safety_feeds.SWAPPED_MONTHS_SQL),
    "rate_to_count": (safety_feeds.run_rate_to_count, safety_feeds.RAIL_INJURY_COUNTS_SQL),
    "mode_risk_rank": (risk.run_mode_risk_rank, over_models(risk.MODE_RISK_RANK_SQL)),
    "rolling_12m_incident_rate": (risk.run_rolling_12m_incident_rate, over_models(risk.ROLLING_12M_RATE_SQL)),
    "yoy_incident_change": (risk.run_yoy_incident_change, over_models(risk.YOY_RATE_CHANGE_SQL)),
    "annual_mode_risk": (risk.run_annual_mode_risk, over_models(risk.ANNUAL_RISK_SQL)),
    "worst_months_per_mode": (risk.run_worst_months_per_mode, over_models(risk.WORST_MONTHS_SQL)),
    "incident_anomaly_months": (risk.run_incident_anomaly_months, over_models(risk.ANOMALY_MONTHS_SQL)),
    "injury_trend_regression": (risk.run_injury_trend_regression, over_models(risk.INJURY_TREND_SQL)),
    "incident_share_by_mode": (risk.run_incident_share_by_mode, over_models(risk.INCIDENT_SHARE_SQL)),
    "raw_validation": (quality.run_raw_validation, quality.RULE_FAILURES_SQL),
    "duplicate_rows_report": (quality.run_duplicate_rows_report, quality.REPEATED_ROWS_SQL),
    "column_profile": (quality.run_column_profile, quality.COLUMN_PROFILE_SQL),
    "build_models": (models.run_build_models, over_models(explore.STORED_ROW_COUNTS_SQL)),
    "line_series": (explore.run_line_series, over_models(explore.LINE_SERIES_SQL)),
    "bar_totals": (explore.run_bar_totals, over_models(explore.BAR_TOTALS_SQL)),
    "stacked_bar_totals": (explore.run_stacked_bar_totals, over_models(explore.STACKED_BAR_TOTALS_SQL)),
    "month_bounds": (explore.run_month_bounds, over_models(explore.MONTH_BOUNDS_SQL)),
    "explore_month_filter": (explore.run_explore_month_filter, over_models(explore.MONTH_FILTER_SQL)),
    "table_scan": (explore.run_table_scan, TRIPS),
    "export_safety_series": (explore.run_export_safety_series, over_models(explore.EXPORTED_SERIES_SQL)),
}


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(CASES))
def test_job_matches_statement(spark, data_root, folder, name):
    source = os.path.join(data_root, folder)
    job, sql = CASES[name]
    compare(job(spark, source), source, sql, rel_tol=1e-9, abs_tol=1e-9)

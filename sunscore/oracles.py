"""Reference SQL (DuckDB dialect) for the jobs whose result SQL can state,
keyed by job name; the SQL lives beside each job's code. The tables are
registered as views under their own names."""

from sunscore.operators import daily, quality, screening, service
from sunscore.sources import lines

ORACLES: dict[str, str] = {
    "sunny_irradiance_samples": screening.SUNNY_IRRADIANCE_SAMPLES_SQL,
    "stable_ratio_samples": screening.STABLE_RATIO_SAMPLES_SQL,
    "clear_variability_samples": screening.CLEAR_VARIABILITY_SAMPLES_SQL,
    "daily_ratio_stats": daily.DAILY_RATIO_STATS_SQL,
    "daily_variability_stats": daily.DAILY_VARIABILITY_STATS_SQL,
    "min_sample_groups": daily.MIN_SAMPLE_GROUPS_SQL,
    "clear_sky_fraction": daily.CLEAR_SKY_FRACTION_SQL,
    "daily_sample_coverage": daily.DAILY_SAMPLE_COVERAGE_SQL,
    "sample_cadence_gaps": daily.SAMPLE_CADENCE_GAPS_SQL,
    "diurnal_irradiance_profile": daily.DIURNAL_IRRADIANCE_PROFILE_SQL,
    "variability_clear_day_agreement": daily.VARIABILITY_CLEAR_DAY_AGREEMENT_SQL,
    "delivery_freshness": quality.DELIVERY_FRESHNESS_SQL,
    "late_delivery_report": quality.LATE_DELIVERY_REPORT_SQL,
    "deduplicated_samples": quality.DEDUPLICATED_SAMPLES_SQL,
    "duplicate_sample_report": quality.DUPLICATE_SAMPLE_REPORT_SQL,
    "service_log_normalized": service.SERVICE_LOG_NORMALIZED_SQL,
    "ingest_raw_files": lines.INGEST_RAW_FILES_SQL,
    "parse_error_summary": lines.PARSE_ERROR_SUMMARY_SQL,
    "scan_irradiance_lines": lines.SCAN_IRRADIANCE_LINES_SQL,
    "scan_ratio_lines": lines.SCAN_RATIO_LINES_SQL,
    "scan_variability_lines": lines.SCAN_VARIABILITY_LINES_SQL,
    "scan_day_list": lines.SCAN_DAY_LIST_SQL,
}

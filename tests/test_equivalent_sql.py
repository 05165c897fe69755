"""Each query against equivalent SQL, run by DuckDB over the same tables.

Run on the regular tables and on the small ``odd`` copy with nulls,
repeated rows and repeated keys.
"""

from __future__ import annotations

import pytest

from helpers import assert_same_rows
from regilake.operators import analytics, history, inventory, quality
from regilake.operators import profile

CASES = {
    "company_profile": (profile.company_profile_job, profile.COMPANY_PROFILE_SQL),
    "partner_counts": (profile.partner_counts_job, profile.PARTNER_COUNTS_SQL),
    "foreign_flags": (profile.foreign_flags_job, profile.FOREIGN_FLAGS_SQL),
    "foreign_partner_rows": (profile.foreign_partner_rows_job, profile.FOREIGN_PARTNER_ROWS_SQL),
    "target_companies": (profile.target_companies_job, profile.TARGET_COMPANIES_SQL),
    "multi_month_profile": (profile.multi_month_profile_job, profile.MULTI_MONTH_PROFILE_SQL),
    "companies_without_partners": (quality.companies_without_partners_job,
                                   quality.COMPANIES_WITHOUT_PARTNERS_SQL),
    "duplicate_company_keys": (quality.duplicate_company_keys_job, quality.DUPLICATE_COMPANY_KEYS_SQL),
    "dedup_companies": (quality.dedup_companies_job, quality.DEDUP_COMPANIES_SQL),
    "size_code_anomalies": (quality.size_code_anomalies_job, quality.SIZE_CODE_ANOMALIES_SQL),
    "qualification_code_anomalies": (quality.qualification_code_anomalies_job,
                                     quality.QUALIFICATION_CODE_ANOMALIES_SQL),
    "encoding_damage": (quality.encoding_damage_job, quality.ENCODING_DAMAGE_SQL),
    "snapshot_quality_summary": (quality.snapshot_quality_summary_job,
                                 quality.SNAPSHOT_QUALITY_SUMMARY_SQL),
    "profile_by_legal_form": (analytics.profile_by_legal_form_job, analytics.PROFILE_BY_LEGAL_FORM_SQL),
    "capital_by_size": (analytics.capital_by_size_job, analytics.CAPITAL_BY_SIZE_SQL),
    "partner_count_histogram": (analytics.partner_count_histogram_job,
                                analytics.PARTNER_COUNT_HISTOGRAM_SQL),
    "gold_control_totals": (analytics.gold_control_totals_job, analytics.GOLD_CONTROL_TOTALS_SQL),
    "top_companies_by_partners": (analytics.top_companies_by_partners_job,
                                  analytics.TOP_COMPANIES_BY_PARTNERS_SQL),
    "shared_documents": (analytics.shared_documents_job, analytics.SHARED_DOCUMENTS_SQL),
    "partner_role_summary": (analytics.partner_role_summary_job, analytics.PARTNER_ROLE_SUMMARY_SQL),
    "hot_key_profile": (analytics.hot_key_profile_job, analytics.HOT_KEY_PROFILE_SQL),
    "target_rule_sensitivity": (analytics.target_rule_sensitivity_job, analytics.TARGET_RULE_SENSITIVITY_SQL),
    "partner_concentration": (analytics.partner_concentration_job, analytics.PARTNER_CONCENTRATION_SQL),
    "lake_months": (inventory.lake_months_job, inventory.LAKE_MONTHS_SQL),
    "month_completeness": (inventory.month_completeness_job, inventory.MONTH_COMPLETENESS_SQL),
}
CASES.update(history.SQL_CASES)


@pytest.mark.parametrize("name", sorted(CASES))
def test_matches_equivalent_sql(spark, medium_dir, name):
    job, sql = CASES[name]
    assert_same_rows(job(spark, medium_dir), sql, medium_dir)


@pytest.mark.parametrize("name", sorted(CASES))
def test_matches_equivalent_sql_on_odd_rows(spark, odd_dir, name):
    job, sql = CASES[name]
    assert_same_rows(job(spark, odd_dir), sql, odd_dir)


@pytest.mark.parametrize("name", sorted(CASES))
def test_matches_equivalent_sql_without_ansi(spark, small_dir, name):
    job, sql = CASES[name]
    before = spark.conf.get("spark.sql.ansi.enabled")
    spark.conf.set("spark.sql.ansi.enabled", "false")
    try:
        assert_same_rows(job(spark, small_dir), sql, small_dir)
    finally:
        spark.conf.set("spark.sql.ansi.enabled", before)

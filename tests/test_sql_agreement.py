"""Each job agrees with the DuckDB SQL that states its result, on the small tables and on the
tables with NULLs, repeated rows and repeated keys."""

from __future__ import annotations

import decimal
import math
import os
from collections import Counter

import duckdb
import pytest

from tributary.plans import card_ledger as L
from tributary.plans import employees as E
from tributary.plans import product_history as H
from tributary.plans import products as PR
from tributary.plans import profiles as P
from tributary.plans import statements as S

TABLES = ["card_activity", "employees", "emp_landing", "profiles", "product_base", "product_changes", "product_commits"]

PAIRS = {
    "card_ledger": (L.card_ledger_job, L.CARD_LEDGER_SQL),
    "refund_purchases": (L.refund_purchases_job, L.REFUND_PURCHASES_SQL),
    "recurring_charges": (L.recurring_charges_job, L.RECURRING_CHARGES_SQL),
    "product_validity_history": (H.product_validity_history_job, H.PRODUCT_VALIDITY_SQL),
    "product_key_changes": (H.product_key_changes_job, H.PRODUCT_KEY_CHANGES_SQL),
    "statement_balance": (S.statement_balance_job, S.STATEMENT_BALANCE_SQL),
    "statement_monthly_summary": (S.statement_monthly_summary_job, S.MONTHLY_SUMMARY_SQL),
    "account_monthly_balance": (S.account_monthly_balance_job, S.ACCOUNT_MONTHLY_BALANCE_SQL),
    "statement_date_recovery": (S.statement_date_recovery_job, S.DATE_RECOVERY_SQL),
    "statement_month_close": (S.statement_month_close_job, S.MONTH_CLOSE_SQL),
    "statement_active_months": (S.statement_active_months_job, S.ACTIVE_MONTHS_SQL),
    "statement_credit_lines": (S.statement_credit_lines_job, S.CREDIT_LINES_SQL),
    "statement_duplicate_lines": (S.statement_duplicate_lines_job, S.DUPLICATE_LINES_SQL),
    "statement_line_validation": (S.statement_line_validation_job, S.LINE_VALIDATION_SQL),
    "merchant_spend_top": (S.merchant_spend_top_job, S.MERCHANT_SPEND_TOP_SQL),
    "description_text_profile": (S.description_text_profile_job, S.TEXT_PROFILE_SQL),
    "description_string_functions": (S.description_string_functions_job, S.STRING_FUNCTIONS_SQL),
    "description_like_filter": (S.description_like_filter_job, S.LIKE_FILTER_SQL),
    "description_prefix_filter": (S.description_prefix_filter_job, S.PREFIX_FILTER_SQL),
    "description_suffix_filter": (S.description_suffix_filter_job, S.SUFFIX_FILTER_SQL),
    "employee_clean": (E.employee_clean_job, E.EMPLOYEE_CLEAN_SQL),
    "employee_duplicate_count": (E.employee_duplicate_count_job, E.DUPLICATE_COUNT_SQL),
    "employee_drop_duplicates": (E.employee_drop_duplicates_job, E.DROP_DUPLICATES_SQL),
    "employee_gender_pivot": (E.employee_gender_pivot_job, E.GENDER_PIVOT_SQL),
    "employee_dept_gender_count": (E.employee_dept_gender_count_job, E.DEPT_GENDER_COUNT_SQL),
    "employee_dept_avg_months": (E.employee_dept_avg_months_job, E.DEPT_AVG_MONTHS_SQL),
    "employee_distinct_depts": (E.employee_distinct_depts_job, E.DISTINCT_DEPTS_SQL),
    "employee_youngest_top": (E.employee_youngest_top_job, E.YOUNGEST_TOP_SQL),
    "employee_dob_order": (E.employee_dob_order_job, E.DOB_ORDER_SQL),
    "employee_tenure_filter": (E.employee_tenure_filter_job, E.TENURE_FILTER_SQL),
    "employee_dept_gender_label": (E.employee_dept_gender_label_job, E.DEPT_GENDER_LABEL_SQL),
    "employee_fill_text_nulls": (E.employee_fill_text_nulls_job, E.FILL_TEXT_NULLS_SQL),
    "employee_profile_join": (E.employee_profile_join_job, E.PROFILE_JOIN_SQL),
    "dept_salary_totals": (E.dept_salary_totals_job, E.DEPT_SALARY_TOTALS_SQL),
    "scores_array_functions": (P.scores_array_functions_job, P.SCORES_ARRAY_FUNCTIONS_SQL),
    "scores_explode": (P.scores_explode_job, P.SCORES_EXPLODE_SQL),
    "scores_slice_distinct_reverse": (P.scores_slice_distinct_reverse_job, P.SCORES_SLICE_DISTINCT_REVERSE_SQL),
    "skill_salary_report": (P.skill_salary_report_job, P.SKILL_SALARIES_SQL),
    "skills_split": (P.skills_split_job, P.SKILLS_SPLIT_SQL),
    "skills_tags_union": (P.skills_tags_union_job, P.SKILLS_TAGS_UNION_SQL),
    "profile_name_fields": (P.profile_name_fields_job, P.NAME_FIELDS_SQL),
    "attributes_map_functions": (P.attributes_map_functions_job, P.ATTRIBUTES_MAP_FUNCTIONS_SQL),
    "address_flatten": (P.address_flatten_job, P.ADDRESS_FLATTEN_SQL),
    "payload_json_extract": (P.payload_json_extract_job, P.PAYLOAD_JSON_EXTRACT_SQL),
    "profile_greeting_udf": (P.profile_greeting_udf_job, P.GREETING_SQL),
    "info_age_field": (P.info_age_field_job, P.INFO_AGE_SQL),
    "product_gold_load": (PR.product_gold_load_job, PR.GOLD_LOAD_SQL),
    "silver_current_state": (PR.silver_current_state_job, PR.CURRENT_STATE_SQL),
    "silver_as_of_version": (PR.silver_as_of_version_job, PR.AS_OF_MEDIAN_VERSION_SQL),
    "silver_version_diff": (PR.silver_version_diff_job, PR.VERSION_DIFF_SQL),
    "silver_capture_changes": (PR.silver_capture_changes_job, PR.CAPTURE_CHANGES_SQL),
    "cdc_read_changes": (PR.cdc_read_changes_job, PR.READ_CHANGES_SQL),
    "cdc_drop_preimages": (PR.cdc_drop_preimages_job, PR.DROP_PREIMAGES_SQL),
    "cdc_upsert_rows": (PR.cdc_upsert_rows_job, PR.UPSERT_ROWS_SQL),
    "cdc_history": (PR.cdc_history_job, PR.HISTORY_SQL),
    "gold_refresh": (PR.gold_refresh_job, PR.GOLD_REFRESH_SQL),
    "merge_update": (PR.merge_update_job, PR.MERGE_UPDATE_SQL),
    "merge_delete": (PR.merge_delete_job, PR.MERGE_DELETE_SQL),
    "merge_insert": (PR.merge_insert_job, PR.MERGE_INSERT_SQL),
    "keyed_upsert": (PR.keyed_upsert_job, PR.KEYED_UPSERT_SQL),
    "gold_country_totals": (PR.gold_country_totals_job, PR.GOLD_COUNTRY_TOTALS_SQL),
    "table_write_modes": (PR.table_write_modes_job, PR.WRITE_MODES_SQL),
    "table_add_columns": (PR.table_add_columns_job, PR.ADD_COLUMNS_SQL),
    "describe_table": (PR.describe_table_job, PR.DESCRIBE_SQL),
    "employee_bronze_to_silver": (PR.employee_bronze_to_silver_job, PR.BRONZE_TO_SILVER_SQL),
}

# On the odd tables the change feed removes rows the state does not hold, and repeated keys
# break gold's key: these jobs must refuse to run there.
REFUSED_ON_ODD = {"silver_current_state", "silver_as_of_version", "silver_capture_changes",
                  "gold_refresh", "gold_country_totals"}


def _norm(v):
    if hasattr(v, "asDict"):
        v = v.asDict(recursive=False)
    if isinstance(v, float):
        return None if math.isnan(v) else round(v, 6)
    if isinstance(v, decimal.Decimal):
        return round(float(v), 6)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, dict):
        return tuple(sorted((k, _norm(x)) for k, x in v.items()))
    return v


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
@pytest.mark.parametrize("name", sorted(PAIRS))
def test_job_agrees_with_sql(spark, data_dir, scale, name):
    tables = os.path.join(data_dir, scale)
    job, sql = PAIRS[name]
    if scale == "odd" and name in REFUSED_ON_ODD:
        with pytest.raises(Exception, match="removes a row|not unique"):
            job(spark, tables).collect()
        return
    got = Counter(tuple(_norm(v) for v in r) for r in job(spark, tables).collect())
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{tables}/{t}.parquet')")
    want = Counter(tuple(_norm(v) for v in r) for r in con.execute(sql).fetchall())
    assert got == want, f"only job {list((got - want).items())[:3]}; only SQL {list((want - got).items())[:3]}"

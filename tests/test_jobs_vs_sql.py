"""Each job that has reference SQL returns the same rows as DuckDB over the same tables."""

import pytest

from lakeshelf.jobs import nested, sql_functions, tables
from tests.compare import assert_same

CASES = [
    (nested.customer_profile_fields, nested.PROFILE_NAME_COUNTRY_SQL),
    (nested.customer_update_counts, nested.UPDATE_ROW_AND_CUSTOMER_COUNTS_SQL),
    (nested.order_quantity_check, nested.QUANTITY_MISMATCH_SQL),
    (nested.daily_customer_books_backfill, nested.DAILY_BOOKS_PER_CUSTOMER_SQL),
    (nested.transactions_listed_pivot, nested.BESTSELLER_QUANTITIES_PER_CUSTOMER_SQL),
    (sql_functions.customer_email_url, sql_functions.EMAIL_URL_SQL),
    (sql_functions.customer_site_type, sql_functions.EMAIL_SITE_TYPE_SQL),
    (sql_functions.email_domain_udf, sql_functions.EMAIL_DOMAIN_SQL),
    (tables.employee_salary_update, tables.RAISED_A_SALARIES_SQL),
    (tables.employee_salary_double_update, tables.DOUBLED_O_SALARIES_SQL),
    (tables.employee_name_delete, tables.WITHOUT_A_NAMES_SQL),
    (tables.employee_delete_all, tables.NO_EMPLOYEES_SQL),
    (tables.employee_table_history, tables.EMPLOYEE_VERSION_SUMMARY_SQL),
    (tables.employee_version_read, tables.RAISED_A_SALARIES_SQL),
    (tables.employee_version_restore, tables.RAISED_A_SALARIES_SQL),
    (tables.table_vacuum, tables.LAST_EMPLOYEE_VERSION_SQL),
    (tables.family_partitioned_ctas, tables.ROUNDED_FAMILY_SQL),
    (tables.family_check_constraints, tables.FAMILY_RULE_VIOLATIONS_SQL),
    (tables.family_not_null_constraint, tables.FAMILY_NAME_NULLS_SQL),
    (tables.family_deep_clone, tables.FAMILY_ROWS_SQL),
    (tables.family_shallow_clone, tables.FAMILY_ROWS_SQL),
    (tables.books_insert_values, tables.BOOKS_WITH_LITERAL_ROWS_SQL),
    (tables.phones_brand_view, tables.NIMBUS_PHONES_SQL),
    (tables.phone_brands_temp_view, tables.PHONE_BRANDS_SQL),
    (tables.recent_phones_global_view, tables.PHONES_AFTER_2020_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_job_matches_sql(spark, small, duck_small, job, sql):
    assert_same(job(spark, small), duck_small, sql)

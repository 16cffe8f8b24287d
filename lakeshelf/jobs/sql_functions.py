"""Jobs that apply the email functions from SQL: two stored SQL functions and a registered
Python function."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from lakeshelf.functions import email
from lakeshelf.session import unique_name, work_database
from lakeshelf.sources.files import read_table


def _customers_view(spark: SparkSession, folder: str) -> str:
    name = unique_name("customers")
    read_table(spark, folder, "customers").createOrReplaceTempView(name)
    return name


def customer_email_url(spark: SparkSession, folder: str) -> DataFrame:
    """Each customer's email turned into a web address by a stored SQL function, which is
    created for the query and dropped afterwards (the analyzed query keeps the inlined body)."""
    view = _customers_view(spark, folder)
    fn = f"{work_database(spark)}.{unique_name('get_url')}"
    email.create_url_function(spark, fn)
    try:
        return spark.sql(f"SELECT customer_id, email, {fn}(email) AS domain FROM {view}")
    finally:
        email.drop_function(spark, fn)


def customer_site_type(spark: SparkSession, folder: str) -> DataFrame:
    """Each customer's email domain labelled by its ending, through a stored SQL function."""
    view = _customers_view(spark, folder)
    fn = f"{work_database(spark)}.{unique_name('site_type')}"
    email.create_site_type_function(spark, fn)
    try:
        return spark.sql(f"SELECT customer_id, email, {fn}(email) AS site_type FROM {view}")
    finally:
        email.drop_function(spark, fn)


def email_domain_udf(spark: SparkSession, folder: str) -> DataFrame:
    """Each customer's bare email domain through a Python function registered for SQL."""
    view = _customers_view(spark, folder)
    fn = email.register_email_domain(spark, "get_domain")
    return spark.sql(f"SELECT customer_id, email, {fn}(email) AS domain FROM {view}")


# ---------------------------------------------------------------------- reference SQL (DuckDB)
# The same results in DuckDB SQL (lists index from 1 there); the tests compare with these.

EMAIL_URL_SQL = """
SELECT customer_id, email,
       CASE WHEN email LIKE '%@%' THEN 'https://www.' || string_split(email, '@')[2] END AS domain
FROM customers
"""

EMAIL_SITE_TYPE_SQL = """
SELECT customer_id, email,
       CASE WHEN email LIKE '%.com' THEN 'Commercial business'
            WHEN email LIKE '%.org' THEN 'Non-profits organization'
            WHEN email LIKE '%.edu' THEN 'Educational institution'
            WHEN email LIKE '%@%' THEN 'Unknown extension for domain: ' || string_split(email, '@')[2]
       END AS site_type
FROM customers
"""

EMAIL_DOMAIN_SQL = """
SELECT customer_id, email,
       CASE WHEN email LIKE '%@%' THEN string_split(email, '@')[2] END AS domain
FROM customers
"""

"""Email helpers, as stored SQL functions (inlined by the optimizer) and as a Python UDF.

The domain of an email is the text between its first '@' and the next '@' or the end, with case
and spaces kept.  A NULL email, or one without '@', gives NULL; this is done with ``get`` on the
split parts, which returns NULL where indexing would raise under ANSI mode.
"""

from __future__ import annotations

import sys

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Ship this module's Python functions to executors by value, so the Python UDF below also runs
# where this package is not installed on the workers.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Prefix of a customer's web address, and the site-type labels per domain ending.
URL_PREFIX = "https://www."
SITE_TYPES = [
    (".com", "Commercial business"),
    (".org", "Non-profits organization"),
    (".edu", "Educational institution"),
]
UNKNOWN_SITE = "Unknown extension for domain: "


def create_url_function(spark: SparkSession, name: str, temporary: bool = False) -> str:
    """``CREATE FUNCTION name(email STRING) RETURNS STRING``: the email's web address."""
    kind = "TEMPORARY FUNCTION" if temporary else "FUNCTION"
    spark.sql(f"""
        CREATE OR REPLACE {kind} {name}(email STRING)
        RETURNS STRING
        RETURN concat('{URL_PREFIX}', get(split(email, '@'), 1))
    """)
    return name


def create_site_type_function(spark: SparkSession, name: str, temporary: bool = False) -> str:
    """``CREATE FUNCTION name(email STRING) RETURNS STRING``: label the email's domain by its
    ending (case-sensitive), or name the domain when the ending is unknown."""
    kind = "TEMPORARY FUNCTION" if temporary else "FUNCTION"
    branches = "\n".join(
        f"WHEN email LIKE '%{ending}' THEN '{label}'" for ending, label in SITE_TYPES
    )
    spark.sql(f"""
        CREATE OR REPLACE {kind} {name}(email STRING)
        RETURNS STRING
        RETURN CASE
            {branches}
            ELSE concat('{UNKNOWN_SITE}', get(split(email, '@'), 1))
        END
    """)
    return name


def drop_function(spark: SparkSession, name: str, temporary: bool = False) -> None:
    kind = "TEMPORARY FUNCTION" if temporary else "FUNCTION"
    spark.sql(f"DROP {kind} IF EXISTS {name}")


def _domain_of(emails: pd.Series) -> pd.Series:
    parts = emails.str.split("@", regex=False)
    return parts.map(lambda p: p[1] if isinstance(p, list) and len(p) > 1 else None)


# Arrow-batched: whole column chunks cross to Python at once, not one row at a time.
email_domain = F.pandas_udf(_domain_of, T.StringType())


def register_email_domain(spark: SparkSession, name: str = "get_domain") -> str:
    """Make the Python ``email_domain`` function callable from SQL under ``name``."""
    spark.udf.register(name, email_domain)
    return name

"""The history of customers over several exports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lakeshelf.operators.changes import latest_per_key
from lakeshelf.sources.files import read_table


def versions(exports: DataFrame) -> DataFrame:
    """Every version of each customer: a row whose email or profile differs from the row before it in time.
    A version is valid from its own ``updated`` up to that of the next one, and the last is current.  Of
    rows of the same time, the one with the greatest email and then profile counts."""
    once = latest_per_key(exports.select("customer_id", "updated", "email", "profile"), ["customer_id", "updated"], ["email", "profile"])
    in_time = Window.partitionBy("customer_id").orderBy("updated")
    same = F.lag("email").over(in_time).eqNullSafe(F.col("email")) & F.lag("profile").over(in_time).eqNullSafe(F.col("profile"))
    starts = once.withColumn("starts", (F.row_number().over(in_time) == 1) | ~same).where("starts")
    last = F.row_number().over(Window.partitionBy("customer_id").orderBy(F.desc("updated"))) == 1
    return starts.select("customer_id", "email", "profile", F.col("updated").alias("valid_from"),
                         F.lead("updated").over(in_time).alias("valid_to"), last.alias("is_current"))


def customer_history(spark: SparkSession, folder: str) -> DataFrame:
    """Both customer exports as one history with the time span of every version."""
    return versions(read_table(spark, folder, "customers").unionByName(read_table(spark, folder, "customer_updates")))


# Reference SQL (DuckDB) over the source tables.
CUSTOMER_VERSIONS_SQL = """
WITH rows AS (
  SELECT customer_id, updated, email, profile FROM customers UNION ALL SELECT customer_id, updated, email, profile FROM customer_updates),
once AS (
  SELECT * FROM rows QUALIFY row_number() OVER (PARTITION BY customer_id, updated ORDER BY email DESC NULLS LAST, profile DESC NULLS LAST) = 1),
compared AS (
  SELECT *, row_number() OVER w AS place, lag(email) OVER w AS old_email, lag(profile) OVER w AS old_profile
  FROM once WINDOW w AS (PARTITION BY customer_id ORDER BY updated NULLS FIRST)),
starts AS (
  SELECT * FROM compared WHERE place = 1 OR email IS DISTINCT FROM old_email OR profile IS DISTINCT FROM old_profile)
SELECT customer_id, email, profile, updated AS valid_from, lead(updated) OVER w AS valid_to,
       row_number() OVER (PARTITION BY customer_id ORDER BY updated DESC NULLS LAST) = 1 AS is_current
FROM starts WINDOW w AS (PARTITION BY customer_id ORDER BY updated NULLS FIRST)
"""

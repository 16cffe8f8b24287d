"""Turning the text-only person feed into typed rows."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lakeshelf.operators.changes import latest_per_key

# Both forms in which the feed writes a time; groups are taken in the order of TIME_PARTS.
ISO_TIME = r"\A([0-9]{4})-([0-9]{2})-([0-9]{2}) ([01][0-9]|2[0-3]):([0-5][0-9]):([0-5][0-9])\z"
US_TIME = r"\A([0-9]{2})/([0-9]{2})/([0-9]{4}) ([01][0-9]|2[0-3]):([0-5][0-9])\z"


def utc_time(text: Column) -> Column:
    """The moment that a text names in UTC, in either form; NULL for any other text and for days that
    do not exist."""
    def part(pattern: str, group: int) -> Column:
        return F.regexp_extract(text, pattern, group).cast("int")

    def moment(pattern: str, year: int, month: int, day: int, second: Column) -> Column:
        return F.try_make_timestamp(part(pattern, year), part(pattern, month), part(pattern, day), part(pattern, 4), part(pattern, 5), second, F.lit("UTC"))

    return (F.when(text.rlike(ISO_TIME), moment(ISO_TIME, 1, 2, 3, part(ISO_TIME, 6)))
            .when(text.rlike(US_TIME), moment(US_TIME, 3, 1, 2, F.lit(0))))


def typed_people(people: DataFrame) -> DataFrame:
    """One row per person with ``date_time`` as a timestamp, ``randomdata`` as a whole number of up to
    nine digits, and ``unreadable``: the names of the columns whose text could not be read so.  An empty
    text is a missing value, which is never unreadable.  Rows of one id are copies of each other."""
    once = latest_per_key(people.select(*(F.nullif(F.col(c), F.lit("")).alias(c) for c in people.columns)), ["id"], [])
    read = {"date_time": utc_time(F.col("date_time")),
            "randomdata": F.when(F.col("randomdata").rlike(r"\A[0-9]{1,9}\z"), F.col("randomdata").cast("int"))}
    unreadable = F.array_compact(F.array(*(F.when(F.col(c).isNotNull() & value.isNull(), F.lit(c)) for c, value in read.items())))
    return once.withColumn("unreadable", unreadable).withColumns(read)


def load_people(people: DataFrame, typed: str, quarantine: str) -> DataFrame:
    """Write the typed rows to the folder ``typed``, and the original text rows of persons with an
    unreadable value to ``quarantine``, from where they can be loaded again once they are mended."""
    spark = people.sparkSession
    typed_people(people).write.parquet(typed)
    loaded = spark.read.parquet(typed)
    broken = loaded.where(F.size("unreadable") > 0).select(F.col("id").alias("_id"))
    people.join(broken, F.nullif("id", F.lit("")).eqNullSafe(F.col("_id")), "left_semi").write.parquet(quarantine)
    return loaded


# Reference SQL (DuckDB) over the source tables.
TYPED_PEOPLE_SQL = r"""
WITH p AS (
  SELECT DISTINCT nullif(id, '') AS id, nullif(name, '') AS name, nullif(email, '') AS email, nullif(city, '') AS city,
         nullif(state, '') AS state, nullif(date_time, '') AS t, nullif(randomdata, '') AS r
  FROM people_feed),
typed AS (
  SELECT *, CASE WHEN regexp_full_match(t, '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}') THEN try_strptime(t, '%Y-%m-%d %H:%M:%S')
                 WHEN regexp_full_match(t, '\d{2}/\d{2}/\d{4} \d{2}:\d{2}') THEN try_strptime(t, '%m/%d/%Y %H:%M') END AS date_time,
         CASE WHEN regexp_full_match(r, '[0-9]{1,9}') THEN CAST(r AS INT) END AS randomdata
  FROM p)
SELECT id, name, email, city, state, date_time, randomdata,
       list_filter([CASE WHEN t IS NOT NULL AND date_time IS NULL THEN 'date_time' END,
                    CASE WHEN r IS NOT NULL AND randomdata IS NULL THEN 'randomdata' END], lambda x: x IS NOT NULL) AS unreadable
FROM typed
"""

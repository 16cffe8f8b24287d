"""Catalog tables and views through Spark SQL: tables over existing files, CTAS, managed and
external tables, inserts, refreshes and the three kinds of view.

Names are qualified with a database (see ``lakeshelf.session.work_database``), so managed data
lands under the job's own location rather than the process's working folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from lakeshelf.storage.writes import for_partitioned_write


def _options(options: dict) -> str:
    if not options:
        return ""
    body = ", ".join(f"{k} '{v}'" for k, v in options.items())
    return f"OPTIONS ({body})"


def create_file_table(spark: SparkSession, name: str, schema_ddl: str, fmt: str, location: str,
                      comment: str | None = None, **options) -> DataFrame:
    """``CREATE TABLE name (cols) USING fmt OPTIONS (...) LOCATION path``: a table over files
    that already exist (or will arrive) at ``location``.  Dropping it keeps the files."""
    com = f"COMMENT '{comment}'" if comment else ""
    spark.sql(f"CREATE TABLE IF NOT EXISTS {name} ({schema_ddl}) USING {fmt} "
              f"{_options(options)} LOCATION '{location}' {com}")
    return spark.table(name)


def create_table_as(spark: SparkSession, name: str, df: DataFrame,
                    partition_by: list[str] | None = None, location: str | None = None,
                    comment: str | None = None) -> DataFrame:
    """``CREATE TABLE name [PARTITIONED BY] [LOCATION] AS query`` in Parquet.  A table or files that
    are there already are refused, never replaced."""
    if partition_by:
        df = for_partitioned_write(df, partition_by)
    writer = df.write.format("parquet").mode("errorifexists")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    if location:
        writer = writer.option("path", location)
    writer.saveAsTable(name)
    if comment:
        spark.sql(f"COMMENT ON TABLE {name} IS '{comment}'")
    return spark.table(name)


def insert(spark: SparkSession, name: str, df: DataFrame, overwrite: bool = False) -> None:
    """``INSERT [OVERWRITE] name query``: columns matched by position; Spark refuses a column
    count that does not fit."""
    df.write.insertInto(name, overwrite=overwrite)


def refresh(spark: SparkSession, name: str) -> None:
    """``REFRESH TABLE``: forget cached file listings so newly added files are read."""
    spark.catalog.refreshTable(name)


def table_location(spark: SparkSession, name: str) -> str:
    rows = spark.sql(f"DESCRIBE TABLE EXTENDED {name}").where("col_name = 'Location'").collect()
    return rows[0]["data_type"]


def table_comment(spark: SparkSession, name: str) -> str | None:
    rows = spark.sql(f"DESCRIBE TABLE EXTENDED {name}").where("col_name = 'Comment'").collect()
    return rows[0]["data_type"] if rows else None


def drop_table(spark: SparkSession, name: str) -> None:
    spark.sql(f"DROP TABLE IF EXISTS {name}")


def create_view(spark: SparkSession, name: str, query: str, comment: str | None = None) -> DataFrame:
    """``CREATE OR REPLACE VIEW``: a stored view, re-evaluated on each read.  It may refer to
    tables and stored views only, not to temporary views."""
    described = f"COMMENT '{comment}' " if comment else ""
    spark.sql(f"CREATE OR REPLACE VIEW {name} {described}AS {query}")
    return spark.table(name)


def create_temp_view(spark: SparkSession, name: str, query: str) -> DataFrame:
    """``CREATE OR REPLACE TEMP VIEW``: visible to this session only."""
    spark.sql(f"CREATE OR REPLACE TEMP VIEW {name} AS {query}")
    return spark.table(name)


def create_global_view(spark: SparkSession, name: str, query: str) -> DataFrame:
    """``CREATE OR REPLACE GLOBAL TEMP VIEW``: shared by every session of the application under
    ``global_temp``."""
    spark.sql(f"CREATE OR REPLACE GLOBAL TEMP VIEW {name} AS {query}")
    return spark.table(f"global_temp.{name}")

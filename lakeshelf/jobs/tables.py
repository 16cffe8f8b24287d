"""Jobs that store tables and change them: versioned employee, family and order tables,
managed and external tables, and views over the phone catalogue."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeshelf.operators.changes import delete_from_table, update_table
from lakeshelf.operators.quality import add_check_constraints, add_not_null
from lakeshelf.session import new_dir, unique_name, work_database
from lakeshelf.sources.files import read_table
from lakeshelf.storage import catalog, fs, layout
from lakeshelf.storage.snapshots import SchemaMismatch, SnapshotTable

EMPLOYEE_SCHEMA = "id BIGINT, name STRING, salary DOUBLE"

# The employee table's change sequence, one version per step:
# v0 create, v1 load, v2 raise 'A' names by 10, v3 delete all, v4 restore v2,
# v5 double salaries of names with an 'o', v6 compact and cluster by id, v7 delete 'A' names.
STARTS_WITH_A = "name LIKE 'A%'"
HAS_LOWER_O = "name LIKE '%o%'"


def employee_versions(spark: SparkSession, folder: str, upto: int = 7) -> SnapshotTable:
    """Build the employee table's versions 0 to ``upto`` in a fresh folder."""
    table = SnapshotTable(spark, new_dir(spark, "employees"))
    steps = [
        lambda: table.create(EMPLOYEE_SCHEMA),
        lambda: table.append(read_table(spark, folder, "employees").select("id", "name", "salary")),
        lambda: update_table(table, {"salary": "salary + 10"}, STARTS_WITH_A),
        lambda: delete_from_table(table),
        lambda: table.restore(2),
        lambda: update_table(table, {"salary": "salary * 2"}, HAS_LOWER_O),
        lambda: layout.cluster(table, ["id"]),
        lambda: delete_from_table(table, STARTS_WITH_A),
    ]
    for step in steps[: upto + 1]:
        step()
    return table


def _employees_loaded(spark: SparkSession, folder: str) -> SnapshotTable:
    return employee_versions(spark, folder, upto=1)


def employee_salary_update(spark: SparkSession, folder: str) -> DataFrame:
    """Salary + 10 for names starting with 'A', as a new version."""
    table = _employees_loaded(spark, folder)
    update_table(table, {"salary": "salary + 10"}, STARTS_WITH_A)
    return table.read()


def employee_salary_double_update(spark: SparkSession, folder: str) -> DataFrame:
    """Salary doubled for names containing a lower-case 'o', as a new version."""
    table = _employees_loaded(spark, folder)
    update_table(table, {"salary": "salary * 2"}, HAS_LOWER_O)
    return table.read()


def employee_name_delete(spark: SparkSession, folder: str) -> DataFrame:
    """Rows whose name starts with 'A' deleted, as a new version."""
    table = _employees_loaded(spark, folder)
    delete_from_table(table, STARTS_WITH_A)
    return table.read()


def employee_delete_all(spark: SparkSession, folder: str) -> DataFrame:
    """Every row deleted; the schema and the earlier versions stay."""
    table = _employees_loaded(spark, folder)
    delete_from_table(table)
    return table.read()


def employee_table_history(spark: SparkSession, folder: str) -> DataFrame:
    """The eight versions of the change sequence: operation, rows and salary total of each.
    All versions are aggregated in one job."""
    table = employee_versions(spark, folder)
    parts = None
    for v in table.versions():
        agg = table.read(v.version).agg(
            F.count("*").cast("bigint").alias("num_rows"),
            F.sum("salary").alias("salary_sum"),
        ).select(F.lit(v.version).cast("bigint").alias("version"),
                 F.lit(v.operation).alias("operation"), "num_rows", "salary_sum")
        parts = agg if parts is None else parts.unionByName(agg)
    return parts


def employee_version_read(spark: SparkSession, folder: str) -> DataFrame:
    """Version 2 of the employee table, read back after later versions exist."""
    return employee_versions(spark, folder, upto=3).read(2)


def employee_version_restore(spark: SparkSession, folder: str) -> DataFrame:
    """Version 2 made current again as version 4."""
    return employee_versions(spark, folder, upto=4).read()


def table_vacuum(spark: SparkSession, folder: str) -> DataFrame:
    """After the eight versions, remove every data folder the current version does not use
    (zero retention, explicitly allowed); the current rows are unchanged."""
    table = employee_versions(spark, folder)
    layout.expire(table, retention_hours=0, allow_short_retention=True)
    return table.read()


# ---------------------------------------------------------------------- family members
def _family(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "family_members").select("id", "name", "age")


def _family_table(spark: SparkSession, folder: str, partition_by=()) -> SnapshotTable:
    table = SnapshotTable(spark, new_dir(spark, "family"))
    table.create_as(_family(spark, folder), partition_by=partition_by)
    return table


def family_partitioned_ctas(spark: SparkSession, folder: str) -> DataFrame:
    """Family members with age rounded half away from zero, stored as a catalog table
    partitioned by id and name, with a comment and a given location."""
    rows = _family(spark, folder).select("id", "name", F.round("age").alias("age"))
    name = f"{work_database(spark)}.{unique_name('family_rounded')}"
    catalog.create_table_as(spark, name, rows, partition_by=["id", "name"],
                            location=new_dir(spark, "family_rounded"),
                            comment="Family members with age rounded to whole years")
    return spark.table(name).select("id", "name", "age")


def family_check_constraints(spark: SparkSession, folder: str) -> DataFrame:
    """Two check rules tested against the existing rows; only rules they pass are added."""
    table = _family_table(spark, folder)
    rules = {"age_validation": "age > 0", "name_validation": "name NOT LIKE 'Mar%'"}
    return add_check_constraints(table, rules)


def family_not_null_constraint(spark: SparkSession, folder: str, column: str = "name") -> DataFrame:
    """A NOT NULL rule on a column, added only if no row breaks it."""
    return add_not_null(_family_table(spark, folder), column)


def family_deep_clone(spark: SparkSession, folder: str) -> DataFrame:
    """An independent full copy of the family table."""
    source = _family_table(spark, folder)
    return layout.deep_clone(source, new_dir(spark, "family_deep_clone")).read()


def family_shallow_clone(spark: SparkSession, folder: str) -> DataFrame:
    """A read-only copy sharing the family table's current files."""
    source = _family_table(spark, folder)
    return layout.shallow_clone(source, new_dir(spark, "family_shallow_clone")).read()


def table_detail(spark: SparkSession, folder: str) -> DataFrame:
    """File count, bytes and partition columns of the family table stored partitioned by name
    and stored plain."""
    partitioned = _family_table(spark, folder, partition_by=["name"])
    plain = _family_table(spark, folder)
    return layout.detail(partitioned, "partitioned").unionByName(layout.detail(plain, "plain"))


# ---------------------------------------------------------------------- orders and books
def _first_delivery_table(spark: SparkSession, folder: str) -> tuple[SnapshotTable, DataFrame]:
    orders = read_table(spark, folder, "book_orders")
    table = SnapshotTable(spark, new_dir(spark, "orders"))
    table.create_as(orders.where(F.col("batch_name") == "orders").drop("batch_name"))
    return table, orders


def orders_insert_overwrite(spark: SparkSession, folder: str) -> DataFrame:
    """The orders table overwritten by the second delivery, schema kept."""
    table, orders = _first_delivery_table(spark, folder)
    table.overwrite(orders.where(F.col("batch_name") == "orders-new").drop("batch_name"),
                    operation="WRITE")
    return table.read()


def insert_schema_refusal(spark: SparkSession, folder: str) -> DataFrame:
    """An overwrite with one column too many is refused and leaves the table as it was."""
    table, _ = _first_delivery_table(spark, folder)
    before = table.current().version
    try:
        table.overwrite(table.read().withColumn("inserted_at", F.current_timestamp()))
    except SchemaMismatch:
        pass
    else:
        raise AssertionError("an overwrite with an extra column was accepted")
    if table.current().version != before:
        raise AssertionError("a refused write created a version")
    return table.read()


# Literal rows appended by ``books_insert_values``: (book_id, title, author, category, price).
NEW_BOOKS = [
    ("B9999999998", "Quiet ledger", "Ansel Vorn", "Computer Science", 1000),
    ("B9999999999", "Copper atlas", None, "Poetry", 12.5),
]


def books_insert_values(spark: SparkSession, folder: str, rows=None) -> DataFrame:
    """Literal rows appended to the catalogue table by position, cast to the column types."""
    table = SnapshotTable(spark, new_dir(spark, "books"))
    table.create_as(read_table(spark, folder, "books"))
    table.insert_values(NEW_BOOKS if rows is None else rows)
    return table.read()


def managed_and_external_tables(spark: SparkSession, folder: str) -> DataFrame:
    """Store phones as a managed and as an external table, drop both, and report the rows each
    held and the data files left at each former location."""
    phones = read_table(spark, folder, "phones")
    db = work_database(spark)
    managed = f"{db}.{unique_name('phones_managed')}"
    external = f"{db}.{unique_name('phones_external')}"
    catalog.create_table_as(spark, managed, phones)
    catalog.create_table_as(spark, external, phones, location=new_dir(spark, "phones_external"))
    report = []
    for kind, name in (("managed", managed), ("external", external)):
        location = catalog.table_location(spark, name)
        rows = spark.table(name).count()
        catalog.drop_table(spark, name)
        report.append((kind, rows, fs.count_files(spark, location)))
    return spark.createDataFrame(report, "kind string, rows_before bigint, files_after bigint")


# ---------------------------------------------------------------------- phone views
def _phones_table(spark: SparkSession, folder: str) -> str:
    """The phone catalogue registered as an external table over its stored file."""
    name = f"{work_database(spark)}.{unique_name('phones')}"
    catalog.create_file_table(spark, name, "id BIGINT, name STRING, brand STRING, year INT",
                              "parquet", f"{folder.rstrip('/')}/phones.parquet")
    return name


def phones_brand_view(spark: SparkSession, folder: str, brand: str = "Nimbus") -> DataFrame:
    """A stored view of one brand's phones."""
    table = _phones_table(spark, folder)
    view = f"{work_database(spark)}.{unique_name('brand_phones')}"
    literal = brand.replace("'", "''")
    return catalog.create_view(spark, view, f"SELECT * FROM {table} WHERE brand = '{literal}'")


def phone_brands_temp_view(spark: SparkSession, folder: str) -> DataFrame:
    """A session view of the distinct brands."""
    table = _phones_table(spark, folder)
    return catalog.create_temp_view(spark, unique_name("phone_brands"), f"SELECT DISTINCT brand FROM {table}")


def recent_phones_global_view(spark: SparkSession, folder: str) -> DataFrame:
    """A view shared by all sessions: phones released after 2020, newest first; read here from
    a second session to show it is shared."""
    table = _phones_table(spark, folder)
    view = unique_name("latest_phones")
    catalog.create_global_view(spark, view, f"SELECT * FROM {table} WHERE year > 2020 ORDER BY year DESC")
    return spark.newSession().table(f"global_temp.{view}")


# ---------------------------------------------------------------------- reference SQL (DuckDB)
# What the jobs above return, in DuckDB SQL over the source tables; the tests compare with these.

_EMPLOYEE_VERSIONS = """
WITH v1 AS (SELECT id, name, salary FROM employees),
v2 AS (SELECT id, name, CASE WHEN name LIKE 'A%' THEN salary + 10 ELSE salary END AS salary FROM v1),
v5 AS (SELECT id, name, CASE WHEN name LIKE '%o%' THEN salary * 2 ELSE salary END AS salary FROM v2),
v7 AS (SELECT * FROM v5 WHERE NOT coalesce(name LIKE 'A%', false))
"""

RAISED_A_SALARIES_SQL = _EMPLOYEE_VERSIONS + "SELECT * FROM v2"

DOUBLED_O_SALARIES_SQL = """
SELECT id, name, CASE WHEN name LIKE '%o%' THEN salary * 2 ELSE salary END AS salary FROM employees
"""

WITHOUT_A_NAMES_SQL = """
SELECT id, name, salary FROM employees WHERE NOT coalesce(name LIKE 'A%', false)
"""

NO_EMPLOYEES_SQL = "SELECT id, name, salary FROM employees WHERE false"

EMPLOYEE_VERSION_SUMMARY_SQL = _EMPLOYEE_VERSIONS + """
SELECT 0::BIGINT AS version, 'CREATE' AS operation, 0::BIGINT AS num_rows, NULL::DOUBLE AS salary_sum
UNION ALL SELECT 1, 'WRITE', count(*), sum(salary) FROM v1
UNION ALL SELECT 2, 'UPDATE', count(*), sum(salary) FROM v2
UNION ALL SELECT 3, 'DELETE', 0, NULL
UNION ALL SELECT 4, 'RESTORE', count(*), sum(salary) FROM v2
UNION ALL SELECT 5, 'UPDATE', count(*), sum(salary) FROM v5
UNION ALL SELECT 6, 'OPTIMIZE', count(*), sum(salary) FROM v5
UNION ALL SELECT 7, 'DELETE', count(*), sum(salary) FROM v7
"""

LAST_EMPLOYEE_VERSION_SQL = _EMPLOYEE_VERSIONS + "SELECT * FROM v7"

ROUNDED_FAMILY_SQL = "SELECT id, name, round(age) AS age FROM family_members"

FAMILY_RULE_VIOLATIONS_SQL = """
SELECT 'age_validation' AS rule, count(*) FILTER (WHERE NOT coalesce(age > 0, false)) AS violations,
       count(*) FILTER (WHERE NOT coalesce(age > 0, false)) = 0 AS accepted
FROM family_members
UNION ALL
SELECT 'name_validation', count(*) FILTER (WHERE NOT coalesce(name NOT LIKE 'Mar%', false)),
       count(*) FILTER (WHERE NOT coalesce(name NOT LIKE 'Mar%', false)) = 0
FROM family_members
"""

FAMILY_NAME_NULLS_SQL = """
SELECT 'name' AS column_name, count(*) FILTER (WHERE name IS NULL) AS nulls,
       count(*) FILTER (WHERE name IS NULL) = 0 AS accepted
FROM family_members
"""

FAMILY_ROWS_SQL = "SELECT id, name, age FROM family_members"

BOOKS_WITH_LITERAL_ROWS_SQL = """
SELECT book_id, title, author, category, price FROM books
UNION ALL SELECT 'B9999999998', 'Quiet ledger', 'Ansel Vorn', 'Computer Science', 1000.0
UNION ALL SELECT 'B9999999999', 'Copper atlas', NULL, 'Poetry', 12.5
"""

NIMBUS_PHONES_SQL = "SELECT id, name, brand, year FROM phones WHERE brand = 'Nimbus'"

PHONE_BRANDS_SQL = "SELECT DISTINCT brand FROM phones"

PHONES_AFTER_2020_SQL = "SELECT id, name, brand, year FROM phones WHERE year > 2020 ORDER BY year DESC"

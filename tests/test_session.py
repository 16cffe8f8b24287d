"""Scratch locations come from the session's checkpoint folder and never repeat."""

from lakeshelf.session import new_dir, scratch_root, unique_name, work_database


def test_new_dirs_are_unique_and_under_the_checkpoint_folder(spark):
    root = scratch_root(spark)
    assert root == spark.sparkContext.getCheckpointDir().rstrip("/")
    a, b = new_dir(spark, "x y"), new_dir(spark, "x y")
    assert a != b and a.startswith(root + "/") and " " not in a


def test_names_and_database(spark):
    assert unique_name("t-1") != unique_name("t-1")
    db = work_database(spark)
    assert db == work_database(spark)
    assert spark.catalog.databaseExists(db)

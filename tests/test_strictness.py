"""Inputs that must fail or load whole, and files that must never be half written (rows are made up for the tests)."""

import pytest
from pyspark.sql import functions as F

from stellate.functions import lowercase_values, strict_int
from stellate.operators.constraints import ForeignKey, cascade_delete
from stellate.plans.incidents import clean_incidents
from stellate.session import HadoopFS, scratch_folder


@pytest.mark.parametrize("column, value", [("hood_id", "'x'"), ("day_of_year", "cast(null as int)")])
def test_a_count_of_cleaned_incidents_fails_on_fields_that_do_not_convert(spark, data_root, column, value):
    raw = spark.read.parquet(f"{data_root}/sf0.001/incident_reports.parquet")
    assert clean_incidents(raw).groupBy("crime_type").count().count() > 0
    with pytest.raises(Exception, match="cannot convert"):
        clean_incidents(raw.withColumn(column, F.expr(value))).groupBy("crime_type").count().collect()


def test_a_written_file_is_never_replaced_unasked(spark):
    fs, path = HadoopFS(spark), f"{scratch_folder(spark, 'texts')}/a/one"
    fs.write_text(path, "first")
    with pytest.raises(FileExistsError):
        fs.write_text(path, "second")
    fs.write_text(path, "third", overwrite=True)
    assert fs.read_text(path) == "third" and fs.list_names(path.rsplit("/", 1)[0]) == ["one"]


def test_lower_case_goes_letter_by_letter(spark):
    df = spark.createDataFrame([("İSTANBUL ΟΣ",), (None,)], "t string")
    assert [r.t for r in lowercase_values(df, ["t"]).collect()] == ["istanbul οσ", None]


def test_deletes_that_reach_a_table_on_two_paths_leave_no_orphans(spark):
    tables = {
        "a": spark.createDataFrame([(1,), (2,)], "id int"),
        "b": spark.createDataFrame([(1, 1), (2, 2)], "id int, a int"),
        "c": spark.createDataFrame([(1, 1, 2), (2, 2, 1), (3, 2, 2)], "id int, b int, a int"),
        "d": spark.createDataFrame([(1,), (2,), (3,)], "c int"),
    }
    keys = [ForeignKey("b", ("a",), "a", ("id",), "cascade"), ForeignKey("c", ("b",), "b", ("id",), "cascade"),
            ForeignKey("c", ("a",), "a", ("id",), "cascade"), ForeignKey("d", ("c",), "c", ("id",), "cascade")]
    left = cascade_delete(tables, keys, "a", F.col("id") == 1)
    assert [r.id for r in left["c"].collect()] == [3] and [r.c for r in left["d"].collect()] == [3]


def test_a_strict_conversion_names_the_value_and_is_written_out_once(spark):
    texts = spark.createDataFrame([("7",)], "t string")
    converted = texts.where("t <> ''").select(strict_int("t", "t").alias("n"))
    assert converted.collect()[0].n == 7
    assert converted._jdf.queryExecution().analyzed().toString().count("try_cast") <= 1
    for value, problem in (("x", "cannot convert value in column t to int: x"), (None, "cannot convert null in column t to int")):
        with pytest.raises(Exception, match=problem):
            spark.createDataFrame([(value,)], "t string").select(strict_int("t", "t")).collect()

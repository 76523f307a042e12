"""Parquet files whose columns differ read as one table."""

from silverline.sources.parquet_files import read_merged


def test_missing_columns_are_null_and_rows_know_their_file(spark, tmp_path):
    spark.createDataFrame([(1, "a")], "n int, unit string").coalesce(1).write.parquet(f"{tmp_path}/in/one file")
    spark.createDataFrame([(2,)], "n int").coalesce(1).write.parquet(f"{tmp_path}/in/two")
    rows = sorted(read_merged(spark, f"{tmp_path}/in").collect(), key=lambda r: r["n"])
    assert [(r["n"], r["unit"]) for r in rows] == [(1, "a"), (2, None)]
    assert [r["file_key"].split("/")[0] for r in rows] == ["one file", "two"]

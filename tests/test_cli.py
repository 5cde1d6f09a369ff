import os

from lakeward.cli import main


def test_convert_json_command(spark, tmp):
    os.makedirs(f"{tmp}/in/a")
    with open(f"{tmp}/in/a/1.json", "w") as f:
        f.write('[{"id": 1}, {"id": 2}]')
    assert main(["convert-json", f"{tmp}/in", f"{tmp}/out"], spark=spark) == 0
    assert spark.read.parquet(f"{tmp}/out/a").count() == 2


def test_overwrite_and_register_commands(spark, tmp):
    spark.sql("CREATE DATABASE IF NOT EXISTS clidb")
    spark.createDataFrame([(1, "x"), (2, "y")], "id int, k string").write.mode("overwrite") \
        .saveAsTable("clidb.src")
    assert main(["overwrite", "--database", "clidb", "--table", "src", "--key", "k",
                 "--root", f"{tmp}/root"], spark=spark) == 0
    assert main(["register", f"{tmp}/root", "--database", "clidb_out"], spark=spark) == 0
    assert spark.table("clidb_out.src").count() == 2

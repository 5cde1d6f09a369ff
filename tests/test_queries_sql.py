"""Every table query with a SQL statement of what it returns, on the small scale and on the
tables with nulls, repeated rows and repeated keys."""

import pytest

from lakeward.audits import partitions, products
from lakeward.plans import (
     register,
)

from .sqlcheck import assert_same


def test_file_report_rows_match_source(spark, tables_dir):
    report = partitions.partition_file_report(spark, tables_dir)
    assert_same(report.select("part_value", "rows"), tables_dir,
                partitions.ROWS_PER_INSTRUCTOR_FOLDER_SQL)
    assert report.where("files < 1 OR bytes <= 0").count() == 0


def test_results_do_not_depend_on_input_partitioning(spark, tables_dir):
    from lakeward.session import read_table

    puts = read_table(spark, tables_dir, "product_puts")
    one = products.version_history(puts.coalesce(1))
    many = products.version_history(puts.repartition(7, "put_ts"))
    assert sorted(one.collect()) == sorted(many.collect())

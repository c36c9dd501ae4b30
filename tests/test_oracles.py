"""Every report with an SQL statement of its result returns exactly what the SQL returns."""

import pytest
from conftest import data_dir
from oracle import diff, duck_rows, spark_rows

from gridwatch.plans import reports
from gridwatch.plans.sql import oracle_queries

SQL = oracle_queries()


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
@pytest.mark.parametrize("name", sorted(SQL))
def test_report_matches_sql(spark, name, scale):
    folder = data_dir(scale)
    df = getattr(reports, name)(spark, folder)
    got = spark_rows(df)
    want = duck_rows(folder, SQL[name], df.columns)
    only_spark, only_sql = diff(got, want)
    assert not only_spark and not only_sql, f"{name}: spark-only {only_spark} sql-only {only_sql}"

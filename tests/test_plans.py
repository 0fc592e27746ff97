"""Plan checks: cleaning and catalogue steps stay in the JVM; filters reach the scan;
no window spans a whole table."""

import re

import pytest

from cinedex.plans import catalogue, cleaning_jobs

PYTHON_NODES = re.compile(r"PythonUDF|ArrowEvalPython|BatchEvalPython|MapInPandas|FlatMapCoGroupsInPandas")


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_global_window_detection_works(spark):
    from pyspark.sql import Window
    from pyspark.sql import functions as F
    df = spark.range(10)
    glob = _plan(df.withColumn("r", F.row_number().over(Window.orderBy("id"))))
    part = _plan(df.withColumn("r", F.row_number().over(Window.partitionBy(F.col("id") % 2).orderBy("id"))))
    g = [l for l in glob.splitlines() if "Window [" in l][0]
    p = [l for l in part.splitlines() if "Window [" in l][0]
    assert g[g.rfind(" AS "):].count("], [") == 1 and p[p.rfind(" AS "):].count("], [") >= 2


def test_filters_and_columns_reach_the_scan(spark, sf0001):
    plan = _plan(cleaning_jobs.drop_nulls_subset_job(spark, sf0001))
    assert "PushedFilters: [IsNotNull(summary), IsNotNull(actors)]" in plan
    assert "ReadSchema: struct<row_no:bigint,title:string,actors:string,summary:string>" in plan

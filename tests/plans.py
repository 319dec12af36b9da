"""Helpers for inspecting executed Spark query plans."""

import re

from pyspark.sql import DataFrame


def get_executed_plan(df: DataFrame) -> str:
    """Execute the DataFrame and return its final plan, including shuffle statistics."""
    df.collect()
    explain = df.sparkSession._jvm.PythonSQLUtils.explainString
    return explain(df._jdf.queryExecution(), "formatted")


def get_max_shuffle_rows(plans: list[str]) -> int:
    """Return the largest row count of any shuffle stage in the given plans."""
    counts = re.findall(r"ShuffleQueryStage .*rowCount=([0-9.E+]+)", "\n".join(plans))
    return max(int(float(count)) for count in counts)

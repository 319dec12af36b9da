"""Run a built-in analysis by name."""

from importlib import import_module

from pyspark.sql import DataFrame, SparkSession

from tastemill.sources.filesystem import validate_output_paths
from tastemill.sources.tables import write_table


def analyze(spark: SparkSession, name: str, data_dir: str, output: str) -> DataFrame:
    """Run a built-in analysis, such as graph.corating_degrees, and write the result as a table."""
    validate_output_paths(spark, [f"{data_dir}/*.parquet"], [output])
    module_name, _, function_name = name.partition(".")
    analysis = getattr(import_module(f"tastemill.queries.{module_name}"), function_name)
    return write_table(analysis(spark, data_dir), output)

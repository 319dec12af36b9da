"""File system utilities that use the session's Hadoop configuration."""

from collections.abc import Iterable

from py4j.java_gateway import JavaObject
from pyspark.sql import DataFrame, DataFrameWriter, SparkSession


def resolve_hadoop_path(
    spark: SparkSession, location: str
) -> tuple[JavaObject, JavaObject]:
    """Return the Hadoop `FileSystem` and `Path` for a location."""
    path = spark._jvm.org.apache.hadoop.fs.Path(location)
    return path.getFileSystem(spark._jsc.hadoopConfiguration()), path


def glob_paths(spark: SparkSession, pattern: str) -> list[str]:
    """Return the existing paths that match a glob pattern, in ascending order."""
    filesystem, path = resolve_hadoop_path(spark, pattern)
    return sorted(
        status.getPath().toString() for status in filesystem.globStatus(path) or []
    )


def create_marker(spark: SparkSession, location: str) -> None:
    """Create an empty marker file."""
    filesystem, path = resolve_hadoop_path(spark, location)
    filesystem.create(path).close()


def get_overwrite_writer(df: DataFrame, location: str) -> DataFrameWriter:
    """Return a writer that overwrites any complete or partial Spark output at `location`.

    Raises `FileExistsError` if the location is non-empty and does not look like Spark output, so
    that a mistyped path cannot delete unrelated files.
    """
    validate_output_paths(df.sparkSession, [df], [location])
    filesystem, path = resolve_hadoop_path(df.sparkSession, location)
    if filesystem.exists(path) and len(filesystem.listStatus(path)):
        _, output_glob = resolve_hadoop_path(
            df.sparkSession, f"{location}/{{_SUCCESS,_temporary,part-*}}"
        )
        if not filesystem.globStatus(output_glob):
            raise FileExistsError(
                f"{location} holds something other than an earlier output"
            )
    return df.write.mode("overwrite").option("partitionOverwriteMode", "static")


def validate_output_paths(
    spark: SparkSession,
    inputs: Iterable[DataFrame | str],
    outputs: Iterable[str | None],
) -> None:
    """Raise `FileExistsError` if an output path equals, contains or is inside an input path."""
    input_roots = [
        f"{root.rstrip('/')}/"
        for source in inputs
        for root in _resolve_source_paths(spark, source)
    ]
    for output in filter(None, outputs):
        filesystem, path = resolve_hadoop_path(spark, output)
        output_root = f"{filesystem.makeQualified(path).toString().rstrip('/')}/"
        for root in input_roots:
            if root.startswith(output_root) or output_root.startswith(root):
                raise FileExistsError(
                    f"the output {output} overlaps the input {root[:-1]}"
                )


def _resolve_source_paths(spark: SparkSession, source: DataFrame | str) -> list[str]:
    """Return the paths matching a glob pattern, or the root paths a DataFrame reads from."""
    if isinstance(source, str):
        return glob_paths(spark, source)

    def seq_to_list(seq: JavaObject) -> list[JavaObject]:
        return [seq.apply(i) for i in range(seq.size())]

    leaves = seq_to_list(source._jdf.queryExecution().analyzed().collectLeaves())
    relations = [
        leaf.relation() for leaf in leaves if leaf.nodeName() == "LogicalRelation"
    ]
    file_relations = [
        r for r in relations if r.getClass().getSimpleName() == "HadoopFsRelation"
    ]
    return [
        root.toString()
        for r in file_relations
        for root in seq_to_list(r.location().rootPaths())
    ]

"""Read and decode directories of small, non-splittable files."""

from collections.abc import Callable, Iterable
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from cashtide.functions.sql import select_converted
from cashtide.schema import FIELDS
from cashtide.sources.decoders import decode_files


def read_files(spark: SparkSession, path: str, pattern: str) -> DataFrame:
    """Read the ``file_name`` and binary ``content`` of files matching a glob pattern, from a directory or file path."""
    files_df = (
        spark.read.format("binaryFile").option("pathGlobFilter", pattern).load(path)
    )
    return files_df.selectExpr("substring_index(path, '/', -1) AS file_name", "content")


def decode_each(
    files_df: DataFrame, decode: Callable[[bytes], Iterable[dict]], schema: str
) -> DataFrame:
    """Apply ``decode`` to each file's ``content`` and return ``file_name`` plus the columns in ``schema``.

    Spark sizes scan partitions by bytes, but decoding costs far more per byte than reading, so small inputs are first
    repartitioned across all cores. Large inputs are not shuffled.
    """
    files_df = files_df.selectExpr("file_name", "cast(content AS binary) AS content")
    parallelism = files_df.sparkSession.sparkContext.defaultParallelism
    if files_df.rdd.getNumPartitions() < parallelism:
        files_df = files_df.repartition(parallelism, "file_name")
    output_schema = StructType.fromDDL(f"file_name string, {schema}")
    return files_df.mapInArrow(
        partial(decode_files, decode=decode, schema=to_arrow_schema(output_schema)),
        output_schema,
    )


def with_loaded_columns(
    decoded_df: DataFrame, array_column: str, convert: Callable[[str, str], str]
) -> DataFrame:
    """Replace ``array_column``, which has one element per loaded column, with those columns.

    ``convert(element, data_type)`` returns the SQL expression that casts an element.
    """
    column_specs = {
        field.name: (f"{array_column}[{index}]", field.type)
        for index, field in enumerate(FIELDS)
    }
    return select_converted(
        decoded_df, decoded_df.drop(array_column).columns, column_specs, convert
    )

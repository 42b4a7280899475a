"""Helpers for running NumPy and Arrow functions inside Spark tasks.

The functions return their output columns in schema order, and these helpers cast them to the declared types.
"""

from collections.abc import Callable, Iterable, Iterator, Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf, col
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from cashtide.llm.tables import unique_column_name
from cashtide.llm.text import CACHE_BYTES, iter_batch_slices
from cashtide.llm.workers import TaskInput, begin_task, ship_package

Columns = Sequence


def text_bytes() -> Column:
    """Return the ``text`` column cast to UTF-8 bytes, the format that tasks expect."""
    return col("text").cast("binary").alias("text")


def map_batches(
    rows: DataFrame,
    func: Callable[[Iterator[pa.RecordBatch]], Iterable[Columns]],
    schema: str | StructType,
) -> DataFrame:
    """Apply a function to each partition's iterator of record batches."""
    spark_schema, arrow_schema = _prepare_task(rows, schema)

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        begin_task()
        for columns in func(task_input := TaskInput(batches)):
            with task_input.writing():
                yield _to_record_batch(columns, arrow_schema)

    return rows.mapInArrow(process_partition, spark_schema)


def map_groups(
    rows: DataFrame,
    key: str,
    func: Callable[[pa.Table], Iterable[Columns]],
    schema: str | StructType,
) -> DataFrame:
    """Apply a function to each group as a single Arrow table. The caller must ensure that group sizes are bounded."""
    spark_schema, arrow_schema = _prepare_task(rows, schema)

    def process_group(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        begin_task()
        for columns in func(pa.Table.from_batches(batches)):
            yield _to_record_batch(columns, arrow_schema)

    return rows.groupBy(key).applyInArrow(process_group, spark_schema)


def map_cogroups(
    left: DataFrame,
    right: DataFrame,
    key: str,
    func: Callable[[pa.Table, pa.Table], Iterable[Columns]],
    schema: str | StructType,
) -> DataFrame:
    """Cogroup two DataFrames by key and apply a function to each pair of groups. Group sizes must be bounded."""
    spark_schema, arrow_schema = _prepare_task(left, schema)

    def process_cogroup(left_group: pa.Table, right_group: pa.Table) -> pa.Table:
        begin_task()
        return pa.Table.from_batches(
            [
                _to_record_batch(columns, arrow_schema)
                for columns in func(left_group, right_group)
            ],
            arrow_schema,
        )

    # toDF assigns new expression ids, which avoids ambiguous columns when one side is derived from the other.
    return (
        left.toDF(*left.columns)
        .groupBy(key)
        .cogroup(right.groupBy(key))
        .applyInArrow(process_cogroup, spark_schema)
    )


def with_text_columns(
    docs: DataFrame,
    func: Callable[[pa.Array], Columns],
    schema: str,
    batch_bytes: int = CACHE_BYTES,
) -> DataFrame:
    """Add the columns that ``func`` computes from text batches of about ``batch_bytes``. Only text leaves the JVM."""
    spark_schema, arrow_schema = _prepare_task(docs, schema)

    def compute_columns(texts: pa.Array) -> pa.Array:
        begin_task()
        return pa.concat_arrays(
            [
                _to_record_batch(func(texts[row_slice]), arrow_schema).to_struct_array()
                for row_slice in iter_batch_slices(texts, batch_bytes)
            ]
        )

    # Mark the UDF nondeterministic so Spark does not inline it into downstream filters and evaluate it twice.
    text_udf = arrow_udf(compute_columns, spark_schema).asNondeterministic()
    struct_col = unique_column_name(docs, "derived")
    fields = {name: col(struct_col)[name] for name in spark_schema.names}
    return (
        docs.withColumn(struct_col, text_udf(text_bytes()))
        .withColumns(fields)
        .drop(struct_col)
    )


def _to_record_batch(columns: Columns, schema: pa.Schema) -> pa.RecordBatch:
    def cast_column(column, data_type: pa.DataType) -> pa.Array:
        if isinstance(column, pa.ChunkedArray):
            column = column.combine_chunks()
        return (
            column.cast(data_type)
            if isinstance(column, pa.Array)
            else pa.array(column, data_type)
        )

    return pa.record_batch(
        [cast_column(*pair) for pair in zip(columns, schema.types, strict=True)],
        schema=schema,
    )


def _prepare_task(
    rows: DataFrame, schema: str | StructType
) -> tuple[StructType, pa.Schema]:
    """Ship the package so that workers can import it, and return the Spark and Arrow schemas."""
    ship_package(rows.sparkSession)
    spark_schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    return spark_schema, to_arrow_schema(spark_schema)

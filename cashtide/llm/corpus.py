"""A document table with size statistics and a unique sort key."""

from collections.abc import Sequence
from dataclasses import dataclass
from math import ceil

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    col,
    count,
    count_distinct,
    md5,
    monotonically_increasing_id,
    octet_length,
    struct,
    to_json,
)

from cashtide.llm.tables import stored, unique_column_name
from cashtide.schema import require_columns

# Maximum number of documents whose results one task holds in a hash table.
HASHED_ROWS = 500_000
_ROW_BYTES = 64
_MIN_TASK_BYTES = 1 << 19


@dataclass(frozen=True)
class Corpus:
    """Documents keyed in ``doc_id`` order, nulls last. Ties are broken by the MD5 of the text.

    ``rows`` has the input columns plus the key column, named ``key_name``.
    """

    rows: DataFrame
    key_name: str
    n_documents: int
    n_bytes: int

    @classmethod
    def of(cls, docs: DataFrame) -> "Corpus":
        """Build a corpus and compute its size. Use ``doc_id`` as the key if unique, otherwise generate a surrogate key."""
        require_columns(docs, ["doc_id", "text"])
        sizes = docs.select("doc_id", octet_length("text").alias("size"))
        n_documents, n_ids, n_bytes = sizes.agg(
            count("*"), count_distinct("doc_id"), F.sum("size")
        ).first()
        key = unique_column_name(docs, "key")
        if n_ids == n_documents:
            return cls(
                docs.withColumn(key, col("doc_id").cast("long")),
                key,
                n_documents,
                n_bytes or 0,
            )
        metadata_json = to_json(
            struct(*(column_named(name) for name in docs.drop("text").columns))
        )
        order = [asc_nulls_last("doc_id"), md5("text"), md5(metadata_json)]
        # The initial row id is only a tiebreaker that lets the sort spread many identical rows across partitions.
        sorted_docs = with_deterministic_row_id(docs, order, key).orderBy(*order, key)
        return cls(
            stored(sorted_docs.withColumn(key, monotonically_increasing_id())),
            key,
            n_documents,
            n_bytes or 0,
        )

    @property
    def spark(self) -> SparkSession:
        """The Spark session that the documents belong to."""
        return self.rows.sparkSession

    def select(self, *columns: Column | str) -> DataFrame:
        """Select ``key`` and the given columns for each document."""
        return self.rows.select(col(self.key_name).alias("key"), *columns)

    def attach(self, results: DataFrame) -> DataFrame:
        """Join a table with one row per ``key`` to the input, appending its columns after the input columns."""
        results = results.withColumnRenamed("key", self.key_name)
        rows = self.rows.drop(*results.drop(self.key_name).columns)
        return self._hash_joined(rows, results, self.key_name).drop(self.key_name)

    def with_texts(self, rows: DataFrame) -> DataFrame:
        """Add the ``text`` column to a narrow table that has at most a few rows per ``key``."""
        return self._hash_joined(self.select("text"), rows, "key")

    def _hash_joined(
        self, stream_df: DataFrame, build_df: DataFrame, key: str
    ) -> DataFrame:
        """Run a shuffle hash join, which avoids sorting the texts or broadcasting a side that grows with the corpus.

        The hash table cannot spill, so a large corpus gets more partitions than ``spark.sql.shuffle.partitions``.
        """
        n_partitions = ceil(self.n_documents / HASHED_ROWS)
        if n_partitions > int(self.spark.conf.get("spark.sql.shuffle.partitions")):
            stream_df, build_df = (
                df.repartition(n_partitions, key) for df in (stream_df, build_df)
            )
        return stream_df.join(build_df.hint("shuffle_hash"), key)

    def parts(self, size: int) -> int:
        """Return the partition count for at most ``size`` bytes of text each. A small corpus still uses all cores."""
        estimated_bytes = self.n_bytes + _ROW_BYTES * self.n_documents
        min_partitions = min(
            self.spark.sparkContext.defaultParallelism,
            estimated_bytes // _MIN_TASK_BYTES,
        )
        return max(1, min_partitions, ceil(estimated_bytes / size))


def with_deterministic_row_id(
    rows: DataFrame, order: Sequence[Column], name: str
) -> DataFrame:
    """Add a unique row id that is stable across task retries, regardless of the order in which rows arrive."""
    return rows.sortWithinPartitions(*order).withColumn(
        name, monotonically_increasing_id()
    )


def column_named(name: str) -> Column:
    """Return the column with exactly this name, even if it contains dots or backticks."""
    return col("`" + name.replace("`", "``") + "`")

"""Named tables under a root directory on a shared file system, used to pass data between jobs."""

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import closing, contextmanager
from contextvars import ContextVar
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr

from cashtide.errors import CashtideError, MissingTableError

CHECKPOINT_DIR = "spark.checkpoint.dir"
# Internal partition column added by merges and dropped on read.
SECTION_COLUMN = "table_section"
# Standard CSV with ISO dates. Whitespace, quotes and line breaks in strings are preserved.
CSV_OPTIONS = {
    "header": "true",
    "escape": '"',
    "lineSep": "\n",
    "multiLine": "true",
    "dateFormat": "yyyy-MM-dd",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}
# An empty field reads as null regardless of nullValue. With the default, a quoted empty string would be null too.
CSV_READ_OPTIONS = {**CSV_OPTIONS, "nullValue": "\0"}

_scoped_stores: ContextVar[list["Store"] | None] = ContextVar(
    "scoped_stores", default=None
)


@dataclass(frozen=True)
class Store:
    """A store of named tables. A write overwrites only the named table and leaves the rest of ``root`` untouched.

    Write methods return a DataFrame backed by the written files, so downstream steps avoid recomputation.
    """

    spark: SparkSession
    root: str

    @classmethod
    def scratch(cls, spark: SparkSession) -> "Store":
        """Create an empty temporary store in the session's checkpoint directory.

        It is deleted when the enclosing :func:`scratch_scope` exits, or on application exit if there is none.
        """
        store = cls(
            spark,
            f"{_resolve_checkpoint_dir(spark).rstrip('/')}/cashtide-{uuid.uuid4().hex}",
        )
        file_system, root_path = store.locate(store.root)
        file_system.mkdirs(root_path)
        file_system.deleteOnExit(root_path)
        if (scope := _scoped_stores.get()) is not None:
            scope.append(store)
        return store

    def path(self, name: str) -> str:
        """Return a table's path. Names may be nested with ``/`` but cannot escape the store root."""
        if any(part in ("", ".", "..") for part in name.split("/")):
            raise ValueError(f"invalid table name {name!r}")
        return f"{self.root.rstrip('/')}/{name}"

    def exists(self, name: str) -> bool:
        """Return whether a table was fully written, based on its ``_SUCCESS`` marker."""
        file_system, marker = self.locate(f"{self.path(name)}/_SUCCESS")
        return file_system.exists(marker)

    def tables_in(self, directory: str) -> list[str]:
        """Return the sorted names of the fully written tables directly under ``directory``."""
        file_system, marker_glob = self.locate(f"{self.path(directory)}/*/_SUCCESS")
        return sorted(
            status.getPath().getParent().getName()
            for status in file_system.globStatus(marker_glob) or []
        )

    def read(self, name: str) -> DataFrame:
        """Read a Parquet table; raise :class:`MissingTableError` if it is missing or partially written."""
        return self.spark.read.parquet(self.complete_path(name)).drop(SECTION_COLUMN)

    def write(
        self, name: str, table: DataFrame, compression: str | None = None
    ) -> DataFrame:
        """Overwrite a Parquet table, using the session's compression codec by default."""
        table.write.mode("overwrite").parquet(self.path(name), compression=compression)
        return self.spark.read.schema(table.schema).parquet(self.path(name))

    def write_partitions(
        self, name: str, table: DataFrame, partition_column: str
    ) -> DataFrame:
        """Overwrite only the partitions present in ``table`` (dynamic partition overwrite)."""
        writer = table.write.mode("overwrite").option(
            "partitionOverwriteMode", "dynamic"
        )
        writer.partitionBy(partition_column).parquet(self.path(name))
        # Spark does not write a _SUCCESS marker in this mode.
        file_system, marker = self.locate(f"{self.path(name)}/_SUCCESS")
        file_system.createNewFile(marker)
        return (
            self.spark.read.schema(table.schema)
            .parquet(self.path(name))
            .select(*table.columns)
        )

    def append(self, name: str, df: DataFrame) -> None:
        """Append rows to an existing Parquet table. No files are written if ``df`` is empty."""
        if not df.isEmpty():
            df.write.mode("append").parquet(self.complete_path(name))

    def merge(
        self, name: str, updates_df: DataFrame, key: str, partition_expr: str
    ) -> None:
        """Upsert ``updates_df`` by ``key``, rewriting only the affected partitions.

        ``partition_expr`` is a low-cardinality integer expression whose value never changes for a key. The first merge
        rewrites the whole table to partition it.
        """
        updates_df = updates_df.withColumn(SECTION_COLUMN, expr(partition_expr))
        affected_partitions = [
            value for (value,) in updates_df.select(SECTION_COLUMN).distinct().collect()
        ]
        if not affected_partitions:
            return
        unchanged_df = self.spark.read.parquet(self.complete_path(name)).join(
            updates_df, key, "left_anti"
        )
        if SECTION_COLUMN in unchanged_df.columns:
            merged_df = updates_df.unionByName(
                unchanged_df.filter(col(SECTION_COLUMN).isin(affected_partitions))
            )
            self.write_partitions(
                name, merged_df.hint("rebalance", SECTION_COLUMN), SECTION_COLUMN
            )
        else:
            merged_df = materialize(
                updates_df.unionByName(
                    unchanged_df.withColumn(SECTION_COLUMN, expr(partition_expr))
                )
            )
            # Each task partitions its own rows, which avoids a full-table shuffle on a low-cardinality key.
            writer = merged_df.write.option("partitionOverwriteMode", "static")
            writer.mode("overwrite").partitionBy(SECTION_COLUMN).parquet(
                self.path(name)
            )

    def write_csv(
        self, name: str, table: DataFrame, overwrite: bool = True
    ) -> DataFrame:
        """Write a table as CSV files with a header; fail if it already exists and ``overwrite`` is false."""
        table.write.mode("overwrite" if overwrite else "errorifexists").options(
            **CSV_OPTIONS
        ).csv(self.path(name))
        return (
            self.spark.read.schema(table.schema)
            .options(**CSV_READ_OPTIONS, mode="FAILFAST")
            .csv(self.path(name))
        )

    def write_note(self, name: str, text: str) -> bool:
        """Atomically write a small text file unless it already exists. Return whether it was written."""
        file_system, target_path = self.locate(self.path(name))
        if file_system.exists(target_path):
            return False
        _, temp_path = self.locate(
            f"{target_path.getParent().toString()}/_{target_path.getName()}"
        )
        with closing(file_system.create(temp_path, True)) as stream:
            stream.write(text.encode())
        if not file_system.rename(temp_path, target_path):
            raise CashtideError(f"cannot write {self.path(name)}")
        return True

    def read_note(self, name: str) -> str | None:
        """Read a text file, or return ``None`` if it does not exist."""
        file_system, file_path = self.locate(self.path(name))
        if not file_system.exists(file_path):
            return None
        with closing(file_system.open(file_path)) as stream:
            return bytes(stream.readAllBytes()).decode()

    def notes_in(self, directory: str) -> list[str]:
        """List the text file names in a directory, skipping underscore-prefixed temporary files."""
        file_system, file_glob = self.locate(f"{self.path(directory)}/[^_]*")
        return [
            status.getPath().getName()
            for status in file_system.globStatus(file_glob) or []
        ]

    def complete_path(self, name: str) -> str:
        """Return a table's path; raise :class:`MissingTableError` if it is missing or partially written."""
        if not self.exists(name):
            raise MissingTableError(
                f"table {name!r} is not in {self.root}; run the step that writes it first"
            )
        return self.path(name)

    def locate(self, path: str):
        """Return the Hadoop ``FileSystem`` and ``Path`` objects for ``path``."""
        hadoop_path = self.spark._jvm.org.apache.hadoop.fs.Path(path)
        return (
            hadoop_path.getFileSystem(self.spark._jsc.hadoopConfiguration()),
            hadoop_path,
        )


def materialize(table: DataFrame, compression: str | None = None) -> DataFrame:
    """Write a DataFrame to the shared checkpoint directory and read it back, so it is computed only once.

    Unlike a cache, the copy survives executor loss, supports column pruning, and has a known size that Spark uses to
    decide whether to broadcast it.
    """
    return Store.scratch(table.sparkSession).write("table", table, compression)


def materialize_partitions(table: DataFrame) -> DataFrame:
    """Like :func:`materialize`, but each partition under 128 MB is read back by a single task, preserving row order."""
    path = Store.scratch(table.sparkSession).path("table")
    # Files split only at row group boundaries. Dictionary encoding costs more time than it saves on a temporary table.
    options = {
        "parquet.block.size": 128 * 2**20,
        "maxRecordsPerFile": 0,
        "parquet.enable.dictionary": "false",
    }
    table.write.options(**options).parquet(path)
    return table.sparkSession.read.schema(table.schema).parquet(path)


@contextmanager
def scratch_scope() -> Iterator[None]:
    """Delete the scratch stores created inside the block on exit. Results must be persisted elsewhere."""
    created_stores: list[Store] = []
    token = _scoped_stores.set(created_stores)
    try:
        yield
    finally:
        _scoped_stores.reset(token)
        for store in created_stores:
            file_system, root_path = store.locate(store.root)
            file_system.delete(root_path, True)
            file_system.cancelDeleteOnExit(root_path)


def _resolve_checkpoint_dir(spark: SparkSession) -> str:
    """Return the shared checkpoint directory. Set it on the SparkContext if unset, as MLlib uses it to truncate lineage."""
    context = spark.sparkContext
    checkpoint_dir = spark.conf.get(CHECKPOINT_DIR, None) or context.getCheckpointDir()
    if not checkpoint_dir:
        if context.master.partition("[")[0] != "local":
            raise CashtideError(
                f"set {CHECKPOINT_DIR} to a folder that all executors share"
            )
        checkpoint_dir = tempfile.mkdtemp(prefix="cashtide-")
        file_system, temp_path = Store(spark, checkpoint_dir).locate(checkpoint_dir)
        file_system.deleteOnExit(temp_path)
    if not context.getCheckpointDir():
        context.setCheckpointDir(checkpoint_dir)
    return checkpoint_dir

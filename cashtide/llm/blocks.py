"""Multi-pass processing of document blocks, with intermediate results cogrouped back to each block as side inputs."""

from collections.abc import Callable, Iterable
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    col,
    lit,
    make_valid_utf8,
    pmod,
    struct,
    when,
    xxhash64,
)
from pyspark.sql.types import StructType

from cashtide.llm.corpus import Corpus, column_named
from cashtide.llm.tasks import Columns, map_cogroups, map_groups, text_bytes

BLOCK_BYTES = 6 << 20


@dataclass(frozen=True)
class Blocks:
    """Documents hash-partitioned by key into blocks that are deterministic across passes and retries.

    Functions receive each block as an Arrow table with ``block``, ``key`` and binary ``text``, sorted by key; the other
    columns are passed through in the ``rest`` struct. Passes in the same query reuse a single shuffle of the text.
    """

    rows: DataFrame
    count: int
    columns: tuple[str, ...]

    @classmethod
    def of(cls, corpus: Corpus, size: int = BLOCK_BYTES) -> "Blocks":
        """Partition a corpus into blocks of about ``size`` bytes of text each."""
        docs = corpus.rows.drop(corpus.key_name)
        count = corpus.parts(size)
        rest = struct(*map(column_named, docs.drop("text").columns)).alias("rest")
        return cls(
            _with_block(corpus.select(text_bytes(), rest), count).repartition("block"),
            count,
            (*docs.columns,),
        )

    def address(self, df: DataFrame) -> DataFrame:
        """Add a ``block`` column with the block ID for each row's document ``key``."""
        return _with_block(df, self.count)

    def map(
        self, func: Callable[[pa.Table], Iterable[Columns]], schema: str
    ) -> DataFrame:
        """Apply a function to each block."""
        return map_groups(
            self.rows, "block", lambda block: func(block.sort_by("key")), schema
        )

    def map_with(
        self,
        side_df: DataFrame,
        func: Callable[[pa.Table, pa.Table], Iterable[Columns]],
        schema: str | StructType,
    ) -> DataFrame:
        """Cogroup the blocks with ``side_df`` on ``block`` and apply a function to each cogroup."""
        return map_cogroups(
            self.rows,
            side_df,
            "block",
            lambda block, side: func(block.sort_by("key"), side),
            schema,
        )

    def rewrite(
        self,
        side_df: DataFrame,
        func: Callable[[pa.Table, pa.Table], Columns],
        schema: str,
    ) -> DataFrame:
        """Rewrite each document's text. ``func`` returns ``kept_bytes`` and the ``schema`` columns for a block.

        Null text stays null, and partial UTF-8 sequences are replaced with U+FFFD.
        """
        added = StructType.fromDDL(f"kept_bytes binary, {schema}")
        output_schema = StructType([self.rows.schema["rest"], *added]).add(
            "had_text", "boolean"
        )
        edited = self.map_with(
            side_df,
            lambda block, side: [
                (block["rest"], *func(block, side), block["text"].is_valid())
            ],
            output_schema,
        )
        text = when(col("had_text"), make_valid_utf8(col("kept_bytes").cast("string")))
        keep_cols = [name for name in self.columns if name.lower() not in added.names]
        return edited.select(
            *((text if n == "text" else col("rest")[n]).alias(n) for n in keep_cols),
            *added.names,
        )


def _with_block(df: DataFrame, count: int) -> DataFrame:
    return df.withColumn("block", pmod(xxhash64("key"), lit(count)))

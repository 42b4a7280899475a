"""Read and write a corpus as compressed token ids in document order.

A token directory holds two Parquet tables, so Spark handles the commit and any file system it supports can be used.
``blocks`` has one row per range-coded block of whole documents, with their ids and lengths. ``index`` holds the
starting token offset of each block; it is written last and serves as the completion marker.
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from cashtide.errors import VerificationError
from cashtide.llm.arrays import to_binary_array, sizes_to_offsets
from cashtide.llm.corpus import Corpus
from cashtide.llm.memo import CACHE_BATCH_BYTES
from cashtide.llm.range_coder import decode_block, encode_block
from cashtide.llm.tables import with_exclusive_prefix_sum
from cashtide.llm.tasks import Columns, map_batches, text_bytes
from cashtide.llm.text import iter_batch_slices
from cashtide.llm.tokenizing import Encoder
from cashtide.sources.store import Store, scratch_scope

_BLOCK_SCHEMA = (
    "first_key long, n_ids long, doc_ids array<long>, lengths array<long>, block binary"
)
# Blocks are large and already compressed. Small row groups limit how many a reader holds in memory at once.
_BLOCK_FILE_OPTIONS = {
    "compression": "none",
    "parquet.enable.dictionary": "false",
    "parquet.block.size": 16 << 20,
    "parquet.page.size.row.check.min": 1,
}


def write_token_files(
    docs: DataFrame,
    encoder: Encoder,
    token_dir: str,
    block_bytes: int = CACHE_BATCH_BYTES,
) -> None:
    """Write the token ids of all documents in :class:`Corpus` order. ``token_dir`` must not already hold token files.

    Each block covers about ``block_bytes`` of text, or a single longer document. A null or empty text produces only
    the end token. Duplicate rows are preserved, null document ids sort last and other columns are ignored.
    """
    store = Store(docs.sparkSession, token_dir)
    with scratch_scope():
        sorted_docs = (
            Corpus.of(docs.select("doc_id", "text"))
            .select("doc_id", text_bytes())
            .orderBy("key")
        )
        blocks = map_batches(
            sorted_docs,
            partial(_encode_batches, encoder=encoder, block_bytes=block_bytes),
            _BLOCK_SCHEMA,
        )
        blocks.write.options(**_BLOCK_FILE_OPTIONS).parquet(store.path("blocks"))
        block_sizes = store.read("blocks").select("first_key", "n_ids")
        with_exclusive_prefix_sum(
            block_sizes, ["first_key"], col("n_ids"), "start"
        ).drop("n_ids").write.parquet(store.path("index"))


def read_token_files(spark: SparkSession, token_dir: str) -> DataFrame:
    """Read each document's ``doc_id``, ``start`` (global token offset), ``n_tokens`` and ``ids``.

    ``ids`` holds little-endian 32-bit integers. A partially written directory or a corrupt or missing block raises an
    error.
    """
    store = Store(spark, token_dir)
    index = store.read("index")
    blocks = store.read("blocks")
    if index.count() != blocks.count():
        raise VerificationError(f"the blocks in {token_dir} are not those of its index")
    return map_batches(
        blocks.join(index, "first_key"),
        _decode_batches,
        "doc_id long, start long, n_tokens long, ids binary",
    )


def _encode_batches(
    batches: Iterator[pa.RecordBatch], encoder: Encoder, block_bytes: int
) -> Iterator[Columns]:
    for batch in batches:
        for row_slice in iter_batch_slices(batch["text"], block_bytes):
            token_ids, offsets = encoder.encode(batch["text"][row_slice])
            doc_ids = batch["doc_id"][row_slice].to_pylist()
            yield batch["key"][row_slice][:1], [len(token_ids)], [doc_ids], [
                np.diff(offsets)
            ], [encode_block(token_ids)]


def _decode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
    for batch in batches:
        for start, doc_ids, lengths, block in zip(
            batch["start"], batch["doc_ids"], batch["lengths"], batch["block"]
        ):
            token_ids = decode_block(block.as_py())
            offsets = sizes_to_offsets(lengths.values.to_numpy())
            if offsets[-1] != len(token_ids):
                raise VerificationError(
                    "the lengths of a block's documents do not add up to its ids"
                )
            yield doc_ids.values, start.as_py() + offsets[
                :-1
            ], lengths.values, to_binary_array(token_ids, offsets)

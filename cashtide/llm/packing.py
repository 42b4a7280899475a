"""Pack documents into training sequences using minimum bin slack (Gupta and Ho, 1999).

Documents are split into pieces only when they exceed the sequence capacity. Pieces are hash-partitioned into pools so
that each pool reflects the length distribution of the whole corpus, and the pools are packed in parallel.
"""

from bisect import bisect_right
from collections import Counter
from collections.abc import Iterator
from functools import partial
from math import ceil

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    bit_count,
    col,
    collect_list,
    concat,
    count_if,
    lit,
    monotonically_increasing_id,
    pmod,
    sort_array,
    struct,
    to_json,
    unhex,
    when,
    xxhash64,
)
from pyspark.sql.types import StructType

from cashtide.llm.arrays import to_binary_array, enumerate_ragged, runs
from cashtide.llm.corpus import column_named
from cashtide.llm.memo import CACHE_BATCH_BYTES
from cashtide.llm.tables import stored, unique_column_name, with_exclusive_prefix_sum
from cashtide.llm.tasks import Columns, map_batches, map_groups, text_bytes
from cashtide.llm.text import iter_batch_slices
from cashtide.llm.tokenizing import Encoder
from cashtide.operators.skew import skew_aware_join
from cashtide.schema import require_columns

_PIECE_SCHEMA = "doc_id long, start long, length long, doc_tokens long, ids binary"
_PLACEMENT_SCHEMA = "copy long, sequence_id long, offset long"
# Duplicates up to this count share a pool and are numbered there. Larger groups are numbered first, then spread across pools.
_MAX_COPIES_PER_POOL = 16


def tokenize_and_split(
    docs: DataFrame, encoder: Encoder, capacity: int = 2048
) -> DataFrame:
    """Tokenize each document and split it into pieces of at most ``capacity`` tokens.

    Returns one row per piece: ``doc_id``, ``start`` offset in the document, ``length``, the document's ``doc_tokens``,
    and the token ``ids`` as little-endian 32-bit integers. A null or empty text yields one piece containing only the
    EOS token. Duplicate rows each produce their own pieces, null ids stay null, and other columns are ignored. Memory
    use is proportional to text length.
    """
    require_columns(docs, ["doc_id", "text"])
    if capacity < 1:
        raise ValueError("capacity must be positive")
    split_fn = partial(_split_batches, encoder=encoder, capacity=capacity)
    return map_batches(
        docs.select(col("doc_id").cast("long"), text_bytes()), split_fn, _PIECE_SCHEMA
    )


def pack_pieces(
    pieces_df: DataFrame, capacity: int = 2048, pool_pieces: int = 8192
) -> DataFrame:
    """Assign each row a ``sequence_id`` and an ``offset`` within it, so that no sequence exceeds ``capacity``.

    Offsets are contiguous from 0. Sequence ids are unique but not consecutive. Duplicate rows, such as the pieces of an
    upsampled document, are numbered from 0 in ``copy``. Pieces of equal length are ordered by ``doc_id``, ``copy`` and
    ``start``, where present, so the result does not depend on input partitioning or row order. Raises ``ValueError``
    if a ``length`` is null or not between 1 and ``capacity``.
    """
    require_columns(pieces_df, ["length"])
    pieces_df = pieces_df.drop("copy", "sequence_id", "offset")
    digest_col, row_id_col, pool_col = (
        unique_column_name(pieces_df, name) for name in ("digest", "place", "pool")
    )
    # Spark cannot hash map columns, so serialize them to JSON first.
    hash_inputs = [
        to_json(column_named(name)) if "map<" in dtype else column_named(name)
        for name, dtype in pieces_df.dtypes
    ]
    keyed_df = stored(
        pieces_df.withColumns(
            {
                digest_col: xxhash64(*hash_inputs),
                row_id_col: monotonically_increasing_id(),
            }
        )
    )
    has_valid_length = col("length").between(1, capacity)
    counts_df = keyed_df.groupBy(digest_col).agg(
        F.count("*").alias("n"), count_if(has_valid_length).alias("fit")
    )
    total_count, valid_count, max_copies = (
        counts_df.agg(F.sum("n"), F.sum("fit"), F.max("n")).fillna(0).first()
    )
    if valid_count < total_count:
        raise ValueError(
            f"{total_count - valid_count} pieces have no length between 1 and {capacity}"
        )
    num_pools = max(1, ceil(total_count / pool_pieces))
    sort_keys = [
        (name, "ascending")
        for name in ("doc_id", "copy", "start", digest_col)
        if name in (*keyed_df.columns, "copy")
    ]

    metadata_df = keyed_df.select(
        *(name for name, _ in sort_keys if name != "copy"), "length", row_id_col
    )
    if max_copies > _MAX_COPIES_PER_POOL:
        skewed_df = skew_aware_join(
            keyed_df.select(digest_col, row_id_col),
            counts_df.filter(f"n > {_MAX_COPIES_PER_POOL}"),
            [digest_col],
            "left_semi",
        )
        numbered_df = metadata_df.join(
            _assign_copy_numbers(skewed_df).toDF(row_id_col, "copy"), row_id_col, "left"
        )
    else:
        numbered_df = metadata_df.withColumn("copy", lit(None).cast("long"))
    pooled_df = numbered_df.withColumn(
        pool_col, pmod(xxhash64(digest_col, "copy"), lit(num_pools))
    )

    def pack_pool(table: pa.Table) -> Iterator[Columns]:
        digest_order = np.lexsort(
            (table[row_id_col].to_numpy(), digests := table[digest_col].to_numpy())
        )
        copy_numbers = enumerate_ragged(runs(digests[digest_order])[1])[1][
            np.argsort(digest_order)
        ]
        table = (
            table.drop_columns("copy")
            .append_column("copy", pc.coalesce(table["copy"], copy_numbers))
            .sort_by(sort_keys)
        )
        sequence_ids, offsets = minimum_bin_slack(table["length"].to_numpy(), capacity)
        yield table[row_id_col], table["copy"], sequence_ids * num_pools + table[
            pool_col
        ][0].as_py(), offsets

    # Send only the columns needed for placement to Python. A worker can deadlock if it returns one pool's token ids
    # while those of later pools fill its socket; see ``TaskInput``.
    placements_df = map_groups(
        pooled_df, pool_col, pack_pool, f"{row_id_col} long, {_PLACEMENT_SCHEMA}"
    )
    return (
        keyed_df.drop(digest_col)
        .join(placements_df.hint("shuffle_hash"), row_id_col)
        .drop(row_id_col)
    )


def _assign_copy_numbers(skewed_df: DataFrame) -> DataFrame:
    """Map (digest, row id) rows to (row id, copy number within the digest) using a distributed prefix sum."""
    ranked_df = stored(
        with_exclusive_prefix_sum(
            skewed_df.toDF("digest", "place"), ["digest", "place"], lit(1), "number"
        )
    )
    group_starts_df = ranked_df.groupBy("digest").agg(F.min("number").alias("first"))
    return stored(
        skew_aware_join(ranked_df, group_starts_df, ["digest"]).selectExpr(
            "place", "number - first AS copy"
        )
    )


def assemble_sequences(
    packed_df: DataFrame, capacity: int = 2048, pad_id: int = 0
) -> DataFrame:
    """Return one row per sequence: ``sequence_id``, ``doc_ids``, ``n_tokens`` and its pieces' concatenated ``ids``.

    The ids are padded to ``capacity`` unless the token count is already a power of two.
    """
    pieces = sort_array(collect_list(struct("offset", "doc_id", "ids")))
    sequences_df = packed_df.groupBy("sequence_id").agg(
        pieces.alias("pieces"), F.sum("length").alias("n_tokens")
    )
    pad_length = when(bit_count("n_tokens") == 1, 0).otherwise(
        capacity - col("n_tokens")
    )
    padding = unhex(
        F.repeat(lit(pad_id.to_bytes(4, "little").hex()), pad_length.cast("int"))
    )
    ids = concat(
        aggregate("pieces.ids", lit(b""), lambda acc, piece: concat(acc, piece)),
        padding,
    )
    return sequences_df.select(
        "sequence_id",
        col("pieces.doc_id").alias("doc_ids"),
        "n_tokens",
        ids.alias("ids"),
    )


def minimum_bin_slack(
    lengths: np.ndarray, capacity: int
) -> tuple[np.ndarray, np.ndarray]:
    """Bin-pack the pieces and return the sequence id and offset of each.

    Each sequence starts with the longest remaining piece and is filled with the subset that minimizes slack. The same
    pattern of lengths is reused while enough pieces remain.
    """
    remaining_counts = Counter(lengths.tolist())
    available_lengths, slots, sequence_id = sorted(remaining_counts), [], 0
    while available_lengths:
        longest = available_lengths[-1]
        remaining_counts[longest] -= 1
        pattern = Counter([longest]) + solve_subset_sum(
            available_lengths, remaining_counts, capacity - longest
        )
        remaining_counts[longest] += 1
        repeats = min(
            remaining_counts[length] // count for length, count in pattern.items()
        )
        offset = 0
        for length in pattern.elements():
            slots += [
                (length, sequence_id + repeat, offset) for repeat in range(repeats)
            ]
            offset += length
            remaining_counts[length] -= repeats
            if not remaining_counts[length]:
                del available_lengths[bisect_right(available_lengths, length) - 1]
        sequence_id += repeats
    placements = np.empty((len(lengths), 3), np.int64)
    placements[np.argsort(lengths, kind="stable")] = np.reshape(sorted(slots), (-1, 3))
    return placements[:, 1].copy(), placements[:, 2].copy()


def solve_subset_sum(
    sorted_lengths: list[int], remaining_counts: Counter, target: int
) -> Counter:
    """Return the piece counts, by length, whose total comes closest to ``target`` without exceeding it.

    Uses an integer bitset in which bit ``n`` is set if the lengths seen so far can sum to ``n``. Long pieces are tried
    first, which saves the short ones for gaps that only they can fill.
    """
    reachable = 1
    mask = (2 << target) - 1
    history = []
    for index in reversed(range(bisect_right(sorted_lengths, target))):
        length = sorted_lengths[index]
        history.append((length, reachable))
        for _ in range(min(remaining_counts[length], target // length)):
            reachable |= reachable << length & mask
        if reachable >> target:
            break
    total = reachable.bit_length() - 1
    selected = Counter()
    for length, prev_reachable in reversed(history):
        while not prev_reachable >> total & 1:
            total -= length
            selected[length] += 1
    return selected


def _split_batches(
    batches: Iterator[pa.RecordBatch], encoder: Encoder, capacity: int
) -> Iterator[Columns]:
    for batch in batches:
        for batch_slice in iter_batch_slices(batch["text"], CACHE_BATCH_BYTES):
            ids, offsets = encoder.encode(batch["text"][batch_slice])
            doc_lengths = np.diff(offsets)
            doc_indices, piece_indices = enumerate_ragged(-(-doc_lengths // capacity))
            bounds = np.append(
                offsets[doc_indices] + piece_indices * capacity, len(ids)
            )
            doc_ids = batch["doc_id"][batch_slice].take(doc_indices)
            yield doc_ids, piece_indices * capacity, np.diff(bounds), doc_lengths[
                doc_indices
            ], to_binary_array(ids, bounds)

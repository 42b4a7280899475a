"""Byte-level substring deduplication with a distributed suffix array.

1. Sampled splitters range-partition the suffixes into evenly sized buckets. Corpus position is the last part of the
   sort key, so even a passage found in every document is spread across buckets. If there are too many splitters to
   broadcast, a subset defines coarse regions, and each region is then partitioned by its own splitters.
2. Each bucket sorts its suffixes with multikey quicksort and finds duplicates from adjacent suffixes' common prefixes.
3. A run of matching suffixes that reaches a bucket boundary may continue in the adjacent bucket. Each bucket emits its
   earliest occurrence of those windows, which are then compared across buckets.

Matching compares bytes rather than hashes, so the result is exact.
"""

from collections.abc import Iterator
from contextlib import contextmanager
from functools import partial
from itertools import pairwise
from math import ceil

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import col, isnull, monotonically_increasing_id, row_number

from cashtide.llm.arrays import (
    to_binary_array,
    as_byte_matrix,
    merge_spans,
    mix64,
    sizes_to_offsets,
    run_start_mask,
)
from cashtide.llm.blocks import Blocks
from cashtide.llm.corpus import Corpus
from cashtide.llm.parcels import PAYLOAD_TYPE, group_by_destination, pack, unpack
from cashtide.llm.suffixes import (
    SuffixLayout,
    common_prefix_lengths,
    adjacent_duplicate_mask,
    decode_keys,
    multikey_quicksort,
)
from cashtide.llm.tables import stored
from cashtide.llm.tasks import Columns, map_batches, map_groups, text_bytes
from cashtide.llm.text import Texts, iter_batch_slices
from cashtide.llm.workers import broadcast

# Caps the splitter broadcast at about 14 MB.
MAX_SPLITTERS = 1 << 16
_SAMPLES_PER_BUCKET = 32
_SAMPLE_SEGMENT_BYTES = 1 << 16
_PARTITION_BATCH_BYTES = 5 << 20
_SPAN_DTYPE = np.dtype([("key", "i8"), ("start", "i8"), ("end", "i8")])
_BUCKET_SCHEMA = f"bucket long, entries {PAYLOAD_TYPE}, spans {PAYLOAD_TYPE}"
# Rows with a null window are spans to remove. The rest are boundary candidates to compare across buckets.
_MATCH_SCHEMA = "key long, start long, end long, window binary"


def remove_repeated_bytes(
    docs: DataFrame,
    length: int = 100,
    bucket_bytes: int = 3 << 20,
    max_splitters: int = MAX_SPLITTERS,
) -> DataFrame:
    """Remove every substring of ``length`` UTF-8 bytes that also starts earlier in the same or a preceding document.

    Duplicates are detected on the original input and never span documents. Returns every row with its deduplicated
    ``text``, the exact ``kept_bytes``, ``n_bytes`` (before removal) and ``removed_spans`` (maximal half-open byte ranges).
    Null, empty and short texts are unchanged. Among duplicate rows, the first in :class:`Corpus` order keeps its bytes.
    Each task sorts the suffixes of about ``bucket_bytes`` of text, regardless of corpus size. Tasks that read or
    rewrite a very long text need memory proportional to its length.
    """
    if length < 16:
        raise ValueError("length must be at least 16")
    corpus = Corpus.of(docs)
    layout = SuffixLayout(length)
    with bucketed_suffixes(
        corpus, layout, corpus.parts(bucket_bytes), max_splitters
    ) as bucketed_df:
        matches_df = stored(
            map_groups(
                bucketed_df,
                "bucket",
                partial(_search_bucket, layout=layout),
                _MATCH_SCHEMA,
            )
        )

    row_num = row_number().over(Window.partitionBy("window").orderBy("key", "start"))
    cross_bucket_df = (
        matches_df.filter("window IS NOT NULL")
        .withColumn("place", row_num)
        .filter("place > 1")
        .drop("place")
    )
    spans_df = (
        matches_df.filter("window IS NULL").unionByName(cross_bucket_df).drop("window")
    )
    blocks = Blocks.of(corpus)
    extra_schema = "n_bytes long, removed_spans array<struct<start long, end long>>"
    return blocks.rewrite(blocks.address(spans_df), _remove_spans, extra_schema)


@contextmanager
def bucketed_suffixes(
    corpus: Corpus, layout: SuffixLayout, buckets: int, max_splitters: int
) -> Iterator[DataFrame]:
    """Yield suffix payloads range-partitioned into about ``buckets`` buckets. Only valid inside the ``with`` block."""
    use_regions = buckets > max_splitters
    if use_regions:
        splitters_df = stored(_sample_spaced_suffixes(corpus, layout, buckets))
        splitters = _to_sorted_array(
            _take_every_nth(
                splitters_df, ceil(max(1, splitters_df.count()) / max_splitters)
            ).toArrow()["entry"],
            layout,
        )
    else:
        splitters = sample_splitters(corpus, layout, buckets)
    with broadcast(corpus.spark, splitters) as splitters_bc:

        def assign_regions(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
            for entries in (batch["entry"].sort() for batch in batches):
                yield np.searchsorted(
                    splitters_bc.value, _to_sorted_array(entries, layout)
                ), entries

        partition_fn = partial(deal_suffixes, layout=layout, splitters=splitters_bc)
        bucketed_df = map_batches(
            corpus.select(text_bytes()), partition_fn, _BUCKET_SCHEMA
        )
        if use_regions:
            region_splitters_df = map_batches(
                splitters_df, assign_regions, "bucket long, entry binary"
            )
            regions_df = bucketed_df.unionByName(
                region_splitters_df, allowMissingColumns=True
            ).repartition("bucket")
            splitters_first_df = regions_df.sortWithinPartitions(
                "bucket", isnull("entry")
            )
            bucketed_df = map_batches(
                splitters_first_df,
                partial(_partition_regions, layout=layout),
                _BUCKET_SCHEMA,
            )
        yield bucketed_df


def sample_splitters(corpus: Corpus, layout: SuffixLayout, buckets: int) -> np.ndarray:
    """Return about ``buckets`` evenly spaced suffixes as sorted byte strings."""
    sampled = (
        _sample_spaced_suffixes(corpus, layout, buckets).toArrow()["entry"]
        if buckets > 1
        else pa.nulls(0)
    )
    return _to_sorted_array(sampled, layout)


def _sample_spaced_suffixes(
    corpus: Corpus, layout: SuffixLayout, buckets: int
) -> DataFrame:
    sample_fn = partial(
        _sample_entries,
        layout=layout,
        rate=min(1, _SAMPLES_PER_BUCKET * buckets / max(1, corpus.n_bytes)),
    )
    return _take_every_nth(
        stored(map_batches(corpus.select(text_bytes()), sample_fn, "entry binary")),
        _SAMPLES_PER_BUCKET,
    )


def _take_every_nth(sample_df: DataFrame, step: int) -> DataFrame:
    """Return one in every ``step`` entries, in Spark's sort order."""
    indexed_df = sample_df.orderBy("entry").withColumn(
        "place", monotonically_increasing_id()
    )
    return indexed_df.filter(col("place") % step == step // 2).select("entry")


def _to_sorted_array(
    entries: pa.Array | pa.ChunkedArray, layout: SuffixLayout
) -> np.ndarray:
    return np.sort(
        np.frombuffer(
            b"".join(entries.drop_null().to_pylist()), f"S{layout.entry.itemsize}"
        )
    )


def _partition_regions(
    batches: Iterator[pa.RecordBatch], layout: SuffixLayout
) -> Iterator[Columns]:
    """Partition each region into buckets, a few megabytes at a time. Its splitters must precede its payloads."""
    region = splitters = None
    for batch in batches:
        regions = batch["bucket"].to_numpy()
        sizes = pc.struct_field(batch["entries"], "records").fill_null(0)
        chunk_ids = (
            sizes_to_offsets(sizes.to_numpy())[:-1]
            * layout.entry.itemsize
            // _PARTITION_BATCH_BYTES
        )
        for start, stop in pairwise(
            [*np.flatnonzero(run_start_mask(regions, chunk_ids)), len(batch)]
        ):
            chunk = pa.table(batch[start:stop])
            new_splitters = _to_sorted_array(chunk["entry"], layout)
            region, splitters = regions[start], np.union1d(
                splitters if regions[start] == region else new_splitters, new_splitters
            )
            entries = unpack(chunk["entries"], layout.entry)[0]
            spans = unpack(chunk["spans"], _SPAN_DTYPE)[0]
            for buckets, *payloads in _route_to_buckets(
                as_byte_matrix(entries), spans, splitters, level=1
            ):
                yield region << 32 | buckets, *payloads


def _iter_text_batches(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[Texts, np.ndarray]]:
    for batch in batches:
        for batch_slice in iter_batch_slices(batch["text"], _PARTITION_BATCH_BYTES):
            yield Texts.of(batch["text"][batch_slice]), batch["key"][
                batch_slice
            ].to_numpy()


def _sample_entries(
    batches: Iterator[pa.RecordBatch], layout: SuffixLayout, rate: float
) -> Iterator[Columns]:
    """Sample entries from random byte ranges, each sized to contain one entry on average."""
    for texts, keys in _iter_text_batches(batches):
        rng = np.random.default_rng(keys[:1].view(np.uint64))
        starts = rng.integers(
            texts.offsets[-1], size=rng.binomial(texts.offsets[-1] - len(texts), rate)
        )
        samples = (
            layout.entries(texts, keys, start, start + layout.reach // 2)
            for start in starts
        )
        yield (
            [
                entry.tobytes()
                for entries in samples
                for entry in entries[~adjacent_duplicate_mask(entries)]
            ],
        )


def deal_suffixes(
    batches: Iterator[pa.RecordBatch], layout: SuffixLayout, splitters: Broadcast
) -> Iterator[Columns]:
    """Partition suffix entries and spans into per-bucket payloads.

    A document's records and their buckets must not depend on adjacent rows: a task retried after executor loss may
    receive its rows in a different order when some buckets have already read the first attempt's output.
    """
    for texts, keys in _iter_text_batches(batches):
        yield from _route_to_buckets(
            *_extract_entries_and_repeats(texts, keys, layout), splitters.value
        )


def _extract_entries_and_repeats(
    texts: Texts, keys: np.ndarray, layout: SuffixLayout
) -> tuple[np.ndarray, np.ndarray]:
    """Return entries to sort and spans to remove. Consecutive duplicates in periodic text become spans without sorting."""
    chunks, spans = [], []
    for start in range(0, texts.offsets[-1], _SAMPLE_SEGMENT_BYTES):
        entries = layout.entries(texts, keys, start, start + _SAMPLE_SEGMENT_BYTES)
        is_duplicate = adjacent_duplicate_mask(entries) & ~run_start_mask(
            entries["key"]
        )
        chunks.append(as_byte_matrix(entries)[~is_duplicate])
        spans.append(
            _merge_sorted_spans(_full_window_spans(entries[is_duplicate], layout))
        )
    return np.concatenate(chunks), np.concatenate(spans)


def _route_to_buckets(
    entries: np.ndarray, spans: np.ndarray, splitters: np.ndarray, level: int = 0
) -> list[Columns]:
    """Range-partition suffixes by ``splitters``. Spans pass through unchanged, hash-partitioned by document key."""
    entries = entries.view(splitters.dtype).ravel()
    entry_buckets, entry_payloads = _pack_by_bucket(
        entries, np.searchsorted(splitters, entries)
    )
    span_buckets, span_payloads = _pack_by_bucket(
        spans, mix64(spans["key"].astype(np.uint64) + level) % (len(splitters) + 1)
    )
    return [
        (entry_buckets, entry_payloads, pa.nulls(len(entry_buckets))),
        (span_buckets, pa.nulls(len(span_buckets)), span_payloads),
    ]


def _pack_by_bucket(
    records: np.ndarray, buckets: np.ndarray
) -> tuple[np.ndarray, pa.Array]:
    order = np.argsort(buckets, kind="stable")
    buckets, offsets = group_by_destination(buckets[order])
    return buckets, pack(records[order], offsets)


def _search_bucket(bucket: pa.Table, layout: SuffixLayout) -> Iterator[Columns]:
    yield _to_match_columns(unpack(bucket["spans"], _SPAN_DTYPE)[0])
    entries = unpack(bucket["entries"], layout.entry)[0]
    if not len(entries):
        return
    entries = entries.take(multikey_quicksort(as_byte_matrix(entries)))
    is_duplicate = adjacent_duplicate_mask(entries)
    yield _to_match_columns(_full_window_spans(entries.compress(is_duplicate), layout))
    yield from _compare_windows(entries.compress(~is_duplicate), layout)


def _compare_windows(entries: np.ndarray, layout: SuffixLayout) -> Iterator[Columns]:
    """Find duplicate windows among sorted, distinct entries, such as those at either end of a shared passage.

    Windows that start ``shift`` bytes before two anchors are equal if those bytes and the rest of the window both
    match. Each side's matches form a contiguous run when sorted, so a pair of run ids identifies the window.
    """
    lcp = np.concatenate(
        [[layout.length], common_prefix_lengths(entries["ahead"]), [layout.length]]
    )
    boundary_lcp = np.maximum(
        np.minimum.accumulate(lcp[:-1]), np.minimum.accumulate(lcp[:0:-1])[::-1]
    )
    min_shift = np.maximum(
        entries["nearest"], layout.length - np.maximum(lcp[:-1], lcp[1:])
    )
    is_candidate = min_shift <= entries["farthest"]
    entries = entries.compress(is_candidate)
    min_shift = min_shift[is_candidate]
    boundary_lcp = boundary_lcp[is_candidate]

    order_behind = multikey_quicksort(entries["behind"])
    rank_behind = np.argsort(order_behind)
    lcp_ahead = common_prefix_lengths(entries["ahead"])
    lcp_behind = common_prefix_lengths(entries["behind"][order_behind])
    corpus_order = np.lexsort((entries["anchor"], entries["key"]))
    min_shift = min_shift[corpus_order]
    max_shift = entries["farthest"][corpus_order].astype(np.int64)
    min_match_shift = np.full(len(entries), layout.reach)
    max_match_shift = np.full(len(entries), -1)
    for shift in range(layout.reach):
        ahead_len = layout.length - shift
        candidates = corpus_order[(min_shift <= shift) & (shift <= max_shift)]
        window_ids = (
            sizes_to_offsets(lcp_ahead < ahead_len)[candidates] << 32
            | sizes_to_offsets(lcp_behind < shift)[rank_behind[candidates]]
        )
        first_indices = np.unique(window_ids, return_index=True)[1]
        duplicates = np.delete(candidates, first_indices)
        originals = candidates[first_indices]
        min_match_shift[duplicates], max_match_shift[duplicates] = (
            np.minimum(min_match_shift[duplicates], shift),
            shift,
        )
        if len(
            boundary_entries := entries.take(
                originals[boundary_lcp[originals] >= ahead_len]
            )
        ):
            windows = np.hstack(
                [
                    boundary_entries["behind"][:, :shift][:, ::-1],
                    boundary_entries["ahead"][:, :ahead_len],
                ]
            ).ravel()
            window_column = to_binary_array(
                windows, np.arange(len(boundary_entries) + 1) * layout.length
            )
            yield _to_match_columns(
                _window_spans(boundary_entries, shift, shift, layout), window_column
            )
    has_match = max_match_shift >= 0
    yield _to_match_columns(
        _window_spans(
            entries.compress(has_match),
            min_match_shift[has_match],
            max_match_shift[has_match],
            layout,
        )
    )


def _window_spans(
    entries: np.ndarray,
    min_shift: np.ndarray | int,
    max_shift: np.ndarray | int,
    layout: SuffixLayout,
) -> np.ndarray:
    """Return the span covered by each entry's windows at two shifts. Both contain the anchor, so there is no gap."""
    spans = np.empty(len(entries), _SPAN_DTYPE)
    spans["key"] = decode_keys(entries)
    spans["start"], spans["end"] = (
        entries["anchor"] - max_shift,
        entries["anchor"] - min_shift + layout.length,
    )
    return spans


def _full_window_spans(entries: np.ndarray, layout: SuffixLayout) -> np.ndarray:
    return _window_spans(entries, entries["nearest"], entries["farthest"], layout)


def _merge_sorted_spans(spans: np.ndarray) -> np.ndarray:
    """Merge overlapping or adjacent spans. The input must be in text order."""
    is_start = np.ones(len(spans), bool)
    is_start[1:] = (spans["key"][1:] != spans["key"][:-1]) | (
        spans["start"][1:] > spans["end"][:-1]
    )
    merged = spans[is_start]
    merged["end"] = spans["end"][np.roll(is_start, -1)]
    return merged


def _to_match_columns(spans: np.ndarray, windows: pa.Array | None = None) -> Columns:
    return *(spans[name].copy() for name in _SPAN_DTYPE.names), (
        pa.nulls(len(spans)) if windows is None else windows
    )


def _remove_spans(block: pa.Table, spans: pa.Table) -> Columns:
    texts = Texts.of(block["text"])
    doc_offsets = texts.offsets[
        np.searchsorted(block["key"].to_numpy(), spans["key"].to_numpy())
    ]
    starts, ends = merge_spans(
        doc_offsets + spans["start"].to_numpy(), doc_offsets + spans["end"].to_numpy()
    )
    doc_offsets = texts.offsets[texts.owners(starts)]
    relative_spans = pa.StructArray.from_arrays(
        [starts - doc_offsets, ends - doc_offsets], ["start", "end"]
    )
    removed_spans = pa.ListArray.from_arrays(
        np.searchsorted(starts, texts.offsets), relative_spans
    )
    return texts.without(starts, ends), np.diff(texts.offsets) - 1, removed_spans

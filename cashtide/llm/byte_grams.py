"""Shared utilities for byte-level language models: corpus n-gram counting and per-document scoring.

An n-gram of up to six bytes is packed into one integer, with the predicted byte least significant. Texts are
left-padded with a start byte and terminated by an end byte, neither of which occurs in valid UTF-8.
"""

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from math import ceil

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    explode,
    expr,
    lit,
    pmod,
    sequence,
    shiftright,
    when,
    xxhash64,
)

from cashtide.llm.arrays import runs, sum_by_key
from cashtide.llm.blocks import Blocks
from cashtide.llm.corpus import Corpus
from cashtide.llm.tables import stored
from cashtide.llm.tasks import Columns, map_batches, map_cogroups, text_bytes
from cashtide.llm.text import Texts, iter_batch_slices
from cashtide.llm.workers import broadcast

ALPHABET = 256
START, END = b"\xfe", b"\xff"
MAX_NGRAM_BYTES = 6
# Models with up to this many entries (about 50 MB) are broadcast. Larger models are split into shards of this size.
SHARD_ENTRIES = 2_000_000
_COMBINE_THRESHOLD_NGRAMS = 2_000_000
_SCORE_BATCH_BYTES = 2 << 20
_CONTEXT_SUFFIX_SQL = "shiftright(gram, 8) % 65536"

# Returns the log10 probability of each n-gram's last byte given the preceding bytes.
Scorer = Callable[[np.ndarray], np.ndarray]


@dataclass(frozen=True)
class NgramSpec:
    """N-gram extraction settings: ``length`` bytes per n-gram, with ASCII lowercasing if ``lowercase`` is set."""

    length: int
    lowercase: bool = False

    def __post_init__(self) -> None:
        if not 1 <= self.length <= MAX_NGRAM_BYTES:
            raise ValueError(f"grams must have 1 to {MAX_NGRAM_BYTES} bytes")

    def count(self, docs: DataFrame) -> DataFrame:
        """Return each distinct ``gram`` with its ``count`` across all documents."""
        partial_counts = map_batches(
            docs.select(text_bytes()), self._count_partition, "gram long, count long"
        )
        return partial_counts.groupBy("gram").agg(F.sum("count").alias("count"))

    def tallies(
        self, texts: pa.Array | pa.ChunkedArray
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield the distinct n-grams and their counts for each batch of texts."""
        return (
            runs(self._sorted(texts[batch_slice])[0])
            for batch_slice in iter_batch_slices(texts)
        )

    def add_up(self, texts: pa.Array | pa.ChunkedArray, scorer: Scorer) -> np.ndarray:
        """Sum the n-gram scores for each text."""
        sums = []
        for batch_slice in iter_batch_slices(texts, _SCORE_BATCH_BYTES):
            ngrams, text_indices = self._sorted(texts[batch_slice])
            distinct_ngrams, counts = runs(ngrams)
            sums.append(
                np.bincount(text_indices, np.repeat(scorer(distinct_ngrams), counts))
            )
        return np.concatenate(sums)

    def _sorted(
        self, texts: pa.Array | pa.ChunkedArray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the sorted n-grams and the source text index of each. Supports at most 65,536 texts."""
        padded = Texts.of(texts, START * (self.length - 1), END)
        padded = padded.lowered() if self.lowercase else padded
        spare_bits = 64 - 8 * self.length
        packed = padded.loads(">")[: padded.offsets[-1]] & np.uint64(
            (1 << 64) - (1 << spare_bits)
        )
        packed |= np.repeat(
            np.arange(len(padded), dtype=np.uint16), np.diff(padded.offsets)
        )
        packed = np.delete(
            packed, (padded.offsets[1:, None] - np.arange(1, self.length)).ravel()
        )
        packed.sort()
        return (packed >> spare_bits).view(np.int64), packed.astype(np.uint16)

    def _count_partition(self, batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        buffer = []
        for counts in (
            counts for batch in batches for counts in self.tallies(batch["text"])
        ):
            buffer.append(counts)
            if sum(len(ngrams) for ngrams, _ in buffer) > _COMBINE_THRESHOLD_NGRAMS:
                buffer = [_merge_counts(buffer)]
                if len(buffer[0][0]) > _COMBINE_THRESHOLD_NGRAMS // 2:
                    yield buffer.pop()
        if buffer:
            yield _merge_counts(buffer)


def explode_suffixes(ngrams: DataFrame, max_length: int) -> DataFrame:
    """Explode each row over ``length`` from 1 to ``max_length``, truncating ``gram`` to its last ``length`` bytes."""
    exploded = ngrams.withColumn("length", explode(sequence(lit(1), lit(max_length))))
    return exploded.withColumn("gram", expr("gram % shiftleft(1L, 8 * length)"))


def last_bytes(ngrams: np.ndarray, length: int) -> np.ndarray:
    """Truncate each n-gram to its last ``length`` bytes."""
    return ngrams & ALPHABET**length - 1


@dataclass(frozen=True)
class NgramModel:
    """An n-gram model backed by a materialised table with one row per observed ``length`` and ``gram``.

    ``load`` builds a scorer from rows of that table. An n-gram's score must depend only on rows whose context is a
    suffix of its own context.
    """

    entries: DataFrame
    grams: NgramSpec
    load: Callable[[pa.Table], Scorer]

    def score(self, corpus: Corpus, shard_entries: int = SHARD_ENTRIES) -> DataFrame:
        """Materialise each text's ``key`` and ``score`` (log10 probability, end byte included), in any layout."""
        num_shards = ceil(self.entries.count() / shard_entries)
        spec = self.grams
        if num_shards > 1:
            with broadcast(
                corpus.spark, self.entries.filter("length <= 2").toArrow()
            ) as short_bc:
                return stored(
                    self._score_in_shards(corpus, num_shards, shard_entries, short_bc)
                )
        with broadcast(corpus.spark, self.load(self.entries.toArrow())) as scorer_bc:

            def score_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
                return (
                    (batch["key"], spec.add_up(batch["text"], scorer_bc.value))
                    for batch in batches
                )

            return stored(
                map_batches(
                    corpus.select(text_bytes()), score_batches, "key long, score double"
                )
            )

    def _score_in_shards(
        self, corpus: Corpus, num_shards: int, shard_entries: int, short_bc: Broadcast
    ) -> DataFrame:
        """Score each distinct n-gram once on its context's shard, then join the scores back to the document blocks.

        Entries are sharded by the last two bytes of their context. Skewed suffixes are salted across several shards
        using the preceding byte. ``short_bc`` broadcasts the unigram and bigram entries (at most 65,792) to all shards.
        """
        spec = self.grams
        load = self.load
        blocks = Blocks.of(corpus)

        def extract_ngrams(block: pa.Table) -> Iterator[Columns]:
            ngrams, _ = _merge_counts(list(spec.tallies(block["text"])))
            yield np.full(len(ngrams), block["block"][0].as_py()), ngrams

        def score_shard(queries: pa.Table, entries: pa.Table) -> Iterator[Columns]:
            scorer = load(
                pa.concat_tables(
                    [
                        short_bc.value,
                        entries.drop_columns("shard").cast(short_bc.value.schema),
                    ]
                )
            )
            yield queries["gram"], scorer(queries["gram"].to_numpy())

        def score_block(block: pa.Table, block_scores: pa.Table) -> Iterator[Columns]:
            ngrams, scores = (
                column.to_numpy()
                for column in block_scores.select(["gram", "score"]).sort_by("gram")
            )
            yield block["key"], spec.add_up(
                block["text"], lambda queries: scores[np.searchsorted(ngrams, queries)]
            )

        block_ngrams = blocks.map(extract_ngrams, "block long, gram long")
        long_entries = self.entries.filter("length > 2")
        suffix_groups = long_entries.filter("length > 3").groupBy(
            expr(_CONTEXT_SUFFIX_SQL).alias("ending")
        )
        salt_counts = suffix_groups.agg(
            F.ceil(F.count("*") / shard_entries).alias("spread")
        )
        query_df = _assign_shards(
            block_ngrams.select("gram").distinct(),
            lit(spec.length),
            salt_counts,
            num_shards,
        )
        model_df = _assign_shards(long_entries, col("length"), salt_counts, num_shards)
        ngram_scores = map_cogroups(
            query_df, model_df, "shard", score_shard, "gram long, score double"
        )
        return blocks.map_with(
            block_ngrams.join(ngram_scores, "gram"),
            score_block,
            "key long, score double",
        )


def _assign_shards(
    ngrams: DataFrame, length: Column, salt_counts: DataFrame, num_shards: int
) -> DataFrame:
    """Add a ``shard`` column. Trigrams are replicated to every shard of their context suffix (one of 65,536)."""
    num_salts = coalesce("spread", lit(1))
    hashed_salt = array(pmod(xxhash64(shiftright("gram", 24) % ALPHABET), num_salts))
    salts = when(length > 3, hashed_salt).otherwise(sequence(lit(0), num_salts - 1))
    joined = ngrams.join(
        F.broadcast(salt_counts), expr(f"ending = {_CONTEXT_SUFFIX_SQL}"), "left"
    )
    shard = expr(f"pmod(hash({_CONTEXT_SUFFIX_SQL}) + step, {num_shards}) AS shard")
    return joined.withColumn("step", explode(salts)).select(*ngrams.columns, shard)


def _merge_counts(
    partial_counts: list[tuple[np.ndarray, np.ndarray]],
) -> tuple[np.ndarray, np.ndarray]:
    return sum_by_key(*(np.concatenate(column) for column in zip(*partial_counts)))

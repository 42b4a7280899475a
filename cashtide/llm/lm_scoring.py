"""Score documents with a language model trained on a subset of them, alongside a unigram baseline."""

from collections.abc import Iterator
from dataclasses import replace
from math import ceil, log2, log10

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, lit

from cashtide.llm.blocks import BLOCK_BYTES, Blocks
from cashtide.llm.corpus import Corpus
from cashtide.llm.ppm import train_ppm
from cashtide.llm.shared_counts import ShardedCounters
from cashtide.llm.tables import stored, materialize_with_cleanup
from cashtide.llm.tasks import Columns
from cashtide.llm.text import Texts, Words, iter_batch_slices

# Only a fraction of a block's words are distinct, so one vocabulary shard can serve several blocks.
_BLOCKS_PER_SHARD = 3


def score_documents(
    docs: DataFrame, held_out: Column, order: int = 4, block_bytes: int = BLOCK_BYTES
) -> DataFrame:
    """Train on the rows where ``held_out`` is false or null, then score all rows. ASCII letters are lowercased.

    Adds ``held_out``, ``score`` (the log10 probability of the text's bytes and end marker under prediction by partial
    matching with ``order`` bytes of context) and ``bits_per_byte`` (the score expressed as a code length).

    The baseline tokenises each text into words plus one end marker. It adds ``n_tokens``, ``n_known`` (tokens seen in
    training), ``train_tokens`` and ``base_score``, the log10 probability under a unigram model with add-one smoothing
    and a single out-of-vocabulary class. Words are identified by a 64-bit hash.

    A null or empty text consists of the end marker only. Duplicate rows each count in training. With no training rows,
    every byte has probability 1/256 and the baseline scores 0. Task memory grows linearly for very long texts.
    """
    corpus = Corpus.of(docs)
    held_out = coalesce(held_out, lit(False)).alias("held_out")
    flagged_corpus = replace(
        corpus, rows=corpus.rows.select(corpus.key_name, "text", held_out)
    )

    def build() -> DataFrame:
        model = train_ppm(
            flagged_corpus.rows.filter("NOT held_out"), order, lowercase=True
        )
        scored = _compute_baseline(flagged_corpus, block_bytes).join(
            model.score(flagged_corpus), "key"
        )
        return scored.withColumn(
            "bits_per_byte", -col("score") * log2(10) / col("n_bytes")
        ).drop("n_bytes")

    return corpus.attach(materialize_with_cleanup(corpus.spark, build))


def _compute_baseline(corpus: Corpus, block_bytes: int) -> DataFrame:
    """Compute unigram scores. Each block looks up its distinct words' training counts in a sharded vocabulary."""
    blocks = Blocks.of(corpus, block_bytes)
    n_shards = max(2, ceil(blocks.count / _BLOCKS_PER_SHARD))
    vocabulary = ShardedCounters(
        n_shards, -(-(1 << 64) // n_shards), "i8", _total_per_word
    )
    doc_stats = blocks.map_with(
        vocabulary.exchange(blocks, _count_training_words),
        lambda block, responses: _sum_per_document(block, vocabulary.totals(responses)),
        "key long, held_out boolean, n_bytes long, n_words long, n_known long, log_counts double, new_words double",
    )
    doc_stats = stored(doc_stats)
    totals = (
        doc_stats.filter("NOT held_out")
        .agg(count("*"), F.sum("n_words"), F.sum("new_words"))
        .first()
    )
    n_train_docs, n_train_words, n_distinct_words = (
        round(total or 0) for total in totals
    )
    end_marker_seen = int(n_train_docs > 0)
    n_tokens = col("n_words") + 1
    vocab_size = n_distinct_words + end_marker_seen + 1
    return doc_stats.select(
        "key",
        "held_out",
        "n_bytes",
        n_tokens.alias("n_tokens"),
        (col("n_known") + end_marker_seen).alias("n_known"),
        lit(n_train_words + n_train_docs).cast("long").alias("train_tokens"),
        (
            col("log_counts")
            + log10(n_train_docs + 1)
            - n_tokens * log10(n_train_words + n_train_docs + vocab_size)
        ).alias("base_score"),
    )


def _index_block_words(block: pa.Table) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the block's sorted distinct word hashes, each word's index into them, and each word's document index."""
    hashes, doc_indices = [], []
    for batch_slice in iter_batch_slices(block["text"]):
        words = Words.of(Texts.of(block["text"][batch_slice]).lowered())
        hashes.append(words.hashes())
        doc_indices.append(words.owners + batch_slice.start)
    encoded = pa.array(np.concatenate(hashes)).dictionary_encode()
    distinct_hashes, ranks = np.unique(
        encoded.dictionary.to_numpy(), return_inverse=True
    )
    return (
        distinct_hashes,
        ranks[encoded.indices.to_numpy()],
        np.concatenate(doc_indices),
    )


def _held_out_mask(block: pa.Table) -> np.ndarray:
    return block.flatten()["rest.held_out"].to_numpy()


def _count_training_words(block: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    hashes, word_indices, doc_indices = _index_block_words(block)
    return hashes, np.bincount(
        word_indices[~_held_out_mask(block)[doc_indices]], minlength=len(hashes)
    )


def _total_per_word(words: np.ndarray, counts: np.ndarray) -> np.ndarray:
    word_indices = np.unique(words, return_inverse=True)[1]
    return np.bincount(word_indices, counts)[word_indices]


def _sum_per_document(block: pa.Table, counts: np.ndarray) -> Iterator[Columns]:
    """Aggregate word statistics per document.

    Each occurrence of a word with training count ``c`` adds ``1 / c`` to ``new_words``, so summing that column over the
    training rows gives the number of distinct words.
    """
    _, word_indices, doc_indices = _index_block_words(block)
    word_stats = [
        np.ones(len(counts)),
        counts > 0,
        np.log10(counts + 1),
        1 / np.maximum(counts, 1),
    ]
    n_words, n_known, log_counts, new_words = (
        np.bincount(doc_indices, stat[word_indices], len(block)) for stat in word_stats
    )
    n_bytes = pc.binary_length(block["text"]).fill_null(0).to_numpy() + 1
    yield block["key"], _held_out_mask(
        block
    ), n_bytes, n_words, n_known, log_counts, new_words

"""Mix sources to target weights using pivotal sampling, a form of dependent rounding (Deville and Tillé, 1998).

A source with a sampling rate of 1.4 contributes every document once, plus a second copy with probability 0.4.
Independent draws would let the total word count deviate from the target. Instead, each pivotal step randomly shifts
probability between two documents, preserving their expected word count, until one reaches 0 or 1. The other is paired
again at the next level of a binary tree, whose lower levels run in parallel across tasks.

The fractional probability left at the root tends to belong to a long document, so rounding it would cause a large
error. Each source's shortest documents are therefore reserved until the root, where they absorb the difference.
"""

from collections.abc import Iterator, Mapping, Sequence
from functools import partial, reduce
from itertools import pairwise
from math import ceil, log2

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    coalesce,
    col,
    count_if,
    explode,
    floor,
    get,
    greatest,
    least,
    lit,
    nanvl,
    pmod,
    row_number,
    sequence,
    shiftrightunsigned,
    struct,
    try_divide,
    when,
    xxhash64,
)

from cashtide.llm.arrays import mix64, run_start_mask
from cashtide.llm.corpus import Corpus
from cashtide.llm.tables import (
    stored,
    materialize_with_cleanup,
    with_exclusive_prefix_sum,
)
from cashtide.llm.tasks import Columns, map_groups, with_text_columns
from cashtide.llm.text import Texts, Words
from cashtide.schema import require_columns
from cashtide.session import create_local_df

_SUBTREES_PER_TASK = 64
# Spark also applies rank filters up to this limit before the shuffle (window group limit pushdown).
MAX_RESERVE_DOCUMENTS = 1000
_PROBABILITY_SCHEMA = (
    "key long, stratum long, size long, chance double, leaf long, waiting boolean"
)


def mix_sources(
    docs: DataFrame,
    weights: Mapping[str | None, float] | DataFrame,
    budget: float = 1.0,
    max_copies: int = 3,
    seed: int = 0,
    fan_in: int = 2048,
) -> DataFrame:
    """Assign each document a copy count so that sources split ``budget`` times the total word count by weight.

    ``weights`` maps each ``source`` (which may be null) to its ``weight``. Sources without a positive weight are not
    sampled. Each source is capped at ``max_copies`` times its word count, and the excess is redistributed by weight.

    Returns every row with ``size`` (word count), ``source_size``, its source's ``target``, ``copies`` and ``taken``
    (copies times size). A source's sampled word count is within half a document of its target. That document is one of
    its shortest, unless a longer one has more words than all shorter reserve documents combined. Documents with no
    words are never sampled, duplicate rows are sampled separately, and task memory grows linearly for very long texts.
    The sample depends on ``seed`` and the document keys, but not on ``fan_in``, the number of documents that each stage
    of the tree reduces to one.
    """
    require_columns(docs, ["source"])
    if budget < 0 or max_copies < 1 or fan_in < 2:
        raise ValueError(
            "budget must not be negative, max_copies must be at least 1 and fan_in at least 2"
        )
    corpus = Corpus.of(docs)
    if isinstance(weights, Mapping):
        weights = create_local_df(
            corpus.spark, weights.items(), "source string, weight double"
        )

    def build() -> DataFrame:
        doc_sizes = with_text_columns(
            corpus.select("source", "text"), _count_words, "size long"
        )
        doc_sizes = stored(
            doc_sizes.select(
                "key", struct(col("source").cast("string")).alias("source"), "size"
            )
        )
        rate = coalesce(try_divide("target", "source_size"), lit(0.0))
        with_targets = doc_sizes.join(
            _compute_source_targets(doc_sizes, weights, budget, max_copies), "source"
        )
        probs = with_targets.select(
            "key", "stratum", "size", (rate - floor(rate)).alias("chance"), "longest"
        )
        extra_copies = _round_probabilities(
            probs.filter("chance > 0 AND size > 0"), corpus.n_documents, seed, fan_in
        )
        copies = when(
            col("size") > 0, floor(rate) + coalesce("extra", lit(0))
        ).otherwise(0)
        sampled = with_targets.join(extra_copies, "key", "left").withColumn(
            "copies", copies
        )
        return sampled.selectExpr(
            "key", "size", "source_size", "target", "copies", "copies * size AS taken"
        )

    return corpus.attach(materialize_with_cleanup(corpus.spark, build))


def explode_copies(mixed: DataFrame) -> DataFrame:
    """Repeat each row from :func:`mix_sources` ``copies`` times, adding a zero-based ``copy`` index."""
    return mixed.filter("copies > 0").withColumn(
        "copy", explode(sequence(lit(0), col("copies") - 1))
    )


def cyclic_weights(docs: DataFrame, cycle: Sequence[float]) -> DataFrame:
    """Assign the weights in ``cycle`` round-robin to the sources, sorted by code point with nulls last."""
    ranked = with_exclusive_prefix_sum(
        docs.select("source").distinct(), [asc_nulls_last("source")], lit(1), "rank"
    )
    weight = get(
        lit([float(weight) for weight in cycle]), (col("rank") % len(cycle)).cast("int")
    )
    return ranked.select("source", weight.alias("weight"))


def _count_words(texts: pa.Array) -> Columns:
    return [Words.of(Texts.of(texts)).counts]


def _compute_source_targets(
    doc_sizes: DataFrame, weights: DataFrame, budget: float, max_copies: int
) -> DataFrame:
    """Compute each source's size, target and stratum id. The join key is wrapped in a struct to make it null-safe."""
    weights_df = weights.groupBy(
        struct(col("source").cast("string")).alias("source")
    ).agg(F.max("weight").alias("w"))
    aggregates = (
        F.sum("size").alias("source_size"),
        F.max("size").alias("longest"),
        F.min("key").alias("stratum"),
    )
    sources = stored(
        doc_sizes.groupBy("source").agg(*aggregates).join(weights_df, "source", "left")
    )
    weight = greatest(nanvl(col("w").cast("double"), lit(0.0)), lit(0.0))
    cap = col("source_size") * max_copies

    # Words per unit of weight never decrease, so a capped source stays capped.
    words_per_weight, prev_n_capped = 0.0, -1
    while True:
        is_capped = (weight > 0) & (cap <= weight * words_per_weight)
        sums = (
            F.sum("source_size"),
            F.sum(when(is_capped, cap)),
            F.sum(when(~is_capped, weight)),
        )
        n_capped, total_words, capped_words, uncapped_weight = sources.agg(
            count_if(is_capped), *sums
        ).first()
        if n_capped <= prev_n_capped or not uncapped_weight:
            return sources.withColumn(
                "target", least(cap, weight * words_per_weight)
            ).drop("w")
        words_per_weight = (
            budget * total_words - (capped_words or 0)
        ) / uncapped_weight
        prev_n_capped = n_capped


def _round_probabilities(
    probs: DataFrame, count: int, seed: int, fan_in: int
) -> DataFrame:
    """Round each key's probability to an ``extra`` of 0 or 1. ``count`` is an upper bound on the number of keys."""
    levels_per_stage = int(log2(fan_in))
    resolved_dfs = []
    probs = probs.withColumn("leaf", xxhash64("key", lit(seed)))
    reserve = stored(_select_reserve_documents(probs))
    probs = (
        probs.drop("longest")
        .join(reserve, "key", "left_anti")
        .withColumn("waiting", lit(False))
    )
    for depth in [
        *range(ceil(log2(max(count, 1))) - levels_per_stage, 0, -levels_per_stage),
        0,
    ]:
        if not depth:
            probs = probs.unionByName(reserve.withColumn("waiting", lit(True)))
            count = count + reserve.count()
        subtree = shiftrightunsigned("leaf", 64 - depth) if depth else lit(0)
        n_tasks = max(1, ceil(count / (fan_in * _SUBTREES_PER_TASK)))
        bucketed = probs.withColumn(
            "task", pmod(xxhash64("stratum", subtree), lit(n_tasks))
        )
        sampled = stored(
            map_groups(
                bucketed,
                "task",
                partial(_pivotal_sample_to_depth, depth=depth),
                _PROBABILITY_SCHEMA,
            )
        )
        resolved_dfs.append(sampled.filter("chance IN (0, 1)"))
        probs = sampled.filter("chance NOT IN (0, 1)")
        count = probs.count() if depth else 0
    return reduce(DataFrame.union, resolved_dfs).select(
        "key", col("chance").cast("int").alias("extra")
    )


def _select_reserve_documents(probs: DataFrame) -> DataFrame:
    """Select each stratum's shortest documents until they total ``longest`` words, up to ``MAX_RESERVE_DOCUMENTS``."""
    size_window = Window.partitionBy("stratum").orderBy("size", "leaf")
    shortest = probs.withColumn("place", row_number().over(size_window)).filter(
        col("place") <= MAX_RESERVE_DOCUMENTS
    )
    reserve = shortest.withColumn("words", F.sum("size").over(size_window)).filter(
        "words - size < longest"
    )
    return reserve.drop("place", "words", "longest")


def _pivotal_sample_to_depth(rows: pa.Table, depth: int) -> Iterator[Columns]:
    """Apply pivotal steps until each subtree at ``depth`` has at most one fractional probability, or none at the root.

    ``leaf`` encodes a document's path in the tree.
    """
    key, stratum, size, prob, leaf, is_reserve = (
        column.to_numpy() for column in rows.drop_columns("task")
    )
    prob, path = prob.copy(), leaf.view(np.uint64)
    unresolved = np.lexsort((path, stratum))
    unresolved = unresolved[~is_reserve[unresolved]]
    for height in range(64 - depth):
        right_siblings = np.flatnonzero(
            ~run_start_mask(stratum[unresolved], path[unresolved] >> height >> 1)
        )
        if len(right_siblings):
            a = unresolved[right_siblings - 1]
            b = unresolved[right_siblings]
            draws = mix64(mix64(path[a]) + path[b]) / 2.0**64
            prob[a], prob[b] = pivotal_step(prob[a], size[a], prob[b], size[b], draws)
            unresolved = unresolved[(prob[unresolved] > 0) & (prob[unresolved] < 1)]
    if not depth:
        remaining = np.append(unresolved, np.flatnonzero(is_reserve))
        remaining = remaining[
            np.lexsort((leaf[remaining], size[remaining], stratum[remaining]))[::-1]
        ]
        for start, stop in pairwise(
            [*np.flatnonzero(run_start_mask(stratum[remaining])), len(remaining)]
        ):
            indices = remaining[start:stop]
            prob[indices] = pivotal_sample_longest_first(
                prob[indices], size[indices], mix64(path[indices]) / 2.0**64
            )
    yield key, stratum, size, np.minimum(prob, 1), leaf, is_reserve


def pivotal_sample_longest_first(
    probs: np.ndarray, sizes: np.ndarray, draws: np.ndarray
) -> list[bool]:
    """Sample documents sorted longest first, pairing each with a pool of all later ones, which share one probability.

    If only one outcome of the pivotal step resolves the document to 0 or 1, use that outcome. If neither does, use the
    one with the smaller word count error.
    """
    pool_size, selected = int(sizes.sum()), []
    target_words = probs[0] * sizes[0] + probs[-1] * (pool_size - sizes[0])
    for size, draw in zip(sizes.tolist(), draws.tolist()):
        prob = target_words / pool_size if selected else probs[0]
        pool_size = pool_size - size
        selected.append(
            draw < prob
            if size <= target_words <= pool_size
            else size - target_words <= target_words - pool_size
        )
        target_words -= size * selected[-1]
    return selected


def pivotal_step(
    prob_a: np.ndarray,
    size_a: np.ndarray,
    prob_b: np.ndarray,
    size_b: np.ndarray,
    draws: np.ndarray,
) -> tuple[np.ndarray, np.ndarray]:
    """Round one probability in each pair to 0 or 1.

    Preserves the pair's expected word count, and each probability's expectation over the uniform random ``draws``.
    """
    expected_words = prob_a * size_a + prob_b * size_b
    max_words_a = np.minimum(expected_words, size_a)
    min_words_a = np.maximum(expected_words - size_b, 0)
    favour_a = draws * (max_words_a - min_words_a) < prob_a * size_a - min_words_a
    words_b = np.where(
        favour_a,
        np.maximum(expected_words - size_a, 0),
        np.minimum(expected_words, size_b),
    )
    return np.where(favour_a, max_words_a, min_words_a) / size_a, words_b / size_b

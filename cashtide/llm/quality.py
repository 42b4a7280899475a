"""Quality filtering with two heuristic rules followed by per-language perplexity bands.

Under a language model trained on the corpus, very high perplexity indicates noise and very low perplexity indicates
boilerplate or spam. Perplexity is computed both per byte and per word, because decorative characters that are easy to
predict per byte still raise the per-word value. The typical range varies by language, so each has its own bands.

Each cluster of near-duplicates counts once in the model and in the bands, so its size affects neither the thresholds
nor whether its own documents pass. Removing duplicates is left to deduplication.
"""

from collections.abc import Mapping
from dataclasses import dataclass
from math import log10

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    exp,
    expr,
    greatest,
    lit,
    ln,
    percentile,
    sort_array,
    struct,
    transform,
)

from cashtide.llm.arrays import (
    span_coverage_mask,
    find_in_sorted,
    mix64,
    runs,
    segment_sums,
)
from cashtide.llm.byte_grams import NgramModel
from cashtide.llm.corpus import Corpus
from cashtide.llm.families import (
    SIGNATURE_SCHEMA,
    replace_text_with_digest,
    select_representatives,
    sign,
)
from cashtide.llm.kneser_ney import train_kneser_ney
from cashtide.llm.tables import stored, materialize_with_cleanup
from cashtide.llm.tasks import Columns, with_text_columns
from cashtide.llm.text import Texts, Words
from cashtide.operators.skew import skew_aware_join
from cashtide.schema import require_columns

METRIC_COLUMNS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
_IS_SYMBOL = bytes(byte in b"#*$%&|<>" for byte in range(256))
_REPEAT_WORDS = 3
_CLUSTER_GROUP_COLUMNS = ("lang", "base_failed")
_HISTOGRAM_STEP = 0.0005
_NUM_QUANTILES = 201


@dataclass(frozen=True)
class QualityRules:
    """Thresholds that a document must meet to pass the quality filter.

    A band extends ``fence`` median absolute deviations on either side of its language's median log perplexity; 7
    corresponds to Tukey's outer fences. ``least_byte_factor`` and ``least_word_factor`` set a minimum width, so that
    the band cannot collapse for a language with only a few documents.
    """

    min_words: int = 50
    max_repeat_percent: int = 50
    fence: float = 7.0
    least_byte_factor: float = 1.1
    least_word_factor: float = 3.0


def evaluate_quality(
    docs: DataFrame,
    rules: QualityRules = QualityRules(),
    model: NgramModel | None = None,
) -> DataFrame:
    """Compute quality metrics and a ``kept`` flag for each document. Trains a model on the corpus if none is given.

    Adds ``n_words``, ``word_chars`` (code points in words), ``n_symbols``, ``n_dup_lines`` (non-blank lines that
    duplicate an earlier line), ``n_repeat_words`` (words in a trigram that repeats within the text), ``base_failed``
    (too few words or too many repeated words), and ``byte_perplexity`` and ``word_perplexity``, each with its band's
    bounds in columns prefixed ``min_`` and ``max_``.

    Bounds are inclusive and computed from all documents of the same ``lang`` that pass the heuristic rules. Exact and
    near-duplicates within a language count once in the bands and in training, but each is scored and evaluated; exact
    duplicates and repeated rows get the same result. Null is treated as a separate language. A null or empty text
    fails the heuristic rules. Each text is processed whole by a single task, using memory proportional to its length.
    """
    require_columns(docs, ["lang"])
    corpus = Corpus.of(docs)
    min_factors = {"byte": rules.least_byte_factor, "word": rules.least_word_factor}

    def flag_representatives() -> DataFrame:
        metrics_df = stored(compute_document_metrics(corpus, rules))
        representatives_df = select_representatives(
            metrics_df, _CLUSTER_GROUP_COLUMNS
        ).withColumn("counts", lit(True))
        return metrics_df.select(
            "key", "lang", "n_bytes", *METRIC_COLUMNS, "base_failed"
        ).join(representatives_df, "key", "left")

    def build_results() -> DataFrame:
        # Release the signatures before shuffling the text.
        flagged_df = materialize_with_cleanup(corpus.spark, flag_representatives)
        scores_df = (
            model
            or train_kneser_ney(
                corpus.with_texts(flagged_df.filter("counts").select("key"))
            )
        ).score(corpus)
        log_perplexity_exprs = [
            "-score / (n_bytes + 1) AS byte",
            "-score / (n_words + 1) AS word",
        ]
        scored_df = stored(
            flagged_df.join(scores_df, "key").selectExpr("*", *log_perplexity_exprs)
        )
        baseline_df = scored_df.filter("counts AND NOT base_failed")
        scored_df = skew_aware_join(
            scored_df,
            _compute_perplexity_bands(baseline_df, rules.fence, min_factors),
            ["lang"],
        )
        within_bands = " AND ".join(
            f"{unit} BETWEEN min_{unit} AND max_{unit}" for unit in min_factors
        )
        log_columns = [
            f"{prefix}{unit}" for unit in min_factors for prefix in ("", "min_", "max_")
        ]
        perplexity_exprs = [
            f"pow(10, {name}) AS {name}_perplexity" for name in log_columns
        ]
        return scored_df.selectExpr(
            "key",
            *METRIC_COLUMNS,
            "base_failed",
            f"NOT base_failed AND {within_bands} kept",
            *perplexity_exprs,
        )

    return corpus.attach(materialize_with_cleanup(corpus.spark, build_results))


def compute_document_metrics(corpus: Corpus, rules: QualityRules) -> DataFrame:
    """Compute each ``key``'s metrics and near-duplicate signature in one call, so a task needs only one Python worker."""
    # Wrap the language in a struct to make it a null-safe join key.
    texts_df = corpus.select(
        struct("lang").alias("lang"),
        expr("coalesce(octet_length(text), 0) AS n_bytes"),
        "text",
    )
    schema = ", ".join([*(f"{name} long" for name in METRIC_COLUMNS), SIGNATURE_SCHEMA])
    metrics_df = with_text_columns(
        texts_df, lambda column: (*compute_text_metrics(column), *sign(column)), schema
    )
    failure_condition = f"n_words < {rules.min_words} OR 100 * n_repeat_words > {rules.max_repeat_percent} * n_words"
    return replace_text_with_digest(
        metrics_df.withColumn("base_failed", expr(failure_condition)),
        _CLUSTER_GROUP_COLUMNS,
    )


def _compute_perplexity_bands(
    scored_df: DataFrame, mad_multiplier: float, min_factors: Mapping[str, float]
) -> DataFrame:
    """Compute per-language bounds for each named log10 perplexity column from evenly spaced quantiles of all rows.

    Values are rounded so that each task's partial aggregate is a histogram of bounded size.
    """
    quantile_levels = [(i + 0.5) / _NUM_QUANTILES for i in range(_NUM_QUANTILES)]
    median_index = _NUM_QUANTILES // 2

    def compute_quantiles(unit: str) -> Column:
        return percentile(
            exp(F.round(ln(unit) / _HISTOGRAM_STEP) * _HISTOGRAM_STEP), quantile_levels
        ).alias(unit)

    def compute_bounds(unit: str) -> list[Column]:
        median = col(unit)[median_index]
        median_abs_deviation = sort_array(
            transform(unit, lambda value: F.abs(value - median))
        )[median_index]
        half_width = greatest(
            mad_multiplier * median_abs_deviation, lit(log10(min_factors[unit]))
        )
        return [
            (median - half_width).alias(f"min_{unit}"),
            (median + half_width).alias(f"max_{unit}"),
        ]

    quantiles_df = scored_df.groupBy("lang").agg(*map(compute_quantiles, min_factors))
    return quantiles_df.select(
        "lang", *(bound for unit in min_factors for bound in compute_bounds(unit))
    )


def compute_text_metrics(column: pa.Array) -> Columns:
    """Compute the ``METRIC_COLUMNS`` for each text in a binary column."""
    texts = Texts.of(column)
    words = Words.of(texts)

    def count_per_text(mask: np.ndarray) -> np.ndarray:
        return np.diff(np.searchsorted(np.flatnonzero(mask), texts.offsets))

    word_chars = segment_sums(
        words.ends - words.starts, words.offsets
    ) - count_per_text(texts.data >> 6 == 0b10)
    symbol_counts = count_per_text(
        np.frombuffer(texts.data.tobytes().translate(_IS_SYMBOL), bool)
    )
    return (
        words.counts,
        word_chars,
        symbol_counts,
        _count_duplicate_lines(words),
        _count_repeated_words(words),
    )


def _count_duplicate_lines(words: Words) -> np.ndarray:
    texts = words.texts
    ends = np.flatnonzero(texts.data == ord("\n"))
    starts = np.append(0, ends[:-1] + 1)
    has_words = np.searchsorted(words.starts, starts) < np.searchsorted(
        words.starts, ends
    )
    doc_indices = texts.owners(starts[has_words])
    line_hashes = texts.hashes(starts[has_words], ends[has_words]) ^ mix64(
        doc_indices.view(np.uint64)
    )
    return np.bincount(
        np.delete(doc_indices, np.unique(line_hashes, return_index=True)[1]),
        minlength=len(texts),
    )


def _count_repeated_words(words: Words) -> np.ndarray:
    window_starts, hashes = words.windows(_REPEAT_WORDS)
    hashes += words.owners[window_starts].view(np.uint64)
    unique_hashes, counts = runs(np.sort(hashes))
    repeat_starts = window_starts[find_in_sorted(unique_hashes[counts > 1], hashes)[0]]
    return segment_sums(
        span_coverage_mask(len(words), repeat_starts, repeat_starts + _REPEAT_WORDS),
        words.offsets,
    )

"""Benchmark decontamination: find and remove the n-grams of benchmark items in training text.

Implemented entirely in Spark SQL. The benchmark n-gram hashes are broadcast and probed by each window of training words
during the scan, so the search shuffles no text. The few candidate windows are then compared word by word, which
eliminates false positives.

A word is a run of ASCII letters, digits and non-ASCII characters, with A to Z lowercased. Matching therefore ignores
case, punctuation and whitespace.
"""

from dataclasses import dataclass
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    array_distinct,
    array_join,
    array_prepend,
    array_repeat,
    broadcast,
    coalesce,
    col,
    collect_list,
    collect_set,
    concat,
    explode,
    expr,
    flatten,
    least,
    lit,
    regexp_count,
    regexp_extract,
    regexp_extract_all,
    sort_array,
    translate,
    when,
    xxhash64,
    zip_with,
)

from cashtide.llm.corpus import Corpus
from cashtide.llm.tables import stored
from cashtide.schema import require_columns

# Maximum number of entries in the broadcast set (about 100 MB).
MAX_BROADCAST_HASHES = 1 << 20
# Listed individually because Java regexes use a lookup table for single characters but test ranges sequentially.
_SEPARATORS = "".join(
    rf"\x{code:02X}" for code in range(128) if not chr(code).isalnum()
)
_WORD = f"[^{_SEPARATORS}]+"
_GAP = f"[{_SEPARATORS}]*"
_BITS_PER_FOLDED_HASH = 3


@dataclass(frozen=True)
class BenchmarkIndex:
    """A benchmark's distinct n-grams, materialized in ``grams`` with their ``item_ids``, and their ``widths`` in words."""

    grams: DataFrame
    widths: tuple[int, ...]
    size: int

    @classmethod
    def build(cls, items: DataFrame, window: int = 10) -> "BenchmarkIndex":
        """Index every n-gram of ``window`` words in a table of ``item_id`` and ``text``.

        A shorter item yields one n-gram, and an item without words yields none. Rows with the same id count as one
        item. An item with a null id is matched, but never listed in ``item_ids``.
        """
        require_columns(items, ["item_id", "text"])
        if window < 1:
            raise ValueError("window must be positive")
        tokenized = items.select(col("item_id").cast("string"), _words().alias("words"))
        non_empty = tokenized.withColumn(
            "width", least(F.size("words"), lit(window))
        ).filter("size(words) > 0")
        by_ngram = (
            _explode_windows(non_empty)
            .groupBy(_ngram_column().alias("gram"))
            .agg(collect_set("item_id").alias("item_ids"))
        )
        ngrams = stored(by_ngram.withColumn("item_ids", sort_array("item_ids")))
        counts_by_width = dict(ngrams.groupBy(F.size("gram")).count().collect())
        return cls(
            ngrams,
            tuple(sorted(counts_by_width)) or (window,),
            sum(counts_by_width.values()),
        )

    def occurrences(
        self, docs: DataFrame, broadcast_hashes: int = MAX_BROADCAST_HASHES
    ) -> DataFrame:
        """Return ``key``, ``start`` and ``end`` (half-open word offsets) and ``item_ids`` for each n-gram match."""
        tokenized = docs.select("key", _words().alias("words")).withColumn(
            "width", explode(lit(list(self.widths)))
        )
        candidates = self._probe(
            _explode_windows(tokenized).withColumn("hash", xxhash64(_ngram_column())),
            broadcast_hashes,
        )
        verified = candidates.select(
            "key", "start", _ngram_column().alias("gram")
        ).join(self.grams, "gram")
        return verified.selectExpr(
            "key", "start", "start + size(gram) AS end", "item_ids"
        )

    def _probe(self, windows: DataFrame, limit: int) -> DataFrame:
        """Return the windows whose ``hash`` may match a benchmark n-gram, broadcasting at most ``limit`` rows.

        A larger set is packed into a blocked Bloom filter with that many slots. This passes more false positives on to
        the exact comparison, but has no false negatives.
        """
        hashes = self.grams.select(xxhash64("gram").alias("hash"))
        if self.size <= limit:
            return windows.join(broadcast(hashes), "hash", "left_semi")
        bitmask = " | ".join(
            f"shiftleft(1L, int(hash >>> {58 - 6 * n} & 63))"
            for n in range(_BITS_PER_FOLDED_HASH)
        )
        bloom_filter = hashes.groupBy(expr(f"pmod(hash, {limit}) AS slot")).agg(
            expr(f"bit_or({bitmask}) AS held")
        )
        might_contain = expr(
            f"pmod(hash, {limit}) = slot AND (({bitmask}) & ~held) = 0"
        )
        return windows.join(broadcast(bloom_filter), might_contain, "left_semi")


def find_contamination(
    docs: DataFrame, index: BenchmarkIndex, broadcast_hashes: int = MAX_BROADCAST_HASHES
) -> DataFrame:
    """Flag each word that is part of a matched benchmark n-gram.

    Returns every row with ``n_words``, ``hit_spans`` (maximal half-open spans of flagged words), ``n_hit``, the matched
    ``item_ids`` sorted as strings, and ``contaminated``. A null or empty text has no words and is clean, as is every
    text if the benchmark is empty. Rows are evaluated independently, so duplicate rows and null or duplicate ids each
    get their own result. A very long text is searched by a single task, using memory proportional to its length.
    """
    corpus = Corpus.of(docs)
    by_document = (
        index.occurrences(corpus.select("text"), broadcast_hashes)
        .groupBy("key")
        .agg(
            sort_array(collect_list("start")).alias("starts"),
            sort_array(collect_list("end")).alias("ends"),
            sort_array(array_distinct(flatten(collect_set("item_ids")))).alias(
                "item_ids"
            ),
        )
    )
    hits = stored(
        by_document.select(
            col("key").alias(corpus.key_name),
            _merged_spans_column().alias("hit_spans"),
            "item_ids",
        )
    )
    rows = corpus.rows.drop("n_words", "hit_spans", "item_ids", "n_hit", "contaminated")
    with_word_counts = rows.withColumn(
        "n_words", coalesce(regexp_count("text", lit(_WORD)), lit(0)).cast("long")
    )
    # The materialized side has only contaminated documents, so Spark broadcasts it if it is small enough.
    joined = with_word_counts.join(hits, corpus.key_name, "left").drop(corpus.key_name)
    filled = joined.withColumns(
        {name: coalesce(name, array()) for name in ("hit_spans", "item_ids")}
    )
    n_hit = aggregate(
        "hit_spans",
        lit(0).cast("long"),
        lambda acc, span: acc + span["end"] - span["start"],
    )
    return filled.withColumn("n_hit", n_hit).withColumn(
        "contaminated", col("n_hit") > 0
    )


def drop_contaminated(annotated: DataFrame, tolerated_share: float = 0.0) -> DataFrame:
    """Keep the rows of :func:`find_contamination` whose fraction of flagged words is at most ``tolerated_share``."""
    if not 0 <= tolerated_share <= 1:
        raise ValueError("tolerated_share must lie between 0 and 1")
    return annotated.filter(col("n_hit") <= tolerated_share * col("n_words"))


def remove_contaminated_spans(annotated: DataFrame) -> DataFrame:
    """Remove the words flagged by :func:`find_contamination`, along with their trailing separators.

    The rest keeps its case and formatting, and a clean or null text is unchanged. The counts still describe the input.
    """
    spans = col("hit_spans")

    def build_mask(span: Column, prev_end: Column) -> Column:
        clean_prefix = array_repeat(lit(False), span["start"] - prev_end)
        return concat(
            clean_prefix, array_repeat(lit(True), span["end"] - span["start"])
        )

    hit_mask = flatten(
        array_compact(zip_with(spans, array_prepend(spans["end"], 0), build_mask))
    )
    tokens = regexp_extract_all("text", lit(_WORD + _GAP), 0)
    remaining = array_join(
        zip_with(
            tokens, hit_mask, lambda token, is_hit: when(is_hit, "").otherwise(token)
        ),
        "",
    )
    cleaned_text = concat(regexp_extract("text", f"^{_GAP}", 0), remaining)
    return annotated.withColumn(
        "text", when(col("contaminated"), cleaned_text).otherwise(col("text"))
    )


def _words() -> Column:
    return regexp_extract_all(
        translate("text", ascii_uppercase, ascii_lowercase), lit(_WORD), 0
    )


def _explode_windows(tokenized: DataFrame) -> DataFrame:
    """Emit one row per ``start`` of a sliding window of ``width`` words. Codegen shares ``words`` without copying it."""
    starts = expr("IF(size(words) >= width, sequence(0, size(words) - width), NULL)")
    return tokenized.withColumn("start", explode(starts))


def _ngram_column() -> Column:
    return expr("slice(words, start + 1, width)")


def _merged_spans_column() -> Column:
    """Merge spans given their sorted ``starts`` and ``ends``. A start beyond the previous end opens a new span."""
    starts_expr = "zip_with(starts, array_prepend(ends, -1), (next, last) -> IF(next > last, next, NULL))"
    ends_expr = "zip_with(slice(starts, 2, size(starts)), ends, (next, last) -> IF(next <= last, NULL, last))"
    spans_expr = f"zip_with(array_compact({starts_expr}), array_compact({ends_expr}), (a, b) -> struct(a AS start, b AS end))"
    return expr(spans_expr)

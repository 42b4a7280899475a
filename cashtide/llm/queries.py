"""Predefined reports that run each operator on a full table in a data directory, hashing output texts and ids."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    crc32,
    expr,
    format_string,
    lit,
    regexp_replace,
    sha2,
    size,
    transform,
    trim,
)

from cashtide.llm.decontamination import BenchmarkIndex, find_contamination
from cashtide.llm.divergence import TermCounts
from cashtide.llm.lm_scoring import score_documents
from cashtide.llm.mixing import cyclic_weights, mix_sources
from cashtide.llm.near_dedup import find_near_duplicate_groups
from cashtide.llm.neighbours import BitIndex
from cashtide.llm.packing import tokenize_and_split, pack_pieces
from cashtide.llm.periodic_runs import RunRule, find_periodic_runs
from cashtide.llm.quality import evaluate_quality
from cashtide.llm.substring_dedup import remove_repeated_windows
from cashtide.llm.suffix_dedup import remove_repeated_bytes
from cashtide.llm.token_counts import UnigramVocabulary, count_tokens
from cashtide.llm.token_files import read_token_files, write_token_files
from cashtide.llm.tokenizing import Encoder, tokenizer_path
from cashtide.sources.store import Store
from cashtide.sources.tables import read_with_inferred_schema

SOURCE_WEIGHTS = (1, 2, 3)
EOS_TOKEN_ID = 1
PACKING_TOKENIZER = "byte_bpe_50k.json"
STORAGE_TOKENIZER = "word_bpe_49k.json"
COUNTING_VOCABULARY = "piece_bpe_32k.model"


def _read_documents(spark: SparkSession, data_dir: str, *columns: str) -> DataFrame:
    return read_with_inferred_schema(spark, data_dir, "documents").select(
        "doc_id", "text", *columns
    )


def _words_digest(text_col: str) -> Column:
    """Return the SHA-256 of a text column after collapsing whitespace to single spaces and trimming."""
    return sha2(
        coalesce(
            trim(regexp_replace(col(text_col).cast("string"), r"\s+", " ")), lit("")
        ),
        256,
    )


def suffix_array_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate 100-byte substrings, keeping first occurrences, and report removal statistics per document."""
    return remove_repeated_bytes(
        _read_documents(spark, data_dir), length=100
    ).selectExpr(
        "doc_id",
        "n_bytes",
        "n_bytes - length(kept_bytes) AS n_removed",
        "cast(size(removed_spans) AS long) AS n_spans",
        "sha2(kept_bytes, 256) AS kept_sha256",
    )


def minhash_near_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate group at a similarity threshold of 0.85, and whether it is kept."""
    return find_near_duplicate_groups(
        _read_documents(spark, data_dir), threshold=0.85
    ).drop("text")


def substring_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate 20-word windows, keeping first occurrences, and report removal statistics per document."""
    deduplicated_df = remove_repeated_windows(
        _read_documents(spark, data_dir), window=20
    )
    return deduplicated_df.select(
        "doc_id",
        "n_words",
        "n_removed",
        _words_digest("kept_bytes").alias("kept_sha256"),
    )


def source_mixing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's sample count with source weights cycling through 1, 2 and 3, capped at 3 copies."""
    docs = _read_documents(spark, data_dir, "source")
    mixed_df = mix_sources(
        docs, cyclic_weights(docs, SOURCE_WEIGHTS), budget=1.0, max_copies=3
    )
    return mixed_df.select(
        "doc_id", "size", "source_size", "target", "taken", "copies", "source"
    )


def perplexity_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's metrics and whether it passes the heuristic rules and its language's perplexity bands."""
    return evaluate_quality(_read_documents(spark, data_dir, "lang")).drop(
        "text", "lang"
    )


def ppm_scoring(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's log probability under models trained with one seventh of the corpus held out."""
    is_held_out = crc32(col("doc_id").cast("string")) % 7 == 2
    return score_documents(_read_documents(spark, data_dir), is_held_out).drop("text")


def viterbi_token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the tokens in each document's optimal segmentation."""
    vocabulary = UnigramVocabulary.from_sentencepiece(
        tokenizer_path(COUNTING_VOCABULARY)
    )
    return count_tokens(_read_documents(spark, data_dir), vocabulary).drop("text")


def sequence_packing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack documents into 2,048-token sequences and return the placement of each piece."""
    pieces_df = tokenize_and_split(
        _read_documents(spark, data_dir),
        Encoder.from_file(tokenizer_path(PACKING_TOKENIZER), EOS_TOKEN_ID),
    )
    return pack_pieces(
        pieces_df.selectExpr(
            "doc_id", "start", "length", "crc32(ids) AS ids_crc32", "doc_tokens"
        )
    )


def range_coded_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Round-trip documents through compressed token files and return their offsets, token counts and checksums."""
    output_dir = Store.scratch(spark).root
    encoder = Encoder.from_file(tokenizer_path(STORAGE_TOKENIZER), EOS_TOKEN_ID)
    write_token_files(_read_documents(spark, data_dir), encoder, output_dir)
    return read_token_files(spark, output_dir).selectExpr(
        "doc_id", "start", "n_tokens", "crc32(ids) AS ids_crc32"
    )


def nearest_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Search all embeddings for the ten nearest neighbours of each one whose id is a multiple of 100."""
    embeddings_df = read_with_inferred_schema(spark, data_dir, "embeddings")
    return BitIndex.build(embeddings_df).search(
        embeddings_df.filter("vec_id % 100 = 0"), k=10
    )


def source_divergence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return pairwise source distances within each language, and each source's 50 most overrepresented terms."""
    counts = TermCounts.of(
        _read_documents(spark, data_dir, "lang", "source"),
        min_documents=30,
        smoothing=5,
    )
    pairs_df = counts.distances().select(
        "lang", "source", lit("pair"), "other", "distance", "rank"
    )
    terms_df = counts.overused_terms(top=50).select(
        "lang", "source", lit("term"), "term", "excess", "rank"
    )
    return pairs_df.union(terms_df).toDF(
        "lang", "source", "part", "item", "value", "rank"
    )


def benchmark_decontamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how many of each document's words fall in 10-grams shared with benchmark items, and which items match."""
    index = BenchmarkIndex.build(
        read_with_inferred_schema(spark, data_dir, "benchmark"), window=10
    )
    return find_contamination(_read_documents(spark, data_dir), index).selectExpr(
        "doc_id",
        "n_words",
        "n_hit",
        "cast(size(item_ids) AS long) AS n_items",
        "sha2(array_join(item_ids, ','), 256) AS items_sha256",
        "contaminated",
    )


def periodic_run_report(docs: DataFrame) -> DataFrame:
    """Summarize each document's runs of four or more periods: run count, strongest run and collapsed text digest."""
    runs_df = find_periodic_runs(
        docs.select("doc_id", "text"), RunRule(min_repeats=4, min_words=6)
    )
    lines = transform(
        "runs",
        lambda run: format_string(
            "%d,%d,%d\n", run["start"], run["length"], run["period"]
        ),
    )
    return runs_df.select(
        "doc_id",
        size("runs").cast("long").alias("n_runs"),
        "strongest_run.*",
        expr("1000 * strongest_run.length div strongest_run.period AS exponent_milli"),
        sha2(array_join(lines, ""), 256).alias("runs_sha256"),
        _words_digest("collapsed").alias("collapsed_sha256"),
    )

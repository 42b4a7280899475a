"""Pipeline that turns raw documents into packed training sequences.

Each stage consumes the previous stage's output. All but the last return documents with exactly the input columns, even
those whose names collide with an operator's output columns. Empty input produces empty output.
Each row is treated as one document, including duplicate rows and rows with duplicate or null ids. A very long text is
processed whole by a single task, using memory proportional to its length.
"""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, crc32, length, struct

from cashtide.llm.corpus import column_named
from cashtide.llm.mixing import cyclic_weights, mix_sources, explode_copies
from cashtide.llm.near_dedup import find_near_duplicate_groups
from cashtide.llm.packing import tokenize_and_split, pack_pieces
from cashtide.llm.quality import evaluate_quality
from cashtide.llm.queries import EOS_TOKEN_ID, PACKING_TOKENIZER, SOURCE_WEIGHTS
from cashtide.llm.substring_dedup import remove_repeated_windows
from cashtide.llm.tables import materialize_with_cleanup
from cashtide.llm.tokenizing import Encoder, tokenizer_path
from cashtide.sources.tables import read_with_inferred_schema


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop the documents that are too short, too repetitive or outside their language's perplexity bands.

    Null or empty text is too short. A null language forms its own group. Duplicates are all kept or all dropped.
    """
    return _restore_passthrough_columns(
        evaluate_quality(_pack_passthrough_columns(docs, "lang")).filter("kept"), docs
    )


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep one document per connected component of near-duplicates (similarity of at least 0.8).

    The smallest id is kept, nulls last, so duplicate rows collapse to one. Null or empty text never matches another
    document and is always kept.
    """
    return _restore_passthrough_columns(
        find_near_duplicate_groups(
            _pack_passthrough_columns(docs), threshold=0.8
        ).filter("kept"),
        docs,
    )


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove later occurrences of any 20-word window, and drop documents whose words are all removed.

    Null, empty or shorter text is unchanged. Longer duplicate rows collapse to one. ``n_chars`` is recomputed.
    """
    deduped_df = remove_repeated_windows(
        _pack_passthrough_columns(docs), window=20
    ).filter("n_removed = 0 OR n_removed < n_words")
    result_df = _restore_passthrough_columns(deduped_df, docs)
    if "n_chars" not in docs.columns:
        return result_df
    return result_df.withColumn(
        "n_chars", length("text").cast(docs.schema["n_chars"].dataType)
    )


def mix_to_weights(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Downsample or upsample documents so each source reaches its target share of words. Copies keep their id.

    Null or empty text is dropped. The null source sorts last, and duplicate rows are sampled separately.
    """
    return _restore_passthrough_columns(
        explode_copies(
            mix_sources(
                _pack_passthrough_columns(docs, "source"),
                cyclic_weights(docs, SOURCE_WEIGHTS),
            )
        ),
        docs,
    )


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return the token ids of each document piece, with its position in a 2,048-token sequence.

    Null or empty text yields one EOS-only piece. Pieces of duplicate rows differ in ``copy``. Other columns are dropped.
    """
    pieces_df = tokenize_and_split(
        docs, Encoder.from_file(tokenizer_path(PACKING_TOKENIZER), EOS_TOKEN_ID)
    )
    return pack_pieces(pieces_df).withColumn("ids_crc32", crc32("ids"))


STAGES = [
    ("quality_rules", filter_quality),
    ("near_dedup", drop_near_duplicates),
    ("substring_dedup", cut_repeated_passages),
    ("source_mixing", mix_to_weights),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents`` in ``sf_dir``, materializing each as Parquet in the checkpoint directory."""

    def apply_stages() -> DataFrame:
        docs = read_with_inferred_schema(spark, sf_dir, "documents")
        for _, stage in STAGES[:-1]:
            docs = materialize_with_cleanup(spark, partial(stage, spark, docs, sf_dir))
        return STAGES[-1][1](spark, docs, sf_dir)

    return materialize_with_cleanup(spark, apply_stages)


def _pack_passthrough_columns(docs: DataFrame, *required_columns: str) -> DataFrame:
    """Select an operator's inputs and pack all columns except ``text`` into a struct so they cannot be overwritten."""
    passthrough = struct(*map(column_named, docs.drop("text").columns))
    return docs.select("doc_id", "text", *required_columns, passthrough.alias("aside"))


def _restore_passthrough_columns(result_df: DataFrame, docs: DataFrame) -> DataFrame:
    return result_df.select(
        *(
            name if name == "text" else col("aside")[name].alias(name)
            for name in docs.columns
        )
    )

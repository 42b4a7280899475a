"""Small test corpora. All texts are synthetic."""

import hashlib
import random
from collections.abc import Iterable, Sequence

import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from cashtide.session import create_local_df

SCHEMA = "n int, doc_id long, text string, lang string, source string"
_SYLLABLES = ["ka", "lo", "mi", "ren", "tu", "sha", "é", "vo", "ß", "nim"]


def generate_text(
    seed: int, n_words: int, syllables: Sequence[str] = _SYLLABLES
) -> str:
    """Generate random words with occasional line breaks."""
    rng = random.Random(seed)
    words = (
        "".join(rng.choices(syllables, k=rng.randint(1, 4))) for _ in range(n_words)
    )
    return "".join(
        word + rng.choice([" "] * 12 + [", ", ".\n"]) for word in words
    ).rstrip()


def replace_random_words(text: str, seed: int, n_edits: int) -> str:
    """Return the text with ``n_edits`` randomly chosen words replaced."""
    words, rng = text.split(), random.Random(seed)
    for index in rng.sample(range(len(words)), n_edits):
        words[index] = f"edit{rng.randrange(10**6)}"
    return " ".join(words)


def _make_edge_case_rows() -> list[tuple]:
    shared_passage = generate_text(1, 60)
    duplicate_text = generate_text(2, 150)
    rows = [
        (-(2**63), f"{generate_text(3, 30)} {shared_passage}", "xx", "b"),
        (-4, None, None, None),
        (0, "", "xx", ""),
        (1, " \t\n\x0b\x0c\r ", "xx", "b"),
        (2, "One", "xx", "é"),
        (3, "oNE", None, "Z"),
        (
            4,
            "\x00" * 250
            + " \x1c\x85\u00a0\u2003 É 😀 e\u0301 İΣ <|endoftext|> <s> ▁ it's",
            "yy",
            "b",
        ),
        (5, duplicate_text, "xx", "a"),
        (5, duplicate_text, "xx", "a"),
        (5, generate_text(4, 70), "xx", "b"),
        (
            6,
            replace_random_words(duplicate_text, 5, 1)
            .upper()
            .replace("É", "é")
            .replace("SS", "ß"),
            "xx",
            None,
        ),
        (
            7,
            f"{shared_passage}\n{generate_text(6, 25)}\n\n  \n{shared_passage}\n\n  \n# * $ % & | < >",
            "xx",
            "a",
        ),
        (8, "a" * 120_000, "xx", "a"),
        (9, "ab cd " * 20_000, "xx", "Z"),
        (10, generate_text(7, 20_000), "xx", "a"),
        (2**63 - 1, shared_passage.replace(" ", "\t "), "xx", "b"),
        (None, duplicate_text, "xx", "a"),
        (None, generate_text(8, 80), None, None),
        (None, None, "xx", "a"),
    ]
    digests = {
        text: "" if text is None else hashlib.md5(text.encode()).hexdigest()
        for _, text, *_ in rows
    }
    rows.sort(key=lambda row: (row[0] is None, row[0], digests[row[1]]))
    return [(rows.index(row), *row) for row in rows]


# Covers nulls, empty, periodic and very long texts, and duplicate ids and rows. ``n`` is the document's sort rank.
EDGE_CASE_ROWS = _make_edge_case_rows()
EDGE_CASE_TEXTS = [row[2] for row in EDGE_CASE_ROWS]
# Extra columns whose names collide with the operators' internal columns.
COLLIDING_COLUMNS = [
    "key",
    "_key",
    "_derived",
    "block",
    "rest",
    "had_text",
    "shard",
    "group",
    "component",
    "aside",
    "odd.`name",
]


def make_edge_case_documents(spark: SparkSession, *result_columns: str) -> DataFrame:
    """Build the edge-case documents in reverse order, adding columns that collide with internal and result columns."""
    extra_exprs = [
        f"'extra' AS `{name.replace('`', '``')}`"
        for name in (*COLLIDING_COLUMNS, *result_columns)
    ]
    return create_local_df(spark, reversed(EDGE_CASE_ROWS), SCHEMA).selectExpr(
        "*", *extra_exprs, "map('a', n) AS tags"
    )


def collect_and_check_rows(result_df: DataFrame) -> list:
    """Collect the rows, asserting that each edge-case document appears once with its extra columns preserved."""
    assert len(set(result_df.columns)) == len(result_df.columns)
    # Either of two identical rows may be treated as the first occurrence, so sort the retained one first.
    rows = sorted(
        result_df.collect(),
        key=lambda row: (row.n, not row.asDict().get("kept"), -len(row.text or "")),
    )
    assert [(row.n, row.doc_id, row.tags) for row in rows] == [
        (n, doc_id, {"a": n}) for n, doc_id, *_ in EDGE_CASE_ROWS
    ]
    assert {row[name] for row in rows for name in COLLIDING_COLUMNS} == {"extra"}
    return rows


def make_documents(spark: SparkSession, texts: Iterable[str | None]) -> DataFrame:
    """Build documents with a single language and source, using each text's index as its id."""
    return create_local_df(
        spark, [(n, n, text, "xx", "a") for n, text in enumerate(texts)], SCHEMA
    )


def collect_sorted_by_id(result_df: DataFrame) -> list:
    return sorted(result_df.collect(), key=lambda row: row.doc_id)


def read_sample_rows(data_dir: str, table_name: str = "documents") -> list[dict]:
    """Read a sample table's rows, sorted by its first column."""
    table = pq.read_table(f"{data_dir}/{table_name}.parquet")
    return table.sort_by(table.column_names[0]).to_pylist()

"""Test near-duplicate grouping against a brute-force all-pairs comparison."""

import random
from fractions import Fraction

import numpy as np
import pytest

from cashtide.llm import components, queries, queries_sql
from cashtide.llm.arrays import mix64
from cashtide.llm.components import connected_components, skip_ahead, stray_cells
from cashtide.llm.corpus import Corpus
from cashtide.llm.crowds import build_prefix_groups
from cashtide.llm.minhash import MinHash
from cashtide.llm.near_dedup import find_near_duplicate_groups, shared_bands
from cashtide.session import create_local_df
from tests.compare import assert_same_rows, physical_plan, run_duckdb_query
from tests.llm import brute_force
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    collect_sorted_by_id,
    make_documents,
    replace_random_words,
    collect_and_check_rows,
    make_edge_case_documents,
    generate_text,
    read_sample_rows,
)


def assert_matches_reference(rows, texts, threshold: str) -> None:
    roots = brute_force.near_duplicate_roots(texts, threshold)
    assert [(row.component_id, row.kept) for row in rows] == [
        (rows[r].doc_id, r == n) for n, r in enumerate(roots)
    ]
    assert [row.n_shingles for row in rows] == [
        len(brute_force.shingles(text)) for text in texts
    ]


@pytest.mark.parametrize("shared", [800, 850, 950])
def test_odd_sketches_estimate_high_similarity_and_lsh_bands_collide(shared):
    minhash = MinHash()
    n_exclusive = (1_000 - shared) // 2
    unions = mix64(np.arange(200_000, dtype=np.uint64)).reshape(200, 1_000)
    left = minhash.samples(list(unions[:, n_exclusive:]))
    right = minhash.samples(list(unions[:, :-n_exclusive]))
    estimates = minhash.similarity(
        minhash.odd_sketches(left), minhash.odd_sketches(right)
    )
    assert (
        estimates.mean() == pytest.approx(shared / 1_000, abs=0.01)
        and estimates.std() < 0.035
    )
    assert estimates.min() > minhash.lowest_estimate(shared / 1_000)
    assert (minhash.band_keys(left) == minhash.band_keys(right)).any(axis=1).all()


def test_connected_components_spanning_many_tasks(spark):
    path = random.Random(1).sample(range(-100, 100), 40)
    edges = [
        *zip(path, path[1:]),
        *((200, leaf) for leaf in range(201, 240)),
        (300, 301),
        (300, 301),
    ]
    edges_df = create_local_df(
        spark, [(max(edge), min(edge)) for edge in edges], "key long, component long"
    )
    expected = brute_force.components({node for edge in edges for node in edge}, edges)
    actual = connected_components(edges_df, links_per_task=20).collect()
    assert sorted(actual) == sorted(
        (node, root) for node, root in expected.items() if node != root
    )


@pytest.mark.parametrize(
    ("step", "columns"),
    [
        (shared_bands, ["array(hot) AS bands"]),
        (skip_ahead, ["hot AS component"]),
        (
            stray_cells,
            [
                "hot AS group",
                "key AS component",
                "1e-6 AS weight",
                "binary('') AS payload",
            ],
        ),
    ],
)
def test_hot_key_triggers_skew_join(spark, configure, step, columns):
    configure("spark.sql.autoBroadcastJoinThreshold", -1)
    configure("spark.sql.shuffle.partitions", 32)
    configure("spark.sql.adaptive.forceOptimizeSkewedJoin", False)
    configure("spark.sql.adaptive.advisoryPartitionSizeInBytes", "8k")
    configure("spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes", "16k")
    skewed_df = spark.range(0, 30_000, 1, 8).selectExpr(
        "xxhash64(id) AS key", "IF(id % 3 = 0, 0, id div 3) AS hot"
    )
    result = step(skewed_df.selectExpr("key", *columns))
    assert len(
        {row.key for row in result.collect()}
    ) == 30_000 and "skew=true" in physical_plan(result)


def test_edge_case_rows(spark):
    rows = collect_and_check_rows(
        find_near_duplicate_groups(
            make_edge_case_documents(
                spark, "kept", "component_id", "fingerprint", "payload"
            )
        )
    )
    assert_matches_reference(rows, EDGE_CASE_TEXTS, "0.8")


def test_finds_all_duplicates_in_groups_spanning_many_tiles(spark):
    base_text = generate_text(0, 150)
    edit_chain = [generate_text(1, 150)]
    for step in range(25):
        edit_chain.append(replace_random_words(edit_chain[-1], step, 2))
    numbers = [str(n) for n in range(104)]
    boundary_texts = [" ".join(numbers[:89]), " ".join(numbers), " ".join(numbers[16:])]
    texts = [
        *(replace_random_words(base_text, n, n % 4) for n in range(90)),
        *edit_chain,
        *boundary_texts,
        generate_text(2, 150),
    ]
    random.Random(0).shuffle(texts)
    rows = collect_sorted_by_id(
        find_near_duplicate_groups(
            make_documents(spark, texts), threshold=0.85, tile_rows=8
        )
    )
    assert_matches_reference(rows, texts, "0.85")
    at_threshold_id, full_text_id, below_threshold_id = (
        rows[texts.index(text)].component_id for text in boundary_texts
    )
    assert at_threshold_id == full_text_id != below_threshold_id


def make_templated_texts(unique_word_counts: list[int]) -> list[str]:
    """Build texts that share 80 shingles and have one additional shingle per word unique to that text."""
    return [
        " ".join([*map(str, range(84)), *(f"{n}/{k}" for k in range(n_unique))])
        for n, n_unique in enumerate(unique_word_counts)
    ]


@pytest.mark.parametrize(
    ("own_words", "staying"),
    [([0, 20, 21, 50], [0, 1]), ([10, 10, 11, 50], [0, 1]), ([11, 11, 11, 50], [])],
)
def test_prefix_groups_keep_only_candidates_that_can_reach_threshold(
    spark, own_words, staying
):
    corpus = Corpus.of(make_documents(spark, make_templated_texts(own_words)))
    sizes = create_local_df(
        spark,
        enumerate(80 + n_unique for n_unique in own_words),
        "key long, n_shingles long",
    )
    assert (
        sorted(
            row.key
            for row in build_prefix_groups(corpus, sizes, 5, Fraction(4, 5)).collect()
        )
        == staying
    )


def test_compared_rows_scale_linearly_for_site_crawled_twice(spark, monkeypatch):
    row_counts = {}
    original_links_in_cells = components._links_in_cells

    def spy_links_in_cells(cells, matcher):
        row_counts[n_pages] = row_counts.get(n_pages, 0) + cells.count()
        return original_links_in_cells(cells, matcher)

    monkeypatch.setattr(components, "_links_in_cells", spy_links_in_cells)
    for n_pages in (400, 800):
        texts = [
            variant
            for page in make_templated_texts([14] * n_pages)
            for variant in (page, f"{page} again")
        ]
        rows = collect_sorted_by_id(
            find_near_duplicate_groups(make_documents(spark, texts), tile_rows=16)
        )
        assert [row.component_id for row in rows] == [
            n - n % 2 for n in range(len(texts))
        ]
    assert row_counts[800] < 2.2 * row_counts[400]


def test_finds_all_duplicates_among_pages_built_from_shared_passages(spark):
    rng = random.Random(3)
    passages = [generate_text(n, 9) for n in range(12)]
    texts = [
        " ".join([generate_text(99, 70), *rng.sample(passages, 3)]) for _ in range(120)
    ]
    rows = collect_sorted_by_id(
        find_near_duplicate_groups(make_documents(spark, texts), tile_rows=4)
    )
    assert_matches_reference(rows, texts, "0.8")
    assert 20 < sum(row.kept for row in rows) < 100


def test_finds_all_duplicates_in_large_group_sharing_one_template(spark):
    texts = make_templated_texts([5, 15, 16, *range(17, 60), *[22] * 40])
    texts += [f"{text} again" for text in texts[::9]]
    assert_matches_reference(
        collect_sorted_by_id(
            find_near_duplicate_groups(make_documents(spark, texts), tile_rows=2)
        ),
        texts,
        "0.8",
    )


def test_empty_input(spark):
    assert find_near_duplicate_groups(make_documents(spark, [])).collect() == []


def test_report_matches_sql(spark, small_dir):
    expected = run_duckdb_query(small_dir, queries_sql.NEAR_DUPLICATE_GROUPS)
    assert_same_rows(queries.minhash_near_dedup(spark, small_dir), expected)


def test_report_on_sample_documents(spark, medium_dir):
    texts = [row["text"] for row in read_sample_rows(medium_dir)]
    assert_matches_reference(
        collect_sorted_by_id(queries.minhash_near_dedup(spark, medium_dir)),
        texts,
        "0.85",
    )

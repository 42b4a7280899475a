"""Block-based boosting matches MLlib training and produces models that MLlib can save and score with."""

import tracemalloc
from dataclasses import replace

import numpy as np
import pyarrow as pa
import pytest

from cashtide.functions.dates import Calendar
from cashtide.functions.sql import to_aliased_columns, with_columns
from cashtide.operators import (
    block_boosting,
    boosting,
    example_blocks,
    examples,
    learner,
)
from cashtide.operators.boosting import BoostedForecaster
from cashtide.operators.examples import HORIZONS
from cashtide.operators.statistics import TargetStatistics
from cashtide.queries.boosting import LIGHT_SETTINGS
from cashtide.sources.store import materialize, materialize_partitions
from tests.builders import make_history
from tests.compare import assert_same_rows

NO_SUBSAMPLING_PRESET = replace(
    LIGHT_SETTINGS, trees=3, learning_rate=0.05, row_fraction=1, feature_fraction=1
)


@pytest.fixture(scope="module")
def sides(spark):
    """Return a chronological split of synthetic orders whose amounts vary by ATM and double on paydays."""
    orders = spark.range(0, 10 * 160, 1, 1).selectExpr(
        "id AS order_id",
        "id % 10 AS atm_id",
        "DATE '2026-01-01' + int(id div 10) AS order_date",
        "(atm_id + 1) * IF(day(order_date) IN (5, 28, 29, 30, 31), 2, 1) * (1000D + pmod(hash(id), 500)) AS amount",
    )
    return materialize(orders.filter("order_id < 1200")), materialize(
        orders.filter("order_id >= 1200")
    )


@pytest.fixture(autouse=True)
def small_blocks(configure, monkeypatch):
    configure(learner.VECTOR_EXAMPLES_OPTION, 0)
    configure("spark.sql.execution.arrow.maxRecordsPerBatch", 997)
    monkeypatch.setattr(example_blocks, "BLOCK_EXAMPLES", 5_000)


def compute_mae(model: BoostedForecaster, orders) -> float:
    return (
        model.predict_pairs(orders, HORIZONS)
        .selectExpr("avg(abs(target - prediction))")
        .first()[0]
    )


@pytest.mark.parametrize("loss", ["absolute", "squared"])
def test_block_training_matches_mllib_errors_and_top_feature(sides, configure, loss):
    block_model = BoostedForecaster(replace(NO_SUBSAMPLING_PRESET, loss=loss)).fit(
        *sides
    )
    configure(learner.VECTOR_EXAMPLES_OPTION, 10**9)
    mllib_model = BoostedForecaster(replace(NO_SUBSAMPLING_PRESET, loss=loss)).fit(
        *sides
    )
    assert block_model.report()[:3] == mllib_model.report()[:3]
    assert block_model.report().round_maes == pytest.approx(
        mllib_model.report().round_maes, rel=0.02
    )
    assert (
        block_model.feature_importance().first().feature
        == mllib_model.feature_importance().first().feature
    )


def test_saved_model_resumes_without_vectors_or_leaked_cache(
    spark, sides, store, monkeypatch
):
    monkeypatch.setattr(
        learner.GBTRegressor,
        "fit",
        lambda *_: pytest.fail("each example was made a vector"),
    )
    monkeypatch.setattr(block_boosting, "_ROUNDS_PER_COPY", 2)
    cached_rdd_ids = set(spark.sparkContext._jsc.getPersistentRDDs())
    initial_model = BoostedForecaster(
        replace(LIGHT_SETTINGS, trees=2, learning_rate=0.05)
    ).fit(*sides)
    initial_model.save(store, "model")
    resumed_model = BoostedForecaster.load(store, "model").resume(sides[0], 6, sides[1])
    trees_kept = initial_model.report().trees_kept
    round_maes = resumed_model.report().round_maes
    assert len(round_maes) == 6 and round_maes[:trees_kept] == pytest.approx(
        initial_model.report().round_maes[:trees_kept]
    )
    assert compute_mae(resumed_model, sides[1]) == pytest.approx(min(round_maes))
    assert set(spark.sparkContext._jsc.getPersistentRDDs()) <= cached_rdd_ids


def test_training_uses_all_pairs_and_stops_early_on_noise(sides):
    noise_df = with_columns(sides[0], {"amount": "1000D + pmod(hash(order_id), 500)"})
    report = (
        BoostedForecaster(replace(LIGHT_SETTINGS, trees=200, patience=2))
        .fit(noise_df)
        .report()
    )
    assert report.n_examples == sum(10 * (120 - horizon) for horizon in HORIZONS)
    assert len(report.round_maes) == report.trees_kept + 2 < 200


def test_block_training_uses_model_calendar(sides):
    calendar = Calendar.of(
        ["2026-01-14", "2026-02-09", "2026-03-20", "2026-04-02", "2026-05-19"]
    )
    amount = {
        "amount": f"IF({calendar.is_holiday('order_date')}, 9000D, 1000D) + pmod(hash(order_id), 50)"
    }
    train, test = (with_columns(df, amount) for df in sides)
    model = BoostedForecaster(
        replace(NO_SUBSAMPLING_PRESET, trees=1), calendar=calendar
    ).fit(train, test)
    assert model.feature_importance().first().feature == "target_is_holiday"
    assert compute_mae(model, test) == pytest.approx(model.report().validation_mae)


def test_single_training_pair_keeps_all_trees(spark):
    orders = make_history(spark, amount=[5, 9])
    model = BoostedForecaster(NO_SUBSAMPLING_PRESET).fit(orders)
    assert model.report()[:5] == (1, 0, 49, 3, []) and compute_mae(model, orders) < 1


@pytest.fixture(scope="module")
def uneven(spark):
    """Return synthetic orders skewed towards one ATM, with several orders per day and some null amounts."""
    orders = spark.range(0, 2_400, 1, 2).selectExpr(
        "id AS order_id",
        "IF(id % 3 > 0, 0, id % 41) AS atm_id",
        "DATE '2026-01-01' + int(id div 9) AS order_date",
        "IF(id % 97 = 5, NULL, (atm_id + 2) * (1000D + id + pmod(hash(id), 90))) AS amount",
        "double(pmod(hash(id, 1), 50)) AS total_soldes",
    )
    return materialize(orders)


def test_sequences_reproduce_training_examples_when_history_is_split(
    uneven, tiny_slices
):
    statistics = TargetStatistics.of(uneven)
    sequences = materialize_partitions(
        examples.order_sequences(uneven, statistics, max(HORIZONS), 3)
    )
    assert not sequences.filter("borrowed").isEmpty()
    expected = examples.build_training_examples(
        examples.build_bases_with_leads(uneven, statistics)
    ).drop("atm_id")
    assert_same_rows(
        examples.build_examples_from_sequences(
            sequences, "true", HORIZONS, Calendar()
        ).select(expected.columns),
        expected,
    )


def test_block_validation_matches_mllib_without_exploding_examples(
    uneven, tiny_slices, configure, monkeypatch
):
    configure("spark.sql.files.maxPartitionBytes", 30_000)
    with monkeypatch.context() as patched:
        patched.setattr(
            examples,
            "_one_row_per_horizon",
            lambda _: pytest.fail("each example was made a row"),
        )
        block_model = BoostedForecaster(replace(NO_SUBSAMPLING_PRESET, trees=1)).fit(
            uneven
        )
    configure(learner.VECTOR_EXAMPLES_OPTION, 10**9)
    mllib_model = BoostedForecaster(replace(NO_SUBSAMPLING_PRESET, trees=1)).fit(uneven)
    assert block_model._model.encoding == mllib_model._model.encoding
    assert block_model.report()[:4] == mllib_model.report()[:4]
    assert block_model.report()[5:] == pytest.approx(mllib_model.report()[5:])


@pytest.mark.parametrize("max_horizon", [14, 90])
def test_deep_tree_leaf_values_equal_weighted_label_means(uneven, max_horizon):
    model = BoostedForecaster(
        replace(NO_SUBSAMPLING_PRESET, trees=1, depth=8, max_horizon=max_horizon)
    ).fit(uneven, uneven)
    trees, encoding, report, statistics, _ = model._model
    bases_with_leads = examples.build_bases_with_leads(
        uneven, statistics, examples.horizons_up_to(max_horizon)
    )
    scored = materialize(
        trees.transform(
            encoding.labelled(examples.build_training_examples(bases_with_leads))
        )
    )
    leaves = (
        scored.groupBy("correction")
        .agg(*to_aliased_columns({"mean": "sum(weight * label) / sum(weight)"}))
        .collect()
    )
    assert len(leaves) > 30 and report.n_validation == scored.count()
    assert [leaf.mean for leaf in leaves] == pytest.approx(
        [leaf.correction for leaf in leaves], abs=1e-5
    )


def test_pack_rejects_sequence_split_across_tasks():
    second_half = pa.record_batch({"place": [7, 8, 1, 2]})
    with pytest.raises(ValueError, match="whole"):
        example_blocks.pack([second_half], None, None, 10)


@pytest.fixture
def packed(monkeypatch):
    """Return a function that fits a model and captures its blocks, binning and cache storage levels."""

    def fit_and_capture(orders):
        captured = []
        storage_levels = []
        original_boost = block_boosting.boost
        original_cached = block_boosting._cached

        def spy_boost(blocks, binning, *args):
            captured.extend([blocks.collect(), binning])
            return original_boost(blocks, binning, *args)

        def spy_cached(blocks):
            storage_levels.append(original_cached(blocks).getStorageLevel())
            return blocks

        monkeypatch.setattr(block_boosting, "boost", spy_boost)
        monkeypatch.setattr(block_boosting, "_cached", spy_cached)
        BoostedForecaster(replace(NO_SUBSAMPLING_PRESET, trees=2)).fit(orders)
        return *captured, storage_levels

    return fit_and_capture


def test_atm_level_features_are_stored_once_per_history(sides, packed):
    blocks, _, _ = packed(sides[0])
    n_binned_values = sum(
        feature_bins.size for block in blocks for feature_bins in block["bins"].values()
    )
    order_features = [
        *examples.PASSTHROUGH_FEATURES,
        *examples.LAG_FALLBACKS,
        *examples.SEASONAL_MEANS,
    ]
    atm_features = ["atm_id", *examples.ATM_STATISTICS, *examples.LAG_FALLBACKS]
    assert n_binned_values == 1200 * len(order_features) + 10 * len(atm_features)


def test_leaf_aggregation_avoids_dense_leaf_by_order_matrix(sides, packed, monkeypatch):
    monkeypatch.setattr(example_blocks, "BLOCK_EXAMPLES", 400_000)
    (block,), binning, _ = packed(sides[0])
    slots = np.random.default_rng(0).integers(
        0, 256, block["residuals"].shape, np.uint8
    )
    slots *= example_blocks._unpack_flags(block, "train")
    by_horizon = np.zeros((len(HORIZONS), 255), complex)
    tracemalloc.start()
    example_blocks._aggregate_by_order(block, binning.grid, slots, True, by_horizon)
    _, peak_bytes = tracemalloc.get_traced_memory()
    tracemalloc.stop()
    weights = (slots > 0) * block["sizes"].astype(float) * block["typical"][:, None]
    assert by_horizon.real.sum(axis=0) == pytest.approx(
        np.bincount(slots.ravel(), weights.ravel(), 256)[1:]
    )
    assert peak_bytes < 255 * 1200 * by_horizon.itemsize * 2


def test_blocks_are_cached_deserialized_and_not_after_last_round(sides, packed):
    *_, storage_levels = packed(sides[0])
    assert [(level.deserialized, level.useDisk) for level in storage_levels] == [
        (True, True)
    ] * 2


def test_sequences_omit_lags_and_task_computed_features_match_spark(uneven):
    statistics = TargetStatistics.of(uneven)
    sequences = materialize_partitions(
        examples.order_sequences(uneven, statistics, max(HORIZONS), 1)
    )
    assert not {
        *examples.LAG_FALLBACKS,
        *examples.SEASONAL_MEANS,
        *examples.ATM_STATISTICS,
    } & set(sequences.columns)
    task_input_df, layout = block_boosting._for_tasks(
        sequences, HORIZONS, {}, {"order_id": "order_id"}, {}
    )
    arrays = example_blocks._to_column_arrays(task_input_df.toArrow(), layout["steady"])
    bases = examples.build_base_rows(uneven, statistics).join(
        statistics.per_atm.drop(*examples.ATM_STATISTICS), "atm_id"
    )
    bases = with_columns(bases, {"target_date": "order_date"}, examples.SEASONAL_MEANS)
    expected = bases.toArrow().to_pandas().set_index("order_id").loc[arrays["order_id"]]
    actual = example_blocks.compute_short_term_features(arrays) | dict(
        zip(examples.SEASONAL_MEANS, example_blocks.get_seasonal_means(arrays))
    )
    for name in (*examples.LAG_FALLBACKS, *examples.SEASONAL_MEANS):
        assert actual[name].tolist() == expected[name].tolist(), name


def test_scoring_requires_only_split_features(sides):
    model = BoostedForecaster(replace(NO_SUBSAMPLING_PRESET, trees=2)).fit(sides[0])
    trees, encoding, _, statistics, _ = model._model
    examples_df = materialize(
        examples.build_training_examples(
            examples.build_bases_with_leads(sides[1], statistics)
        )
    )
    expected = with_columns(
        trees.transform(encoding.with_vectors(examples_df)),
        {"prediction": encoding.forecast},
    )
    required_columns = {
        *learner.get_split_features(trees),
        encoding.anchor,
        "atm_mean",
        "order_count",
        "horizon",
        "order_id",
    }
    output_columns = ["order_id", "horizon", "prediction"]
    assert len(required_columns) < 25
    assert_same_rows(
        model._scored(examples_df.select(*required_columns)).select(output_columns),
        expected.select(output_columns),
    )


@pytest.fixture
def sorted_targets(monkeypatch) -> list[int]:
    """Record the number of targets in each sorted copy of the order history that training materializes."""
    target_counts = []
    original_order_sequences = boosting.order_sequences
    monkeypatch.setattr(
        boosting,
        "order_sequences",
        lambda *args: target_counts.append(1 + len(args[5]))
        or original_order_sequences(*args),
    )
    return target_counts


def test_resume_does_not_cache_blocks_for_completed_rounds(sides, monkeypatch):
    model = BoostedForecaster(NO_SUBSAMPLING_PRESET).fit(*sides)
    initial_maes = model.report().round_maes[: model.report().trees_kept]
    cache_calls = []
    original_cached = block_boosting._cached
    monkeypatch.setattr(
        block_boosting,
        "_cached",
        lambda blocks: cache_calls.append(blocks) or original_cached(blocks),
    )
    round_maes = (
        model.resume(sides[0], len(initial_maes) + 1, sides[1]).report().round_maes
    )
    assert len(cache_calls) == 1 and round_maes[:-1] == pytest.approx(initial_maes)


def test_passthrough_features_are_sent_to_tasks_in_one_column(sides, monkeypatch):
    task_inputs = []
    original_for_tasks = block_boosting._for_tasks
    monkeypatch.setattr(
        block_boosting,
        "_for_tasks",
        lambda *args: task_inputs.append(original_for_tasks(*args)) or task_inputs[-1],
    )
    orders = with_columns(sides[0], {"total_soldes": "double(pmod(hash(order_id), 9))"})
    next_amount = "1000 + 500 * lag(total_soldes, 1, 0) OVER (PARTITION BY atm_id ORDER BY order_id)"
    orders = materialize(with_columns(orders, {"amount": next_amount}))
    model = BoostedForecaster(
        replace(NO_SUBSAMPLING_PRESET, trees=1, max_horizon=1)
    ).fit(orders)
    assert max(len(df.columns) for df, _ in task_inputs) < len(
        examples.PASSTHROUGH_FEATURES
    )
    assert model.feature_importance().first().feature == "total_soldes"

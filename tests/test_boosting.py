"""Tests for the boosted models: holdout accuracy, persistence, and invariants that hold for any fitted model."""

import math
from dataclasses import replace
from functools import partial

import pytest
from cashtide.errors import SchemaError
from cashtide.functions.sql import with_columns
from cashtide.operators import cassettes, learner
from cashtide.operators.boosting import BoostedForecaster
from cashtide.operators.examples import FEATURES
from cashtide.operators.replenishment import PlanDays, PlanningInputs, plan_orders
from cashtide.operators.splits import OrderDays
from cashtide.plans import boosting as jobs
from cashtide.plans.outputs import ENRICHED
from cashtide.queries import (
    baselines_sql,
    boosting,
    features_sql,
    inputs,
    model_inputs_sql,
    planning,
    reports_sql,
)
from cashtide.queries.boosting import LIGHT_SETTINGS
from cashtide.schema import CONSUMPTION_COLUMNS
from cashtide.session import run_concurrently
from cashtide.sources.store import materialize
from cashtide.sources.tables import read_table
from tests.builders import collect_column, day, make_df, make_history
from tests.compare import assert_same_rows, run_duckdb_query

QUERIES = [
    boosting.boosted_preset_selection,
    boosting.dmq_benchmark,
    boosting.boosted_dmq_backtest,
    boosting.boosted_dmq_table,
    boosting.boosted_cross_validation,
    boosting.boosted_training,
    boosting.boosted_early_stopping,
    boosting.boosted_resumed_training,
    boosting.boosted_backtest,
    boosting.boosted_request_forecasts,
    boosting.boosted_batch_forecasts,
    boosting.boosted_horizon_path,
    boosting.boosted_feature_importance,
]


@pytest.fixture(scope="module")
def planted(spark):
    """Synthetic daily orders for 20 ATMs of different sizes. Amounts double on paydays and include slight noise."""
    orders = spark.range(20 * 200).selectExpr(
        "id AS order_id",
        "id % 20 AS atm_id",
        "DATE '2026-01-01' + int(id div 20) AS order_date",
        "(atm_id + 1) * IF(day(order_date) IN (5, 28, 29, 30, 31), 2, 1) * (1000D + pmod(hash(id), 50)) AS amount",
    )
    return materialize(orders)


@pytest.fixture(scope="module")
def split(planted):
    return OrderDays.of(planted).ratio()


@pytest.fixture(scope="module")
def model(planted, split):
    return BoostedForecaster(LIGHT_SETTINGS).fit(planted.filter(split.is_training))


@pytest.fixture(scope="module")
def results(spark, small_dir):
    """The result of every boosting query on the sample tables, as pandas DataFrames."""
    tables = run_concurrently(
        spark,
        [
            partial(lambda query: query(spark, small_dir).toArrow(), query)
            for query in QUERIES
        ],
    )
    return {
        query: table.to_pandas() for query, table in zip(QUERIES, tables, strict=True)
    }


@pytest.fixture(scope="module")
def expected(small_dir):
    return lambda sql: run_duckdb_query(small_dir, sql).to_pandas()


def test_save_and_load_preserves_predictions(spark, store, model):
    requests = make_df(
        spark,
        [
            {"atm_id": atm_id, "target_date": day(n)}
            for atm_id in (3, 99)
            for n in (0, 170, 900)
        ],
    )
    model.save(store, "model")
    loaded = BoostedForecaster.load(store, "model")
    assert sorted(loaded.predict(requests).collect()) == sorted(
        model.predict(requests).collect()
    )
    assert (loaded.settings, loaded.report()) == (model.settings, model.report())


def test_context_determines_known_atms(spark, model):
    requests = make_df(
        spark, [{"atm_id": atm_id, "target_date": day(9)} for atm_id in (3, 99)]
    )
    context = make_history(spark, atm_id=99, amount=[5])
    unknown, known = (
        model.predict_at(requests, context=context).orderBy("atm_id").collect()
    )
    assert (unknown.known_atm, unknown.prediction, known.known_atm) == (
        False,
        model.fleet.mean,
        True,
    )


def test_predict_path_stops_at_max_horizon(spark, model):
    path = model.predict_path(make_df(spark, [{"atm_id": 1}]), day(200), 500)
    assert sorted(path.select("horizon", "target_date").collect()) == [
        (n + 1, day(200 + n)) for n in range(90)
    ]


def test_fit_accepts_separate_validation_set(planted, split):
    train, test = split.sides(planted)
    report = (
        BoostedForecaster(replace(LIGHT_SETTINGS, max_horizon=1))
        .fit(train, validation=test)
        .report()
    )
    assert (report.n_examples, report.n_validation) == (20 * 198, 20 * 39)
    assert report.validation_mae < report.anchor_mae < report.flat_mae


def test_holds_out_20_percent_when_all_orders_share_one_date(spark):
    orders = make_history(spark, [0] * 200, amount=[n % 7 for n in range(200)])
    report = BoostedForecaster(replace(LIGHT_SETTINGS, trees=2)).fit(orders).report()
    assert 0.15 < report.n_validation / report.n_examples < 0.25


@pytest.mark.parametrize(
    ("signal", "atms", "feature"),
    [
        ("month(order_date) % 2 = 0", 600, "atm_month_mean"),
        ("weekday(order_date) IN (1, 3, 5)", 20, "atm_weekday_mean"),
        (
            "lag(evenement_en_cours) OVER (PARTITION BY atm_id ORDER BY order_id) = 1",
            20,
            "evenement_en_cours",
        ),
    ],
    ids=["seasonal", "weekly", "carried"],
)
def test_feature_importance_ranks_injected_signal_first_with_under_a_year_of_data(
    planted, signal, atms, feature
):
    orders = with_columns(
        planted,
        {
            "atm_id": f"pmod(xxhash64(order_id), {atms})",
            "evenement_en_cours": "pmod(hash(order_id, 7), 2)",
        },
        {"amount": f"IF({signal}, 2000D, 1000D) + pmod(hash(order_id), 50)"},
    )
    fitted = BoostedForecaster(
        replace(LIGHT_SETTINGS, max_horizon=1, trees=3, feature_fraction=1)
    ).fit(materialize(orders))
    top_feature = fitted.feature_importance().filter("importance_rank = 1").first()
    assert top_feature.feature == feature and top_feature.importance > 30
    assert fitted.report().validation_mae < fitted.report().anchor_mae / 3


def test_patience_counts_from_earliest_best_round():
    errors = [5, 4, 4, 6, 3, 3, 7, 8, 1]
    assert learner.running_best_rounds(errors) == [1, 2, 2, 2, 5, 5, 5, 5, 9]
    assert [
        learner.find_early_stopping_round(errors, patience) for patience in (1, 2, 3, 4)
    ] == [3, 4, 8, None]


def test_training_on_noise_stops_early_and_saves_best_iteration(planted, split, store):
    noise = materialize(
        with_columns(planted, {"amount": "1000D + pmod(hash(order_id), 500)"})
    )
    train, test = split.sides(noise)
    fitted = BoostedForecaster(
        replace(LIGHT_SETTINGS, max_horizon=1, trees=200, patience=2)
    ).fit(train, validation=test)
    fitted.save(store, "model")
    report = fitted.report()
    assert len(report.round_maes) == report.trees_kept + 2 < 200
    pairs = BoostedForecaster.load(store, "model").predict_pairs(test, [1])
    assert pairs.selectExpr("avg(abs(target - prediction))").first()[
        0
    ] == pytest.approx(report.validation_mae)


@pytest.fixture
def fitted_rounds(monkeypatch) -> list[int]:
    """Record the number of trees in each GBTRegressor.fit call. A resumed fit starts with one extra, empty tree."""
    rounds = []
    original_fit = learner.GBTRegressor.fit
    monkeypatch.setattr(
        learner.GBTRegressor,
        "fit",
        lambda self, df: rounds.append(self.getMaxIter()) or original_fit(self, df),
    )
    return rounds


def test_incremental_training_matches_single_fit_without_refitting_trees(
    planted, split, fitted_rounds
):
    # Synthetic outliers: one order in fifty is ten times too large, which a least-squares tree would overfit.
    with_outliers = materialize(
        with_columns(
            planted, {"amount": "amount * IF(pmod(hash(order_id, 1), 50) = 0, 10, 1)"}
        )
    )
    train, test = split.sides(with_outliers)
    settings = replace(
        LIGHT_SETTINGS,
        max_horizon=1,
        trees=19,
        learning_rate=0.02,
        row_fraction=1,
        feature_fraction=1,
    )
    incremental, single_fit = (
        BoostedForecaster(replace(settings, patience=n)).fit(train, validation=test)
        for n in (3, 19)
    )
    report = incremental.report()
    assert fitted_rounds == [6, 1 + 6, 1 + 7, 19] and report.trees_kept == 19
    assert report.round_maes == pytest.approx(single_fit.report().round_maes, rel=0.002)
    pairs = incremental.predict_pairs(test, [1])
    assert pairs.selectExpr("avg(abs(target - prediction))").first()[
        0
    ] == pytest.approx(report.validation_mae)


def test_saved_model_resumes_training_from_last_tree(
    planted, split, store, fitted_rounds
):
    train, test = split.sides(planted)
    store.write(ENRICHED, train)
    initial = jobs.train_amount_model(
        store, replace(LIGHT_SETTINGS, max_horizon=1, trees=3, learning_rate=0.02), test
    ).report()
    jobs.resume_amount_model(store, 8, test)
    resumed = BoostedForecaster.load(store, jobs.AMOUNT_MODEL)
    assert (
        fitted_rounds == [3, 1 + 8 - initial.trees_kept] and resumed.settings.trees == 8
    )
    assert resumed.report().round_maes[: initial.trees_kept] == pytest.approx(
        initial.round_maes[: initial.trees_kept]
    )
    (mae,) = (
        resumed.predict_pairs(test, [1])
        .selectExpr("avg(abs(target - prediction))")
        .first()
    )
    assert (
        mae == pytest.approx(resumed.report().validation_mae)
        and mae < initial.validation_mae
    )


def test_cross_validation_yields_three_folds_on_short_history(spark, store):
    orders = spark.range(3 * 8).selectExpr(
        "id AS order_id",
        "id % 3 AS atm_id",
        "DATE '2026-01-01' + int(id div 3) AS order_date",
        "100D * atm_id amount",
    )
    store.write(ENRICHED, orders)
    scores = (
        jobs.cross_validate_amount_model(store, replace(LIGHT_SETTINGS, trees=2))
        .orderBy("fold")
        .collect()
    )
    assert [(row.fold, row.n_train, row.mae < row.flat_mae) for row in scores] == [
        (n, 6 * n, True) for n in (1, 2, 3)
    ]


def test_falls_back_to_median_without_training_pairs(spark, store):
    BoostedForecaster(LIGHT_SETTINGS).fit(make_history(spark, amount=[5])).save(
        store, "model"
    )
    loaded = BoostedForecaster.load(store, "model")
    requests = make_df(
        spark, [{"atm_id": atm_id, "target_date": day(3)} for atm_id in (1, 99)]
    )
    assert collect_column(loaded.predict(requests), "prediction", by="atm_id") == [5, 5]
    assert loaded.feature_importance().first() == ("atm_median", 100, 1)


def test_backtest_writes_overall_errors_and_top_features(planted, store):
    store.write(ENRICHED, planted)
    jobs.backtest_amount_model(store, replace(LIGHT_SETTINGS, max_horizon=1, trees=2))
    (overall,) = store.read(jobs.OVERALL_ERRORS).collect()
    assert overall.n_samples == 20 * 40 and overall.mae < overall.flat_mae
    assert collect_column(
        store.read(jobs.TOP_FEATURES), "importance_rank", by="importance_rank"
    ) == [1, 2, 3, 4, 5]


def test_holdout_orders_do_not_leak_into_model(spark, planted, split, model):
    modified = materialize(
        with_columns(
            planted, {"amount": f"IF({split.is_test}, 7, amount)"}
        ).repartition(3)
    )
    requests = planted.filter(split.is_test).selectExpr(
        "atm_id", "order_date AS target_date"
    )
    refitted = BoostedForecaster(LIGHT_SETTINGS).fit(modified.filter(split.is_training))
    assert_same_rows(refitted.predict(requests), model.predict(requests))


def test_missing_consumption_fails_backtest_but_is_derived_for_benchmark(spark, store):
    store.write(ENRICHED, make_history(spark, soldes_5=range(10)))
    with pytest.raises(SchemaError, match="dmq_5"):
        jobs.backtest_consumption_models(store, LIGHT_SETTINGS)
    assert (
        jobs.benchmark_consumption_models(store, LIGHT_SETTINGS)
        .select("boosted_mae", "passed")
        .collect()
        == [(0, True)] * 6
    )


def test_training_uses_all_pairs_and_beats_flat_forecast(results, expected):
    (report,) = results[boosting.boosted_training].itertuples()
    assert (report.n_examples, report.n_features) == (
        len(expected(model_inputs_sql.ORDER_PAIRS)),
        49,
    )
    assert 0.15 <= report.n_validation / report.n_examples <= 0.3
    assert (
        1 <= report.trees_kept <= report.tree_budget
        and report.validation_mae < report.flat_mae
    )


def test_training_runs_until_early_stopping_or_tree_budget(results):
    rounds = results[boosting.boosted_early_stopping].sort_values("round_no")
    last = rounds.iloc[-1]
    assert rounds.round_no.tolist() == list(
        range(1, min(last.best_round + last.patience, last.tree_budget) + 1)
    )
    assert last.best_round == rounds.validation_mae.argmin() + 1 == rounds.kept.sum()
    assert rounds.validation_mae.min() < last.flat_mae


def test_resumed_training_preserves_saved_rounds(results):
    rounds = results[boosting.boosted_resumed_training].sort_values("round_no")
    (initial,) = results[boosting.boosted_training].itertuples()
    saved_rounds = rounds[~rounds.added]
    assert len(saved_rounds) == initial.trees_kept < len(rounds)
    assert saved_rounds.validation_mae.iloc[-1] == pytest.approx(initial.validation_mae)


def test_backtest_by_horizon(results, expected):
    scores = results[boosting.boosted_backtest].set_index("horizon")
    order_counts = (
        expected(baselines_sql.SPLIT_ORDERS)
        .query("split_name == 'ratio' and tests")
        .groupby("atm_id")
        .size()
    )
    pair_counts = {
        horizon: (order_counts - horizon).clip(lower=0).sum()
        for horizon in (1, 7, 14, 30, 60, 90)
    }
    assert scores.n_samples.to_dict() == {
        horizon: count for horizon, count in pair_counts.items() if count
    }
    assert (scores.mae <= scores.rmse).all() and scores.mae[1] < scores.flat_mae[1]


def test_cross_validation_uses_same_folds_as_baselines(results, expected):
    scores = results[boosting.boosted_cross_validation].sort_values("fold")
    folds = (
        expected(baselines_sql.FOLD_ERRORS)
        .query("model == 'Naive'")
        .sort_values("fold")
    )
    fold_columns = ["fold", "train_end", "test_start", "test_end", "n_train", "n_test"]
    assert scores[fold_columns].values.tolist() == folds[fold_columns].values.tolist()
    assert scores.mae.mean() < scores.flat_mae.mean()


def test_selects_preset_with_lowest_mae(results):
    ranking = results[boosting.boosted_preset_selection]
    assert {
        (trial.max_horizon, trial.trees >= 10)
        for trial in boosting.PRESET_TRIALS.values()
    } == {(90, True)}
    assert sorted(ranking.preset) == ["deep", "default", "fast"]
    assert ranking[ranking.chosen].mean_mae.tolist() == [ranking.mean_mae.min()]


def test_request_forecasts_correlate_with_atm_mean(results, expected):
    features = expected(model_inputs_sql.SCORING_EXAMPLES)
    forecasts = results[boosting.boosted_request_forecasts].merge(
        features, on=["request_id", "horizon"]
    )
    assert len(forecasts) == len(features)
    assert (
        forecasts.prediction == forecasts.reloaded_prediction
    ).all() and forecasts.prediction.between(0, 1e7).all()
    known = forecasts[forecasts.known_atm]
    assert known.prediction.corr(known.atm_mean) > 0.5


def test_holdout_forecasts_beat_training_mean(results, expected):
    forecasts = results[boosting.boosted_batch_forecasts]
    orders = expected(baselines_sql.SPLIT_ORDERS).query("split_name == 'ratio'")
    assert sorted(forecasts.order_id) == sorted(orders[orders.tests].order_id)
    flat_mae = (forecasts.actual - orders[~orders.tests].amount.mean()).abs().mean()
    assert (forecasts.actual - forecasts.prediction).abs().mean() < flat_mae


def test_forecast_paths_correlate_with_atm_mean(results, expected):
    paths = results[boosting.boosted_horizon_path].groupby("atm_id").prediction
    atm_means = expected(reports_sql.ATM_PATTERNS).set_index("atm_id").mean_amount
    assert paths.size().to_dict() == dict.fromkeys(atm_means.index, 90)
    assert paths.mean().corr(atm_means) > 0.5


def test_importances_cover_all_features_and_sum_to_100(results):
    ranking = results[boosting.boosted_feature_importance].sort_values(
        "importance_rank"
    )
    importance = ranking.set_index("feature").importance
    assert (
        sorted(importance.index) == sorted(FEATURES)
        and importance.is_monotonic_decreasing
    )
    assert (
        math.isclose(importance.sum(), 100)
        and importance.min() >= 0
        and importance.filter(regex="^atm_").sum() > 0
    )


def test_consumption_forecasts_are_rank_correlated_with_latest_consumption(
    results, expected
):
    latest = (
        expected(features_sql.CONSUMPTION)
        .sort_values(["order_date", "order_id"])
        .groupby("atm_id")
        .last()
    )
    forecasts = results[boosting.boosted_dmq_table].set_index("atm_id")
    assert sorted(forecasts.index) == sorted(latest.index)
    for column in CONSUMPTION_COLUMNS:
        assert (
            forecasts[column].min() >= 0
            and forecasts[column].rank().corr(latest[column].rank()) > 0.5
        )


def test_consumption_backtest_aggregates_across_denominations(results):
    scores = results[boosting.boosted_dmq_backtest].set_index("denomination")
    assert math.isclose(scores.mae["TOTAL"], scores.mae.drop("TOTAL").mean())
    assert scores.mae["TOTAL"] < scores.flat_mae["TOTAL"]


def test_benchmark_evaluates_weekday_mean_on_same_orders(results, expected):
    baseline = (
        expected(baselines_sql.CONSUMPTION_ERRORS)
        .query("model == 'Weekday_Mean'")
        .drop(columns="passed")
    )
    scores = (
        results[boosting.dmq_benchmark]
        .merge(baseline, on=["denomination", "n_samples"])
        .set_index("denomination")
    )
    assert len(scores) == 6 and scores.baseline_mae.tolist() == pytest.approx(
        scores.mae.tolist()
    )
    assert (scores.boosted_wins == (scores.boosted_mae <= scores.baseline_mae)).all()
    assert (scores.passed == (scores.boosted_wins.drop("TOTAL").sum() >= 4)).all()


def test_learned_plan_matches_rule_based_plan_given_same_consumption(spark, small_dir):
    learned_plan = planning.learned_replenishment_plan(spark, small_dir)
    orders = inputs.load_balances(spark, small_dir)
    tables = [
        read_table(spark, small_dir, name)
        for name in ("atm_settings", "pending_orders", "delivery_rounds")
    ]
    plan_inputs = PlanningInputs(*tables, consumption=learned_plan)
    rule_based_plan = plan_orders(
        cassettes.compute_states_from_clean_orders(orders),
        PlanDays.of(orders),
        inputs=plan_inputs,
    )
    assert_same_rows(learned_plan.drop(*CONSUMPTION_COLUMNS), rule_based_plan)

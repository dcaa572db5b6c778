"""Tests for duration model training, selection, persistence and scoring."""

from __future__ import annotations

from itertools import product
from pathlib import Path
from random import Random
from statistics import fmean, median, stdev

import pytest
from pyspark.ml import PipelineModel
from pyspark.ml.regression import RandomForestRegressor
from pyspark.sql.functions import expr

from spokeline import schemas
from spokeline.jobs import scoring, training
from spokeline.ml import duration
from spokeline.ml.evaluation import cross_validate
from spokeline.ml.model_store import ModelStore, load_model
from spokeline.ml.node_forest import NodeForest
from spokeline.operators.features import filter_labelled_rides
from spokeline.plans import durations, streams
from spokeline.sources.dataset import read_table, table_path
from spokeline.sources.parquet_table import ParquetTable
from tests.comparison import assert_tables_equal, get_physical_plan, run_sql
from tests.rows import create_df, raw_trip, records, ride, small_forest, values


@pytest.fixture
def store(spark, tmp_path) -> ModelStore:
    return ModelStore(spark, str(tmp_path / "models"))


@pytest.fixture(scope="module")
def steady_rides(spark):
    """Return rides that take five minutes per kilometre, plus a few edge cases."""
    rng = Random(1)
    rows = [
        ride(
            f"r{i}",
            hour_of_day=rng.randrange(24),
            distance=i / 100,
            ride_duration=i / 20,
        )
        for i in range(1000)
    ]
    edge_cases = [
        ride(None),
        ride(month=None),
        ride(distance=6000.0),
        ride(ride_duration=None),
    ]
    return create_df(spark, schemas.PROCESSED_RIDES, rows + edge_cases)


def hit_rate(actual, predicted) -> float:
    return fmean(abs(a - p) <= 5 for a, p in zip(actual, predicted))


def gain_over_constant(rows, prediction_col: str, baseline: float) -> float:
    actual = [row["ride_duration"] for row in rows]
    predicted = [row[prediction_col] for row in rows]
    return hit_rate(actual, predicted) - hit_rate(actual, [baseline] * len(rows))


def holdout_gain_over_constant(rows, prediction_col: str) -> float:
    train_median = median(row["ride_duration"] for row in rows if not row["is_test"])
    return gain_over_constant(
        [row for row in rows if row["is_test"]], prediction_col, train_median
    )


def test_trained_model_beats_median_baseline_on_held_out_rides(spark, sample_data):
    rows = records(durations.process_and_train(spark, sample_data))
    assert len({row["ride_id"] for row in rows}) == len(rows)
    assert fmean(row["is_test"] for row in rows) == pytest.approx(0.2, abs=0.02)
    assert holdout_gain_over_constant(rows, "predicted_duration") >= 0.1


def test_challenger_beats_median_baseline_and_is_promoted_on_lower_mae(
    spark, sample_data
):
    rows = records(durations.challenge_stored_model(spark, sample_data))

    def compute_mae(column: str) -> float:
        return fmean(
            abs(row[column] - row["ride_duration"]) for row in rows if row["is_test"]
        )

    is_better = compute_mae("new_prediction") < compute_mae("stored_prediction")
    assert {row["promoted"] for row in rows} == {is_better}
    assert holdout_gain_over_constant(rows, "new_prediction") >= 0.1


def test_tuning_validates_every_ride_and_selects_lowest_mae(spark, sample_data):
    rides = filter_labelled_rides(read_table(spark, sample_data, "processed_rides"))
    actual = values(rides.dropna(subset="ride_id"), "ride_duration")
    scores = records(durations.tune_duration_model(spark, sample_data))

    assert {(s["max_depth"], s["num_trees"]) for s in scores} == set(
        product((5, 8), (10, 20))
    )
    assert {score["validated_rows"] for score in scores} == {len(actual)}
    (best,) = (score for score in scores if score["is_best"])
    assert best["mean_absolute_error"] == min(
        score["mean_absolute_error"] for score in scores
    )
    assert (
        best["accuracy_within_5_mins"]
        >= hit_rate(actual, [median(actual)] * len(actual)) + 0.1
    )


def test_new_model_beats_median_baseline_on_streamed_rides(spark, sample_data):
    result = streams.stream_score_with_new_model(spark, sample_data)
    scorable = run_sql(streams.STREAM_SCORE_TRIPS_SQL, sample_data)
    columns = ["ride_id", "ride_duration"]
    assert_tables_equal(result.select(*columns), scorable.select(columns))

    train_df = filter_labelled_rides(read_table(spark, sample_data, "processed_rides"))
    train_median = median(values(train_df, "ride_duration"))
    assert (
        gain_over_constant(
            records(filter_labelled_rides(result)), "predicted_duration", train_median
        )
        >= 0.1
    )


def test_cross_validation_excludes_validation_fold_from_training(spark, steady_rides):
    # Month encodes the fold and only one fold has 100-minute rides, so leakage would lower the MAE.
    fold = duration.ride_fold(2)
    rides = steady_rides.withColumns({"month": fold, "ride_duration": 10.0 + 90 * fold})
    (score,) = records(cross_validate(rides, [duration.ForestSize(2, 3)], folds=2))
    assert score["mean_absolute_error"] == pytest.approx(90)


def test_model_fits_large_dataset_with_low_cardinality_features(spark, tmp_path, store):
    def make_trip(index: int) -> dict:
        km = 1 + index % 15
        ended_at = f"2024-07-01 {8 + 5 * km // 60}:{5 * km % 60}"
        return raw_trip(f"r{index}", end_lat=43 + km / 111, ended_at=ended_at)

    raw = create_df(spark, schemas.RAW_TRIPS, map(make_trip, range(15_000)))
    rows = records(training.process_and_train(raw, str(tmp_path / "features"), store))
    assert holdout_gain_over_constant(rows, "predicted_duration") >= 0.7


def test_tuned_model_is_refitted_on_all_folds(steady_rides, store):
    rides = steady_rides.withColumn(
        "ride_duration", expr("ride_duration * (1 + hour_of_day)")
    )
    training.tune(rides, store)
    distances = values(
        filter_labelled_rides(rides).dropna(subset="ride_id"), "distance"
    )
    scaler = PipelineModel.load(store.last_decision()["current"]).stages[1]
    assert scaler.std[-1] == pytest.approx(stdev(distances))


def test_fitting_is_deterministic_and_saved_model_is_relocatable(
    spark, tmp_path, steady_rides, store
):
    training.train(steady_rides, store)
    moved_dir = Path(store.folder).rename(tmp_path / "moved")
    predictions = load_model(spark, str(moved_dir)).predict(steady_rides)
    assert_tables_equal(
        predictions,
        duration.fit_forest(steady_rides.repartition(3)).predict(steady_rides),
    )


def test_training_run_writes_features_and_records_holdout_metrics(
    spark, awkward_data, tmp_path, store
):
    raw = read_table(spark, awkward_data, "raw_trips")
    scored = training.process_and_train(raw, str(tmp_path / "features"), store)
    errors = [
        abs(r.predicted_duration - r.ride_duration)
        for r in scored.collect()
        if r.is_test
    ]

    assert (
        spark.read.parquet(str(tmp_path / "features")).schema == schemas.PROCESSED_RIDES
    )
    decision = store.last_decision()
    assert decision["test_rides"] == len(errors)
    assert decision["mean_absolute_error"] == pytest.approx(fmean(errors))
    assert decision["accuracy_within_5_mins"] == pytest.approx(
        fmean(e <= 5 for e in errors)
    )


def test_challenger_only_replaces_a_worse_model(spark, steady_rides, empty_data, store):
    champion_path = table_path(empty_data, "duration_model")
    champion = load_model(spark, champion_path)
    champion_labelled = champion.predict(
        steady_rides.drop("ride_duration"), "ride_duration"
    )

    assert (
        not training.challenge(champion_labelled, champion_path, store).first().promoted
    )
    assert store.last_decision()["current"] == champion_path

    assert training.challenge(steady_rides, store.folder, store).first().promoted
    decision = store.last_decision()
    assert decision["current"] == decision["challenger"]["path"]
    assert len(list(Path(store.folder, "versions").iterdir())) == 2


def test_standalone_forest_is_loaded_with_fixed_scaler(steady_rides, tmp_path):
    scaled = duration.fit_scaling(steady_rides).transform(
        filter_labelled_rides(steady_rides)
    )
    regressor = RandomForestRegressor(
        featuresCol="scaled_features", labelCol="ride_duration"
    )
    forest_model = regressor.setNumTrees(2).fit(scaled)
    forest_model.save(str(tmp_path / "forest"))

    loaded_model = duration.load_forest_with_scaling(
        steady_rides, str(tmp_path / "forest")
    )
    short_ride_filter = "distance < 3 AND ride_duration > 0"
    assert_tables_equal(
        loaded_model.predict(steady_rides.filter(short_ride_filter), "prediction"),
        forest_model.transform(scaled.filter(short_ride_filter)).drop(
            "features", "scaled_features"
        ),
    )


def test_constant_feature_scales_to_zero_and_scaler_is_saved(spark, tmp_path):
    rows = [
        ride(distance=1.0),
        ride(distance=3.0),
        ride(distance=5.0),
        ride(month=None),
    ]
    path = str(tmp_path / "scaling")
    scaled = training.standardize_features(
        create_df(spark, schemas.PROCESSED_RIDES, rows), path
    )
    assert values(scaled, "scaled_month", "scaled_distance") == [
        (0, 0.5),
        (0, 1.5),
        (0, 2.5),
    ]
    assert list(PipelineModel.load(path).stages[-1].std) == [0, 0, 0, 2]


def test_node_forest_takes_left_branch_at_or_below_threshold(spark):
    forest = NodeForest(create_df(spark, schemas.DURATION_MODEL, small_forest()))
    rows = [
        ride("on", distance=2.0, month=6),
        ride("on", distance=2.0, month=6),
        ride("over", distance=2.000001, hour_of_day=8),
        ride("twice over", distance=2.000001, hour_of_day=9),
        ride("unknown", distance=None),
    ]
    scored = forest.predict(create_df(spark, schemas.PROCESSED_RIDES, rows))
    expected = [("on", 4), ("on", 4), ("over", 12), ("twice over", 17)]
    assert values(scored, "ride_id", "predicted_duration") == expected


def test_large_forest_reaches_every_leaf_without_a_shuffle(spark):
    def make_node(tree_id: int, index: int) -> dict:
        """Build a node of a tree that binary-searches the distance in whole kilometres (0-255)."""
        depth = index.bit_length() - 1
        width, is_leaf = 256 >> depth, depth == 8
        lower_bound = (index - 2**depth) * width
        indices = (index,) * 3 if is_leaf else (index, 2 * index, 2 * index + 1)
        node_id, *child_ids = (512 * tree_id + i for i in indices)
        split = ("distance", 1.0, lower_bound + width / 2)
        fields = (
            node_id,
            tree_id,
            depth,
            is_leaf,
            *split,
            *child_ids,
            lower_bound + tree_id,
        )
        return dict(zip(schemas.DURATION_MODEL.names, fields))

    nodes = (
        make_node(tree_id, index) for tree_id in range(40) for index in range(1, 512)
    )
    rides = create_df(
        spark, schemas.PROCESSED_RIDES, [ride(distance=km + 0.5) for km in range(256)]
    )
    scored = NodeForest(create_df(spark, schemas.DURATION_MODEL, nodes)).predict(rides)
    actual = values(scored, "distance", "predicted_duration")
    assert actual == [(km + 0.5, km + 19.5) for km in range(256)]
    assert "Exchange" not in get_physical_plan(scored)


def test_rejects_oversized_forest_and_unknown_feature(spark):
    nodes = create_df(spark, schemas.DURATION_MODEL, small_forest())
    with pytest.raises(ValueError, match="more than 8 nodes"):
        NodeForest(nodes, max_nodes=8)
    with pytest.raises(ValueError, match="weather"):
        NodeForest(nodes.replace("month", "weather"))


def test_missing_model_and_empty_training_set_raise_errors(
    spark, tmp_path, steady_rides
):
    with pytest.raises(FileNotFoundError):
        load_model(spark, str(tmp_path / "absent"))
    with pytest.raises(ValueError, match="no ride"):
        duration.fit_forest(steady_rides.filter("month IS NULL"))


@pytest.mark.parametrize(
    "plan",
    [
        durations.process_and_train,
        durations.tune_duration_model,
        durations.challenge_stored_model,
    ],
)
def test_training_on_empty_input_preserves_output_schema(
    spark, awkward_data, empty_data, plan
):
    assert_tables_equal(plan(spark, empty_data), plan(spark, awkward_data).limit(0))


def test_scoring_appends_predictions_and_reports_skipped_count(
    spark, empty_data, tmp_path
):
    model = load_model(spark, table_path(empty_data, "duration_model"))
    table = ParquetTable(spark, str(tmp_path / "predictions"), schemas.PREDICTIONS)
    rides = create_df(
        spark, schemas.PROCESSED_RIDES, [ride("a"), ride(None), ride("b", month=None)]
    )
    for _ in range(2):
        assert scoring.score_rides(rides, model, table) == (2, 1)

    imputed = rides.fillna({"month": 1})
    assert values(scoring.score_new_rides(imputed, model, table), "ride_id") == ["b"]
    assert scoring.score_new_rides(imputed, model, table).isEmpty()
    assert values(table.read(), "ride_id") == ["a", "a", "b", None, None]

"""Test models and estimates against exact solutions or by their quality on held-out data."""

import random
from bisect import bisect_left, bisect_right
from math import ceil, floor

import numpy as np
import pandas as pd
import pytest
from pyspark.ml import Estimator
from pyspark.sql.functions import col, explode, lit, sequence, when

from scentboard.models import clusters, forecasts, judge_effects, strength
from scentboard.operators import overview, performance
from scentboard.sources.inputs import read_searches
from scentboard.vocabulary import SEARCH_TYPES
from tests.support import rows
from tests.support.comparison import assert_rows, collect_sorted_rows, run_sql
from tests.support.messy_tables import MessyTableGenerator
from tests.support.shuffles import recording_shuffles


@pytest.fixture(scope="module")
def messy_tables(spark, tmp_path_factory):
    tables_dir = tmp_path_factory.mktemp("searches")
    return rows.write_tables(
        tables_dir, participants=MessyTableGenerator(seed=2).searches()
    )


@pytest.fixture(params=["messy", "realistic"])
def tables(request, messy_tables, data_dir):
    return messy_tables if request.param == "messy" else str(data_dir / "sf0.01")


@pytest.fixture
def realistic(spark, data_dir):
    return read_searches(spark, str(data_dir / "sf0.01"))


def test_estimated_counts_are_within_five_percent(spark, tables):
    _, exact = run_sql(
        """SELECT coalesce(typ_av_sok, 'All'), coalesce(klass, 'All'), count(*),
               count(DISTINCT stamtavlenamn), count(DISTINCT forare), count(DISTINCT hundras),
               count(DISTINCT arrangor)
           FROM participants GROUP BY CUBE (typ_av_sok, klass)
           HAVING klass IS DISTINCT FROM 'All'""",
        tables,
    )
    estimated = collect_sorted_rows(
        overview.estimate_overview_counts(read_searches(spark, tables))
    )
    for actual, expected in zip(sorted(estimated), sorted(exact), strict=True):
        assert actual[:3] == expected[:3]
        assert actual[3:] == pytest.approx(expected[3:], rel=0.05)


def test_estimated_quantiles_are_within_one_percentage_point(spark, tables):
    _, groups = run_sql(
        "SELECT klass, typ_av_sok, list(tid) FROM participants WHERE tid > 0 GROUP BY ALL",
        tables,
    )
    times = {
        (class_name, search_type): sorted(values)
        for class_name, search_type, values in groups
    }
    estimated = collect_sorted_rows(
        performance.estimate_time_quantiles(read_searches(spark, tables))
    )
    assert len(estimated) == 5 * len(times)
    for class_name, search_type, percentile, seconds, count in estimated:
        group_times = times[class_name, search_type]
        assert count == len(group_times) and seconds in group_times
        assert bisect_right(group_times, seconds) >= floor(
            count * (percentile - 1) / 100
        )
        assert bisect_left(group_times, seconds) <= ceil(count * (percentile + 1) / 100)


@pytest.mark.parametrize(
    ("iterations", "bucket_starts"), [(20, strength.STARTS_PER_BUCKET), (4, 25)]
)
def test_strength_ratings_match_brute_force_for_any_competition_size(
    spark, scratch_tables, iterations, bucket_starts
):
    rng = np.random.default_rng(1)
    competitions = [rng.choice(2000, size, replace=False) for size in (2, 30, 30, 2000)]
    placements = [rng.integers(0, len(dogs), len(dogs)) for dogs in competitions]
    meetings = np.zeros(2000, int)
    wins = np.zeros(2000)
    strengths = np.ones(2000)
    for dogs, ranks in zip(competitions, placements):
        meetings[dogs] += len(dogs) - 1
        wins[dogs] += (np.sign(ranks - ranks[:, None]) + 1).sum(axis=1) / 2 - 0.5
    for _ in range(iterations):
        denominators = 2 / (strengths + 1)
        for dogs in competitions:
            terms = 1 / (strengths[dogs, None] + strengths[dogs])
            denominators[dogs] += terms.sum(
                axis=1, where=~np.eye(len(dogs), dtype=bool)
            )
        strengths = (wins + 1) / denominators

    searches = [
        rows.search(comp_id=comp_id, stamtavlenamn=str(dog), placering=placement)
        for comp_id, competition in enumerate(zip(competitions, placements))
        for dog, placement in zip(*competition)
    ]
    searches_df = rows.make_dataframe(spark, "participants", searches)
    ratings_df = strength.compute_strength_ratings(
        searches_df, iterations, bucket_starts
    )
    actual = ratings_df.orderBy(col("stamtavlenamn").cast("int")).toPandas()
    assert (list(actual["meetings"]), list(actual["wins"])) == (
        list(meetings),
        list(wins),
    )
    np.testing.assert_allclose(actual["strength"], strengths, rtol=1e-12)
    assert len(scratch_tables()) == 1


def test_judge_effects_match_closed_form_solution(spark, tables, scratch_tables):
    _, score_rows = run_sql(
        f"""SELECT stamtavlenamn, domare, poang FROM participants
            WHERE typ_av_sok IN {SEARCH_TYPES} AND poang IS NOT NULL
                AND stamtavlenamn NOT IN ('', 'Oregistrerad') AND domare NOT IN ('', 'okänd')""",
        tables,
    )
    scores = pd.DataFrame(score_rows, columns=["dog", "judge", "points"])
    design = pd.get_dummies(scores[["dog", "judge"]], prefix_sep=":", dtype=float)
    x = design.to_numpy()
    y = scores["points"].to_numpy()
    effects = np.linalg.solve(x.T @ x + 10 * np.eye(x.shape[1]), x.T @ (y - y.mean()))
    expected = [
        (*name.split(":", 1), int(count), total / count, y.mean() + effect)
        for name, count, total, effect in zip(
            design.columns, x.sum(axis=0), x.T @ y, effects
        )
    ]
    assert_rows(judge_effects.adjusted_points(read_searches(spark, tables)), expected)
    assert [name.split("-")[0] for name in scratch_tables()] == ["effects"]


def test_judge_effect_iterations_do_not_reshuffle_dog_judge_pairs(
    spark, like_a_cluster
):
    searches = [
        rows.search(
            typ_av_sok="Fordon", stamtavlenamn=f"{n % 7}", domare=f"{n % 3}", poang=n
        )
        for n in range(17)
    ]
    searches_df = rows.make_dataframe(spark, "participants", searches)

    def count_shuffles(tolerance):
        with recording_shuffles() as shuffles:
            judge_effects.adjusted_points(searches_df, tolerance=tolerance)
        # Exclude the shuffle that populated the block cache, since it appears in every plan.
        shuffle_columns = [columns for columns, _ in shuffles if "block" not in columns]
        return len(shuffle_columns), sum(
            {"dog", "judge"} <= columns for columns in shuffle_columns
        )

    (loose_total, loose_pairs), (tight_total, tight_pairs) = count_shuffles(
        100
    ), count_shuffles(1e-8)
    assert loose_total < tight_total and loose_pairs == tight_pairs


@pytest.fixture
def fitted_rows(monkeypatch):
    """Record the number of training rows passed to each Estimator.fit call."""
    row_counts, original_fit = [], Estimator.fit

    def spy_fit(estimator, dataset):
        row_counts.append(dataset.count())
        return original_fit(estimator, dataset)

    monkeypatch.setattr(Estimator, "fit", spy_fit)
    return row_counts


@pytest.fixture
def training(data_dir):
    columns, training_rows = run_sql(
        f"""SELECT poang, tid FROM participants
            WHERE typ_av_sok IN {SEARCH_TYPES} AND poang IS NOT NULL
                AND regexp_matches(datum, '^[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}')
                AND try_cast(datum[:10] AS DATE) < DATE '2025-01-01'""",
        data_dir / "sf0.01",
    )
    return pd.DataFrame(training_rows, columns=columns)


def test_full_score_forecast_beats_constant_baseline(realistic, training, fitted_rows):
    forecast = forecasts.forecast_full_scores(realistic)
    predictions = forecast.predictions.toPandas()
    is_full_score = predictions["full_score"]
    ranks = predictions["probability"].rank()
    auc = (ranks[is_full_score].mean() - (is_full_score.sum() + 1) / 2) / (
        ~is_full_score
    ).sum()
    assert auc > 0.7
    assert forecast.quality["area_under_roc"] == pytest.approx(auc, abs=0.002)
    assert forecast.quality["log_loss"] < 0.95 * forecast.quality["constant_log_loss"]

    assert fitted_rows == [len(training)]
    base_rate = (training["poang"] >= 25).mean()
    baseline_loss = -np.log(np.where(is_full_score, base_rate, 1 - base_rate)).mean()
    assert forecast.quality["constant_log_loss"] == pytest.approx(
        baseline_loss, rel=1e-9
    )


def test_search_time_forecast_beats_median_baseline(realistic, training, fitted_rows):
    forecast = forecasts.forecast_search_times(realistic)
    predictions = forecast.predictions.toPandas()
    mae = (predictions["tid"] - predictions["predicted_seconds"]).abs().mean()
    assert forecast.quality["mean_absolute_error"] == pytest.approx(mae)
    assert mae < 0.9 * forecast.quality["constant_mean_absolute_error"]

    training_times = training.query("poang >= 25 and tid > 0")["tid"]
    assert fitted_rows == [len(training_times)]
    baseline_mae = (predictions["tid"] - training_times.median()).abs().mean()
    assert forecast.quality["constant_mean_absolute_error"] == pytest.approx(
        baseline_mae, rel=1e-9
    )


def test_forecast_is_robust_to_many_duplicates(realistic):
    source_df = realistic.where(
        "typ_av_sok = 'Fordon' AND poang = 25 AND datum LIKE '2023-05-__'"
    )
    new_ids = explode(sequence(lit(-15_000), lit(-1)))
    copies_df = source_df.orderBy("search_id").limit(1).withColumn("search_id", new_ids)
    assert (
        forecasts.forecast_full_scores(realistic.union(copies_df)).quality[
            "area_under_roc"
        ]
        > 0.7
    )


@pytest.mark.parametrize(
    "fit", [forecasts.forecast_full_scores, forecasts.forecast_search_times]
)
def test_held_out_results_do_not_leak_into_forecasts(spark, data_dir, fit):
    searches_df = read_searches(spark, str(data_dir / "sf0.001"))
    points = (
        col("poang") * 2
        if fit is forecasts.forecast_search_times
        else 25 - col("poang")
    )
    changes = {
        "poang": when(col("poang").isin(0, 25), points).otherwise(col("poang")),
        **{name: col(name) * 3 for name in ("fel", "tid", "placering")},
        "search_id": -col("search_id"),
    }
    is_held_out = col("datum").startswith("2025")
    altered_df = searches_df.withColumns(
        {
            name: when(is_held_out, expr).otherwise(col(name))
            for name, expr in changes.items()
        }
    )
    before_df, after_df = (fit(df).predictions for df in (searches_df, altered_df))
    expected = collect_sorted_rows(before_df, "search_id", before_df.columns[-1])
    assert expected
    assert_rows(after_df.select(-col("search_id"), after_df.columns[-1]), expected)


@pytest.mark.parametrize("training_rows", [0, 1])
def test_forecasts_handle_zero_or_one_training_row(spark, training_rows):
    result = {"typ_av_sok": "Fordon", "poang": 25}
    training_searches = [rows.search(**result, tid=40.0)] * training_rows
    held_out = rows.search(
        **result, tid=9.0, datum="2025-01-01", stamtavlenamn="New", domare="New"
    )
    df = rows.make_dataframe(spark, "participants", [*training_searches, held_out])
    [(_, _, probability)] = collect_sorted_rows(
        forecasts.forecast_full_scores(df).predictions
    )
    [(_, _, seconds)] = collect_sorted_rows(
        forecasts.forecast_search_times(df).predictions
    )
    if training_rows:
        assert 0.5 < probability < 1 and seconds == pytest.approx(40.0)
    else:
        assert (probability, seconds) == (0.5, None)


def test_clusters_are_compact_and_assign_dogs_to_nearest_centroid(realistic):
    dogs = clusters.cluster_profiles(clusters.build_dog_profiles(realistic)).toPandas()
    profiles = dogs[list(clusters.PROFILE_COLUMNS)]
    labels = dogs["cluster_no"].to_numpy()
    centroids = profiles.groupby(labels).mean().to_numpy()
    distances = ((profiles.to_numpy()[:, None] - centroids) ** 2).sum(axis=2)
    assert set(labels) == {0, 1, 2, 3}
    assert (distances.argmin(axis=1) == labels).mean() >= 0.95
    total_sum_of_squares = ((profiles - profiles.mean()) ** 2).to_numpy().sum()
    assert distances[np.arange(len(labels)), labels].sum() <= 0.6 * total_sum_of_squares


def test_fewer_profiles_than_clusters(spark):
    scores = {
        "Ace": [25] * 5,
        "Twin": [25] * 6,
        "Slow": [0, 5, 10, 0, 5],
        "Few": [25] * 4 + [None],
        "Oregistrerad": [9] * 5,
    }
    searches = [
        rows.search(stamtavlenamn=dog, typ_av_sok=search_type, poang=points)
        for dog, results in scores.items()
        for search_type in SEARCH_TYPES
        for points in results
    ]
    random.Random(1).shuffle(searches)
    profiles_df = clusters.build_dog_profiles(
        rows.make_dataframe(spark, "participants", searches)
    )
    expected = [
        ("Ace", *[25.0] * 4, 0),
        ("Twin", *[25.0] * 4, 0),
        ("Slow", *[4.0] * 4, 1),
    ]
    assert_rows(clusters.cluster_profiles(profiles_df), expected)

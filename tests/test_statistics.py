"""Tests for iterative and approximate statistics against NumPy and pandas reference implementations."""

from collections import Counter

import numpy as np
import pandas as pd
import pyarrow as pa
import pytest

from skyledger.operators import climate, clipping, dashboards, network_index, similarity
from skyledger.queries.climate import network_temp_index, similar_climate_locations
from skyledger.queries.common_sql import OBS, RECORDS
from skyledger.queries.dashboards import (
    approx_temp_quantiles,
    sampled_dashboard_preview,
)
from skyledger.queries.forecasts import approx_forecast_coverage
from skyledger.queries.forecasts_sql import EXACT_COVERAGE
from skyledger.queries.observations import clipped_point_summary
from skyledger.schemas import POINT
from tests.compare import read_input_as_pandas, run_sql
from tests.rows import NAN, daily_archive_row, at, day, make_df, obs, values


@pytest.fixture(params=["data_dir", "odd_dir"])
def folder(request):
    return request.getfixturevalue(request.param)


def assert_clipped(actual_df, hourly_pdf):
    expected = []
    for point, temps in (
        hourly_pdf[np.isfinite(hourly_pdf[[*POINT, "temp_c"]]).all(axis=1)]
        .groupby(POINT)
        .temp_c
    ):
        inliers, iterations = temps.to_numpy(), 0
        while (
            is_outlier := abs(inliers - inliers.mean()) > 3 * inliers.std() + 1e-6
        ).any():
            inliers = inliers[~is_outlier]
            iterations = iterations + 1
        expected.append(
            (
                *point,
                len(inliers),
                len(temps) - len(inliers),
                iterations,
                inliers.mean(),
                inliers.min(),
                inliers.max(),
            )
        )
    assert np.array(values(actual_df)) == pytest.approx(np.array(expected))


def test_sigma_clipping_matches_numpy_reference(spark, folder):
    assert_clipped(
        clipped_point_summary(spark, folder), read_input_as_pandas(folder, "hourly_obs")
    )


def test_sigma_clipping_handles_heavy_tails_spikes_and_invalid_values(spark):
    heavy_tailed_rows = [
        obs(temp_c=temp)
        for temp in np.random.default_rng(0).standard_t(2, 300).tolist()
    ]
    spike_rows = [
        obs(temp_c=temp, lat=5.0)
        for temp in [0.1] * 40 + [0.2, 1e9, NAN, None, float("inf")]
    ]
    hourly_rows = [*heavy_tailed_rows, *spike_rows, obs(lat=6.0), obs(lat=NAN)]
    assert_clipped(
        clipping.sigma_clipped_summary(make_df(spark, hourly_rows)),
        pd.DataFrame(hourly_rows),
    )


def solve_exact_day_effects(hourly_pdf):
    daily_means = (
        hourly_pdf.groupby(["location_name", hourly_pdf.obs_ts_utc.dt.date])
        .temp_c.mean()
        .dropna()
        .reset_index()
    )
    date_dummies = pd.get_dummies(daily_means.obs_ts_utc, dtype=float)

    def demean_by_location(columns):
        return columns - columns.groupby(daily_means.location_name).transform("mean")

    return np.linalg.lstsq(
        demean_by_location(date_dummies),
        demean_by_location(daily_means.temp_c),
        rcond=1e-10,
    )[0]


def collect_day_effects(index_df):
    return [effect for _, effect in values(index_df, "event_date", "day_effect")]


def test_temp_index_matches_least_squares_solution(spark, folder):
    expected = solve_exact_day_effects(read_input_as_pandas(folder, "hourly_obs"))
    assert collect_day_effects(network_temp_index(spark, folder)) == pytest.approx(
        expected, abs=1e-4
    )


def test_temp_index_links_overlapping_locations_and_centres_each_connected_component(
    spark,
):
    chained_rows = [
        obs(
            at(days=start_day + offset),
            100.0 * start_day + offset,
            location_name=str(start_day),
        )
        for start_day in range(10)
        for offset in (0, 1)
    ]
    disconnected_rows = [
        obs(at(days=20), 4.0),
        obs(at(days=25), 0.0),
        obs(at(days=30), 77.0, location_name="Lone"),
    ]
    effects = collect_day_effects(
        network_index.compute_temp_index(
            make_df(spark, chained_rows + disconnected_rows)
        )
    )
    assert effects == pytest.approx([*range(-5, 6), 2, -2, 0], abs=1e-4)


@pytest.mark.parametrize("decay", [0.01, 0.75, 0.999])
def test_exponential_smoothing_matches_recurrence_over_long_series_and_gaps(
    spark, decay
):
    rng = np.random.default_rng(1)
    gaps = rng.choice([1] * 200 + [2, 30, 900], 4000)
    days = np.cumsum(gaps) - 30_000
    temps = rng.normal(10, 8, len(gaps))
    expected = [temps[0]]
    for gap, temp in zip(gaps[1:], temps[1:]):
        expected.append(decay**gap * expected[-1] + (1 - decay**gap) * temp)
    smoothed_df = climate.smoothed_temps(
        make_df(
            spark, [daily_archive_row(day(d), t) for d, t in zip(days, temps.tolist())]
        ),
        decay,
    )
    assert [
        temp for _, temp in values(smoothed_df, "obs_date", "smoothed_temp")
    ] == pytest.approx(expected, abs=1e-10)


def test_quantiles_are_input_values_within_one_percent_rank_error(spark, folder):
    temps_pdf = run_sql(
        f"WITH {RECORDS} SELECT *, coalesce(temp_c, pred_temp_c) AS temp FROM records",
        folder,
    ).to_pandas()
    groups = dict(
        list(
            temps_pdf.dropna(subset="temp").groupby(["event_date", "record_type"]).temp
        )
    )
    actual = approx_temp_quantiles(spark, folder).collect()
    assert len(actual) == len(groups)
    for date, record_type, reading_count, *quantiles in actual:
        group = groups[date, record_type]
        assert reading_count == len(group)
        for probability, quantile in zip([0.05, 0.5, 0.95], quantiles):
            assert (group == quantile).any()
            assert (group < quantile).mean() <= probability + 0.01 and (
                group <= quantile
            ).mean() >= probability - 0.01


def test_coverage_estimates_are_within_four_percent(spark, folder):
    exact_coverage = run_sql(EXACT_COVERAGE, folder)
    for actual, row in zip(
        values(approx_forecast_coverage(spark, folder)),
        exact_coverage.to_pylist(),
        strict=True,
    ):
        expected = tuple(row.values())
        assert actual[:4] == expected[:4]
        assert actual[4:] == pytest.approx(expected[4:], rel=0.04, abs=2)


def test_preview_is_deterministic_weighted_sample_approximating_population_mean(
    spark, folder
):
    columns = [*POINT, "obs_ts_utc", "temp_c"]
    population_pdf = (
        run_sql(f"WITH {OBS} FROM obs", folder).to_pandas()[columns].dropna()
    )
    sample_df = sampled_dashboard_preview(spark, folder)
    sample_pdf = sample_df.toArrow().to_pandas()
    temps_by_point = population_pdf.groupby(POINT).temp_c
    assert not Counter(sample_pdf[columns].itertuples(index=False)) - Counter(
        population_pdf.itertuples(index=False)
    )
    assert (
        sample_pdf.groupby(POINT).size().tolist()
        == temps_by_point.size().clip(upper=50).tolist()
    )
    assert sample_pdf.groupby(POINT).weight.sum().tolist() == pytest.approx(
        temps_by_point.size().tolist()
    )
    assert (
        abs(sample_pdf.groupby(POINT).temp_c.mean() - temps_by_point.mean())
        <= 0.6 * temps_by_point.std(ddof=0) + 1e-9
    ).mean() >= 0.98
    assert values(sample_df) == values(sampled_dashboard_preview(spark, folder))


def test_duplicate_rows_are_sampled_independently(spark):
    hourly_rows = [
        obs(at(max(i - 299, 0)), lat=float(point))
        for point in range(60)
        for i in range(400)
    ]
    sample_df = dashboards.preview_sample(make_df(spark, hourly_rows))
    assert values(sample_df, "obs_ts_utc").count(at()) / 3000 == pytest.approx(
        0.75, abs=0.03
    )
    assert values(sample_df) == values(
        dashboards.preview_sample(make_df(spark, hourly_rows[::-1]).repartition(5))
    )


def assert_nearest(actual_pdf, profiles_pdf):
    vectors = profiles_pdf.to_numpy()
    exact_distances = pd.DataFrame(
        [np.linalg.norm(vectors - vector, axis=1) for vector in vectors],
        profiles_pdf.index,
        profiles_pdf.index,
    )
    k, hits = min(5, len(profiles_pdf) - 1), 0
    assert sorted(actual_pdf.location_name.unique()) == sorted(profiles_pdf.index)
    for name, neighbours in actual_pdf.sort_values(
        ["distance", "similar_name"]
    ).groupby("location_name"):
        assert neighbours.place.tolist() == list(range(1, k + 1))
        assert len(set(neighbours.similar_name) - {name}) == k
        assert neighbours.distance.tolist() == pytest.approx(
            exact_distances[name][neighbours.similar_name].tolist()
        )
        hits += (neighbours.distance <= np.sort(exact_distances[name])[k] + 1e-9).sum()
    assert hits == len(actual_pdf)


def test_similar_locations_match_brute_force_on_sample_data(spark, data_dir):
    daily_pdf = read_input_as_pandas(data_dir, "daily_archive")
    profiles_pdf = (
        daily_pdf.groupby(
            ["location_name", pd.to_datetime(daily_pdf.obs_date).dt.month]
        )
        .temp_mean.mean()
        .unstack()
    )
    assert_nearest(
        similar_climate_locations(spark, data_dir).toPandas(), profiles_pdf.dropna()
    )


@pytest.mark.parametrize("size", [3, 3000])
def test_nearest_neighbour_search_handles_multiple_buckets_and_duplicate_profiles(
    spark, size
):
    rng = np.random.default_rng(2)
    seasonality = np.outer(rng.normal(0, 6, size), np.cos(np.arange(12) * np.pi / 6))
    vectors = rng.normal(10, 8, (size, 1)) + seasonality + rng.normal(0, 1, (size, 12))
    vectors[: size // 3] = vectors[0]
    names = [f"place {i}" for i in range(size)]
    profiles_df = spark.createDataFrame(
        pa.table({"location_name": names, "profile": vectors.tolist()})
    )
    actual_pdf = similarity.find_nearest_profiles(
        profiles_df, bucket_rows=60
    ).toPandas()
    assert_nearest(actual_pdf, pd.DataFrame(vectors, names))


def test_nearest_neighbour_search_is_exact_for_random_profiles(spark):
    vectors = np.random.default_rng(5).normal(size=(5000, 12))
    names = [f"place {i}" for i in range(5000)]
    profiles_df = spark.createDataFrame(
        pa.table({"location_name": names, "profile": vectors.tolist()})
    )
    assert_nearest(
        similarity.find_nearest_profiles(profiles_df).toPandas(),
        pd.DataFrame(vectors, names),
    )
    assert similarity.find_nearest_profiles(profiles_df.limit(0)).isEmpty()

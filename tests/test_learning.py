"""Tests that trained models beat their baselines on holdout data, avoid leakage, and score from stored parameters."""

from datetime import date, datetime

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from skyledger.functions.times import timestamp_ntz_literal
from skyledger.learning import (
    blend,
    climate_groups,
    correction,
    homogenize,
    intervals,
    next_day,
    rain,
    seasonal_curve,
    sensor_anomalies,
)
from skyledger.learning.quality import read_quality_metrics
from skyledger.operators.skew import BUSY_KEY_ROWS
from skyledger.queries import models
from skyledger.queries.common_sql import ACTUALS, ARCHIVE, OBS, newest
from skyledger.queries.models_sql import (
    LATER_ISSUES,
    LATER_CONSENSUS_INPUTS,
    NEXT_DAY_CASES,
    RAIN_DAYS,
)
from skyledger.session import materialize
from skyledger.sources.inputs import read_input, read_inputs
from skyledger.sources.tables import FORECAST
from tests.compare import assert_same_rows, read_input_as_pandas, run_sql
from tests.rows import (
    NAN,
    RUN_TS,
    daily_archive_row,
    at,
    day,
    forecast,
    make_df,
    obs,
    site,
    values,
)

CUTOFF = models.FORECAST_CUTOFF
UNMATCHED_FORECASTS = [
    forecast(lat=-60.0, model_name="tesselmean"),
    forecast(model_name="unheard of"),
]


def with_actuals(scored_df, data_dir):
    actuals = run_sql(
        f"WITH {OBS}, {ACTUALS} SELECT * RENAME (obs_ts_utc AS forecast_ts_utc) FROM actuals",
        data_dir,
    )
    return scored_df.drop("temp_c").toArrow().to_pandas().merge(actuals.to_pandas())


def mae(pdf, prediction_col):
    return (pdf[prediction_col] - pdf.temp_c).abs().mean()


def overwrite_values_from(df, time_col, cutoff, value_col):
    return df.withColumn(
        value_col,
        F.when(F.col(time_col) >= timestamp_ntz_literal(cutoff), 33.0).otherwise(
            F.col(value_col)
        ),
    )


@pytest.mark.parametrize(
    ("query", "statement", "learned"),
    [
        (models.learn_forecast_correction, LATER_ISSUES, ["corrected_temp_c"]),
        (models.learn_forecast_intervals, LATER_ISSUES, ["low_temp_c", "high_temp_c"]),
        (models.learn_model_blend, LATER_CONSENSUS_INPUTS, ["blended_temp_c"]),
        (models.learn_next_day_temps, NEXT_DAY_CASES, ["pred_temp_c"]),
        (models.learn_rain_probability, RAIN_DAYS, ["wet_probability"]),
    ],
    ids=["correction", "intervals", "blend", "next_day", "rain"],
)
def test_predictions_on_dirty_data_are_finite_and_cover_exactly_the_holdout_rows(
    spark, odd_dir, query, statement, learned
):
    scored = query(spark, odd_dir).toArrow()
    expected = run_sql(statement, odd_dir)
    assert_same_rows(scored.select(expected.column_names), expected)
    assert len(scored) and np.isfinite(scored.select(learned).to_pandas()).all(
        axis=None
    )


@pytest.mark.parametrize("model", [correction, intervals, blend])
def test_observations_at_or_after_cutoff_do_not_leak_into_predictions(
    spark, warehouse, odd_dir, model
):
    forecasts_df, hourly_df = read_inputs(spark, odd_dir, "forecasts", "hourly_obs")
    original, perturbed = [
        model.train(warehouse, forecasts_df, obs_df, CUTOFF).drop("temp_c").toArrow()
        for obs_df in (
            hourly_df,
            overwrite_values_from(hourly_df, "obs_ts_utc", CUTOFF, "temp_c"),
        )
    ]
    assert_same_rows(perturbed, original)


def test_correction_reduces_mae(spark, warehouse, data_dir):
    scored_df = correction.train(
        warehouse, *read_inputs(spark, data_dir, "forecasts", "hourly_obs"), CUTOFF
    )
    eval_pdf = with_actuals(scored_df, data_dir)
    assert mae(eval_pdf, "corrected_temp_c") <= 0.92 * mae(eval_pdf, "pred_temp_c")
    assert read_quality_metrics(warehouse, "correction") == pytest.approx(
        {
            "rows": len(eval_pdf),
            "mae": mae(eval_pdf, "corrected_temp_c"),
            "baseline_mae": mae(eval_pdf, "pred_temp_c"),
        }
    )
    unmatched_df = correction.predict(
        make_df(spark, UNMATCHED_FORECASTS), warehouse.reopen().read(correction.MODEL)
    )
    unknown_model_temp, cold_biased_model_temp = values(
        unmatched_df, "corrected_temp_c"
    )
    assert unknown_model_temp == 11 < cold_biased_model_temp


def test_intervals_have_80_percent_coverage_and_are_narrower_than_global_interval(
    spark, warehouse, data_dir
):
    forecasts_df, hourly_df = read_inputs(spark, data_dir, "forecasts", "hourly_obs")
    eval_pdf = with_actuals(
        intervals.train(warehouse, forecasts_df, hourly_df, CUTOFF), data_dir
    )
    train_pdf = with_actuals(
        forecasts_df.where(F.col("forecast_ts_utc") < timestamp_ntz_literal(CUTOFF)),
        data_dir,
    )
    assert (
        0.75
        <= eval_pdf.temp_c.between(eval_pdf.low_temp_c, eval_pdf.high_temp_c).mean()
        <= 0.85
    )
    assert (eval_pdf.high_temp_c - eval_pdf.low_temp_c).mean() <= np.ptp(
        (train_pdf.temp_c - train_pdf.pred_temp_c).quantile([0.1, 0.9])
    )
    model_dfs = [
        warehouse.reopen().read(table) for table in (intervals.OFFSETS, intervals.BANDS)
    ]
    assert (
        intervals.predict(make_df(spark, UNMATCHED_FORECASTS), *model_dfs)
        .where("high_temp_c > low_temp_c + 1")
        .count()
        == 2
    )


def test_blend_beats_unweighted_mean(spark, warehouse, data_dir):
    blended_df = blend.train(
        warehouse, *read_inputs(spark, data_dir, "forecasts", "hourly_obs"), CUTOFF
    )
    eval_pdf = with_actuals(blended_df, data_dir)
    assert mae(eval_pdf, "blended_temp_c") <= 0.92 * mae(eval_pdf, "plain_mean")
    model_dfs = [
        warehouse.reopen().read(table) for table in (blend.OFFSETS, blend.WEIGHTS)
    ]
    assert values(
        blend.predict(
            blend.get_eligible_forecasts(make_df(spark, UNMATCHED_FORECASTS[1:])),
            *model_dfs,
        ),
        "blended_temp_c",
    ) == [11]


def test_next_day_forecasts_beat_persistence_baseline_and_are_written_idempotently(
    spark, warehouse, data_dir
):
    for _ in range(2):
        predictions_df = next_day.train(
            warehouse,
            read_input(spark, data_dir, "hourly_obs"),
            datetime(2026, 3, 24),
            RUN_TS,
        )
        assert warehouse.read(FORECAST).count() == predictions_df.count()
    eval_pdf = with_actuals(predictions_df, data_dir)
    assert mae(eval_pdf, "pred_temp_c") <= 0.9 * mae(eval_pdf, "baseline_temp_c")


def test_next_day_forecasts_ignore_observations_at_or_after_issue_time(
    spark, warehouse, data_root
):
    hourly_df = read_input(spark, data_root / "sf0.001", "hourly_obs")
    issued_ts = datetime(2026, 3, 24)
    original, perturbed = [
        next_day.train(warehouse, obs_df, issued_ts, RUN_TS)
        .where(F.col("issued_ts_utc") == timestamp_ntz_literal(issued_ts))
        .toArrow()
        for obs_df in (
            hourly_df,
            overwrite_values_from(hourly_df, "obs_ts_utc", issued_ts, "temp_c"),
        )
    ]
    assert len(original)
    assert_same_rows(perturbed, original)


def test_rain_probabilities_beat_base_rate_without_same_day_leakage(
    spark, warehouse, data_dir
):
    archive_df = read_input(spark, data_dir, "daily_archive")
    cutoff = date(2025, 10, 1)
    perturbed_pdf, original_pdf = [
        rain.train(warehouse, daily_df, cutoff)
        .toPandas()
        .set_index(["obs_date", "location_name"])
        .sort_index()
        for daily_df in (
            overwrite_values_from(
                archive_df, "obs_date", datetime(2025, 10, 1), "precip_total"
            ),
            archive_df,
        )
    ]
    assert perturbed_pdf.wet_probability[cutoff].tolist() == pytest.approx(
        original_pdf.wet_probability[cutoff].tolist()
    )
    metrics = read_quality_metrics(warehouse, "rain")
    assert metrics["brier"] == pytest.approx(
        ((original_pdf.wet_probability - original_pdf.wet) ** 2).mean()
    )
    assert metrics["brier"] <= 0.96 * metrics["baseline_brier"]
    assert original_pdf.wet_probability.between(0, 1).all()


def test_climate_groups_are_compact_and_assign_locations_to_nearest_centroid(
    spark, data_dir
):
    clustered_pdf = (
        models.learn_climate_groups(spark, data_dir)
        .toPandas()
        .set_index("location_name")
        .sort_index()
    )
    by_location = (
        read_input_as_pandas(data_dir, "daily_archive")
        .dropna(subset=["temp_mean", "precip_total"])
        .groupby("location_name")
    )
    expected = pd.concat(
        [
            by_location.temp_mean.mean(),
            by_location.temp_mean.std(ddof=0),
            by_location.precip_total.mean(),
        ],
        axis=1,
    )
    features = clustered_pdf[climate_groups.FEATURES]
    assert features.to_numpy() == pytest.approx(
        expected[by_location.obs_date.nunique() >= 180].to_numpy()
    )

    scaled = (features - features.mean()) / features.std(ddof=0)
    centroids = scaled.groupby(clustered_pdf.climate_group).mean()
    squared_distances = ((scaled.to_numpy()[:, None] - centroids.to_numpy()) ** 2).sum(
        axis=2
    )
    assert centroids.index.tolist() == list(range(6))
    assert (
        squared_distances.argmin(axis=1) == clustered_pdf.climate_group
    ).mean() >= 0.98
    assert squared_distances.min(axis=1).sum() <= 0.35 * (scaled**2).to_numpy().sum()


def test_group_count_is_capped_by_distinct_climates_and_new_location_gets_nearest_group(
    spark, warehouse
):
    def make_daily_rows(name, temp):
        return [
            daily_archive_row(day(offset), temp, location_name=name)
            for offset in range(180)
        ]

    train_rows = (
        make_daily_rows("Cold", -5.1)
        + make_daily_rows("Also cold", -5.1)
        + make_daily_rows("Warm", 25.1)
        + make_daily_rows("Short", 9.0)[1:]
    )
    clustered_df = climate_groups.train(warehouse, make_df(spark, train_rows))
    assert values(clustered_df, "location_name", "climate_group") == [
        ("Also cold", 0),
        ("Cold", 0),
        ("Warm", 1),
    ]
    new_location_df = climate_groups.build_climate_features(
        make_df(spark, make_daily_rows("New", 20.0))
    )
    assert values(
        climate_groups.predict(new_location_df, warehouse.read(climate_groups.MODEL)),
        "climate_group",
    ) == [1]


def build_seasonal_features(dates):
    years = (
        np.array([(obs_date - seasonal_curve.YEAR_ZERO).days for obs_date in dates])
        / 365.25
    )
    return np.c_[
        np.ones(len(years)), years, np.cos(2 * np.pi * years), np.sin(2 * np.pi * years)
    ]


def test_seasonal_curves_match_least_squares_fits(spark, data_dir):
    daily_means = run_sql(
        f"WITH {ARCHIVE} {newest('archive', 'temp_mean', 'location_name', 'obs_date')}",
        data_dir,
    )
    series = {
        name: pdf
        for name, pdf in daily_means.to_pandas().groupby("location_name")
        if len(pdf) >= 365
    }
    curves = models.learn_seasonal_curve(spark, data_dir).collect()
    assert len(curves) == len(series) > 0
    for name, num_days, *fitted in curves:
        coefficients, (residual_sum_squares,), *_ = np.linalg.lstsq(
            build_seasonal_features(series[name].obs_date), series[name].temp_mean
        )
        assert [num_days, *fitted] == pytest.approx(
            [len(series[name]), *coefficients, np.sqrt(residual_sum_squares / num_days)]
        )


def test_recovers_exact_curve_despite_corrected_and_missing_days(spark):
    dates = [day(offset) for offset in range(365)]
    exact_rows = [
        daily_archive_row(obs_date, temp)
        for obs_date, temp in zip(
            dates, (build_seasonal_features(dates) @ [10, 0.5, -8, 2]).tolist()
        )
    ]
    dirty_rows = [
        daily_archive_row(day(3), 99.0, load_ts_utc=at(-1)),
        daily_archive_row(day(4), NAN, load_ts_utc=at(1)),
        *exact_rows[:9],
    ]
    short_series_rows = [row | {"location_name": "Birch"} for row in exact_rows[1:]]
    (curve,) = seasonal_curve.fit(
        make_df(spark, exact_rows + dirty_rows + short_series_rows)
    ).collect()
    assert curve[1:] == pytest.approx((365, 10, 0.5, -8, 2, 0), abs=1e-9)


def test_detects_injected_sensor_faults_without_false_positives(spark, warehouse):
    rng = np.random.default_rng(3)
    temp_offsets = 5 * np.sin(np.arange(700) * np.pi / 12) + rng.normal(0, 0.3, 700)
    hourly_rows = [
        obs(at(hour), round(10 + offset, 1), rel_humidity_pct=60 - 4 * offset)
        for hour, offset in enumerate(temp_offsets.tolist())
    ]
    hourly_rows[100]["temp_c"] += 25
    hourly_rows[200]["rel_humidity_pct"] = 5.0
    hourly_rows[300]["precip_mm"] = -0.1
    hourly_rows[350]["temp_c"] = NAN
    for hour in range(400, 408):
        hourly_rows[hour]["temp_c"] = hourly_rows[399]["temp_c"] + 0.2
    anomalies_df = sensor_anomalies.train(
        warehouse,
        make_df(
            spark, [*hourly_rows, *hourly_rows[:50], obs(None), obs(location_name=None)]
        ),
    )
    assert values(anomalies_df, "obs_ts_utc", "suspect", "symptom") == [
        (at(100), "temp_c", "jump"),
        (at(200), "rel_humidity_pct", "jump"),
        (at(300), "precip_mm", "impossible"),
        *[(at(hour), "temp_c", "stuck") for hour in range(400, 408)],
    ]
    assert values(anomalies_df.where("place = 1"), "obs_ts_utc") == [at(100)]

    new_location_df = sensor_anomalies.features(
        make_df(spark, [row | {"location_name": "New"} for row in hourly_rows[95:105]])
    )
    scored_df = sensor_anomalies.predict(
        new_location_df, warehouse.read(sensor_anomalies.MODEL)
    )
    assert values(scored_df.where("score > 5"), "obs_ts_utc") == [at(100)]


def test_sensor_anomalies_are_rare_in_sample_data_and_include_spikes(spark, data_dir):
    anomalies_pdf = models.learn_sensor_anomalies(spark, data_dir).toPandas()
    hourly_pdf = read_input_as_pandas(data_dir, "hourly_obs").drop_duplicates(
        ["location_name", "obs_ts_utc"], keep=False
    )
    spikes_pdf = hourly_pdf[hourly_pdf.temp_c.abs() > 60][
        ["location_name", "obs_ts_utc"]
    ].dropna()
    assert len(anomalies_pdf) < 0.01 * len(hourly_pdf)
    assert len(spikes_pdf.merge(anomalies_pdf)) >= 0.9 * len(spikes_pdf) > 0


def test_homogenize_removes_injected_level_shifts_from_affected_series_only(
    spark, warehouse
):
    rng = np.random.default_rng(4)
    regional_temps = 10 * np.sin(np.arange(500) / 58) + rng.normal(0, 3, 500)
    shifts = {"0": {200: 3.0}, "1": {120: -2.0, 350: 1.5}, "Remote": {250: 4.0}}
    sites = [
        site(str(site_index), 40 + site_index * 0.05, 179.9) for site_index in range(6)
    ] + [site("Remote")]
    daily_rows = []
    for site_index, name in enumerate(
        [row["location_name"] for row in sites] + ["Unlisted"]
    ):
        cumulative_shift = sum(
            (
                size * (np.arange(500) >= start_day)
                for start_day, size in shifts.get(name, {}).items()
            ),
            0,
        )
        temps = (
            regional_temps + 2 * site_index + cumulative_shift + rng.normal(0, 0.5, 500)
        ).tolist()
        daily_rows += [
            daily_archive_row(day(d), temps[d], location_name=name)
            for d in range(300 if name == "5" else 0, 500)
        ]

    adjusted_pdf = homogenize.train(
        warehouse, make_df(spark, daily_rows + daily_rows[:40]), make_df(spark, sites)
    ).toPandas()
    assert len(adjusted_pdf) == len(daily_rows)
    assert set(adjusted_pdf[adjusted_pdf.adjustment != 0].location_name) == {"0", "1"}
    assert set(adjusted_pdf[~adjusted_pdf.tested].location_name) == {
        "Remote",
        "Unlisted",
    }
    for name in "01":
        series = adjusted_pdf[adjusted_pdf.location_name == name].sort_values(
            "obs_date"
        )
        steps = -np.diff(series.adjustment)
        assert (np.flatnonzero(steps) + 1).tolist() == pytest.approx(
            list(shifts[name]), abs=2
        )
        assert steps[steps != 0] == pytest.approx(list(shifts[name].values()), abs=0.25)
        assert series.adjustment.iloc[-1] == 0


def test_homogenize_preserves_every_daily_mean_in_dirty_data(spark, odd_dir):
    expected = run_sql(
        f"WITH {ARCHIVE} {newest('archive', 'temp_mean', 'location_name', 'obs_date')}",
        odd_dir,
    )
    assert_same_rows(
        models.homogenize_daily_series(spark, odd_dir)
        .toArrow()
        .select(expected.column_names),
        expected,
    )


def test_homogenize_pass_count_does_not_scale_with_shifts_in_a_region(
    spark, monkeypatch
):
    rng = np.random.default_rng(6)
    passes = []
    original_best_steps = homogenize._best_steps
    monkeypatch.setattr(
        homogenize,
        "_best_steps",
        lambda *args: passes.append(num_shifts) or original_best_steps(*args),
    )
    sites_df = make_df(
        spark,
        [
            site(str(site_index), 40 + site_index / 1000, 9.0)
            for site_index in range(60)
        ],
    )
    for num_shifts in (2, 50):
        temps = rng.normal(0, 3, 300) + rng.normal(0, 0.5, (60, 300))
        for site_index in range(num_shifts):
            temps[site_index, 50 + 4 * site_index :] += 2 * (-1) ** site_index
        daily_rows = [
            daily_archive_row(day(d), temp, location_name=str(n))
            for (n, d), temp in np.ndenumerate(temps)
        ]
        segments_df = homogenize.fit(
            materialize(homogenize.daily_series(make_df(spark, daily_rows))), sites_df
        )
        changepoints = values(
            segments_df.dropna().selectExpr(
                "int(location_name)", "datediff(start_date, '2026-03-01')"
            )
        )
        assert changepoints == [
            (site_index, pytest.approx(50 + 4 * site_index, abs=2))
            for site_index in range(num_shifts)
        ]
    assert passes.count(50) <= passes.count(2) + 1


def test_stuck_sensor_score_is_independent_of_run_start(spark):
    hourly_rows = [
        obs(
            at(hour),
            5.0 if start_hour <= hour < start_hour + length else hour / 1000,
            location_name=f"{length} from {start_hour}",
        )
        for length in (60, 400)
        for start_hour in range(1, 169, 24)
        for hour in range(600)
    ]
    features_df = sensor_anomalies.features(make_df(spark, hourly_rows))
    scored_df = sensor_anomalies.predict(
        features_df, sensor_anomalies.fit(features_df)
    ).where("temp_c = 5")
    assert set(values(features_df.where("temp_c = 5"), "run_length")) == {60, 400}
    assert len(set(values(scored_df, "score"))) == 2


def test_small_group_interval_shrinks_toward_global_interval(spark):
    group_sizes = {"steady": 3000, "a": 3, "b": 30, "c": 90, "d": 105}
    examples = [
        forecast(at(), 10.0 if name == "steady" else 6.0, model_name=name)
        for name in group_sizes
        for _ in range(group_sizes[name])
    ]
    bands_df = intervals.fit(make_df(spark, examples).selectExpr("*", "10D AS temp_c"))
    expected = {
        None: 0,
        "steady": 0,
        **{name: 4 * group_sizes[name] / (group_sizes[name] + 30) for name in "abcd"},
    }
    assert dict(values(bands_df, "model_name", "above")) == pytest.approx(expected)


def test_sub_hourly_readings_do_not_break_stuck_sensor_run(spark):
    readings = [obs(at(hour), 5.0) for hour in range(10)] + [
        obs(at(hour + 0.5), hour / 10) for hour in range(10)
    ]
    assert (
        values(sensor_anomalies.features(make_df(spark, readings)), "run_length")
        == [1] * 10 + [10] * 10
    )


def test_skew_handling_does_not_change_next_day_examples(spark, odd_dir, settings):
    hourly_df = read_input(spark, odd_dir, "hourly_obs")
    expected = next_day.build_examples(hourly_df).toArrow()
    settings({BUSY_KEY_ROWS: "3"})
    assert_same_rows(next_day.build_examples(hourly_df).toArrow(), expected)

"""Tests that grid-based spatial searches match brute-force pairwise comparison."""

from collections import defaultdict
from statistics import fmean

import numpy as np
import pytest

from skyledger.operators import places, proximity
from skyledger.operators.graph import connected_components
from skyledger.operators.skew import BUSY_KEY_ROWS
from skyledger.queries.places import fill_days_from_neighbours
from skyledger.schemas import POINT, DOUBLE, columns
from skyledger.session import create_local_df
from tests.compare import read_input_as_pandas
from tests.odd_data import write_data_dir
from tests.rows import NAN, at, make_df, obs, site, values


def haversine_distances(a, b):
    (lat_a, lon_a), (lat_b, lon_b) = (
        np.radians(a).T[:, :, None],
        np.radians(b).T[:, None, :],
    )
    haversine = (
        np.sin((lat_a - lat_b) / 2) ** 2
        + np.cos(lat_a) * np.cos(lat_b) * np.sin((lon_a - lon_b) / 2) ** 2
    )
    return 2 * 6371 * np.arcsin(np.sqrt(np.minimum(haversine, 1)))


def make_scattered_points(seed, spread, crowd=300):
    """Generate points around the North Pole, the antimeridian and the origin, plus `crowd` points metres apart."""
    rng = np.random.default_rng(seed)
    polar_points = np.c_[90 - rng.uniform(0, spread, 60), rng.uniform(-180, 180, 60)]
    clusters = [
        centre + rng.normal(0, spread, (90, 2)) for centre in ([-40, 180], [0, 0])
    ]
    points = np.concatenate([polar_points, *clusters, rng.normal(0, 3e-5, (crowd, 2))])
    return [(lat, (lon + 180) % 360 - 180) for lat, lon in points.tolist()]


def make_points_df(spark, points):
    return create_local_df(spark, points, columns(lat=DOUBLE, lon=DOUBLE))


def test_radius_join_returns_each_pair_once_including_in_skewed_cells(spark):
    points = make_scattered_points(1, 0.2, crowd=proximity.SLICE_ROWS * 3)
    query_points = points[::7]
    pairs_df = proximity.within(
        make_points_df(spark, query_points), make_points_df(spark, points), 30
    )
    expected = [
        (*query_points[a], *points[b])
        for a, b in np.argwhere(haversine_distances(query_points, points) <= 30)
    ]
    assert values(pairs_df, *POINT, "near.lat", "near.lon") == sorted(expected)


def make_dense_cluster(seed):
    """Generate a dense cluster about 1 km wide, plus outlying points, some in range of only part of the cluster."""
    rng = np.random.default_rng(seed)
    cluster = rng.uniform(0, 0.01, (proximity.SLICE_ROWS * 3, 2)) + 0.001
    outlying_points = [
        (0.006, 0.006 + km / 111.2) for km in (9.9, 10.2, 17, 29.8, 30.1, 70)
    ]
    return [
        *map(tuple, cluster.tolist()),
        *outlying_points,
        (0.096, 0.006),
        (0.276, 0.006),
    ]


def test_dense_cluster_reduces_to_few_representative_points_with_identical_neighbours(
    spark,
):
    points = make_dense_cluster(5)
    representatives_df = proximity.with_representative_point(
        make_points_df(spark, points + points[:9]), 30
    )
    pairs = np.array(values(representatives_df, *POINT, "stand_in.lat", "stand_in.lon"))
    assert len(pairs) == len(points) + 9
    assert 10 < len(np.unique(pairs[:, 2:], axis=0)) < 20
    assert (
        (haversine_distances(pairs[:, :2], points) <= 30)
        == (haversine_distances(pairs[:, 2:], points) <= 30)
    ).all()


@pytest.mark.parametrize("busy_rows", ["100", "1000000"])
def test_neighbour_median_is_exact_in_dense_cluster(spark, settings, busy_rows):
    settings({BUSY_KEY_ROWS: busy_rows})
    points = sorted(make_dense_cluster(6))
    temps = np.random.default_rng(6).normal(10, 3, len(points)).round(2)
    neighbour_masks = (haversine_distances(points, points) <= 30) & ~np.eye(
        len(points), dtype=bool
    )
    hourly_rows = [
        obs(temp_c=temp, lat=lat, lon=lon)
        for (lat, lon), temp in zip(points, temps.tolist())
    ]
    actual = values(
        places.compare_with_neighbours(make_df(spark, hourly_rows)),
        *POINT,
        "neighbours",
        "neighbour_median",
    )
    medians = [
        np.median(temps[mask]) if mask.sum() >= 3 else None for mask in neighbour_masks
    ]
    assert actual == [
        (*point, mask.sum(), median)
        for point, mask, median in zip(points, neighbour_masks, medians)
    ]


def test_finds_nearest_site_at_every_density(spark):
    locations = make_scattered_points(2, 0.5)
    sites = [
        site(f"site {index:03}", *point)
        for index, point in enumerate(locations + locations[:20])
    ]
    sites += [site("west", 50.0, 9.9), site("east", 50.0, 10.1 + 1e-9)]
    points = [*make_scattered_points(3, 0.5), *locations[:30], (50.0, 10.0)]
    expected = []
    for point, distances_km in zip(
        points, haversine_distances(points, [(row["lat"], row["lon"]) for row in sites])
    ):
        if nearest_names := [
            sites[index]["location_name"]
            for index in np.flatnonzero(
                distances_km <= min(distances_km.min() + 1e-6, 25)
            )
        ]:
            expected.append((*point, min(nearest_names)))
    nearest_df = proximity.find_nearest_site(
        make_points_df(spark, points), make_df(spark, sites), 25
    )
    assert values(nearest_df, *POINT, "location_name") == sorted(expected)
    assert (50, 10, "east") in expected and len(expected) < len(points)


def test_cluster_points_matches_connected_components(spark):
    points = make_scattered_points(4, 0.025) + [
        (20 + step * 0.0089, 20.0) for step in range(60)
    ]
    adjacency, labels = haversine_distances(points, points) <= 1, np.argsort(
        np.lexsort(np.transpose(points)[::-1])
    )
    for _ in points:
        labels = np.where(adjacency, labels, len(points)).min(axis=1)
    expected = [
        (*point, *sorted(points)[label], (labels == label).sum())
        for point, label in zip(points, labels)
    ]
    clustered_df = places.cluster_points(
        make_points_df(spark, [*points, (NAN, 0.0), (91.0, 0.0), (None, None)])
    )
    assert values(clustered_df.drop("place_records")) == sorted(expected)


def test_connected_components_handles_long_chain_star_and_duplicate_edges(spark):
    chain_df = spark.range(2000).selectExpr("id AS a", "id + 1 AS b")
    star_df = spark.range(5000, 6000).selectExpr("id", "5000L")
    components_df = connected_components(chain_df.union(star_df).union(star_df))
    assert values(components_df.groupBy("component").count(), "count") == [1000, 2001]


def compute_expected_fill(data_dir):
    hourly_pdf = read_input_as_pandas(data_dir, "hourly_obs").dropna(
        subset="obs_ts_utc"
    )
    sites_pdf = read_input_as_pandas(data_dir, "sites").query(
        "abs(lat) <= 90 and abs(lon) <= 180"
    )
    names = sites_pdf.location_name.to_numpy()
    neighbours = {
        name: names[distances_km <= 10]
        for name, distances_km in zip(
            names, haversine_distances(*[sites_pdf[POINT].to_numpy()] * 2)
        )
    }
    observed_by_date = defaultdict(dict)
    for (name, date), mean in (
        hourly_pdf.groupby(["location_name", hourly_pdf.obs_ts_utc.dt.date])
        .temp_c.mean()
        .dropna()
        .items()
    ):
        observed_by_date[date][name] = (mean, 0)
    result = {}
    for date in hourly_pdf.obs_ts_utc.dt.date.unique():
        known = observed_by_date[date]
        for hop in range(1, len(names)):
            neighbour_temps = {
                name: [known[n][0] for n in neighbours[name] if n in known]
                for name in set(names) - set(known)
            }
            known |= {
                name: (fmean(temps), hop)
                for name, temps in neighbour_temps.items()
                if temps
            }
        result |= {(name, date): known.get(name, (None, None)) for name in names}
    return result


@pytest.fixture
def line_dir(tmp_path):
    """Write a dataset of sites 6 km apart in a line, some co-located, with first-day observations only at the ends."""
    sites = [
        site(f"{step}{suffix}", step * 0.054, 180.0)
        for step in range(7)
        for suffix in "abc"[: 1 + step % 3]
    ]
    readings = [
        ("0a", 0, 1.0),
        ("6a", 0, 7.0),
        ("2a", 1, 3.0),
        ("2b", 1, 6.0),
        ("4a", 1, 9.0),
        ("0a", 2, NAN),
    ]
    hourly_rows = [
        obs(at(days=days), temp, location_name=name) for name, days, temp in readings
    ]
    return write_data_dir(
        {"sites": [*sites, site("far"), site("lost", None)], "hourly_obs": hourly_rows},
        tmp_path,
    )


@pytest.fixture
def town_dir(tmp_path):
    """Write a dataset of clustered and outlying sites. One date has observations in the cluster, the other only outside."""
    sites = [
        site(str(index), *point) for index, point in enumerate(make_dense_cluster(7))
    ]
    cluster_obs = [
        obs(temp_c=float(index), location_name=str(index))
        for index in range(0, 700, 50)
    ]
    outlying_obs = [
        obs(at(days=1), float(offset), location_name=str(len(sites) - offset))
        for offset in (2, 6)
    ]
    return write_data_dir(
        {"sites": sites, "hourly_obs": cluster_obs + outlying_obs}, tmp_path
    )


@pytest.mark.parametrize("folder", ["line_dir", "town_dir", "odd_dir", "data_dir"])
def test_neighbour_imputation_matches_brute_force_reference(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    expected = compute_expected_fill(data_dir)
    actual = fill_days_from_neighbours(spark, data_dir).collect()
    assert len(actual) == len(expected)
    for name, date, *temp_and_hops in actual:
        assert temp_and_hops == pytest.approx(expected[name, date])

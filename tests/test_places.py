"""Jobs that look around a place: points followed close by, and the table stored by place."""

import math
import random

import pytest
from compare import rows_of_spark

from beatwise.functions.geo import EARTH_RADIUS_KM
from beatwise.operators import followed as operator
from beatwise.operators.lineage import cut_lineage
from beatwise.plans import ingest, places, repeats, spatial
from beatwise.sources import tables


def _km(a, b):
    (lat1, lon1), (lat2, lon2) = ([math.radians(v) for v in p] for p in (a, b))
    h = math.sin((lat2 - lat1) / 2) ** 2 + math.cos(lat1) * math.cos(lat2) * math.sin((lon2 - lon1) / 2) ** 2
    return 2 * EARTH_RADIUS_KM * math.asin(math.sqrt(min(1.0, h)))


def _scattered(dice, centre, km, count):
    lat, lon = centre
    for _ in range(count):
        up = math.degrees(dice.uniform(-km, km) / EARTH_RADIUS_KM)
        at = max(-90.0, min(90.0, lat + up))
        right = math.degrees(dice.uniform(-km, km) / EARTH_RADIUS_KM) / max(0.01, math.cos(math.radians(at)))
        yield round(at, 6), round(lon + right, 6)


@pytest.mark.parametrize("radius,slice_points", [(0.2, 1000), (1.5, 3), (40.0, 1000)])
def test_followed_equals_comparing_all_points(spark, monkeypatch, radius, slice_points):
    monkeypatch.setattr(operator, "SLICE_POINTS", slice_points)
    dice = random.Random(3)
    centres = [(52.0, -1.0), (0.0, 0.0), (10.0, 180.0), (-65.0, -180.0), (89.999, 20.0), (-90.0, 0.0)]
    points = sorted({
        (dice.choice("ab"), dice.randrange(4), *p) for c in centres for p in _scattered(dice, c, radius * 4, 90)})
    df = cut_lineage(spark.createDataFrame(points, "kind string, month int, latitude double, longitude double"))
    got = {tuple(r)[:4]: r["followed"] for r in operator.followed(df, "kind", "month", radius).collect()}
    expected = {
        p: any(q[0] == p[0] and q[1] == p[1] + 1 and _km(p[2:], q[2:]) <= radius for q in points) for p in points}
    assert got == expected and 0 < sum(expected.values()) < len(points)


def test_radius_must_be_sensible(spark):
    for radius in (0, -1.0, 5000.0):
        with pytest.raises(ValueError):
            operator.followed(spark.range(0), "id", "id", radius)


def test_larger_radius_never_finds_fewer_repeats(spark, sf001):
    few, more = (repeats.near_repeat_rates_job(spark, sf001, km).agg({"followed": "sum"}).first()[0] for km in (0.2, 2.0))
    assert 0 < few < more


@pytest.fixture(scope="module")
def by_place(spark, sf001):
    root = ingest.job_target(spark, "by_place")
    return root, places.crimes_stored_by_place_job(spark, sf001, 64, root).cache()


def test_parts_hold_every_crime_once_and_none_is_too_full(spark, sf001, by_place):
    merged = ingest.feeds_merged(spark, sf001)
    assert sorted(map(repr, rows_of_spark(by_place[1].drop("part")))) == sorted(map(repr, rows_of_spark(merged)))
    sizes = dict(by_place[1].groupBy("part").count().collect())
    assert set(sizes) <= set(range(64)) and max(sizes.values()) <= math.ceil(2 * sum(sizes.values()) / 64)


def test_a_search_finds_all_and_opens_little(spark, sf001, by_place):
    root, crimes = by_place
    lat, lon = spatial.first_area_centroid(tables.lsoa_areas(spark, sf001), spatial.EXAMPLE_DISTRICT_SLUG)
    for km in (2.0, 30.0):
        found = places.search_near(spark, root, lat, lon, km).select("crimeId", "districtName", "distance_km")
        expected = spatial.crimes_within_radius_job(spark, sf001, radius_km=km)
        assert sorted(rows_of_spark(found)) == sorted(rows_of_spark(expected)) != []
    sizes = dict(crimes.groupBy("part").count().collect())
    extents = spark.read.parquet(f"{root}/extents").cache()
    centroids = tables.lsoa_areas(spark, sf001).orderBy("lsoa_code").select("centroid_lat", "centroid_lon").collect()[::100]
    opened = [sum(sizes[r[0]] for r in places.parts_near(extents, *c, 2.0).collect()) for c in centroids]
    assert sum(opened) / len(opened) <= sum(sizes.values()) / 10


def test_a_crowded_point_is_spread_and_far_sides_meet(spark, scratch_dir):
    rows = [(f"c{i}", 52.5, -1.5) for i in range(600)] + [("east", 10.0, 179.999), ("west", 10.0, -179.999), ("lost", None, None)]
    crimes = spark.createDataFrame(
        [(i, "d", lat, lon, "t", "o") for i, lat, lon in rows],
        "crimeId string, districtName string, latitude double, longitude double, crimeType string, lastOutcome string")
    places.store_by_place(crimes, f"{scratch_dir}/p", 8)
    sizes = dict(places.read_by_place(spark, f"{scratch_dir}/p").groupBy("part").count().collect())
    assert sum(sizes.values()) == 603 and max(sizes.values()) <= math.ceil(2 * 603 / 8)
    near = places.search_near(spark, f"{scratch_dir}/p", 10.0, 180.0, 5.0)
    assert {r["crimeId"] for r in near.collect()} == {"east", "west"}

"""CSV line parsing, and the iterative jobs checked against brute-force versions."""

import datetime as dt
import math
import random

import numpy as np
import pytest
from rows import lines, street

from beatwise.operators.components import connected_components
from beatwise.operators.nearest import nearest_site
from beatwise.plans import clustering, graph
from beatwise.sources import csv_lines

S = "up/2024-01/2024-01-north-vale-street.csv"
O = "up/2024-01/2024-01-north-vale-outcomes.csv"
GOOD12 = 'C1,2024-01,P,P,-1.5,52.5,"On or near ""Mill"" Lane, east",X01,N 001,Burglary,Open,'


def test_line_rules(spark):
    # Made-up delivery lines covering each rule.
    df = lines(spark, [
        (S, 1, "\ufeffCrime ID,Month,x,x,x,x,x,x,x,x,x,x"),
        (S, 2, GOOD12 + "\r"),
        (S, 3, ""),
        (S, 4, 'C2,2024-01,"unterminated'),
        (S, 5, "C3,2024-01,P"),
        (S, 6, GOOD12 + ",extra"),
        (S, 7, GOOD12),
        (S, 8, "C9,2024-01,P,P,oops,52.5," + '"' + "x" * 5000 + '"' + ",X01,N,T,O,"),
        (O, 1, "header"),
        (O, 2, "C1,2024-02-03,P,P,,,,,,Done"),
    ])
    street_rows = {r["line_no"]: r.asDict() for r in csv_lines.parse_street_lines(df).collect()}
    assert set(street_rows) == {2, 7, 8}
    assert street_rows[2]["location"] == 'On or near "Mill" Lane, east'
    assert street_rows[2]["context"] is None and street_rows[2]["last_outcome"] == "Open"
    assert street_rows[8]["longitude"] is None and len(street_rows[8]["location"]) == 5000
    out = csv_lines.parse_outcome_lines(df).collect()
    assert len(out) == 1 and str(out[0]["month"]) == "2024-02-03" and out[0]["latitude"] is None
    bad = {r["line_no"]: r["reason"] for r in csv_lines.malformed_lines(df).collect()}
    assert bad == {3: "blank", 4: "open_quote", 5: "too_few_fields", 6: "too_many_fields"}


def test_only_one_carriage_return_ends_a_line(spark):
    df = lines(spark, [(S, 2, "\r"), (S, 3, "\r\r")])
    assert {r["line_no"]: r["reason"] for r in csv_lines.malformed_lines(df).collect()} == {2: "blank", 3: "too_few_fields"}


def test_nearest_site_equals_brute_force(spark):
    rnd = random.Random(5)
    sites = [(f"S{i:03d}", rnd.uniform(49, 56), rnd.uniform(-6, 2)) for i in range(60)]
    sites += [("S900", 10.0, 179.9), ("S901", 10.0, 170.0)]
    pts = [(f"P{i}", rnd.uniform(48, 57), rnd.uniform(-7, 3)) for i in range(300)]
    pts += [("far", -80.0, 100.0), ("wrap", 10.0, -179.95), ("dup", sites[0][1], sites[0][2])]
    sdf = spark.createDataFrame(sites, "lsoa_code string, centroid_lat double, centroid_lon double")
    pdf = spark.createDataFrame(pts, "crime_id string, latitude double, longitude double")
    got = {r["crime_id"]: (r["nearest_site"], r["distance_km"])
           for r in nearest_site(pdf, sdf, "crime_id", "lsoa_code").collect()}

    def hav(a, b, c, d):
        p1, p2 = math.radians(a), math.radians(c)
        h = math.sin((p2 - p1) / 2) ** 2 + math.cos(p1) * math.cos(p2) * math.sin(
            (math.radians(d) - math.radians(b)) / 2) ** 2
        return 2 * 6371.0088 * math.asin(math.sqrt(min(1.0, h)))

    for pid, la, lo in pts:
        best = min((hav(la, lo, sa, so), sid) for sid, sa, so in sites)
        assert got[pid][0] == best[1], pid
        assert abs(got[pid][1] - best[0]) < 1e-6


def test_connected_components_equal_union_find(spark):
    rnd = random.Random(3)
    n = 80
    edges = [(rnd.randrange(n), rnd.randrange(n)) for _ in range(60)] + [(i, i + 1) for i in range(40, 60)]
    parent = list(range(n))

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for a, b in edges:
        ra, rb = find(a), find(b)
        parent[max(ra, rb)] = min(ra, rb)
    comp = {}
    for v in range(n):
        comp.setdefault(find(v), []).append(v)
    expected = {v: min(members) for members in comp.values() for v in members}
    vdf = spark.createDataFrame([(v,) for v in range(n)], "id int")
    edf = spark.createDataFrame(edges, "src int, dst int")
    got = {r["id"]: r["component"] for r in connected_components(vdf, edf).collect()}
    assert got == expected


def test_hot_spot_regions_touch_diagonally(spark):
    cells = spark.createDataFrame(
        [(0, 0, 5), (1, 1, 6), (5, 5, 9), (5, 7, 5), (6, 6, 7), (20, 20, 5)],
        "cell_y bigint, cell_x bigint, crimes bigint")
    got = {(r["cell_y"], r["cell_x"]): (r["region_y"], r["region_x"])
           for r in graph.hot_spot_regions(cells).collect()}
    assert got == {(0, 0): (0, 0), (1, 1): (0, 0), (5, 5): (5, 5), (5, 7): (5, 5), (6, 6): (5, 5),
                   (20, 20): (20, 20)}


def test_district_links_star_edges(spark):
    # Made-up ids filed under several districts.
    s = street(spark, [
        {"crime_id": "A", "source_file": "2021-05/2021-05-a-street.csv"},
        {"crime_id": "A", "source_file": "2021-05/2021-05-b-street.csv"},
        {"crime_id": "B", "source_file": "2021-05/2021-05-b-street.csv"},
        {"crime_id": "B", "source_file": "2021-05/2021-05-c-street.csv"},
        {"crime_id": "D", "source_file": "2021-05/2021-05-d-street.csv"},
        {"crime_id": None, "source_file": "2021-05/2021-05-d-street.csv"},
        {"crime_id": None, "source_file": "2021-05/2021-05-e-street.csv"},
    ])
    v, e = graph.district_links(s)
    comps = {r["id"]: r["component"] for r in connected_components(v, e).collect()}
    assert comps == {"a": "a", "b": "a", "c": "a", "d": "d"}


def test_lloyd_kmeans_equals_numpy(spark):
    rng = np.random.default_rng(11)
    centres = np.array([[0.0, 0.0], [5.0, 5.0], [0.0, 5.0]])
    pts = np.vstack([c + rng.normal(0, 1.2, size=(60, 2)) for c in centres])
    start = [(0.5, 4.0), (4.0, 4.0), (1.0, 1.0)]
    df = spark.createDataFrame([(float(a), float(b)) for a, b in pts], "lat double, lon double")
    got = sorted((r["cluster"], r["center_lat"], r["center_lon"], r["crimes"])
                 for r in clustering.lloyd_kmeans(df, start).collect())
    c = np.array(start)
    prev = None
    for _ in range(100):
        d = ((pts[:, None, :] - c[None, :, :]) ** 2).sum(axis=2)
        a = d.argmin(axis=1)
        c = np.array([pts[a == k].mean(axis=0) if (a == k).any() else c[k] for k in range(len(c))])
        if prev is not None and (a == prev).all():
            break
        prev = a
    for k, (cl, la, lo, n) in enumerate(got):
        assert cl == k and n == int((a == k).sum())
        assert abs(la - c[k][0]) < 1e-9 and abs(lo - c[k][1]) < 1e-9


def test_reports_plans_stay_in_the_jvm(spark, sf001):
    from beatwise.plans import reports

    for df in (reports.crimes_in_district_job(spark, sf001), reports.top_crimes_for_each_district_job(spark, sf001)):
        plan = df._jdf.queryExecution().executedPlan().toString()
        assert "PythonUDF" not in plan and "ArrowEvalPython" not in plan and "BatchEvalPython" not in plan
    merged_plan = reports.crimes_in_district_job(spark, sf001)
    merged_plan.collect()
    final = merged_plan._jdf.queryExecution().executedPlan().toString().split("== Initial Plan ==")[0]
    # One scan of each feed: no second pass over either feed.
    assert final.count("FileScan parquet") == 2



def test_nearest_site_looks_across_the_180_degree_meridian(spark):
    points = spark.createDataFrame([("east", 10.0, 179.99), ("west", 10.0, -179.99)], "id string, latitude double, longitude double")
    sites = spark.createDataFrame([("a", 10.0, -179.98), ("b", 10.0, 179.95)], "site string, centroid_lat double, centroid_lon double")
    got = {r["id"]: r["nearest_site"] for r in nearest_site(points, sites, "id", "site").collect()}
    assert got == {"east": "a", "west": "a"}


def test_hot_spot_kmeans_starts_at_the_first_areas_and_takes_one_district(spark):
    areas = spark.createDataFrame(
        [("X2", "north-vale", 10.0, 10.0), ("X1", "north-vale", 0.0, 0.0), ("X3", "north-vale", 5.0, 5.0), ("X0", "other", 7.0, 7.0)],
        "lsoa_code string, district_slug string, centroid_lat double, centroid_lon double")
    crimes = spark.createDataFrame(
        [("north vale", 0.0, 1.0), ("north vale", 0.0, 3.0), ("north vale", 9.0, 9.0), ("north vale", None, 1.0), ("other", 0.0, 0.0)],
        "districtName string, latitude double, longitude double")
    got = [tuple(r) for r in clustering.hot_spot_kmeans(crimes, areas, "north vale", k=2).orderBy("cluster").collect()]
    assert got == [(0, 0.0, 2.0, 2), (1, 9.0, 9.0, 1)]
    with pytest.raises(ValueError):
        clustering.hot_spot_kmeans(crimes, areas, "north vale", k=4)


def test_districts_with_the_same_crime_mix_share_a_cluster(spark):
    mixes = {"a": (9, 1), "b": (90, 10), "c": (1, 9), "d": (10, 90)}
    rows = [(d, t) for d, (x, y) in mixes.items() for t, n in (("Burglary", x), (None, y)) for _ in range(n)]
    merged = spark.createDataFrame(rows, "districtName string, crimeType string")
    got = {r["districtName"]: r["cluster"] for r in clustering.district_mix_clusters(merged, k=2).collect()}
    assert set(got) == set(mixes) and got["a"] == got["b"] != got["c"] == got["d"]


def test_probable_duplicates_list_every_pair_of_a_large_group(spark):
    from beatwise.plans.history import probable_duplicate_pairs

    rows = [(f"c{i:02d}", "d", "2021-05", "Burglary", "X1", 1.0, 2.0) for i in range(40)] + [
        ("alone", "d", "2021-05", "Burglary", "X1", 1.0, 3.0), ("none", "d", None, "Burglary", "X1", 1.0, 2.0)]
    df = spark.createDataFrame(rows, "crime_id string, districtName string, month string, crime_type string, "
                                     "lsoa_code string, latitude double, longitude double")
    got = [tuple(r) for r in probable_duplicate_pairs(df).collect()]
    assert sorted(got) == [(f"c{i:02d}", f"c{j:02d}") for i in range(40) for j in range(i + 1, 40)]


def test_rows_a_microsecond_apart_are_no_exact_repeats(spark):
    from beatwise.plans.quality import repeated_crime_ids

    at = dt.datetime(2021, 7, 1, tzinfo=dt.timezone.utc)
    times = [at, at, at + dt.timedelta(microseconds=1)]
    got = repeated_crime_ids(street(spark, [{"crime_id": "a", "received_at": t} for t in times])).first()
    assert (got["rows"], got["exact_repeats"]) == (3, 1)

"""Edit-distance matching and geocoding against brute force."""

from __future__ import annotations

import math
import random

from pyspark.sql import functions as F
from recordflow.operators import places as place_operators
from recordflow.operators.places import build_gazetteer, nearest_points, resolve_location
from recordflow.plans import places
from recordflow.runtime import read_table

from tests.brute import haversine_km, nearest


def test_nearest_match_equals_brute_force(spark, odd):
    got = {r["value"]: (r["match"], r["distance"], r["n"]) for r in places.nearest_match(spark, odd).collect()}
    g = places.gazetteer(spark, odd).collect()
    ranks = {}
    for r in g:
        ranks[r["colonia"]] = min(ranks.get(r["colonia"], r["ordinal"]), r["ordinal"])
    catalog = [(o, n) for n, o in ranks.items()]
    for value, (match, dist, _) in got.items():
        assert (match, dist) == nearest(value, catalog), value


def test_forward_geocode_equals_brute_force(spark, odd):
    from recordflow.functions.text import fold_name
    g = places.gazetteer(spark, odd).collect()
    boroughs = {}
    for r in g:
        boroughs[r["alcaldia"]] = min(boroughs.get(r["alcaldia"], r["ordinal"]), r["ordinal"])
    req = read_table(spark, odd, "lookup_requests").where(F.col("alcaldia").isNotNull() & F.col("colonia").isNotNull())
    folded = {r["request_id"]: (r["a"], r["c"]) for r in
              req.select("request_id", fold_name("alcaldia").alias("a"), fold_name("colonia").alias("c")).collect()}
    got = {r["request_id"]: r for r in places.forward_geocode(spark, odd).collect()}
    assert set(got) == set(folded)
    for rid, (a, c) in folded.items():
        b, _ = nearest(a, [(o, n) for n, o in boroughs.items()])
        entries = [(r["ordinal"], r["colonia"]) for r in g if r["alcaldia"] == b]
        name, dist = nearest(c, entries)
        row = got[rid]
        assert row["colonia_distance"] == dist, rid
        assert row["found"] == (dist is not None and dist <= 3), rid
        if row["found"]:
            assert (row["alcaldia"], row["colonia"]) == (b, name)


def test_grid_search_equals_brute_force(spark, odd):
    g = build_gazetteer(read_table(spark, odd, "incident_points"))
    pts = g.collect()
    req = read_table(spark, odd, "lookup_requests").select("request_id", "latitud", "longitud")
    # Made-up far points: another continent, the antimeridian and a pole.
    extra = spark.createDataFrame([(1, 48.85, 2.35), (2, -33.9, 179.9), (3, 89.99, -99.0)],
                                  "request_id bigint, latitud double, longitud double")
    got = {r["request_id"]: (r["ordinal"], r["distance_km"]) for r in nearest_points(req.unionByName(extra), g).collect()}
    want_rows = req.where(F.col("latitud").isNotNull() & F.col("longitud").isNotNull()).collect() + extra.collect()
    assert set(got) == {r["request_id"] for r in want_rows}
    for r in want_rows:
        d, o = min((haversine_km(r["latitud"], r["longitud"], p["latitud"], p["longitud"]), p["ordinal"]) for p in pts)
        assert got[r["request_id"]][0] == o
        assert abs(got[r["request_id"]][1] - d) < 1e-6


def test_resolve_location_statuses(spark, small):
    rows = {r["request_id"]: r for r in places.resolve_location(spark, small).collect()}
    req = {r["request_id"]: r for r in read_table(spark, small, "lookup_requests").collect()}
    assert set(rows) == set(req)
    for rid, r in rows.items():
        q = req[rid]
        if (q["alcaldia"] is None) != (q["colonia"] is None):
            assert r["status"] == "address_not_found"
        elif q["alcaldia"] is None:
            assert r["status"] in ("found_by_point", "coordinates_not_found")
            if r["status"] == "found_by_point":
                assert (r["latitud"], r["longitud"]) == (q["latitud"], q["longitud"])
        else:
            assert r["status"] in ("found_by_name", "address_not_found")
        if r["status"].endswith("not_found"):
            assert r["colonia"] is None and r["latitud"] is None


def test_postal_matching_and_catalogs_equal_brute_force(spark, medium):
    from collections import defaultdict

    from recordflow.functions.text import fold_name
    g = places.gazetteer(spark, medium).collect()
    col_rank, alc_rank = {}, {}
    for r in g:
        col_rank[r["colonia"]] = min(col_rank.get(r["colonia"], r["ordinal"]), r["ordinal"])
        alc_rank[r["alcaldia"]] = min(alc_rank.get(r["alcaldia"], r["ordinal"]), r["ordinal"])
    parsed = places.parse_postal_directory(spark, medium)
    rows = parsed.select("line_no", fold_name("colonia").alias("c"), fold_name("alcaldia").alias("a")).collect()
    want = {}
    for r in rows:
        cm = nearest(r["c"], [(o, n) for n, o in col_rank.items()]) if r["c"] is not None else (None, None)
        am = nearest(r["a"], [(o, n) for n, o in alc_rank.items()]) if r["a"] is not None else (None, None)
        want[r["line_no"]] = (r["c"], r["a"], cm[0], am[0], cm[1], am[1])
    got = {r["line_no"]: (r["colonia"], r["alcaldia"], r["colonia_normalizado"], r["alcaldia_normalizado"],
                          r["colonia_distance"], r["alcaldia_distance"])
           for r in places.match_postal_to_gazetteer(spark, medium).collect()}
    assert got == want

    spellings = defaultdict(set)
    for c, a, cn, an, _, _ in want.values():
        if a is not None and an is not None:
            spellings[an].add(a)
    catalog = {r["alcaldia_normalizado"]: (r["ordinal"], r["n_spellings"])
               for r in places.borough_catalog(spark, medium).collect()}
    order = sorted(spellings, key=lambda n: (-len(spellings[n]), n))
    assert catalog == {n: (i + 1, len(spellings[n])) for i, n in enumerate(order)}

    variants = {(r["kind"], r["canonical"]): (r["n_variants"], r["n_rows"])
                for r in places.variant_counts(spark, medium).collect()}
    n_rows = defaultdict(int)
    for c, a, cn, an, _, _ in want.values():
        if a is not None and an is not None:
            n_rows[an] += 1
    assert {k[1]: v for k, v in variants.items() if k[0] == "alcaldia"} == \
           {n: (len(spellings[n]), n_rows[n]) for n in spellings}

    codes = places.attach_postal_codes(spark, medium).collect()
    places_with_codes = {(r["colonia"], r["alcaldia"]) for r in codes if r["line_no"] is not None}
    matched = {(cn, an) for _, _, cn, an, _, _ in want.values()}
    assert places_with_codes == {(r["colonia"], r["alcaldia"]) for r in g} & matched
    assert len({(r["colonia"], r["alcaldia"]) for r in codes}) == len(g)


def test_request_answer_quality_counts_every_request(spark, small):
    from collections import Counter

    from recordflow.plans import requests
    status = {r["request_id"]: r["status"] for r in places.resolve_location(spark, small).collect()}
    months = {r["request_id"]: r["requested_at"].date().replace(day=1)
              for r in read_table(spark, small, "lookup_requests").collect()}
    want = Counter((months[i], s) for i, s in status.items())
    rows = requests.request_answer_quality(spark, small).collect()
    assert {(r["month"], r["status"]): r["n"] for r in rows} == dict(want)
    per_month = Counter()
    for r in rows:
        per_month[r["month"]] += r["share"]
    assert all(abs(v - 1.0) < 1e-9 for v in per_month.values())


def test_points_at_every_distance_find_their_nearest(spark):
    rng = random.Random(3)
    points = [(i, 19.4 + rng.gauss(0, 0.1), -99.1 + rng.gauss(0, 0.1)) for i in range(200)] + [(200, 48.85, 2.35)]
    # Made-up requests from within a grid cell to the other side of the globe.
    asked = [(i, max(-90.0, min(90.0, 19.4 + rng.choice([-1, 1]) * 10 ** rng.uniform(-3, 2))), -99.1 + rng.choice([-1, 1]) * 10 ** rng.uniform(-3, 2.2)) for i in range(300)]
    found = {r["request_id"]: r["ordinal"] for r in nearest_points(
        spark.createDataFrame(asked, "request_id int, latitud double, longitud double"),
        spark.createDataFrame(points, "ordinal bigint, latitud double, longitud double")).collect()}

    def chord(a, b):
        x, y = ([math.cos(math.radians(p[1])) * math.cos(math.radians(p[2])), math.cos(math.radians(p[1])) * math.sin(math.radians(p[2])), math.sin(math.radians(p[1]))] for p in (a, b))
        return math.dist(x, y)

    for request in asked:
        best = min(points, key=lambda p: chord(p, request))
        assert found[request[0]] == best[0] or abs(chord(points[found[request[0]]], request) - chord(best, request)) < 1e-9


def test_a_request_stays_one_row_among_many_near_points(spark):
    points = spark.range(500).selectExpr("id as ordinal", "19.4 + id / 1e5 as glat", "-99.1 as glon")
    asked = spark.createDataFrame([(1, 19.4012, -99.1), (2, 19.4, -99.1), (3, 50.0, 10.0)], "request_id long, rlat double, rlon double")
    found = place_operators._best_in_block(asked, points, 0.02)
    plan = found._jdf.queryExecution().executedPlan().toString()
    assert "Aggregate" not in plan and "Generate" not in plan
    assert {r["request_id"]: r["b"] and r["b"]["ordinal"] for r in found.collect()} == {1: 120, 2: 0, 3: None}

"""Scoring and drift of new drops, enriched tickets and chat drop-off against plain Python."""

from __future__ import annotations

import tempfile
from collections import defaultdict

from pyspark.sql import functions as F

from recordflow.config import MODEL_INPUTS
from recordflow.functions.text import fold_name
from recordflow.operators.learning import score
from recordflow.operators.tickets import clean_tickets
from recordflow.plans import drops, places
from recordflow.plans.learning import category_model
from recordflow.plans.tickets import current_rows, impute_ticket_modes
from recordflow.runtime import materialise, path_exists, read_table, released_tables

from tests.brute import haversine_km


def test_enriched_tickets_keep_every_ticket_and_only_plausible_points(spark, small):
    tickets = {r["id_infraccion"]: r for r in current_rows(spark, small).withColumn("fa", fold_name("alcaldia"))
               .withColumn("fc", fold_name("colonia")).collect()}
    known = {(r["alcaldia"], r["colonia"]): (r["latitud"], r["longitud"]) for r in places.gazetteer(spark, small).collect()}
    codes = defaultdict(set)
    for r in places.attach_postal_codes(spark, small).where("codigo_postal is not null").collect():
        codes[r["alcaldia"], r["colonia"]].add(r["codigo_postal"])
    got = places.enrich_tickets(spark, small).collect()
    assert sorted(r["id_infraccion"] for r in got) == sorted(tickets)
    for r in got:
        t, place = tickets[r["id_infraccion"]], (r["alcaldia"], r["colonia"])
        if (t["fa"], t["fc"]) in known:
            assert place == (t["fa"], t["fc"])
        own, point = (t["latitud"], t["longitud"]), known.get(place)
        fine = None not in own and own != (0.0, 0.0) and abs(own[0]) <= 90 and abs(own[1]) <= 180
        fine = fine and (point is None or haversine_km(*own, *point) <= 2.0)
        want = (*own, "ticket") if fine else (*point, "place") if point else (None, None, None)
        assert (r["latitud"], r["longitud"], r["point_source"]) == want
        assert r["codigos_postales"] == sorted(codes[place])


def test_released_tables_leave_nothing_behind(spark):
    outside = materialise(spark.range(3))
    with released_tables(spark):
        inside = materialise(spark.range(3))
        assert inside.count() == 3
    assert not path_exists(spark, inside.inputFiles()[0])
    assert outside.count() == 3


def test_incidents_without_an_id_still_count_their_victims(spark, small):
    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    incidents = read_table(spark, small, "incident_points")
    incidents.withColumn("incident_id", F.when(F.col("incident_id") % 2 == 0, F.col("incident_id"))).write.parquet(f"{folder}/incident_points.parquet")
    read_table(spark, small, "violations").write.parquet(f"{folder}/violations.parquet")
    sums = lambda where: places.area_tickets_and_incidents(spark, where).agg(F.sum("n_victims"), F.sum("n_incidents")).first()
    assert sums(folder)[0] == sums(small)[0] and sums(folder)[1] < sums(small)[1]

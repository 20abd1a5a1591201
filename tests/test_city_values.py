"""Report values of the small invented city, worked out by hand."""

import datetime as dt
import re
import statistics

import pytest
from pyspark.sql import types as T

from zonescore.plans import queries as q
from zonescore.plans.flows import trips_by_origin_cell
from zonescore.plans.validation import validation_report
from zonescore.sources.sinks import published_paths
from zonescore.sources.tables import SCHEMAS

from .city import write_city

SCORES = {"CENTRO": 80.60, "SAVASSI": 57.56, "FLORESTA": 35.33, "SAO JUDAS TADEU": 27.69}


@pytest.fixture(scope="module")
def city(spark, tmp_path_factory):
    return write_city(spark, str(tmp_path_factory.mktemp("values")))


def rows(df, *columns):
    return sorted((tuple(r) for r in (df.select(*columns) if columns else df).collect()), key=repr)


def test_names(spark, city):
    assert rows(q.name_match_statistics(spark, city)) == [
        ("firms", 3, 0, 0, 1, 1, 8), ("parks", 2, 0, 1, 0, 1, 4), ("sports", 2, 1, 0, 0, 0, 4)]
    assert rows(q.exclusion_summary(spark, city)) == [
        ("accessibility", "accidents", "low_score", 1), ("accessibility", "stops", "low_score", 1),
        ("flows", "od", "low_score", 1), ("urban_quality", "parks", "low_score", 1)]


def test_headline_figures(spark, city):
    assert rows(q.business_kpis(spark, city)) == [(7, 3, 4, pytest.approx(7 / 3), 2.0)]
    assert rows(q.infrastructure_kpis(spark, city)) == [(4, 350.0, 3, 3, 3, 4, 3, 0.75)]
    assert rows(q.metric_leaders(spark, city)) == [
        ("accidents", "CENTRO", 2.0), ("boardings", "SAVASSI", 200.0), ("businesses", "CENTRO", 4.0),
        ("score", "CENTRO", 80.6), ("stops", "CENTRO", 2.0)]
    assert rows(q.accident_coverage(spark, city)) == [(6, 1, pytest.approx(1 / 6), 5, 1, 0.2, 3)]
    assert rows(q.top_zones_by_businesses(spark, city), "position", "zone", "businesses", "sector_count") == [
        (1, "CENTRO", 4, 3), (2, "SAVASSI", 2, 2), (3, "SAO JUDAS TADEU", 1, 1)]


def test_statistics_of_the_scores(spark, city):
    scores = {r.zone: r for r in q.zone_scores(spark, city).collect()}
    assert {z: r.score for z, r in scores.items()} == SCORES
    found = {r[0]: tuple(r)[1:] for r in q.score_summary_statistics(spark, city).collect()}
    values = list(SCORES.values())
    assert found["score"] == pytest.approx((4, min(values), max(values), statistics.mean(values), statistics.stdev(values)))
    both = [[r[c] for r in scores.values()] for c in ("economy_score", "quality_score")]
    pairs = {(r[0], r[1]): r[2] for r in q.score_correlation(spark, city).collect()}
    assert pairs["economy_score", "quality_score"] == pytest.approx(statistics.correlation(*both))


def test_zone_reports(spark, city):
    assert rows(q.zone_profile(spark, city)) == [("CENTRO", "Centro", 1, 4, 80.6, 4, 2, 1, 4, 1.0, 0.743, 0.583)]
    assert [(r.ranking, r.display, r.score) for r in q.score_report_table(spark, city).collect()] == [
        (1, "Centro", 80.6), (2, "Savassi", 57.56), (3, "Floresta", 35.33), (4, "Sao Judas Tadeu", 27.69)]
    assert rows(q.economy_vs_access(spark, city), "label", "size") == [
        ("Centro", 80.6), ("Floresta", 35.33), ("Sao Judas Tadeu", 27.69), ("Savassi", 57.56)]
    assert rows(q.stops_vs_boardings(spark, city)) == [
        ("Centro", 2.0, 150.0, 2.0), ("Sao Judas Tadeu", 1.0, 0.0, 0.0), ("Savassi", 1.0, 200.0, 1.0)]


def test_map_layers(spark, city):
    assert rows(q.score_choropleth(spark, city), "zone_id", "name", "score", "ranking") == [
        (1, "Centro", 80.6, 1), (2, "Savassi", 57.56, 2), (3, "São Judas", None, None), (4, "Sexta", None, None)]
    assert rows(q.stop_point_layer(spark, city), "stop_id", "label") == [
        ("1", "CENTRO: 150.00"), ("1", "CENTRO: 150.00"), ("2", "SAVASSI: 200.00"), ("3", "SAO JUDAS TADEU: 0.00")]


def test_coverage(spark, city):
    assert rows(q.zones_in_all_sources(spark, city)) == [("CENTRO",), ("SAVASSI",)]
    assert rows(q.scored_zones_without_dimension(spark, city)) == rows(q.zones_one_side_only(spark, city)) == []
    profile = {(r.table, r.column): (r.rows, r.nulls, r.null_share) for r in q.raw_column_profile(spark, city).collect()}
    assert profile["bus_stops", "geometry_wkt"] == (8, 1, 0.125)
    found = {(r.table, r.name): r.status for r in q.expected_zone_check(spark, city, ["são judas tadeu", "Lourdes"]).collect()}
    assert found["economy", "SAO JUDAS TADEU"] == "ok" and found["flows", "SAO JUDAS TADEU"] == "warn"
    assert found["scores", "LOURDES"] == "warn"


def test_each_check_finds_a_bad_table(spark):
    tables = {
        "economy": spark.createDataFrame([("A", -1), ("A", 2)], "zone string, businesses int"),
        "accessibility": spark.createDataFrame([("A", 1, 5), (None, 2, 5)], "zone string, stops int, accidents int"),
        "urban_quality": spark.createDataFrame([], "zone string"),
        "scores": spark.createDataFrame([("A", 101.0, 1), ("B", 5.0, 2)], "zone string, score double, accidents int")}
    found = {(r.table, r.check, r.subject): (r.status, r.observed) for r in validation_report(spark, tables).collect()}
    assert found["economy", "non_negative", "businesses"] == ("warn", "1")
    assert found["economy", "unique_key", "zone"] == ("warn", "1")
    assert found["accessibility", "not_constant", "accidents"] == ("error", "1")
    assert found["accessibility", "null_share", "zone"] == ("warn", "0.5")
    assert found["urban_quality", "rows", ""] == ("warn", "0")
    assert found["flows", "readable", ""] == ("error", "missing")
    assert found["scores", "score_range", "score"] == ("error", "1")
    assert {t: found[t, "verdict", ""][0] for t in (*tables, "flows")} == {
        "economy": "warn", "accessibility": "error", "urban_quality": "warn", "scores": "error", "flows": "error"}


def test_jobs_replace_their_own_published_table(spark, city):
    output = q.run_for(spark, city).output
    q.forget(spark)
    q.economy_by_zone(spark, city)
    first = published_paths(spark, output)
    q.forget(spark)
    q.accessibility_by_zone(spark, city)
    q.exclusion_audit(spark, city)
    later = published_paths(spark, output)
    assert later["economy"] == first["economy"] and later["accessibility"] != first.get("accessibility")
    assert rows(spark.read.parquet(later["economy"]), "zone", "businesses") == [
        ("CENTRO", 4), ("SAO JUDAS TADEU", 1), ("SAVASSI", 2)]
    assert rows(spark.read.parquet(later["accessibility_rejects"]), "source", "name") == [("accidents", "SEXTA"), ("stops", "SEXTA")]
    assert rows(spark.read.parquet(later["geometry_report"])) == [(0, 0)]
    assert spark.read.option("header", True).csv(later["exclusions"]).count() == 4


def test_geometries_do_not_travel_with_pairs_of_cells(spark):
    trips = spark.createDataFrame([("a", "b", "P2", None, None), ("a", "b", "P1", None, None), ("a", None, None, None, None),
                                   (None, "b", "P3", None, None), ("c", "b", None, None, None)], SCHEMAS["od_trips"])
    cells = trips_by_origin_cell(None, trips)
    assert rows(cells) == sorted([("a", 3, 1, "P1"), (None, 1, 1, "P3")], key=repr)
    plan = cells._jdf.queryExecution().executedPlan().toString()
    assert not re.search(r"hashpartitioning\([^)]*dest_cell#[^)]*origin_geometry#", plan)


def test_trips_are_combined_before_anything_is_sorted(spark):
    trips = spark.createDataFrame([("a", "b", "P2", None, None), ("a", "b", "P2", None, None), ("a", "c", "", None, None),
                                   (None, None, "P3", None, None), (None, None, None, None, None), ("d", "a", None, None, None)],
                                  SCHEMAS["od_trips"])
    cells = trips_by_origin_cell(None, trips)
    plan = cells._jdf.queryExecution().executedPlan().toString()
    assert set(re.findall(r"\bSort \[.*\n\W*(\w+)", plan)) == {"Exchange", "HashAggregate"}
    assert rows(cells) == sorted([("a", 3, 2, ""), (None, 2, 0, "P3")], key=repr)
    assert rows(trips_by_origin_cell(None, trips.limit(0))) == []

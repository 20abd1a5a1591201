"""Reports over the small invented city, with answers worked out by hand."""

import datetime as dt
import math
import random

import pytest
from zonescore.plans import queries as q
from zonescore.plans.context import ZoneRun
from zonescore.plans.economy import firm_survival
from zonescore.plans.jobs import dimension
from zonescore.plans.monthly import count_new_trips
from zonescore.plans.scores import nearest_profiles, sector_opportunities
from zonescore.plans.validation import stored_tables_check
from zonescore.sources.tables import SCHEMAS, SOURCES, read_source

from .city import write_city


@pytest.fixture(scope="module")
def city(spark, tmp_path_factory):
    return write_city(spark, str(tmp_path_factory.mktemp("reports")))


def rows(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


def test_trips_between_zones(spark, city):
    assert rows(q.trips_between_zones(spark, city)) == [
        ("CENTRO", "CENTRO", 2, 0.5), ("CENTRO", "SAVASSI", 2, 0.5), ("SAVASSI", "CENTRO", 2, 1.0)]


def test_monthly_trips(spark, city):
    month = dt.date(2025, 2, 1)
    assert rows(q.monthly_trips_by_zone(spark, city)) == [(month, "CENTRO", 4), (month, "SAVASSI", 2)]


def test_late_trips_count_once_in_their_month(spark, tmp_path):
    """A second start counts only the new file."""
    trips, folder = str(tmp_path / "trips"), str(tmp_path / "counts")

    def arrive(*boarded):
        spark.createDataFrame([("a", "b", None, None, t) for t in boarded], SCHEMAS["od_trips"]).coalesce(1).write.mode(
            "append").parquet(trips)
        counts = count_new_trips(ZoneRun(spark, None), trips, folder)
        return rows(counts.groupBy("month").sum("n"))

    march, april = dt.datetime(2025, 3, 31, 23, 59), dt.datetime(2025, 4, 1)
    assert arrive(march, april) == [(dt.date(2025, 3, 1), 1), (dt.date(2025, 4, 1), 1)]
    assert arrive(march) == [(dt.date(2025, 3, 1), 2), (dt.date(2025, 4, 1), 1)]


def test_monthly_trips_are_kept_and_added_to(spark, tmp_path):
    def arrive(name, n):
        made = dt.datetime(2025, 2, 1)
        spark.createDataFrame([("a", "b", "POLYGON ((610100 7790100, 610400 7790100, 610100 7790400, 610100 7790100))", None,
                                made)] * n, SCHEMAS["od_trips"]).coalesce(1).write.mode(name).parquet(f"{city}/od_trips.parquet")
        return rows(q.monthly_trips_by_zone(spark, city))

    city = write_city(spark, str(tmp_path))
    month = dt.date(2025, 2, 1)
    assert rows(q.monthly_trips_by_zone(spark, city)) == [(month, "CENTRO", 4), (month, "SAVASSI", 2)]
    assert arrive("append", 3) == [(month, "CENTRO", 7), (month, "SAVASSI", 2)]
    assert arrive("overwrite", 2) == [(month, "CENTRO", 2)]


def test_rejected_rows(spark, city):
    assert rows(q.rejected_source_rows(spark, city)) == sorted([
        ("bus_stops", "5", "outside"), ("bus_stops", "6", "outside"), ("bus_stops", "7", "bad_geometry"),
        ("firms", "9", "no_name"), ("municipal_parks", "4", "unknown_zone"), ("od_trips", "e", "no_geometry"),
        ("stop_boardings", "3", "bad_quantity"), ("stop_boardings", "99", "unknown_stop"),
        ("traffic_accidents", "A5", "outside"), ("traffic_accidents", "A6", "no_coordinates")], key=repr)


def test_firm_survival(spark):
    firms = [(1, "Centro", " baixada ", "03/04/2020"), (1, "Centro", " baixada ", "03/04/2020"),
             (2, "centro", "ATIVA", "05/04/2020"), (3, "Centro", None, "31/02/2020"), (4, None, "ATIVA", "05/04/2020")]
    df = spark.createDataFrame([(i, None, z, z, None, "N", s, d) for i, z, s, d in firms], SCHEMAS["firms"])
    assert rows(firm_survival(ZoneRun(spark, None, sources={"firms": df}))) == [("CENTRO", 2020, 2, 1, 0.5)]


def test_scores_without_a_dimension(spark, city):
    got = {(r.absent, r.zone): r for r in q.scores_without_dimension(spark, city).collect()}
    assert len(got) == 12
    centre = got["economy", "CENTRO"]
    assert (centre.economy_score, centre.ranking) == (0.0, 2)
    assert centre.score == pytest.approx(0.35 * 74.331 + 0.25 * 58.33, abs=0.006)
    assert got["accessibility", "CENTRO"].access_score == pytest.approx(30.0)  # the trip bonus alone
    assert got["urban_quality", "CENTRO"].score == pytest.approx(0.4 * 100 + 0.35 * 74.331, abs=0.006)


def test_a_missing_source_is_a_missing_dimension(spark, city):
    trips_absent = ZoneRun(spark, None, sources={s: read_source(spark, city, s) for s in SOURCES if s != "od_trips"})
    assert rows(q._scores(trips_absent)) == rows(q.zone_scores_without_flows(spark, city))


def test_economy_needs_only_the_register(spark, city):
    run = ZoneRun(spark, None, sources={"firms": read_source(spark, city, "firms")})
    assert rows(dimension(run, "economy")) == rows(q.economy_by_zone(spark, city))


def every_pair(points, others, k=5):
    """The k nearest others of each point, by comparing all."""
    found = []
    for zone, p in points.items():
        near = sorted((round(math.dist(p, o), 6), other) for other, o in others.items() if other != zone)[:k]
        found += [(zone, n, other, distance) for n, (distance, other) in enumerate(near, 1)]
    return sorted(found, key=repr)


def test_similar_zones_against_every_pair(spark):
    rng = random.Random(6)
    points = {f"Z{i:03}": (i * 7 % 10 * 1.0, i * 3 % 4 * 1.0, 5.0) for i in range(60)}  # many at one place
    points |= {f"Y{i:03}": tuple(rng.uniform(0, 100) for _ in range(3)) for i in range(150)}
    df = spark.createDataFrame([(z, *p) for z, p in points.items()] + [("GAP", None, 1.0, 1.0)],
                               "zone string, economy_score double, access_score double, quality_score double")
    assert rows(nearest_profiles(df, 5)) == every_pair(points, points)
    two = {z: points[z] for z in ("Z000", "Z001")}
    assert rows(nearest_profiles(df.where("zone in ('Z000', 'Z001')"), 5)) == every_pair(two, two)
    assert rows(nearest_profiles(df.where("false"), 5)) == []


def test_sector_opportunities(spark):
    """B and C are the peers of A; D has no businesses, so B is the only peer of C."""
    scores = spark.createDataFrame([(z, 1.0, 1.0, float(n)) for n, z in enumerate("ABCD")],
                                   "zone string, economy_score double, access_score double, quality_score double")
    counts = spark.createDataFrame([("A", "47", 10), ("B", "47", 1), ("B", "56", 1), ("C", "", 3), ("C", "56", 1)],
                                   "zone string, sector string, n long")
    found = sector_opportunities(scores, counts, k=2)
    assert found.columns == ["zone", "sector", "sector_name", "businesses", "expected", "gap"]
    assert rows(found.select("zone", "sector", "businesses", "expected", "gap")) == [
        ("A", "56", 0, 3.75, 3.75), ("C", "47", 0, 2.0, 2.0), ("C", "56", 1, 2.0, 1.0)]
    assert rows(sector_opportunities(scores, counts, k=2, smallest_gap=2.5).select("zone", "sector")) == [("A", "56")]


def test_reports_without_a_dimension(spark, city):
    found = {}
    for r in q.reports_without_dimension(spark, city).collect():
        found.setdefault((r.absent, r.report, r.item), []).append((r.zone, r.value))
    leaders = {absent: {item for a, report, item in found if (a, report) == (absent, "leaders")}
               for absent in ("economy", "accessibility", "urban_quality")}
    assert leaders == {"economy": {"stops", "boardings", "accidents", "score"}, "accessibility": {"businesses", "score"},
                       "urban_quality": {"businesses", "stops", "boardings", "accidents", "score"}}
    assert found["economy", "leaders", "boardings"] == [("SAVASSI", 200.0)]
    assert found["urban_quality", "no_dimension", ""] == [("FLORESTA", None)]
    assert ("economy", "no_dimension", "") not in found
    three = [("CENTRO", None), ("SAO JUDAS TADEU", None), ("SAVASSI", None)]
    assert sorted(found["economy", "one_side", "accessibility_only"]) == three
    assert sorted(found["accessibility", "one_side", "economy_only"]) == three


def test_reports_answer_when_a_source_is_absent(spark, tmp_path):
    city = write_city(spark, str(tmp_path))
    (tmp_path / "bus_stops.parquet").rename(tmp_path / "elsewhere")
    assert [r.metric for r in q.metric_leaders(spark, city).collect()] == ["businesses", "score"]
    assert rows(q.zones_one_side_only(spark, city)) == [
        ("economy_only", "CENTRO"), ("economy_only", "SAO JUDAS TADEU"), ("economy_only", "SAVASSI")]
    assert rows(q.scored_zones_without_dimension(spark, city)) == []


@pytest.fixture(scope="module")
def runs(spark):
    day = dt.datetime(2025, 1, 1)
    return spark.createDataFrame([(1, day), (2, day + dt.timedelta(days=365)), (3, None), (4, day + dt.timedelta(days=73))],
                                 "run_id long, published_at timestamp_ntz")


def test_stored_tables(spark, tmp_path):
    spark.range(2).selectExpr("id AS zone", "id AS businesses").write.parquet(str(tmp_path / "economy"))
    spark.range(0).selectExpr("'' AS zone").write.parquet(str(tmp_path / "flows"))
    (tmp_path / "scores").mkdir()
    (tmp_path / "scores" / "part.parquet").write_text("made up for the test: no Parquet file")
    assert rows(stored_tables_check(spark, str(tmp_path))) == sorted([
        ("economy", "readable", "ok"), ("economy", "rows", "ok"), ("economy", "key_present", "ok"),
        ("economy", "key_type", "warn"), ("economy", "numeric_present", "ok"), ("accessibility", "readable", "error"),
        ("urban_quality", "readable", "error"), ("flows", "readable", "ok"), ("flows", "rows", "warn"),
        ("flows", "key_present", "ok"), ("scores", "readable", "error")], key=repr)

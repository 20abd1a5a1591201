import datetime as dt

import pytest
from pyspark.sql import functions as F

from zonescore.functions.dates import parse_day_first
from zonescore.functions.geometry import parse_point_wkt, parse_polygon_wkt, utm_to_wgs84
from zonescore.functions.numbers import parse_decimal_comma, parse_number_or_zero, round_half_even
from zonescore.functions.text import display_name, normalize_name, permit_is_yes, sector_division, sector_label, strip_unicode
from zonescore.operators.matching import zone_dictionary
from zonescore.operators.ranking import min_max_scaled, percentile_rank


def one_col(spark, values, kind="string"):
    return spark.createDataFrame([(v,) for v in values], f"v {kind}")


def test_normalize_name(spark):
    values = [" São João ", "sao joão", "\t CENTRO ", None, "Tomi 2ª Seção", "Xangri-Lá"]
    out = [r[0] for r in one_col(spark, values).select(normalize_name(F.col("v"))).collect()]
    assert out == ["SAO JOAO", "SAO JOAO", "CENTRO", "", "TOMI 2 SECAO", "XANGRI-LA"]
    twice = one_col(spark, values).select(normalize_name(normalize_name(F.col("v")))).collect()
    assert [r[0] for r in twice] == out


def test_display_name(spark):
    out = one_col(spark, ["XANGRI-LA D'AGUA 2A II", "SAO JOAO"]).select(display_name(F.col("v"))).collect()
    assert [r[0] for r in out] == ["Xangri-La D'Agua 2A Ii", "Sao Joao"]


def test_decimal_comma_and_plain_numbers(spark):
    df = one_col(spark, ["1,5", "1.234,5", "1d", "NaN", " 7 ", "-2.5e1", "abc", None, "0"])
    rows = df.select(parse_decimal_comma(F.col("v")).alias("a"), parse_number_or_zero(F.col("v")).alias("b")).collect()
    assert [r.a for r in rows] == [1.5, None, None, None, 7.0, -25.0, None, None, 0.0]
    assert [r.b for r in rows] == [0.0, 0.0, 0.0, 0.0, 7.0, -25.0, 0.0, 0.0, 0.0]


def test_day_first_dates(spark):
    df = one_col(spark, ["03/04/2020", "31/02/2020", "2021-12-01", "5-6-2019 7:05", " 01/12/2021 10:11:12 ", "x", None])
    out = [r[0] for r in df.select(parse_day_first(F.col("v"))).collect()]
    assert out == [dt.datetime(2020, 4, 3), None, dt.datetime(2021, 12, 1), dt.datetime(2019, 6, 5, 7, 5),
                   dt.datetime(2021, 12, 1, 10, 11, 12), None, None]


def test_permit_and_sectors(spark):
    flags = ["SIM", " sim ", "s", "1", "Y", "yes", "NÃO", "N", "0", "", None]
    out = [r[0] for r in one_col(spark, flags).select(permit_is_yes(F.col("v"))).collect()]
    assert out == [True] * 6 + [False] * 5
    codes = one_col(spark, ["4711301", "9900800", None, "0111-3/01"])
    rows = codes.select(sector_division(F.col("v")).alias("s")).select("s", sector_label(F.col("s")).alias("l")).collect()
    assert [(r.s, r.l) for r in rows] == [("47", "Comércio Varejo"), ("99", "Setor 99"), ("", "Setor "),
                                          ("01", "Agricultura")]


def test_half_even_rounding(spark):
    out = [r[0] for r in one_col(spark, [0.125, 1.015, 2.675], "double").select(
        round_half_even(F.col("v"), 2)).collect()]
    assert out == [0.12, 1.01, 2.68]


def test_percentile_rank_average_ties(spark):
    df = one_col(spark, [0, 0, 0, 5, 9], "int")
    out = sorted(r[0] for r in percentile_rank(df, "v", "pr").select("pr").collect())
    assert out == pytest.approx([0.4, 0.4, 0.4, 0.8, 1.0])


def test_min_max_constant_is_fifty(spark):
    df = one_col(spark, [7, 7, 7], "int")
    assert [r[0] for r in min_max_scaled(df, {"m": "v"}).select("m").collect()] == [50.0, 50.0, 50.0]


def test_projection_points(spark):
    df = spark.createDataFrame([(500000.0, 10000000.0), (610000.0, 7797000.0)], "x double, y double")
    rows = df.select(utm_to_wgs84(F.col("x"), F.col("y")).alias("p")).collect()
    assert rows[0].p.lat == pytest.approx(0.0, abs=1e-9) and rows[0].p.lng == pytest.approx(-45.0, abs=1e-9)
    assert rows[1].p.lat == pytest.approx(-19.9202502, abs=1e-7)
    assert rows[1].p.lng == pytest.approx(-43.9490012, abs=1e-7)


def test_wkt_parsing(spark):
    texts = ["POLYGON ((0 0, 1 0, 1 1, 0 0))", "multipolygon(((0 0,1 0,1 1,0 0)),((5 5,6 5,6 6,5 5)))",
             "POLYGON ((0 0, 1 0, 1", "", None, "POINT (1 2)", "POLYGON EMPTY"]
    rows = one_col(spark, texts).select(parse_polygon_wkt(F.col("v")).alias("p")).collect()
    assert [None if r.p is None else len(r.p) for r in rows] == [1, 2, None, None, None, None, None]
    pts = one_col(spark, ["POINT (1.5 -2)", "POINT EMPTY", "", None, "point(3 4)"]).select(
        parse_point_wkt(F.col("v")).alias("p")).collect()
    assert [None if r.p is None else (r.p.x, r.p.y) for r in pts] == [(1.5, -2.0), None, None, None, (3.0, 4.0)]


def test_late_trip_share_matches_brute_force(spark):
    """Invented trips: the month is that of the latest boarding; rows of
    earlier weeks are late, a row at the month's first instant is not."""
    from zonescore.plans.flows import late_trip_share

    rows = [("a", dt.datetime(2025, 3, 1, 0, 0, 0)), ("a", dt.datetime(2025, 2, 27, 9, 0)),
            ("a", dt.datetime(2025, 3, 14, 8, 0)), ("b", dt.datetime(2025, 3, 31, 23, 59)),
            ("b", dt.datetime(2025, 3, 2, 7, 0)), ("c", dt.datetime(2025, 2, 20, 6, 0)),
            ("c", dt.datetime(2025, 2, 20, 6, 0))]
    df = spark.createDataFrame(rows, "origin_cell string, boarded_at timestamp")
    got = [(r.origin_cell, r.trips, r.late_trips, r.late_share) for r in late_trip_share(df).collect()]
    start = dt.datetime(2025, 3, 1)
    want = {}
    for cell, t in rows:
        n, late = want.get(cell, (0, 0))
        want[cell] = (n + 1, late + (t < start))
    expect = sorted(((c, n, k, k / n) for c, (n, k) in want.items()), key=lambda r: (-r[3], r[0]))
    assert got == expect


def test_strip_as_python_does(spark):
    texts = ["", " ", "\u3000\x1c a\u00a0b \n\n", "\x85x", "\u200bx\t", "São José\u2003", "\r\n"]
    found = spark.createDataFrame([(t,) for t in texts] + [(None,)], "t string").select("t", strip_unicode("t").alias("s")).collect()
    assert [r.s for r in found] == [t.strip() for t in texts] + [None]


def test_names_are_cleaned_once_for_each_spelling(spark):
    typed = spark.range(1000).select(F.when(F.col("id") % 2 == 0, " São José").otherwise("\t").alias("name"))
    found = zone_dictionary(typed, "name")
    assert [r.zone for r in found.collect()] == ["SAO JOSE"]
    assert "Range" not in found._jdf.queryExecution().optimizedPlan().toString()

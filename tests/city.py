"""A tiny invented city with hand-checked expected outputs.

All rows are made up for the tests: spelling variants, a tied sector, an
unknown industry code, an inactive-only zone, a blank name, a polygon with
a hole, a two-part polygon whose name needs a similarity match, a zone
name with no match, stops on an edge and in a hole, boardings with a
decimal comma, accidents with decimal commas and bad coordinates, and trip
cells that share a zone and a destination.
"""

from __future__ import annotations

import datetime as dt

from zonescore.sources.tables import SCHEMAS

FIRMS = [  # zone name, industry code, permit flag, start date
    ("Centro", "4711301", "SIM", "03/04/2020"),
    (" centro ", "4781400", "s", "15/01/2019"),
    ("CENTRO", "5611201", "1", "31/02/2020"),
    ("Centro", "6201501", "Y", None),
    ("Savassi", "5611201", "yes", "01/12/2021"),
    ("Savassi", "4711301", "SIM", "01/12/2021"),
    ("São Judas Tadeu", "9900800", "SIM", "20/06/2018"),
    ("Floresta", "4711301", "NÃO", "20/06/2018"),
    (None, "4711301", "SIM", "20/06/2018"),
]

ZONES = [
    ("Centro", "POLYGON ((610000 7790000, 611000 7790000, 611000 7791000, 610000 7791000, 610000 7790000), "
               "(610400 7790400, 610600 7790400, 610600 7790600, 610400 7790600, 610400 7790400))"),
    ("Savassi", "POLYGON ((611000 7790000, 612000 7790000, 612000 7791000, 611000 7791000, 611000 7790000))"),
    ("São Judas", "MULTIPOLYGON (((610000 7791000, 611000 7791000, 611000 7792000, 610000 7792000, 610000 7791000)), "
                  "((610000 7793000, 611000 7793000, 611000 7794000, 610000 7794000, 610000 7793000)))"),
    ("Sexta", "POLYGON ((611000 7791000, 612000 7791000, 612000 7792000, 611000 7792000, 611000 7791000))"),
]

STOPS = [("1", "POINT (610100 7790100)"), ("1", "POINT (610100 7790100)"), ("2", "POINT (611500 7790500)"),
         ("3", "POINT (610500 7793500)"), ("4", "POINT (611500 7791500)"), ("5", "POINT (611000 7790500)"),
         ("6", "POINT (610500 7790500)"), ("7", None)]

BOARDINGS = [("1", "100"), ("1", "50"), ("2", "200"), ("3", "1,5"), ("4", "70"), ("99", "10")]

ACCIDENTS = [("A1", "610100,5", "7790100,5"), ("A2", "610200", "7790200"), ("A3", "611500", "7790400"),
             ("A4", "611500", "7791500"), ("A5", "0", "0"), ("A6", "abc", "7790200")]

PARKS = ["Centro", "Savassi", "Savassi", "Nova York"]
SPORTS = ["Centro", "Savasi", "Floresta", "Floresta"]

_TRI_A = "POLYGON ((610100 7790100, 610400 7790100, 610100 7790400, 610100 7790100))"
_TRI_B = "POLYGON ((610700 7790100, 611000 7790100, 610700 7790400, 610700 7790100))"
_TRI_C = "POLYGON ((611400 7790400, 611700 7790400, 611400 7790700, 611400 7790400))"
_TRI_D = "POLYGON ((611400 7791400, 611700 7791400, 611400 7791700, 611400 7791400))"
TRIPS = [("a", "b", _TRI_A), ("a", "b", _TRI_A), ("a", "c", _TRI_A), ("b", "c", _TRI_B), ("c", "a", _TRI_C),
         ("c", "b", _TRI_C), ("d", "a", _TRI_D), ("e", "a", None)]


def write_city(spark, folder: str, with_trips: bool = True) -> str:
    t0 = dt.datetime(2025, 2, 1, 8, 0, 0)
    rows = {
        "zone_shapes": [(i + 1, n, n, "Centro-Sul", g) for i, (n, g) in enumerate(ZONES)],
        "firms": [(i + 1, f"FIRMA {i}", z, z, c, p, "ATIVA", d) for i, (z, c, p, d) in enumerate(FIRMS)],
        "bus_stops": [(s, g, "POSTE") for s, g in STOPS],
        "stop_boardings": [(s, "L1", q) for s, q in BOARDINGS],
        "traffic_accidents": [(r, "01/01/2025 10:00", x, y, "com vitima", 1, t0) for r, x, y in ACCIDENTS],
        "municipal_parks": [(i + 1, f"Praca {i}", z, "10,5") for i, z in enumerate(PARKS)],
        "sports_facilities": [(i + 1, f"Quadra {i}", "QUADRA", z) for i, z in enumerate(SPORTS)],
        "od_trips": [(o, d, g, "COMUM", t0 + dt.timedelta(minutes=i)) for i, (o, d, g) in enumerate(TRIPS)],
    }
    if not with_trips:
        rows["od_trips"] = []
    for name, data in rows.items():
        spark.createDataFrame(data, SCHEMAS[name]).coalesce(1).write.mode("overwrite").parquet(
            f"{folder}/{name}.parquet")
    return folder

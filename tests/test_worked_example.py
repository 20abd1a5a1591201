import pytest

from zonescore.plans import queries as q
from zonescore.plans.refresh import published_table, refresh
from zonescore.sources.sinks import published_paths

from .city import write_city


@pytest.fixture(scope="module")
def city(spark, tmp_path_factory):
    return write_city(spark, str(tmp_path_factory.mktemp("city")))


def by_zone(df):
    return {r["zone"]: r.asDict() for r in df.collect()}


def test_dictionary(spark, city):
    assert sorted(r.zone for r in q.zone_dictionary(spark, city).collect()) == [
        "CENTRO", "FLORESTA", "SAO JUDAS TADEU", "SAVASSI"]


def test_economy(spark, city):
    e = by_zone(q.economy_by_zone(spark, city))
    assert set(e) == {"CENTRO", "SAVASSI", "SAO JUDAS TADEU"}
    assert (e["CENTRO"]["businesses"], e["CENTRO"]["sector_count"], e["CENTRO"]["top_sector"]) == (4, 3, "47")
    assert e["CENTRO"]["top_sector_name"] == "Comércio Varejo"
    assert (e["SAVASSI"]["businesses"], e["SAVASSI"]["sector_count"], e["SAVASSI"]["top_sector"]) == (2, 2, "47")
    assert e["SAO JUDAS TADEU"]["top_sector_name"] == "Setor 99"


def test_accessibility(spark, city):
    a = by_zone(q.accessibility_by_zone(spark, city))
    assert set(a) == {"CENTRO", "SAVASSI", "SAO JUDAS TADEU"}
    assert (a["CENTRO"]["stops"], a["CENTRO"]["boardings"], a["CENTRO"]["accidents"]) == (2, 150.0, 2)
    assert (a["SAVASSI"]["stops"], a["SAVASSI"]["boardings"], a["SAVASSI"]["accidents"]) == (1, 200.0, 1)
    assert (a["SAO JUDAS TADEU"]["stops"], a["SAO JUDAS TADEU"]["boardings"]) == (1, 0.0)
    assert a["CENTRO"]["access_index"] == pytest.approx(0.6333)
    assert a["SAVASSI"]["access_index"] == pytest.approx(0.7167)
    assert a["SAO JUDAS TADEU"]["access_index"] == pytest.approx(0.45)


def test_urban_quality(spark, city):
    u = by_zone(q.urban_quality_by_zone(spark, city))
    assert {z: (r["parks"], r["sports"]) for z, r in u.items()} == {
        "CENTRO": (1, 1), "SAVASSI": (2, 1), "FLORESTA": (0, 2)}
    assert u["CENTRO"]["quality_index"] == pytest.approx(0.5833)
    assert u["SAVASSI"]["quality_index"] == pytest.approx(0.75)
    assert u["FLORESTA"]["quality_index"] == pytest.approx(0.6667)


def test_flows(spark, city):
    f = by_zone(q.trips_by_zone(spark, city))
    assert {z: (r["trips"], r["cell_destinations"]) for z, r in f.items()} == {"CENTRO": (4, 3), "SAVASSI": (2, 2)}


def test_scores_with_flows(spark, city):
    s = by_zone(q.zone_scores(spark, city))
    expect = {"CENTRO": (100, 74.331, 58.33, 80.60, 1), "SAVASSI": (40, 65.169, 75, 57.56, 2),
              "FLORESTA": (46.6667, 0, 66.67, 35.33, 3), "SAO JUDAS TADEU": (0, 31.5, 66.6667, 27.69, 4)}
    for zone, (e, a, qu, score, rank) in expect.items():
        r = s[zone]
        assert r["economy_score"] == pytest.approx(e, abs=1e-4)
        assert r["access_score"] == pytest.approx(a, abs=1e-3)
        assert r["quality_score"] == pytest.approx(qu, abs=1e-2)
        assert r["score"] == pytest.approx(score, abs=1e-9)
        assert r["ranking"] == rank
    assert s["FLORESTA"]["businesses"] is None and s["FLORESTA"]["stops"] is None


def test_scores_without_flows(spark, city):
    s = by_zone(q.zone_scores_without_flows(spark, city))
    expect = {"CENTRO": (63.33, 76.75), "SAVASSI": (71.67, 59.83), "FLORESTA": (60, 56.33),
              "SAO JUDAS TADEU": (45, 32.42)}
    for zone, (a, score) in expect.items():
        assert s[zone]["access_score"] == pytest.approx(a, abs=1e-2)
        assert s[zone]["score"] == pytest.approx(score, abs=1e-9)
        assert s[zone]["trips"] is None


def test_audit(spark, city):
    rows = [tuple(r) for r in q.exclusion_audit(spark, city).collect()]
    assert rows == [("accessibility", "accidents", "SEXTA", "low_score"),
                    ("accessibility", "stops", "SEXTA", "low_score"),
                    ("flows", "od", "SEXTA", "low_score"),
                    ("urban_quality", "parks", "NOVA YORK", "low_score")]


def test_refresh_publishes_the_same_tables(spark, city, tmp_path):
    out = str(tmp_path / "out")
    first = {r.zone: r.score for r in refresh(spark, city, out).collect()}
    second = {r.zone: r.score for r in refresh(spark, city, out).collect()}
    assert first == second
    assert first["CENTRO"] == pytest.approx(80.60)
    report = published_table(spark, out, "validation")
    verdicts = {r.table: r.status for r in report.filter("check = 'verdict'").collect()}
    assert set(verdicts) == {"economy", "accessibility", "urban_quality", "flows", "scores"}
    audit = spark.read.option("header", True).csv(published_paths(spark, out)["exclusions"])
    assert audit.count() == 4


def test_refresh_from_portal_csv_files(spark, city, tmp_path):
    """The same city written as CSV files with the portal's headers and
    dialects gives the same scores."""
    from zonescore.plans.refresh import refresh_from_csv
    from zonescore.sources.tables import read_source

    headers = {"zone_shapes": {"official_name": "NOME_BAIRRO", "popular_name": "NOME_BAIRRO_POPULAR",
                               "geometry_wkt": "GEOMETRIA"},
               "firms": {"zone_name": "NOME_BAIRRO", "zone_name_popular": "NOME_BAIRRO_POPULAR",
                         "cnae_code": "CNAE_PRINCIPAL", "permit_flag": "IND_POSSUI_ALVARA",
                         "start_date": "DATA_INICIO_ATIVIDADE"},
               "bus_stops": {"stop_id": "IDENTIFICADOR_PONTO_ONIBUS", "geometry_wkt": "GEOMETRIA"},
               "stop_boardings": {"stop_id": "SIU", "weekday_boardings": "TOTAL GERAL"},
               "traffic_accidents": {"report_id": "NUMERO_BOLETIM", "coord_x": " COORDENADA_X",
                                     "coord_y": " COORDENADA_Y"},
               "municipal_parks": {"zone_name": "BAIRRO"}, "sports_facilities": {"zone_name": "NOME_BAIRRO"},
               "od_trips": {"origin_cell": "H3_ORIGEM", "dest_cell": "H3_DESTINO",
                            "origin_geometry": "GEOMETRIA_ORIGEM"}}
    seps = {"zone_shapes": ",", "firms": ";", "bus_stops": ";", "stop_boardings": "|", "traffic_accidents": ";",
            "municipal_parks": ",", "sports_facilities": "\t", "od_trips": ";"}
    files = {}
    for name, renames in headers.items():
        df = read_source(spark, city, name)
        for ours, theirs in renames.items():
            df = df.withColumnRenamed(ours, theirs)
        path = str(tmp_path / f"{name}_csv")
        df.coalesce(1).write.option("header", True).option("sep", seps[name]).option("quote", '"').option(
            "escape", '"').csv(path)
        files[name] = path
    scores = {r.zone: r.score for r in refresh_from_csv(spark, files, str(tmp_path / "out")).collect()}
    assert scores == {"CENTRO": 80.60, "SAVASSI": 57.56, "FLORESTA": 35.33, "SAO JUDAS TADEU": 27.69}

"""The eight raw municipal sources, read with declared schemas.

Each source is one Parquet table (file or folder) named after it under a
sources folder. Declaring the schema keeps Spark from sampling footers and
lets column pruning and filter pushdown reach the scan.
"""

from __future__ import annotations

import logging
import os

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

log = logging.getLogger(__name__)

S, L, TS = T.StringType(), T.LongType(), T.TimestampNTZType()


def _schema(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


SCHEMAS: dict[str, T.StructType] = {
    "zone_shapes": _schema(("zone_id", L), ("official_name", S), ("popular_name", S),
                           ("region_name", S), ("geometry_wkt", S)),
    "firms": _schema(("firm_id", L), ("trade_name", S), ("zone_name", S), ("zone_name_popular", S),
                     ("cnae_code", S), ("permit_flag", S), ("status", S), ("start_date", S)),
    "bus_stops": _schema(("stop_id", S), ("geometry_wkt", S), ("stop_kind", S)),
    "stop_boardings": _schema(("stop_id", S), ("line_code", S), ("weekday_boardings", S)),
    "traffic_accidents": _schema(("report_id", S), ("occurred_at", S), ("coord_x", S), ("coord_y", S),
                                 ("severity", S), ("victims", L), ("recorded_at", TS)),
    "municipal_parks": _schema(("park_id", L), ("park_name", S), ("zone_name", S), ("area_m2", S)),
    "sports_facilities": _schema(("facility_id", L), ("facility_name", S), ("facility_type", S),
                                 ("zone_name", S)),
    "od_trips": _schema(("origin_cell", S), ("dest_cell", S), ("origin_geometry", S),
                        ("card_type", S), ("boarded_at", TS)),
}

SOURCES = tuple(SCHEMAS)

# Columns without which a source means nothing, and what others hold where a
# source lacks them. A register without permits lists only licensed businesses.
NEEDED = {"firms": ("zone_name",), "zone_shapes": ("geometry_wkt",), "bus_stops": ("geometry_wkt",),
          "stop_boardings": ("stop_id", "weekday_boardings"), "traffic_accidents": ("coord_x", "coord_y"),
          "municipal_parks": ("zone_name",), "sports_facilities": ("zone_name",), "od_trips": ("origin_cell", "dest_cell")}
WHERE_ABSENT = {"firms": {"permit_flag": "S"}}


def source_path(sources_dir: str, name: str) -> str:
    return os.path.join(sources_dir, f"{name}.parquet")


def read_source(spark: SparkSession, sources_dir: str, name: str) -> DataFrame:
    """One raw source with its declared schema."""
    path = source_path(sources_dir, name)
    return complete(spark.read.schema(SCHEMAS[name]).parquet(path), name, spark.read.parquet(path).columns)


def complete(df: DataFrame, name: str, present: list[str]) -> DataFrame:
    """``df`` with the values that stand for absent columns; an error names the
    needed columns that are absent."""
    absent = [c for c in NEEDED[name] if c not in present]
    if absent:
        raise ValueError(f"{name} has no column for {', '.join(absent)}; its columns are {', '.join(present)}")
    if name == "firms" and "permit_flag" not in present:
        log.warning("the business register has no permit column: inactive businesses are included")
    values = {c: F.lit(v) for c, v in WHERE_ABSENT.get(name, {}).items() if c not in present}
    return df.withColumns(values) if values else df


def read_optional(spark: SparkSession, path: str, schema: T.StructType | None = None) -> DataFrame | None:
    """A Parquet table, or None when the path does not exist (the dimension
    is absent). Any other failure is raised."""
    reader = spark.read if schema is None else spark.read.schema(schema)
    try:
        df = reader.parquet(path)
        df.schema  # resolves the path
        return df
    except AnalysisException as exc:
        if "PATH_NOT_FOUND" in str(exc) or "Path does not exist" in str(exc):
            return None
        raise


# Accepted headers of each logical column, in order of preference, for raw
# files as the municipal portal publishes them. The first name is ours.
HEADERS: dict[str, dict[str, tuple[str, ...]]] = {
    "zone_shapes": {
        "zone_id": ("zone_id", "ID", "CODIGO", "ID_BAIRRO"),
        "official_name": ("official_name", "NOME_BAIRRO", "NOME", "BAIRRO"),
        "popular_name": ("popular_name", "NOME_BAIRRO_POPULAR", "NOME_BAIRRO", "NOME", "BAIRRO"),
        "region_name": ("region_name", "REGIONAL", "NOME_REGIONAL"),
        "geometry_wkt": ("geometry_wkt", "GEOMETRIA", "GEOM", "WKT"),
    },
    "firms": {
        "firm_id": ("firm_id", "ID_ATIV_ECON_ESTABELECIMENTO", "ID"),
        "trade_name": ("trade_name", "NOME_FANTASIA", "NOME"),
        "zone_name": ("zone_name", "NOME_BAIRRO", "NOME_BAIRRO_POPULAR", "BAIRRO"),
        "zone_name_popular": ("zone_name_popular", "NOME_BAIRRO_POPULAR", "NOME_BAIRRO", "BAIRRO"),
        "cnae_code": ("cnae_code", "CNAE_PRINCIPAL", "CNAE", "COD_CNAE", "CNAE_FISCAL"),
        "permit_flag": ("permit_flag", "IND_POSSUI_ALVARA", "POSSUI_ALVARA", "ALVARA"),
        "status": ("status", "SITUACAO", "DESC_SITUACAO"),
        "start_date": ("start_date", "DATA_INICIO_ATIVIDADE", "DATA_ABERTURA", "INICIO_ATIVIDADE"),
    },
    "bus_stops": {
        "stop_id": ("stop_id", "IDENTIFICADOR_PONTO_ONIBUS", "ID_PONTO_ONIBUS_LINHA", "SIU", "CODIGO_PONTO",
                    "COD_PONTO", "ID_PONTO", "COD_PONTO_ONIBUS", "PONTO"),
        "geometry_wkt": ("geometry_wkt", "GEOMETRIA", "GEOM", "WKT"),
        "stop_kind": ("stop_kind", "TIPO", "TIPO_PONTO"),
    },
    "stop_boardings": {
        "stop_id": ("stop_id", "IDENTIFICADOR_PONTO_ONIBUS", "ID_PONTO_ONIBUS_LINHA", "SIU", "CODIGO_PONTO",
                    "COD_PONTO", "ID_PONTO", "COD_PONTO_ONIBUS", "PONTO"),
        "line_code": ("line_code", "LINHA", "COD_LINHA"),
        "weekday_boardings": ("weekday_boardings", "TOTAL GERAL", "QTD_EMBARQUES_DU", "QTD_EMBARQUES",
                              "EMBARQUES_DU", "EMBARQUES", "TOTAL_EMBARQUES", "NUM_EMBARQUES", "PASSAGEIROS"),
    },
    "traffic_accidents": {
        "report_id": ("report_id", "NUMERO_BOLETIM"),
        "occurred_at": ("occurred_at", "DATA_HORA_BOLETIM", "DATA_HORA"),
        "coord_x": ("coord_x", "COORDENADA_X", "X", "COORD_X", "LON", "LONGITUDE"),
        "coord_y": ("coord_y", "COORDENADA_Y", "Y", "COORD_Y", "LAT", "LATITUDE"),
        "severity": ("severity", "DESC_TIPO_ACIDENTE", "GRAVIDADE"),
        "victims": ("victims", "QTD_VITIMAS", "VITIMAS"),
        "recorded_at": ("recorded_at", "DATA_INCLUSAO"),
    },
    "municipal_parks": {
        "park_id": ("park_id", "ID"),
        "park_name": ("park_name", "NOME_PARQUE", "NOME"),
        "zone_name": ("zone_name", "NOME_BAIRRO_POPULAR", "NOME_BAIRRO", "BAIRRO"),
        "area_m2": ("area_m2", "AREA_M2", "AREA"),
    },
    "sports_facilities": {
        "facility_id": ("facility_id", "ID"),
        "facility_name": ("facility_name", "NOME_EQUIPAMENTO", "NOME"),
        "facility_type": ("facility_type", "TIPO_EQUIPAMENTO", "TIPO"),
        "zone_name": ("zone_name", "NOME_BAIRRO_POPULAR", "NOME_BAIRRO", "BAIRRO"),
    },
    "od_trips": {
        "origin_cell": ("origin_cell", "H3_ORIGEM"),
        "dest_cell": ("dest_cell", "H3_DESTINO"),
        "origin_geometry": ("origin_geometry", "GEOMETRIA_ORIGEM"),
        "card_type": ("card_type", "TIPO_CARTAO"),
        "boarded_at": ("boarded_at", "BOARDED_AT", "DATA_HORA_EMBARQUE"),
    },
}


def conform_source(df: DataFrame, name: str) -> DataFrame:
    """A raw table with the source's own headers, as the declared schema:
    each column picked by its accepted headers and cast leniently to its
    type; absent columns are typed nulls."""
    from .csv import conform_columns

    headers = {c.strip().upper() for c in df.columns}
    present = [c for c, accepted in HEADERS[name].items() if headers & {a.upper() for a in accepted}]
    picked = complete(conform_columns(df, HEADERS[name]), name, present)
    return picked.select(*[F.col(f.name).try_cast(f.dataType).alias(f.name) if f.dataType != S
                           else F.col(f.name) for f in SCHEMAS[name].fields])


def read_source_csv(spark: SparkSession, path: str, name: str, sep: str | None = None) -> DataFrame:
    """One raw source from a CSV file of unknown dialect, conformed."""
    from .csv import read_csv_auto

    return conform_source(read_csv_auto(spark, path, sep=sep), name)

"""Crash sheets as published: CSV with title lines, source headings and values that may hold line breaks."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from riskloom.operators.joins import bounded_broadcast
from riskloom.session import work_dir
from riskloom.sources.tables import write_json_rows

#: Source heading of each report column.
HEADINGS = {
    "crash_code": "CÓDIGO SINIESTRO",
    "event_date": "FECHA SINIESTRO",
    "event_time": "HORA SINIESTRO",
    "crash_class": "CLASE SINIESTRO",
    "deaths": "CANTIDAD DE FALLECIDOS",
    "injured": "CANTIDAD DE LESIONADOS",
    "damaged_vehicles": "CANTIDAD DE VEHICULOS DAÑADOS",
    "department": "DEPARTAMENTO",
    "province": "PROVINCIA",
    "district": "DISTRITO",
    "zone": "ZONA",
    "road_type": "TIPO DE VÍA",
    "road_network": "RED VIAL",
    "road_code": "COD CARRETERA",
    "latitude": "COORDENADAS LATITUD",
    "longitude": "COORDENADAS  LONGITUD",
    "weather": "CONDICIÓN CLIMÁTICA",
    "zoning": "ZONIFICACIÓN",
    "road_feature": "CARACTERÍSTICAS DE VÍA",
    "road_profile": "PERFIL LONGITUDINAL VÍA",
    "surface": "SUPERFICIE DE CALZADA",
    "sign_vertical": "¿EXISTE SEÑAL VERTICAL?",
    "sign_horizontal": "¿EXISTE SEÑAL HORIZONTAL?",
    "cause_factor": "CAUSA FACTOR PRINCIPAL",
    "cause_specific": "CAUSA ESPECÍFICA",
}
#: White space and marks around headings.
OUTER = " \t\r\n\u00a0\ufeff"
#: Columns that a sheet can have, at most; wider ones raise an error.
WIDEST = 256


def read_report_sheets(spark: SparkSession, path: str, sheet: Column | None = None, out_dir: str | None = None) -> DataFrame:
    """One row per sheet row, with ``source_file`` and the report columns as unchanged text.

    ``sheet`` names the sheet of a row, by default by its file. The heading
    line is the first that holds all known headings, in any order; lines before
    it and columns with other headings are dropped. A sheet without such a line
    stops the job. Empty text becomes null. The original headings are written
    to ``headings`` in the output folder.
    """
    schema = ", ".join(f"c{i} string" for i in range(WIDEST))
    raw = spark.read.schema(schema).options(multiLine=True, escape='"', maxColumns=WIDEST, enforceSchema=True).csv(path)
    cells = F.array(*[F.col(f"c{i}") for i in range(WIDEST)])
    # A quoted value can span lines, so one task reads a sheet from top to bottom and the ids follow its lines.
    rows = raw.select((F.col("_metadata.file_name") if sheet is None else sheet).alias("source_file"), F.monotonically_increasing_id().alias("line"), cells.alias("cells"))
    names = F.transform("cells", lambda c: F.btrim(c, F.lit(OUTER)))
    known = F.array(*map(F.lit, HEADINGS.values()))
    first = F.min(F.when(F.size(F.array_except(known, names)) == 0, F.struct("line", F.col("cells").alias("headings"))))
    heads = rows.groupBy("source_file").agg(first.alias("head")).select("source_file", "head.*").checkpoint()
    lacking = [r["source_file"] for r in heads.where("line is null").limit(5).collect()]
    if lacking:
        raise ValueError(f"no heading line in {lacking}")
    listed = heads.select("source_file", F.posexplode("headings").alias("position", "heading")).where("heading is not null")
    write_json_rows(listed, f"{out_dir or work_dir(spark, 'report_sheets')}/headings")
    places = F.transform("headings", lambda c: F.btrim(c, F.lit(OUTER)))
    at = heads.select("source_file", F.col("line").alias("head_line"), *[F.array_position(places, h).cast("int").alias(f"at_{c}") for c, h in HEADINGS.items()])
    body = rows.join(bounded_broadcast(at), "source_file").where("line > head_line")
    return body.select("source_file", *[F.nullif(F.element_at("cells", F.col(f"at_{c}")), F.lit("")).alias(c) for c in HEADINGS])

"""Reading delimited, JSON and GeoJSON sources with explicit schemas and checks."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from riskloom.functions import text as T


class MissingColumnsError(ValueError):
    """A source lacks columns the job requires."""


def require_columns(df: DataFrame, required: Sequence[str]) -> DataFrame:
    missing = [c for c in required if c not in df.columns]
    if missing:
        raise MissingColumnsError(f"missing required columns: {missing}")
    return df


def read_delimited(spark: SparkSession, path: str, schema: StructType | str | None = None, required: Sequence[str] = (),
                   sep: str = ",", skip_rows: int = 0) -> DataFrame:
    """CSV with a header; every column as text unless a schema is given.

    ``skip_rows`` drops that many preamble lines before the header of one
    export file whose header is not on its first line (the preamble lies in
    the file's first split); header names are stripped.
    """
    reader = spark.read.option("sep", sep).option("mode", "PERMISSIVE")
    if skip_rows:
        lines = spark.read.text(path).withColumn("__n", F.monotonically_increasing_id())
        kept = lines.where(F.col("__n") >= skip_rows).select("value")
        df = reader.option("header", True).csv(kept.rdd.map(lambda r: r[0]))
    else:
        df = (reader.schema(schema) if schema is not None else reader).option("header", True).csv(path)
    df = df.toDF(*[c.strip() for c in df.columns])
    return require_columns(df, required)


def read_json_table(spark: SparkSession, path: str, schema: StructType | str | None = None, required: Sequence[str] = (),
                    multiline: bool = False) -> DataFrame:
    reader = spark.read.option("multiLine", multiline)
    df = (reader.schema(schema) if schema is not None else reader).json(path)
    return require_columns(df, required)


def read_region_geojson(spark: SparkSession, path: str, name_property: str = "name") -> DataFrame:
    """A GeoJSON FeatureCollection as region rings: (department, polygon_no, ring_no, ring_lon, ring_lat).

    Polygons are lifted to one-polygon multipolygons; names are upper-cased
    and stripped, and features without a name are skipped. Coordinates are
    parsed per geometry type with ``from_json`` (JVM side).
    """
    # A string field keeps the raw JSON text of the nested coordinate arrays,
    # whose depth differs between Polygon and MultiPolygon.
    schema = (f"features array<struct<properties: struct<`{name_property}`: string>, "
              "geometry: struct<type: string, coordinates: string>>>")
    raw = spark.read.option("multiLine", True).schema(schema).json(path)
    feats = raw.select(F.explode("features").alias("f"))
    name = T.upper_strip(F.col("f.properties").getField(name_property))
    geom = feats.select(name.alias("department"), F.col("f.geometry.type").alias("gtype"),
                        F.col("f.geometry.coordinates").alias("coords"))
    poly = F.from_json("coords", "array<array<array<double>>>")
    multi = F.from_json("coords", "array<array<array<array<double>>>>")
    lifted = geom.select(
        "department",
        F.when(F.col("gtype") == "Polygon", F.array(poly)).when(F.col("gtype") == "MultiPolygon", multi).alias("mp"),
    ).where(F.col("department").isNotNull() & (F.col("department") != "") & F.col("mp").isNotNull())
    polys = lifted.select("department", F.posexplode("mp").alias("p", "rings"))
    rings = polys.select("department", (F.col("p") + 1).alias("polygon_no"), F.posexplode("rings").alias("ring_no", "pts"))
    return rings.select(
        "department", F.col("polygon_no").cast("int"), F.col("ring_no").cast("int"),
        F.transform("pts", lambda p: p[0]).alias("ring_lon"), F.transform("pts", lambda p: p[1]).alias("ring_lat"),
    )

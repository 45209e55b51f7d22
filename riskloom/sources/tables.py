"""Reading the input tables of a dataset folder, and writing results."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


# Raw fact tables that carry per-row parsing work after the scan.
FACT_TABLES = frozenset({"crash_reports", "crash_vehicles", "crash_persons", "model_scores", "score_requests", "attributions"})


def spread(df: DataFrame) -> DataFrame:
    """Round-robin a scan that yields fewer tasks than cores.

    A file written as one row group is read by one task however heavy the
    row work after it; spreading it keeps every core busy. Large tables
    already scan into many splits and are left alone.
    """
    cores = df.sparkSession.sparkContext.defaultParallelism
    return df.repartition(cores) if df.rdd.getNumPartitions() < cores else df


def read_table(spark: SparkSession, root: str, name: str, columns: Sequence[str] | None = None) -> DataFrame:
    """Parquet scan of ``root/name.parquet``; a column list prunes the read schema.

    Fact tables that scan into fewer tasks than cores are spread out.
    """
    df = spark.read.parquet(table_path(root, name))
    if columns is not None:
        df = df.select(*columns)
    return spread(df) if name in FACT_TABLES else df


def input_version(spark: SparkSession, root: str, names: Sequence[str]) -> tuple:
    """Changes with the path, size or time of any file of the tables. Lists the files without reading them."""
    files = spark.read.format("binaryFile").load([table_path(root, n) for n in names])
    return root, *files.agg(F.count("*"), F.bit_xor(F.xxhash64("path", "length", "modificationTime"))).first()


class Tables:
    """Lazy accessors for the tables of one dataset folder."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root

    def __call__(self, name: str, columns: Sequence[str] | None = None) -> DataFrame:
        return read_table(self.spark, self.root, name, columns)


def write_parquet(df: DataFrame, path: str, partition_by: Sequence[str] | None = None, mode: str = "errorifexists") -> str:
    writer = df.write.mode(mode)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    return path


def write_json_rows(df: DataFrame, path: str) -> str:
    """Small evidence tables as JSON lines (one file per partition)."""
    df.write.mode("errorifexists").json(path)
    return path


def time_bounded_scan(df: DataFrame, date_col: str, lo: str, hi: str, columns: Sequence[str]) -> DataFrame:
    """Rows with lo <= date < hi, only the chosen columns.

    The bare column is compared with literals so that, over a Parquet scan,
    the bounds are pushed into the reader.
    """
    out = df.where((F.col(date_col) >= F.lit(lo).cast("date")) & (F.col(date_col) < F.lit(hi).cast("date")))
    return out.select(*columns)


def require_rows_in_range(df: DataFrame, date_col: str, lo: str, hi: str) -> DataFrame:
    """Fail when the scan is empty or a date escapes [lo, hi); one small aggregate."""
    stats = df.agg(F.count(F.lit(1)).alias("n"), F.min(date_col).alias("lo"), F.max(date_col).alias("hi")).first()
    if stats is None or stats["n"] == 0:
        raise ValueError(f"no rows with {lo} <= {date_col} < {hi}")
    import datetime as _dt

    lo_d = _dt.date.fromisoformat(lo)
    hi_d = _dt.date.fromisoformat(hi)
    if stats["lo"] < lo_d or stats["hi"] >= hi_d:
        raise ValueError(f"{date_col} outside [{lo}, {hi}): {stats['lo']}..{stats['hi']}")
    return df


#: Quotes around every value keep line breaks and outer spaces; a mark tells null from empty text.
EXACT_CSV = {
    "header": True, "quoteAll": True, "escape": '"', "nullValue": r"\N", "emptyValue": "",
    "ignoreLeadingWhiteSpace": False, "ignoreTrailingWhiteSpace": False,
}


def write_exact_csv(df: DataFrame, path: str, rows_per_file: int = 1_000_000) -> str:
    """CSV with headings that ``read_exact_csv`` reads back unchanged. Text that begins with a backslash gets another one, so that none looks like a null."""
    marked = {c: F.when(F.startswith(F.col(f"`{c}`"), F.lit("\\")), F.concat(F.lit("\\"), F.col(f"`{c}`"))).otherwise(F.col(f"`{c}`")) for c, kind in df.dtypes if kind == "string"}
    df.withColumns(marked).write.options(**EXACT_CSV).option("maxRecordsPerFile", rows_per_file).csv(path)
    return path


def read_exact_csv(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    df = spark.read.schema(schema).options(**EXACT_CSV).option("multiLine", True).csv(path)
    return df.withColumns({c: F.when(F.startswith(F.col(f"`{c}`"), F.lit("\\")), F.substr(F.col(f"`{c}`"), F.lit(2))).otherwise(F.col(f"`{c}`")) for c, kind in df.dtypes if kind == "string"})

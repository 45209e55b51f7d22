"""Auditing source files against a manifest: missing, extra, resized, altered.

The inventory is a DataFrame of (path, listed, expected_*, observed_*). It can
come from a stored table or be observed on executors with ``observe_files``,
which lists folders and hashes files in tasks, so neither files nor their
names pass through the driver.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import reduce

import pyarrow as pa
from pyarrow import fs as pafs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskloom.session import materialize, ship_library

STATUS_ORDER = ["missing", "extra", "resized", "altered", "ok"]


def inventory_status(inventory: DataFrame) -> DataFrame:
    """One row per path with its status and an ok flag; paths compare exactly."""
    listed = F.col("listed")
    status = (
        F.when(listed & F.col("observed_bytes").isNull(), "missing")
        .when(~listed, "extra")
        .when(~F.col("observed_bytes").eqNullSafe(F.col("expected_bytes")), "resized")
        .when(~F.lower(F.col("observed_sha256")).eqNullSafe(F.lower(F.col("expected_sha256"))), "altered")
        .otherwise("ok")
    )
    return inventory.select("path", status.alias("status")).withColumn("ok", F.col("status") == "ok")


def require_all_ok(status: DataFrame) -> None:
    """Raise when any file is not ok; only the small list of offenders is fetched."""
    bad = status.where(~F.col("ok")).select("path", "status").limit(50).collect()
    if bad:
        listing = ", ".join(f"{r['path']}={r['status']}" for r in bad)
        raise RuntimeError(f"source inventory not clean: {listing}")


def opened(root: str) -> tuple[pafs.FileSystem, str]:
    """The file system of a folder (local, HDFS or an object store) and the folder's path in it."""
    filesystem, inner = pafs.FileSystem.from_uri(root) if "://" in root else (pafs.LocalFileSystem(), root)
    return filesystem, inner.rstrip("/")


def list_files(spark: SparkSession, root: str) -> DataFrame:
    """Every file under root as (path relative to root, observed_bytes), hidden and empty files included.

    Spark's file sources skip names starting with "." or "_", which an audit
    must not do, so tasks list the folders themselves: first root, then all
    folders in it, and so on, one job for each level.
    """
    ship_library(spark)

    def entries(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        filesystem, inner = opened(root)
        for batch in batches:
            for folder in batch["path"].to_pylist():
                found = filesystem.get_file_info(pafs.FileSelector(f"{inner}/{folder}"))
                found = [f for f in found if f.type in (pafs.FileType.File, pafs.FileType.Directory)]
                names = [f"{folder}/{f.base_name}".lstrip("/") for f in found]
                yield pa.RecordBatch.from_arrays([pa.array(names, pa.string()), pa.array([f.size for f in found], pa.int64())], names=["path", "observed_bytes"])

    folders, levels = spark.createDataFrame([("",)], "path string"), []
    while not levels or not folders.isEmpty():
        spread = folders.repartition(spark.sparkContext.defaultParallelism)
        # Folders have no size.
        found = materialize(spread.mapInArrow(entries, "path string, observed_bytes long"), "listed-files")
        levels.append(found.where("observed_bytes is not null"))
        folders = found.where("observed_bytes is null").select("path")
    return reduce(DataFrame.union, levels)


def observe_files(spark: SparkSession, root: str) -> DataFrame:
    """(path relative to root, observed_bytes, observed_sha256) for every file under root.

    Files are hashed on executors in 4 MiB chunks, one file at a time, so
    file size is not bounded by a task's memory.
    """

    def digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        filesystem, inner = opened(root)
        for batch in batches:
            out = []
            for path in batch["path"].to_pylist():
                digest = hashlib.sha256()
                with filesystem.open_input_stream(f"{inner}/{path}") as stream:
                    while chunk := stream.read(1 << 22):
                        digest.update(chunk)
                out.append(digest.hexdigest())
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(out, pa.string())], names=["path", "observed_bytes", "observed_sha256"])

    spread = list_files(spark, root).repartition(spark.sparkContext.defaultParallelism)
    return spread.mapInArrow(digests, "path string, observed_bytes long, observed_sha256 string")


def inventory_from_manifest(manifest: DataFrame, observed: DataFrame) -> DataFrame:
    """Full outer join of a manifest (path, role, bytes, sha256) with observed files."""
    m = manifest.select(
        "path",
        F.lit(True).alias("listed"),
        F.col("role").alias("expected_role"),
        F.col("bytes").cast("long").alias("expected_bytes"),
        F.col("sha256").alias("expected_sha256"),
    )
    j = m.join(observed, "path", "full_outer")
    return j.select(
        "path",
        F.coalesce(F.col("listed"), F.lit(False)).alias("listed"),
        "expected_role", "expected_bytes", "expected_sha256", "observed_bytes", "observed_sha256",
    )

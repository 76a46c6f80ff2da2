"""Published tables that are replaced without deleting anything.

A table root holds numbered snapshots (``snapshot=0``, ``snapshot=1``, ...). Publishing
writes the next snapshot next to the earlier ones and readers take the newest
committed one (a folder with Spark's ``_SUCCESS`` marker), so a re-run replaces the
visible table while no job ever removes a folder it was handed. Listing goes through
the Hadoop file system of the session, so the same code works on shared storage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from talkwire.session import work_path


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p, jvm


def exists(spark: SparkSession, path: str) -> bool:
    fs, p, _ = _fs(spark, path)
    return bool(fs.exists(p))


def child_names(spark: SparkSession, path: str) -> list[str]:
    fs, p, _ = _fs(spark, path)
    if not fs.exists(p):
        return []
    return [s.getPath().getName() for s in fs.listStatus(p)]


def committed(spark: SparkSession, path: str) -> bool:
    return exists(spark, path.rstrip("/") + "/_SUCCESS")


def snapshots(spark: SparkSession, root: str) -> list[int]:
    """Numbers of the committed snapshots under ``root``, ascending."""
    out = []
    for name in child_names(spark, root):
        if name.startswith("snapshot=") and committed(spark, f"{root.rstrip('/')}/{name}"):
            out.append(int(name.split("=", 1)[1]))
    return sorted(out)


def publish(df: DataFrame, root: str) -> DataFrame:
    """Write ``df`` as the next snapshot of ``root`` and return it read back from storage."""
    spark = df.sparkSession
    taken = [int(n.split("=", 1)[1]) for n in child_names(spark, root) if n.startswith("snapshot=")]
    path = f"{root.rstrip('/')}/snapshot={max(taken) + 1 if taken else 0}"
    df.write.mode("errorifexists").parquet(path)
    return spark.read.parquet(path)


def read_latest(spark: SparkSession, root: str) -> DataFrame:
    snaps = snapshots(spark, root)
    if not snaps:
        raise FileNotFoundError(f"no committed table under {root}")
    return spark.read.parquet(f"{root.rstrip('/')}/snapshot={snaps[-1]}")


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` into a new folder of the shared work area and return it read back, so its lineage ends there."""
    path = work_path(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.parquet(path)

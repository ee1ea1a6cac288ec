"""Stored tables: reading by name, writing safely, counting during the write.

A folder of tables holds one Parquet dataset per table, ``<base>/<name>.parquet``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from terrace.session import scratch_path


def table_path(base: str, name: str) -> str:
    return f"{base.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, base: str, name: str) -> DataFrame:
    """Read table ``name`` of the folder ``base``; Catalyst prunes columns and pushes filters."""
    return spark.read.parquet(table_path(base, name))


def register_views(spark: SparkSession, base: str, names: list[str]) -> dict[str, DataFrame]:
    """Name each table as a session view so SQL text can refer to it."""
    frames = {}
    for name in names:
        df = read_table(spark, base, name)
        df.createOrReplaceTempView(name)
        frames[name] = df
    return frames


def write_counted(df: DataFrame, path: str, mode: str = "overwrite", fmt: str = "parquet",
                  partition_by: list[str] | None = None, options: dict | None = None) -> int:
    """Write ``df`` and return its row count, counted during the write (one evaluation)."""
    obs = Observation("write_count")
    observed = df.observe(obs, F.count(F.lit(1)).alias("rows"))
    writer = observed.write.mode(mode).format(fmt)
    if fmt == "parquet":
        writer = writer.option("compression", "snappy")
    for key, value in (options or {}).items():
        writer = writer.option(key, value)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.save(path)
    return int(obs.get["rows"])


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    jpath = jvm.org.apache.hadoop.fs.Path(path)
    return jpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), jpath


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, jpath = _fs(spark, path)
    return bool(fs.exists(jpath))


def remove_scratch(spark: SparkSession, path: str) -> None:
    """Remove a scratch folder this job created under the checkpoint folder."""
    fs, jpath = _fs(spark, path)
    if fs.exists(jpath):
        fs.delete(jpath, True)


def publish_staged(spark: SparkSession, staged: str, target: str, fmt: str = "parquet") -> None:
    """Replace ``target`` with the checked copy in ``staged``, then drop the staged copy.

    Spark overwrites the target from the staged files, so the target is never the source of
    its own overwrite, and replacing the old files is left to Spark's overwrite. This is not
    atomic; where readers must never see a partial table, use a transactional table format.
    """
    options = {"compression": "snappy"} if fmt == "parquet" else {}
    spark.read.format(fmt).load(staged).write.mode("overwrite").format(fmt).options(**options).save(target)
    remove_scratch(spark, staged)


def overwrite_table(spark: SparkSession, df: DataFrame, target: str, check=None, fmt: str = "parquet") -> int:
    """Write ``df`` to a staging copy, optionally check it, then publish it over ``target``.

    ``check`` receives the staged DataFrame and raises to refuse publication; the previous
    table then stays in place. Safe when ``df`` reads ``target`` itself. A new target with no
    check is written directly. ``fmt`` must keep types by itself. Returns the row count.
    """
    if check is None and not path_exists(spark, target):
        # Nothing to protect and nothing to check: the source cannot be reading a missing path.
        return write_counted(df, target, fmt=fmt)
    staged = scratch_path(spark, "staged")
    rows = write_counted(df, staged, fmt=fmt)
    if check is not None:
        try:
            check(spark.read.format(fmt).load(staged))
        except Exception:
            remove_scratch(spark, staged)
            raise
    publish_staged(spark, staged, target, fmt)
    return rows


def overwrite_parquet(spark: SparkSession, df: DataFrame, target: str, check=None) -> int:
    """``overwrite_table`` for a Parquet table."""
    return overwrite_table(spark, df, target, check)

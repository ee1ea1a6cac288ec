"""Star-schema operators: dense surrogate keys, dimensions, facts and reports.

Dense ids are assigned in business-key order without a single-task window: keys are range
partitioned, numbered within each partition, and shifted by the row counts of the partitions
before them. Only one count per partition reaches the driver.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from terrace.session import ensure_checkpoint_dir


def dense_ids(keys: DataFrame, key_cols: list[str], id_col: str, start: int = 1,
              partitions: int | None = None) -> tuple[DataFrame, int]:
    """Number distinct keys ``start, start + 1, ...`` in ascending key order, without gaps.

    Returns the numbered keys and the next free id. The range partitioning samples the data,
    so the partitioned keys are checkpointed once to freeze partition boundaries and order;
    the ids then do not depend on how the input was partitioned.
    """
    spark = keys.sparkSession
    # Without an explicit count, adaptive execution may merge neighbouring small ranges; merged
    # partitions stay in key order, so the numbering below is unchanged.
    selected = keys.select(*key_cols)
    by_range = (selected.repartitionByRange(partitions, *key_cols) if partitions
                else selected.repartitionByRange(*key_cols))
    ranged = (by_range
              .sortWithinPartitions(*key_cols)
              .withColumn("_part", F.spark_partition_id())
              .withColumn("_pos", F.monotonically_increasing_id()))
    ensure_checkpoint_dir(spark)
    ranged = ranged.checkpoint(eager=True)
    counts = sorted(ranged.groupBy("_part").agg(F.count(F.lit(1)).alias("n"), F.min("_pos").alias("first")).collect(),
                    key=lambda r: r["_part"])
    shifts, next_id = [], start
    for r in counts:
        shifts.append((int(r["_part"]), next_id - int(r["first"])))
        next_id += int(r["n"])
    # One row per non-empty partition: a size bounded by the partition count.
    shift_df = spark.createDataFrame(shifts, "_part int, _shift bigint")
    numbered = ranged.join(F.broadcast(shift_df), "_part").select(*key_cols, (F.col("_pos") + F.col("_shift")).alias(id_col))
    return numbered, next_id


def extend_ids(stored: DataFrame, keys: DataFrame, key_cols: list[str], id_col: str) -> DataFrame:
    """Keep stored ids and give unseen keys ids from the stored maximum plus one, in key order.

    The result has the key columns, ``id_col`` and ``is_new``.
    """
    top = stored.agg(F.max(id_col)).first()[0]
    unseen = keys.select(*key_cols).distinct().join(stored.select(*key_cols), key_cols, "left_anti")
    numbered, _ = dense_ids(unseen, key_cols, id_col, start=(top or 0) + 1)
    return (stored.select(*key_cols, id_col).withColumn("is_new", F.lit(False))
            .unionByName(numbered.withColumn("is_new", F.lit(True))))


def attach_ids(facts: DataFrame, dimension: DataFrame, keys: list[str], id_col: str) -> DataFrame:
    """Replace business keys by a dimension id; no match (or a NULL key) gives a NULL id.

    A left equi-join: the grain of ``facts`` is unchanged because dimension keys are unique.
    Spark broadcasts the dimension when its measured size allows and otherwise shuffles;
    adaptive execution splits a hot key's partition when it is skewed.
    """
    return facts.join(dimension.select(*keys, id_col), keys, "left")

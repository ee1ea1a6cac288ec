"""Exact duplicate documents by a tree of digest runs.

Each partition's digests form a run. In every round, up to eight runs whose numbers agree in their
low bits merge, and each digest keeps the one row chosen so far and the size of its group; the last
round leaves one run. Rows then learn their group's outcome down the same tree, so a text copied
into a third of all rows is never one task's work, however many partitions there are.
"""

from __future__ import annotations

import string

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from terrace.session import ensure_checkpoint_dir
from terrace.sources.tables import read_table

# Runs that merge into one in each round.
MERGED_RUNS = 8
KEY = ["text_sha256", "n_bytes", "check"]


def merge_rounds(partitions: int) -> list[int]:
    """How many runs there may be at each level of the tree: one per partition first, one last."""
    levels = [1]
    while levels[0] < partitions:
        levels.insert(0, levels[0] * MERGED_RUNS)
    return levels


def exact_duplicates(docs: DataFrame, keep: str = "smallest", doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Group equal texts and keep the row with the smallest or largest id of each group.

    Texts are equal when identical after lower-casing A-Z only; a NULL text counts as empty. Equal
    SHA-256 digests are verified by length and a second hash. Returns one row per row of ``docs``:
    doc_id, keep_id, group_size, kept, text_sha256 (lower-case hex of the normalised text). A row
    without an id is kept only if no equal text has one (keep_id is then NULL). Of repeated rows
    with the same id and text one is kept. An empty table gives no rows; other columns are ignored.
    """
    if keep not in ("smallest", "largest"):
        raise ValueError("keep must be smallest or largest")
    ensure_checkpoint_dir(docs.sparkSession)
    body = F.coalesce(F.col(text).cast("string"), F.lit(""))
    folded = F.when(F.octet_length(body) == F.char_length(body), F.lower(body)).otherwise(
        F.translate(body, string.ascii_uppercase, string.ascii_lowercase))
    rows = docs.select(F.col(doc_id).cast("bigint").alias("doc_id"), folded.alias("body")).select(
        "doc_id", F.sha2("body", 256).alias("text_sha256"), F.octet_length("body").alias("n_bytes"),
        F.xxhash64("body").alias("check"), F.spark_partition_id().alias("run"),
        F.monotonically_increasing_id().alias("row")).checkpoint()
    rounds = merge_rounds((rows.agg(F.max("run")).first()[0] or 0) + 1)
    # Inverting the bits turns the smallest id into the largest.
    order = F.col("doc_id") if keep == "largest" else F.bitwise_not("doc_id")
    best, size = F.struct(order.alias("order"), "row"), F.lit(1)
    level, levels = rows, []
    for runs in rounds:
        level = level.groupBy(*KEY, F.pmod("run", F.lit(runs)).alias("run")).agg(
            F.max(best).alias("best"), F.sum(size).alias("group_size"))
        levels.append(level)
        best, size = F.col("best"), F.col("group_size")
    outcome = levels[-1]
    for level, runs in zip(reversed(levels[:-1]), reversed(rounds[1:])):
        outcome = level.select(*KEY, F.col("run").alias("lower"), F.pmod("run", F.lit(runs)).alias("run")).join(
            outcome, [*KEY, "run"]).drop("run").withColumnRenamed("lower", "run")
    joined = rows.withColumn("part", F.pmod("run", F.lit(rounds[0]))).drop("run").join(
        outcome.withColumnRenamed("run", "part"), [*KEY, "part"])
    keep_id = F.col("best.order") if keep == "largest" else F.bitwise_not("best.order")
    return joined.select("doc_id", keep_id.alias("keep_id"), "group_size",
                         (F.col("row") == F.col("best.row")).alias("kept"), "text_sha256")


def exact_duplicate_documents(spark: SparkSession, base: str) -> DataFrame:
    """Groups of documents with equal texts; the row with the largest id stays."""
    return exact_duplicates(read_table(spark, base, "documents"), keep="largest")

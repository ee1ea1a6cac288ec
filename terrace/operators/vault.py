"""Data Vault operators: hubs, links and satellites.

Each operator takes the new input and, optionally, the stored table, and returns the rows to
store: an insert-only hub or link appends only unseen keys, so loading the same input twice
changes nothing. Keys are business keys; NULL keys are never stored.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from terrace.operators.history import keep_changes


@dataclass
class KeySource:
    """One source of business keys for a hub: a frame, its key columns and its load date."""

    frame: DataFrame
    keys: list[str]
    load_date: Column
    name: str


def hub(sources: list[KeySource], keys: list[str], existing: DataFrame | None = None,
        date_col: str = "load_date", source_col: str = "record_source") -> DataFrame:
    """One row per distinct non-NULL business key with its earliest load date.

    ``record_source`` names the source of that date; on a tie the earlier listed source wins.
    Rows without a load date are ignored unless a key has no dated row at all.
    With ``existing``, stored keys keep their rows and only unseen keys are added (the result
    is the stored hub plus the new rows). Keys are aggregated per source partition before the
    shuffle, so repeated keys cost little.
    """
    # (date, source rank) is packed into one bigint, days * n + rank, so the earliest pair is a
    # plain min: Spark then aggregates with its hash aggregate and combines on the map side.
    n = len(sources)
    parts = None
    for rank, src in enumerate(sources):
        code = F.unix_date(src.load_date).cast("bigint") * F.lit(n) + F.lit(rank)
        part = src.frame.select(*[F.col(k).alias(name) for k, name in zip(src.keys, keys)], code.alias("_code"))
        parts = part if parts is None else parts.unionByName(part)
    not_null = parts.where(F.greatest(*[F.col(k).isNull().cast("int") for k in keys], F.lit(0)) == 0)
    first = not_null.groupBy(*keys).agg(F.min("_code").alias("_code"))
    names = F.array(*[F.lit(src.name) for src in sources])
    rows = first.select(*keys,
                        F.date_from_unix_date(F.floor(F.col("_code") / F.lit(n)).cast("int")).alias(date_col),
                        F.element_at(names, (F.pmod(F.col("_code"), F.lit(n)) + 1).cast("int")).alias(source_col))
    if existing is None:
        return rows
    new_rows = rows.join(existing.select(*keys), keys, "left_anti")
    return existing.select(*rows.columns).unionByName(new_rows)


def link(pairs: DataFrame, keys: list[str], load_date: Column, parents: list[tuple[DataFrame, list[str]]],
         existing: DataFrame | None = None, date_col: str = "load_date") -> DataFrame:
    """One row per distinct key combination whose keys all exist in their parent hubs.

    ``parents`` pairs each hub with the link columns that refer to it. Combinations are
    reduced to distinct keys (with their earliest load date) before the parent checks, so the
    semi-joins see one row per combination instead of one per input row.
    """
    not_null = pairs.where(F.greatest(*[F.col(k).isNull().cast("int") for k in keys], F.lit(0)) == 0)
    combos = not_null.groupBy(*keys).agg(F.min(load_date).alias(date_col))
    for hub_rows, cols in parents:
        combos = combos.join(hub_rows.select(*cols).distinct(), cols, "left_semi")
    combos = combos.select(*keys, date_col)
    if existing is None:
        return combos
    new_rows = combos.join(existing.select(*keys), keys, "left_anti")
    return existing.select(*combos.columns).unionByName(new_rows)


def satellite(changes: DataFrame, keys: list[str], order: list[str], attrs: list[str],
              existing: DataFrame | None = None, segment: Column | None = None) -> DataFrame:
    """Rows of ``changes`` that start a new attribute state of their key.

    Per key, rows in ``order`` are kept when they are the first or their attribute tuple
    differs from the previous row's (exact, NULL equal to NULL). With ``existing`` (the stored
    rows), each row is compared with what precedes it in time, stored or new, and the result
    holds only the rows to append. Rows loaded before therefore add nothing when they come
    again, whether they were stored or not. ``segment`` splits each key's window into ordered
    pieces (see ``keep_changes``).
    """
    if existing is None:
        return keep_changes(changes, keys, order, attrs, segment)
    touched = existing.join(changes.select(*keys).distinct(), keys, "left_semi").select(*changes.columns)
    # At equal places in the order stored rows come first.
    rows = touched.withColumn("_new", F.lit(0)).unionByName(changes.withColumn("_new", F.lit(1)))
    return keep_changes(rows, keys, [*order, "_new"], attrs, segment).where("_new = 1").drop("_new")

"""Versions, merges and history: type 1 and type 2 slowly changing dimensions.

Merges return the new full state as a DataFrame; writing it is the caller's step, usually
through a staged copy (see ``terrace.sources.tables.overwrite_parquet``). Every operator here is
a composition of joins, aggregates and key-partitioned windows, so Spark distributes the work
by key; nothing is gathered on the driver.
"""

from __future__ import annotations

from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from terrace.functions import null_safe_differs


def _cols(names) -> list[Column]:
    return [F.col(c) for c in names]


def latest_per_key(df: DataFrame, keys: list[str], order: list[str]) -> DataFrame:
    """The row with the greatest ``order`` tuple for each key, as stored.

    Built as an aggregate of ``max(struct(order, rest))`` so partial aggregation runs before
    the shuffle and a hot key never lands whole in one task. Ties between different rows are
    broken by the remaining columns, so the result is deterministic.
    """
    rest = [c for c in df.columns if c not in keys and c not in order]
    best = F.max(F.struct(*_cols(order), *_cols(rest))).alias("_best")
    out = df.groupBy(*keys).agg(best)
    return out.select(*keys, *[F.col(f"_best.{c}").alias(c) for c in order + rest]).select(*df.columns)


def latest_with_versions(df: DataFrame, keys: list[str], order: list[str], versions_col: str = "versions") -> DataFrame:
    """``latest_per_key`` plus the number of distinct rows of each key (NULL equal to NULL)."""
    distinct_rows = df.distinct()
    rest = [c for c in df.columns if c not in keys and c not in order]
    out = distinct_rows.groupBy(*keys).agg(
        F.max(F.struct(*_cols(order), *_cols(rest))).alias("_best"),
        F.count(F.lit(1)).alias(versions_col),
    )
    return out.select(*keys, *[F.col(f"_best.{c}").alias(c) for c in order + rest], versions_col) \
        .select(*df.columns, versions_col)


# Days of one key that a window orders together.
SEGMENT_DAYS = 32


def time_segment(df: DataFrame, column: str) -> Column | None:
    """The number of the 32-day period of a timestamp column, which splits a key's rows in order.

    Returns None for other types: after one row per (key, date) is kept, a date-ordered key
    has at most one row per day, so its window is already bounded by the calendar.
    """
    if df.schema[column].dataType.typeName() in ("timestamp", "timestamp_ntz"):
        return F.floor(F.unix_micros(F.col(column)) / F.lit(SEGMENT_DAYS * 86_400_000_000))
    return None


def keep_changes(df: DataFrame, keys: list[str], order: list[str], tracked: list[str],
                 segment: Column | None = None) -> DataFrame:
    """Rows that are the first of their key or whose tracked tuple differs from the previous row.

    Rows are ordered per key by ``order``; comparison is exact with NULL equal to NULL, so a
    change A, B, A keeps three rows and a repeat of the previous values is dropped.

    With ``segment`` (a column that grows with ``order``, such as the day of a timestamp) the
    window runs per (key, segment), and the first row of each segment is compared with the
    last row of the key's previous segment, taken from a one-row-per-segment summary. A key
    holding a large share of the rows is then spread over many tasks instead of one.
    """
    current = F.struct(*_cols(tracked))
    if segment is None:
        w = Window.partitionBy(*keys).orderBy(*_cols(order))
        differs = ~current.eqNullSafe(F.col("_prev"))
        return df.withColumn("_prev", F.lag(current).over(w)).where(differs).drop("_prev")
    w = Window.partitionBy(*keys, "_seg").orderBy(*_cols(order))
    marked = (df.withColumn("_seg", segment)
              .withColumn("_prev", F.lag(current).over(w))
              .withColumn("_first", F.row_number().over(w) == 1))
    last = marked.groupBy(*keys, "_seg").agg(
        F.max(F.struct(*_cols(order), current.alias("_t"))).alias("_last"))
    seg_order = Window.partitionBy(*keys).orderBy("_seg")
    boundary = last.select(*keys, "_seg", F.lag(F.col("_last._t")).over(seg_order).alias("_seg_prev"))
    joined = marked.join(boundary, keys + ["_seg"], "left")
    prev = F.when(F.col("_first"), F.col("_seg_prev")).otherwise(F.col("_prev"))
    return joined.where(~current.eqNullSafe(prev)).select(*df.columns)


def close_ranges(versions: DataFrame, keys: list[str], start: str, end: str, flag: str = "current_flag",
                 segment: Column | None = None) -> DataFrame:
    """Give each version ``end`` = the next version's ``start`` (NULL for the last) and a flag.

    ``segment`` splits each key's versions as in ``keep_changes``; the last version of a
    segment ends where the key's next non-empty segment begins.
    """
    if segment is None:
        w = Window.partitionBy(*keys).orderBy(start)
        closed = versions.withColumn(end, F.lead(F.col(start)).over(w))
    else:
        w = Window.partitionBy(*keys, "_seg").orderBy(start)
        marked = versions.withColumn("_seg", segment).withColumn("_next", F.lead(F.col(start)).over(w))
        firsts = marked.groupBy(*keys, "_seg").agg(F.min(start).alias("_seg_first"))
        seg_order = Window.partitionBy(*keys).orderBy("_seg")
        boundary = firsts.select(*keys, "_seg", F.lead("_seg_first").over(seg_order).alias("_next_seg"))
        closed = (marked.join(boundary, keys + ["_seg"], "left")
                  .withColumn(end, F.coalesce(F.col("_next"), F.col("_next_seg")))
                  .select(*versions.columns, end))
    return closed.withColumn(flag, F.when(F.col(end).isNull(), F.lit(1)).otherwise(F.lit(0)))


def versions_from_changes(changes: DataFrame, keys: list[str], effective: str, tiebreak: list[str],
                          tracked: list[str], carry: list[str] | None = None,
                          start: str = "start_ts", end: str = "end_ts") -> DataFrame:
    """Type 2 versions rebuilt from dated change rows, with ranges taken from the data.

    Among a key's rows with equal ``effective`` only the one with the greatest ``tiebreak``
    counts. In ``effective`` order a counted row opens a version when its tracked values differ
    from the previous counted row's, else it is absorbed. Ranges are half-open
    ``[start, end)``; the last version is current. Arrival order does not matter.
    Timestamp-ordered windows are split by period (see ``keep_changes``), so no key needs one task.
    """
    carry = carry or []
    segment = time_segment(changes, effective)
    counted = latest_per_key(changes.select(*keys, effective, *tiebreak, *tracked, *carry), keys + [effective], tiebreak)
    opened = keep_changes(counted, keys, [effective], tracked, segment)
    versions = opened.select(*keys, *carry, *tracked, F.col(effective).alias(start))
    end_segment = None if segment is None else time_segment(versions, start)
    return close_ranges(versions, keys, start, end, segment=end_segment)


def as_of(history: DataFrame, when: Column, start: str = "start_date", end: str = "end_date") -> DataFrame:
    """Versions valid at ``when``: ``start <= when < end``, an open end being unbounded."""
    return history.where((F.col(start) <= when) & (F.col(end).isNull() | (when < F.col(end))))


def scd1_merge(target: DataFrame, source: DataFrame, keys: list[str], update: list[str], as_of_ts: Column,
               stamp: str = "last_updated", order: list[str] | None = None) -> DataFrame:
    """Type 1 merge: matched keys take the source's ``update`` columns, new keys are inserted.

    Matched rows are restamped with ``as_of_ts`` even when nothing changed, and a NULL in the
    source overwrites the stored value. Target-only rows are unchanged; nothing is deleted.
    NULL keys never match. Columns of the target that are not in ``update`` keep the target's
    values on a match and take the source's on insert. A key repeated in ``source`` keeps its
    row with the greatest ``order`` tuple; without ``order`` a repeated key fails the job.
    """
    if order:
        source = latest_per_key(source, keys, order).select(*source.columns)
    else:
        # NULL keys match nothing, so any number of them may be inserted.
        known = reduce(and_, (F.col(k).isNotNull() for k in keys))
        repeats = F.when(known, F.count(F.lit(1)).over(Window.partitionBy(*keys))).otherwise(F.lit(1))
        source = source.withColumn("_n", repeats).withColumn(
            "_n", F.when(F.col("_n") > 1, F.raise_error(F.lit("source holds a key more than once"))).otherwise(F.col("_n"))
        ).where(F.col("_n") == 1).drop("_n")
    t = target.withColumn("_in_t", F.lit(True))
    s = source.withColumn("_in_s", F.lit(True))
    joined = t.alias("t").join(s.alias("s"), [F.col(f"t.{k}") == F.col(f"s.{k}") for k in keys], "full_outer")
    in_t = F.col("_in_t").isNotNull()
    in_s = F.col("_in_s").isNotNull()
    out = []
    for c in target.columns:
        if c in keys:
            out.append(F.when(in_t, F.col(f"t.{c}")).otherwise(F.col(f"s.{c}")).alias(c))
        elif c == stamp:
            out.append(F.when(in_s, as_of_ts).otherwise(F.col(f"t.{c}")).alias(c))
        elif c in update:
            out.append(F.when(in_s, F.col(f"s.{c}")).otherwise(F.col(f"t.{c}")).alias(c))
        else:
            out.append(F.when(in_t, F.col(f"t.{c}")).otherwise(F.col(f"s.{c}")).alias(c))
    return joined.select(*out)


def scd2_merge(history: DataFrame, source: DataFrame, keys: list[str], tracked: list[str], as_of_date: Column,
               start: str = "start_date", end: str = "end_date", flag: str = "current_flag") -> DataFrame:
    """Type 2 merge of one source batch (one row per key) into a history as of a date.

    A key whose tracked values changed (exact, NULL equal to NULL) has its current version
    closed at ``as_of_date`` and a new version opened there; if the current version already
    started on that date its values are replaced instead. New keys open at the date; keys not
    in the source stay current; closed versions are never touched. The job fails when the date
    lies before the start of any current version.
    """
    closed_hist = history.where(F.col(flag) == 0)
    current = history.where(F.col(flag) == 1)
    t = current.withColumn("_in_t", F.lit(True))
    s = source.select(*keys, *tracked).withColumn("_in_s", F.lit(True))
    j = t.alias("t").join(s.alias("s"), [F.col(f"t.{k}") == F.col(f"s.{k}") for k in keys], "full_outer")
    in_t = F.col("_in_t").isNotNull()
    in_s = F.col("_in_s").isNotNull()
    key_cols = [F.when(in_t, F.col(f"t.{k}")).otherwise(F.col(f"s.{k}")).alias(k) for k in keys]
    changed = in_t & in_s & null_safe_differs([F.col(f"t.{c}") for c in tracked], [F.col(f"s.{c}") for c in tracked])
    t_start = F.col(f"t.{start}")
    guard = F.when(in_t & (t_start > as_of_date),
                   F.raise_error(F.lit("merge date lies before the start of a current version")))
    null_date = F.lit(None).cast("date")

    def version(vals, st, en, fl):
        return F.struct(*[v.alias(c) for v, c in zip(vals, tracked)], st.alias(start), en.alias(end), F.lit(fl).alias(flag))

    t_vals = [F.col(f"t.{c}") for c in tracked]
    s_vals = [F.col(f"s.{c}") for c in tracked]
    same_day = changed & (t_start == as_of_date)
    first = (F.when(~in_t, version(s_vals, as_of_date, null_date, 1))
             .when(same_day, version(s_vals, t_start, null_date, 1))
             .when(changed, version(t_vals, t_start, as_of_date, 0))
             .otherwise(version(t_vals, t_start, F.col(f"t.{end}"), 1)))
    second = F.when(changed & ~same_day, version(s_vals, as_of_date, null_date, 1))
    rows = j.select(*key_cols, guard.alias("_guard"),
                    F.filter(F.array(first, second), lambda v: v.isNotNull()).alias("_v"))
    merged = rows.select(*keys, "_guard", F.explode("_v").alias("_v")).select(*keys, "_v.*", "_guard")
    merged = merged.where(F.col("_guard").isNull()).drop("_guard")
    return closed_hist.select(*merged.columns).unionByName(merged)


def history_anomalies(history: DataFrame, keys: list[str], start: str = "start_date", end: str = "end_date",
                      flag: str = "current_flag") -> DataFrame:
    """Per key: current rows, overlaps, gaps and bad flags; only keys with an anomaly.

    Consecutive versions (by start) overlap when the later starts before the earlier ends or
    the earlier is open, and leave a gap when the earlier ends before the later starts. A flag
    is bad when a current version has an end or a closed one has none.
    """
    w = Window.partitionBy(*keys).orderBy(start)
    nxt = F.lead(F.col(start)).over(w)
    marked = history.withColumn("_next_start", nxt)
    has_next = F.col("_next_start").isNotNull()
    overlap = has_next & (F.col(end).isNull() | (F.col("_next_start") < F.col(end)))
    gap = has_next & (F.col(end) < F.col("_next_start"))
    bad = ((F.col(flag) == 1) & F.col(end).isNotNull()) | ((F.col(flag) == 0) & F.col(end).isNull())
    per_key = marked.groupBy(*keys).agg(
        F.count_if(F.col(flag) == 1).alias("current_rows"),
        F.count_if(overlap).alias("overlaps"),
        F.count_if(gap).alias("gaps"),
        F.count_if(bad).alias("bad_flags"),
    )
    return per_key.where((F.col("current_rows") != 1) | (F.col("overlaps") > 0) | (F.col("gaps") > 0)
                         | (F.col("bad_flags") > 0))


def join_as_of(rows: DataFrame, versions: DataFrame, keys: list[str], at: str, start: str, end: str,
               version: list[str]) -> DataFrame:
    """Give each row the ``version`` columns of its key's version that is valid at its own time.

    ``versions`` holds half-open ranges [start, end) per key, without gaps between them; empty
    ranges are never valid. A row before its key's first version takes that one; a NULL key or one
    without versions gives NULL. ``rows`` keep their columns and their number.

    Rows and versions are ordered together by time in 32-day periods. A period's rows find versions
    that start in it directly, and earlier ones through a summary with one row per period, so no
    task orders a key's whole history and no row meets more than one version.
    """
    known = reduce(and_, (F.col(k).isNotNull() for k in keys))
    valid = versions.where(known & (F.col(end).isNull() | (F.col(end) > F.col(start))))
    found = F.struct(*[F.col(c).alias(f"v{i}") for i, c in enumerate(version)])
    named = [F.col(k).alias(f"k{i}") for i, k in enumerate(keys)]
    ids = [f"k{i}" for i in range(len(keys))]
    starts = valid.select(*named, F.col(start).alias("time"), F.lit(0).alias("kind"), found.alias("version"))
    asked = rows.where(known).select(*named, F.col(at).alias("time"), F.lit(1).alias("kind"), F.struct("*").alias("row"))
    events = starts.unionByName(asked, allowMissingColumns=True)
    events = events.withColumn("period", F.coalesce(time_segment(events, "time"), F.lit(0)))
    order = Window.partitionBy(*ids, "period").orderBy("time", "kind")
    seen = events.withColumn("near", F.last("version", ignorenulls=True).over(order))
    periods = seen.groupBy(*ids, "period").agg(
        F.max(F.when(F.col("kind") == 0, F.struct("time", "version"))).alias("last"),
        F.min(F.when(F.col("kind") == 0, F.struct("time", "version"))).alias("first"))
    by_period = Window.partitionBy(*ids).orderBy("period")
    earlier = F.last("last", ignorenulls=True).over(by_period.rowsBetween(Window.unboundedPreceding, -1))
    later = F.first("first", ignorenulls=True).over(by_period.rowsBetween(0, Window.unboundedFollowing))
    periods = periods.select(*ids, "period", earlier["version"].alias("earlier"), later["version"].alias("later"))
    joined = seen.where("kind = 1").join(periods, [*ids, "period"])
    chosen = joined.select("row.*", F.coalesce("near", "earlier", "later").alias("version"))
    out = [F.col("version")[f"v{i}"].alias(c) for i, c in enumerate(version)]
    unknown = rows.where(~known).select("*", *[F.lit(None).cast(versions.schema[c].dataType).alias(c) for c in version])
    return chosen.select(*[F.col(f"`{c}`") for c in rows.columns], *out).unionAll(unknown)

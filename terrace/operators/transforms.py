"""Row-level transforms used between layers: renames, batch stamps and derived fields."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def rename(df: DataFrame, mapping: dict[str, str]) -> DataFrame:
    """Rename columns (source name to target name); other columns are kept in place."""
    return df.withColumnsRenamed(mapping)


def stamp(df: DataFrame, batch_id: str, loaded_at: dt.datetime | None = None,
          batch_col: str = "batch_id", loaded_col: str = "loaded_at") -> DataFrame:
    """Add the load's batch id and load time to every row.

    Give ``loaded_at`` to make a rerun reproduce the same rows; without it the query's
    current time is used (one value for the whole query).
    """
    when = F.lit(loaded_at).cast("timestamp") if loaded_at is not None else F.current_timestamp()
    return df.withColumns({batch_col: F.lit(batch_id), loaded_col: when})


def derive(df: DataFrame, fields: dict[str, Column | str]) -> DataFrame:
    """Add reporting fields from column expressions or SQL expression text."""
    return df.withColumns({name: F.expr(e) if isinstance(e, str) else e for name, e in fields.items()})

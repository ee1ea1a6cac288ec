"""Folders of CSV files of any size, read by many tasks even when one file holds all rows.

A line break ends a record only outside quotes, so a task that starts in the middle of a file must
know whether it starts inside a quoted field. A first pass counts the quotes of each block of each
file; running sums over the blocks give every block its starting state. The second pass then cuts
each block into records on its own. The few records that cross a block's end are joined afterwards.

Files follow RFC 4180: fields with commas, quotes or line breaks are quoted, and quotes in them are
doubled. Records end at LF or CR LF. Each file starts with the same header line.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from terrace.session import ensure_checkpoint_dir
from terrace.sources.landing import BYTE_ORDER_MARK, FIELD_PATTERN, unquote

RECORDS = "file string, block bigint, place bigint, record string, opens boolean, closes boolean"


def _lines(spark: SparkSession, path: str) -> DataFrame:
    """Lines with the file and the block they start in, in order within each block."""
    return spark.read.option("lineSep", "\n").text(path).select(
        F.col("_metadata.file_path").alias("file"), F.col("_metadata.file_block_start").alias("block"), "value")


def _blocks(lines: DataFrame) -> DataFrame:
    """For each block of a file: whether it starts (inside) and ends (left_open) in a quoted field."""
    quotes = F.length("value") - F.length(F.replace("value", F.lit('"'), F.lit("")))
    counted = lines.groupBy("file", "block").agg(F.sum(quotes).alias("quotes"))
    until = F.sum("quotes").over(Window.partitionBy("file").orderBy("block"))
    return counted.select("file", "block", ((until - F.col("quotes")) % 2 == 1).alias("inside"),
                          (until % 2 == 1).alias("left_open"))


def _cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Records of the lines of whole blocks; the first and last of a block may be incomplete."""
    names = [f.split(" ")[0] for f in RECORDS.split(", ")]
    current, inside, waiting, begun, place = None, False, [], True, 0

    def rows(records: list[tuple[str, bool, bool]]) -> pa.RecordBatch:
        nonlocal place
        at = range(place, place + len(records))
        place += len(records)
        columns = [[current[0]] * len(records), [current[1]] * len(records), at, *zip(*records)]
        types = [pa.string(), pa.int64(), pa.int64(), pa.string(), pa.bool_(), pa.bool_()]
        return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types)], names)

    for batch in batches:
        quotes = pc.count_substring(batch["value"], '"').to_pylist()
        found = []
        for file, block, starts_inside, line, n in zip(*(batch[c].to_pylist() for c in ("file", "block", "inside", "value")), quotes):
            if current != (file, block):
                if waiting:
                    found.append(("\n".join(waiting), begun, False))
                if found:
                    yield rows(found)
                current, inside, waiting, begun, found, place = (file, block), starts_inside, [], not starts_inside, [], 0
            inside ^= n % 2 == 1
            if inside:
                waiting.append(line)
            elif waiting:
                found.append(("\n".join([*waiting, line]), begun, True))
                waiting, begun = [], True
            else:
                found.append((line, begun, True))
                begun = True
        if found:
            yield rows(found)
    if waiting:
        yield rows([("\n".join(waiting), begun, False)])


def csv_records(spark: SparkSession, path: str) -> DataFrame:
    """Every record of the folder's files with its text as it stands there: file, block, place, record."""
    ensure_checkpoint_dir(spark)
    lines = _lines(spark, path)
    blocks = _blocks(lines).checkpoint()

    def cut(chosen: DataFrame) -> DataFrame:
        # One row per block of a file, so the table stays far below the size of the files.
        return lines.join(F.broadcast(chosen.drop("left_open")), ["file", "block"]).select(
            "file", "block", "inside", "value").mapInArrow(_cut, RECORDS)

    columns = ["file", "block", "place", "record"]
    whole = cut(blocks).where("opens and closes").select(columns)
    crossing = blocks.where("inside or left_open")
    if crossing.isEmpty():
        return whole
    pieces = cut(crossing).where("not (opens and closes)")
    number = F.sum(F.col("opens").cast("int")).over(Window.partitionBy("file").orderBy("block", "place"))
    joined = pieces.withColumn("number", number).groupBy("file", "number").agg(
        F.sort_array(F.collect_list(F.struct("block", "place", "record"))).alias("parts"))
    return whole.unionAll(joined.select("file", F.col("parts")[0]["block"], F.col("parts")[0]["place"],
                                        F.array_join("parts.record", "\n")))


def read_csv_folder(spark: SparkSession, path: str, schema: str | None = None) -> DataFrame:
    """The rows of all CSV files in a folder, with the columns of their common header.

    Empty fields are NULL; all other text is kept exactly. With ``schema`` (DDL) columns get their
    types by name, and a value that does not fit fails the job; without it all are text. Files whose
    header differs raise ``ValueError``, and so does a folder without a header. Empty lines are no
    records, and missing last fields are NULL.
    """
    records = csv_records(spark, path).withColumn("record", F.regexp_replace("record", r"\r\z", ""))
    first = (F.col("block") == 0) & (F.col("place") == 0)
    fields = F.transform(F.regexp_extract_all("record", F.lit(FIELD_PATTERN), 1), unquote)
    opening = records.where(first).withColumn("record", F.regexp_replace("record", "^" + BYTE_ORDER_MARK, ""))
    headers = opening.select(fields.alias("names")).distinct().limit(2).collect()
    if len(headers) != 1:
        raise ValueError("the files have no header" if not headers else "the files have different headers")
    names = headers[0]["names"]
    rows = records.where(~first & (F.col("record") != "")).select(fields.alias("fields"))
    texts = rows.select([F.get("fields", F.lit(i)).alias(name) for i, name in enumerate(names)])
    if schema is None:
        return texts
    types = spark.createDataFrame([], schema).schema
    return texts.select([F.col(f"`{f.name}`").cast(f.dataType).alias(f.name) for f in types])

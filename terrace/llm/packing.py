"""Pack tokenized documents into sequences of a fixed length.

Documents become pieces of at most one sequence. Only the histogram of piece lengths, which has
at most as many entries as a sequence has tokens, reaches the driver. Shortest-pack-first places
its lengths, longest first, into the pack with the most room and counts equal packs as one
pattern. Each piece then finds its place by its rank among the pieces of its length.
"""

from __future__ import annotations

import heapq
import os
import zlib
from collections.abc import Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from terrace.llm import text as T
from terrace.llm.bpe import word_vocabulary
from terrace.session import ensure_checkpoint_dir
from terrace.sources.tables import read_table

SLICE_BYTES = 4 << 20


def plan_packs(histogram: dict[int, int], capacity: int) -> list[tuple[int, dict[int, int]]]:
    """Patterns as (number of packs, {length: pieces of that length in each pack})."""
    room: list[tuple[int, int]] = []  # (-space left, pattern)
    packs: list[tuple[int, dict[int, int]]] = []

    def add(count: int, content: dict[int, int]) -> None:
        packs.append((count, content))
        heapq.heappush(room, (sum(n * k for n, k in content.items()) - capacity, len(packs) - 1))

    for length in sorted(histogram, reverse=True):
        left = histogram[length]
        while left:
            if not room or -room[0][0] < length:
                each = capacity // length if left > capacity // length and not room else 1
                add(left // each, {length: each})
                left %= each
                continue
            space, at = heapq.heappop(room)
            count, content = packs[at]
            if left < count:
                packs[at] = (count - left, content)
                heapq.heappush(room, (space, at))
                add(left, content | {length: content.get(length, 0) + 1})
                left = 0
                continue
            # As many at once as leave this pattern the emptiest, at least one.
            next_space = -room[0][0] if room else 0
            each = max(1, min(-space // length, (-space - next_space) // length, left // count))
            packs[at] = (0, {})
            add(count, content | {length: content.get(length, 0) + each})
            left -= each * count
    return [p for p in packs if p[0]]


def _places(packs: list[tuple[int, dict[int, int]]]) -> np.ndarray:
    """Rows (length, first rank, first sequence, pieces per sequence, offset), sorted."""
    rows, taken, sequence = [], {}, 0
    for count, content in packs:
        offset = 0
        for length, each in content.items():
            rows.append((length, taken.get(length, 0), sequence, each, offset))
            taken[length] = taken.get(length, 0) + count * each
            offset += length * each
        sequence += count
    return np.array(sorted(rows), np.int64).reshape(-1, 5)


def token_pieces(docs: DataFrame, definition: str, end_id: int, capacity: int, doc_id: str = "doc_id",
                 text: str = "text", with_ids: bool = False) -> DataFrame:
    """Tokenize texts, close each with ``end_id`` and cut it into pieces of at most ``capacity`` ids."""
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        vocabulary = word_vocabulary(definition)
        for batch in batches:
            for rows, data, offsets in T.slices(batch, "body", SLICE_BYTES):
                ids, at = vocabulary.encode(data, offsets)
                out: list[tuple] = []
                parts: list[np.ndarray] = []
                for number, a, b in zip(rows["doc_id"].to_pylist(), at[:-1], at[1:]):
                    own = np.append(ids[a:b], np.uint32(end_id)).astype("<u4")
                    for start in range(0, len(own), capacity):
                        part = own[start:start + capacity]
                        out.append((number, start, len(part), zlib.crc32(part), len(own)))
                        parts.append(part)
                columns = [pa.array(c, pa.int64()) for c in zip(*out)]
                if with_ids:
                    columns.append(pa.ListArray.from_arrays(np.cumsum([0] + [len(p) for p in parts]).astype(np.int32),
                                                            np.concatenate(parts).astype(np.int32)))
                yield pa.RecordBatch.from_arrays(columns, names)

    names = ["doc_id", "start", "length", "ids_crc32", "doc_tokens"] + ["ids"] * with_ids
    return docs.select(F.col(doc_id).cast("bigint").alias("doc_id"), T.utf8(text).alias("body")).mapInArrow(
        cut, ", ".join(f"{n} {'array<int>' if n == 'ids' else 'bigint'}" for n in names))


def pack_documents(docs: DataFrame, tokenizer: str, end_id: int = 2, capacity: int = 4096, doc_id: str = "doc_id",
                   text: str = "text", with_ids: bool = False) -> DataFrame:
    """Assign every token of every text to one place in sequences of ``capacity`` tokens.

    ``tokenizer`` is the path of a vocabulary file whose tokens end with the word. Returns one row
    per piece: doc_id, start (ids of its document before it), length, ids_crc32 (of the ids as
    little-endian unsigned 32-bit integers), doc_tokens, sequence_id and offset, plus the ids
    themselves on request. Offsets of a sequence leave no gap; what it lacks at its end is padding.
    A NULL or empty text is its end id alone; repeated rows and rows without an id are packed like
    others; an empty table gives no rows; other columns are ignored.
    """
    ensure_checkpoint_dir(docs.sparkSession)
    pieces = token_pieces(docs, Path(tokenizer).read_text(encoding="utf-8"), end_id, capacity, doc_id, text, with_ids)
    pieces = pieces.withColumns({"part": F.spark_partition_id(), "row": F.monotonically_increasing_id()}).checkpoint()
    counts = pieces.groupBy("length", "part").agg(F.count("*").alias("n"))
    histogram = {r["length"]: r["n"] for r in counts.groupBy("length").agg(F.sum("n").alias("n")).collect()}
    places = _places(plan_packs(histogram, capacity))

    earlier = counts.withColumn("earlier", F.sum("n").over(Window.partitionBy("length").orderBy("part")) - F.col("n"))
    ranked = pieces.withColumn("rank", F.row_number().over(Window.partitionBy("length", "part").orderBy("row")) - 1)
    ranked = ranked.join(earlier.drop("n"), ["length", "part"]).withColumn("rank", F.col("rank") + F.col("earlier"))

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        keys = (places[:, 0] << 48) + places[:, 1]
        for batch in batches:
            length, rank = (batch[c].to_numpy() for c in ("length", "rank"))
            _, first, sequence, each, offset = places[np.searchsorted(keys, (length << 48) + rank, "right") - 1].T
            step = rank - first
            yield pa.RecordBatch.from_arrays(
                [*(batch[n] for n in names), pa.array(sequence + step // each), pa.array(offset + step % each * length)],
                [*names, "sequence_id", "offset"])

    names = [n for n in pieces.columns if n not in ("part", "row")]
    return ranked.select(*names, F.col("rank").cast("bigint").alias("rank")).mapInArrow(
        place, ", ".join(f"{n} {pieces.schema[n].dataType.simpleString()}" for n in names) + ", sequence_id bigint, offset bigint")


def packed_documents(spark: SparkSession, base: str) -> DataFrame:
    """Every document packed into sequences of 4096 tokens, with the vocabulary in TOKENIZER_DIR."""
    return pack_documents(read_table(spark, base, "documents"), os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))

"""Near-duplicate documents: groups linked by the Jaccard similarity of their word shingles.

One hash function orders the shingles of every document, and the smallest values of each set
(bottom-k) are its sketch. Runs of neighbouring retained values name inverted lists; documents
that meet in a list are candidates, the sketch of their union estimates their similarity, and the
full sets confirm each link.

A list is compared through its most connected member first, so thousands of variants of one text
cost one comparison each. Where the links found leave a list in several components, its members
are looked up once more by their rarest shingles, and those of different components compared.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from terrace.llm import text as T
from terrace.llm.graph import components
from terrace.session import ensure_checkpoint_dir
from terrace.sources.tables import read_table

RETAINED = 48
WIDE = 1024
BLOCK = 256


def _shingle_sets(data: np.ndarray, offsets: np.ndarray, width: int) -> Iterator[np.ndarray]:
    """The sorted distinct shingle hashes of each text."""
    words = T.find_words(data, offsets)
    hashes = T.word_hashes(data, words)
    runs = hashes
    for k in range(1, width):
        runs = T.mix(runs[:-1] * np.uint64(3) + hashes[k:]) if len(runs) > 1 else runs[:0]
    for a, b in zip(words.first[:-1], words.first[1:]):
        if b - a >= width:
            yield np.unique(runs[a:b - width + 1])
        elif b > a:
            whole = hashes[a:a + 1]
            for k in range(a + 1, b):
                whole = T.mix(whole * np.uint64(3) + hashes[k:k + 1])
            yield whole
        else:
            yield hashes[:0]


def _set_id(members: np.ndarray) -> np.uint64:
    return T.mix(np.array([T.mix(members ^ np.uint64(0x5851F42D4C957F2D)).sum(dtype=np.uint64)]))[0]


def _sketches(width: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows, data, offsets in T.slices(batch, "body"):
                sets = list(_shingle_sets(data, offsets, width))
                kept = [s[:RETAINED].view(np.int64) for s in sets]
                yield pa.RecordBatch.from_arrays([
                    rows["doc_id"], pa.array([len(s) for s in sets], pa.int64()),
                    pa.array(np.array([_set_id(s) for s in sets], np.uint64).view(np.int64)),
                    pa.ListArray.from_arrays(np.cumsum([0] + [len(k) for k in kept]).astype(np.int32),
                                             np.concatenate(kept)),
                ], ["doc_id", "n_shingles", "node", "sketch"])
    return run


def _compare(width: int, percent: int):
    """Confirm candidates: rows come sorted so that each leader stands before its block of members."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        lead, lead_set = None, None
        for batch in batches:
            for rows, data, offsets in T.slices(batch, "body"):
                a, b = [], []
                for x, node, members in zip(rows["a"].to_pylist(), rows["node"].to_pylist(),
                                            _shingle_sets(data, offsets, width)):
                    if int(_set_id(members).view(np.int64)) != node:
                        continue  # another row that shares the id of the wanted one
                    if x == node:
                        lead, lead_set = x, members
                    elif x == lead:
                        at = np.minimum(np.searchsorted(lead_set, members), len(lead_set) - 1)
                        both = int((lead_set[at] == members).sum())
                        if 100 * both >= percent * (len(lead_set) + len(members) - both):
                            a.append(x)
                            b.append(node)
                yield pa.RecordBatch.from_arrays([pa.array(a, pa.int64()), pa.array(b, pa.int64())], ["a", "b"])
    return run


def _confirmed(pairs: DataFrame, nodes: DataFrame, texts: DataFrame, width: int, percent: int) -> DataFrame:
    """The pairs (a, b) whose full shingle sets are similar enough.

    The union's sketch drops pairs whose estimate lies over five standard deviations too low.
    A leader with many partners is repeated for each block of them, so no task holds them all.
    """
    left = nodes.select(F.col("node").alias("a"), F.col("sketch").alias("x"))
    right = nodes.select(F.col("node").alias("b"), F.col("sketch").alias("y"))
    union = F.slice(F.array_sort(F.array_union(F.transform("x", _unsigned), F.transform("y", _unsigned))), 1, RETAINED)
    shared = F.size(F.array_intersect(F.array_intersect(union, F.transform("x", _unsigned)),
                                      F.transform("y", _unsigned)))
    likely = (pairs.join(left, "a").join(right, "b").withColumn("union", union)
              .where((F.size("union") < RETAINED) | (100 * shared >= (percent - 30) * F.size("union")))
              .select("a", "b"))
    likely = likely.checkpoint()
    blocks = likely.groupBy("a").agg(F.ceil(F.count("*") / BLOCK).cast("int").alias("blocks"))
    members = likely.join(blocks, "a").select("a", F.col("b").alias("node"),
                                              F.pmod(F.xxhash64("b"), F.col("blocks")).cast("int").alias("block"))
    leaders = blocks.select("a", F.col("a").alias("node"), F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)).alias("block"))
    return (members.union(leaders).join(texts, "node")
            .repartition("a", "block").sortWithinPartitions("a", "block", F.col("a") != F.col("node"))
            .select("a", "node", "body")
            .mapInArrow(_compare(width, percent), "a bigint, b bigint").distinct())


def _widely_retained(width: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows, data, offsets in T.slices(batch, "body"):
                kept = [s[:WIDE].view(np.int64) for s in _shingle_sets(data, offsets, width)]
                yield pa.RecordBatch.from_arrays([
                    rows["node"],
                    pa.ListArray.from_arrays(np.cumsum([0] + [len(k) for k in kept]).astype(np.int32),
                                             np.concatenate(kept))], ["node", "values"])
    return run


def _sharing_rare_shingles(texts: DataFrame, labels: DataFrame, width: int, percent: int) -> DataFrame:
    """Pairs (a, b) of different components that may be similar, by their rarest shingles.

    ``labels`` holds node, label (its component) and n (hashes kept of its set) of each text.

    Similar sets share so many of their smallest 1024 hashes that, ordered from the rarest, the
    first few of one must hold one of the other's. Passages and phrases common to many texts come
    last in that order, so they bring no unrelated texts together. What follows a shared value in
    either order bounds what the two sets can share, and one of the two must hold the value very
    early. The share asked of sets that may be cut to 1024 lies five standard deviations under the
    one expected.
    """
    # Counting and joining share one shuffle of the two narrow columns, for which both must ask
    # the same of the keys. A value stands once in a text, so even one in all texts is a small part.
    values = (texts.mapInArrow(_widely_retained(width), "node bigint, values array<bigint>")
              .select("node", F.explode("values").alias("value"))
              .where("node IS NOT NULL AND value IS NOT NULL").repartition("value"))
    common = values.groupBy("value").agg(F.count("node").alias("texts")).where("texts > 1")
    # left: how many of a set's values stand from this one to the most common one.
    ranked = values.join(common, "value").join(labels, "node").withColumn(
        "left", F.row_number().over(Window.partitionBy("node").orderBy(F.desc("texts"), F.desc("value"))))
    whole = F.col("n") * 100 < percent * WIDE
    # Both sides of the join below read these few rows; unstored, each would rank all values again.
    rare = T.stored(ranked.withColumn("whole", whole).where(
        F.col("left") * 100 >= F.col("n") * F.when(whole, percent).otherwise(percent - 7)).drop("texts"), "rare-shingles")
    early = rare.where(~whole | (F.col("left") * (100 + percent) >= 2 * percent * F.col("n")))
    side = lambda entries, mark: entries.select("value", *[F.col(c).alias(f"{c}_{mark}") for c in ("node", "label", "n", "left", "whole")])
    shared = F.least("left_a", "left_b")
    enough = F.when(F.col("whole_a") & F.col("whole_b"), shared * (100 + percent) >= percent * (F.col("n_a") + F.col("n_b"))
                    ).otherwise(shared * 100 >= (percent - 7) * F.greatest("n_a", "n_b"))
    return (side(early, "a").join(side(rare, "b"), "value").where((F.col("label_a") != F.col("label_b")) & enough)
            .select(F.least("node_a", "node_b").alias("a"), F.greatest("node_a", "node_b").alias("b")).distinct())


def _unsigned(value):
    """Signed values in the order of the unsigned hashes that they hold."""
    return value.bitwiseXOR(F.lit(-(1 << 63)))


def near_duplicates(docs: DataFrame, width: int = 5, percent: int = 80, doc_id: str = "doc_id",
                    text: str = "text") -> DataFrame:
    """Group documents whose shingle sets share at least ``percent`` (80 or more) of their union.

    A-Z count as a-z. A set holds the distinct runs of ``width`` words; a text with fewer words is
    one run; a text without words has an empty set and links with nothing. Returns one row per
    row of ``docs``: doc_id, n_shingles, component_id (the smallest id reachable over links) and
    kept (this is that document). Repeated rows are kept or dropped alike. A row without an id
    takes part in no link; its component_id is NULL and it is kept. Other columns are ignored.

    Every link is found if a set has at most 48 shingles, as similar sets then share a run of
    retained values; for larger sets a link is missed with a probability below one in ten
    million. Shingles are compared as 64-bit hashes.
    """
    if not 80 <= percent <= 100:
        raise ValueError("percent must lie between 80 and 100")
    ensure_checkpoint_dir(docs.sparkSession)
    bodies = docs.select(F.col(doc_id).cast("bigint").alias("doc_id"), T.utf8(text).alias("body"))
    sets = bodies.mapInArrow(_sketches(width), "doc_id bigint, n_shingles bigint, node bigint, sketch array<bigint>").checkpoint()
    nodes = (sets.where("doc_id IS NOT NULL AND n_shingles > 0").groupBy("node", "n_shingles")
             .agg(F.min("doc_id").alias("doc_id"), F.first("sketch").alias("sketch")))
    run = lambda size: F.transform(F.sequence(F.lit(0), F.size("sketch") - size),
                                   lambda i: F.xxhash64(*[F.get("sketch", i + k) for k in range(size)]))
    # Similar sets with 4 and 5 shingles may share two neighbours only; larger ones share three.
    postings = nodes.where("n_shingles >= 4").select("node", F.explode(
        F.when(F.size("sketch") == 4, run(2)).when(F.size("sketch") == 5, F.concat(run(2), run(3)))
        .otherwise(run(3))).alias("list"))
    lists = postings.groupBy("list").agg(F.count("*").alias("size")).where("size > 1")
    postings = postings.join(lists, "list").checkpoint()
    reach = postings.groupBy("node").agg(F.sum("size").alias("reach"))
    nodes = nodes.join(reach, "node").checkpoint()
    texts = bodies.join(nodes.select("node", "doc_id"), "doc_id").select("node", "body").checkpoint()

    central = (postings.join(nodes.select("node", "reach"), "node").groupBy("list")
               .agg(F.max(F.struct("reach", "node")).alias("lead")))
    pairs = (postings.join(central, "list").select(F.col("lead.node").alias("a"), F.col("node").alias("b"))
             .where("a <> b").distinct().checkpoint())
    links = _confirmed(pairs, nodes, texts, width, percent).checkpoint()
    groups = components(links)
    # Stating what the later joins ask of the keys lets both uses of this table share one shuffle.
    labelled = (postings.where("list IS NOT NULL AND node IS NOT NULL").join(groups, "node", "left")
                .select("list", "node", F.coalesce("label", "node").alias("label")))
    split = labelled.groupBy("list").agg(F.min("label").alias("low"), F.max("label").alias("high")).where("low < high")
    still_open = labelled.join(split.select("list"), "list").select("node", "label").distinct()
    still_open = still_open.join(nodes.select("node", F.least("n_shingles", F.lit(WIDE)).alias("n")), "node").checkpoint()
    rest = _sharing_rare_shingles(texts.join(still_open.select("node"), "node"), still_open, width, percent)
    compared = pairs.union(pairs.select("b", "a"))
    found = _confirmed(rest.join(compared, ["a", "b"], "left_anti"), nodes, texts, width, percent).checkpoint()
    if not found.isEmpty():
        groups = components(groups.toDF("a", "b").union(found))

    firsts = sets.groupBy("node").agg(F.min("doc_id").alias("first"))
    labels = firsts.join(groups, "node", "left").withColumn("label", F.coalesce("label", "node"))
    smallest = labels.groupBy("label").agg(F.min("first").alias("component_id"))
    of_node = labels.join(smallest, "label").select("node", "component_id")
    joined = sets.select("doc_id", "n_shingles", "node").join(of_node, "node")
    component = F.when(F.col("n_shingles") == 0, F.col("doc_id")).when(F.col("doc_id").isNotNull(), F.col("component_id"))
    return joined.select("doc_id", "n_shingles", component.alias("component_id")).withColumn(
        "kept", F.coalesce(F.col("doc_id") == F.col("component_id"), F.lit(True)))


def near_duplicate_documents(spark: SparkSession, base: str) -> DataFrame:
    """Groups of near-duplicate documents by shingles of two words."""
    return near_duplicates(read_table(spark, base, "documents"), width=2)

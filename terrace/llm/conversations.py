"""Repair of broken conversations at least cost, by a Viterbi search that runs on parts in parallel.

A sound conversation is an optional system turn and then pairs of a user and an assistant turn. Each
turn may be kept, given the other role or deleted, and empty turns may be inserted; the cheapest
edits win. Conversations are sorted and cut into parts. Every part computes its costs backwards from
a guessed cost vector, and parts whose guess differs from what the next part found by more than a
constant run again, until none does. Few do, since the best paths soon meet whatever the guess was.
The edits are then traced forwards in the same way, from a guessed role of the turn before.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Callable, Iterable, Iterator

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from terrace.llm.text import stored

PART_TURNS = 2048
PART_BYTES = 4 << 20
KEEP, REROLE, DELETE, INSERT, TRUNCATED = 0, 2, 3, 2, 1
# What stands before a turn: nothing, a system turn, a user turn or an assistant turn.
NOTHING, SYSTEM, USER, ASSISTANT = range(4)
# The role of the next user or assistant turn after each of these.
NEXT = (USER, USER, ASSISTANT, USER)
NAMES = {USER: "user", ASSISTANT: "assistant"}
INITIALS = "sua"
SOUND, CUT_OFF, UNFIT = range(3)
# Costs of ending after each of them, insertions included.
END = [0, 2 * INSERT, INSERT, 0]
_BLANK = re.compile(r"[\x20\x09-\x0D]*\Z")
_WHOLE = re.compile(r".*[.!?][\x20\x09-\x0D]*\Z", re.S)


def _edits(initial: int, fault: int) -> list[list[tuple[str, int, int]]]:
    """Per state: the edits of a turn as (letter, cost, state after it), in order of their letters."""
    out = []
    for state in range(4):
        edits = [("D", DELETE, state)]
        if fault != UNFIT:
            extra = TRUNCATED if fault == CUT_OFF else 0
            fits = state == NOTHING if initial == 0 else initial < 3 and NEXT[state] == initial + 1
            if fits:
                edits.append(("K", KEEP + extra, initial + 1))
            edits.append(("R", REROLE + extra, NEXT[state]))
        out.append(edits)
    return out


EDITS = [_edits(code // 3, code % 3) for code in range(12)]


def costs(codes: bytes, after: list[int]) -> list[list[int]]:
    """The cheapest cost from every turn on, per state; ``after`` holds those from the part's end on."""
    out = [after]
    for code in reversed(codes):
        later = out[-1]
        here = [min(cost + later[to] for _, cost, to in edits) for edits in EDITS[code]]
        here[USER], here[ASSISTANT] = min(here[USER], INSERT + here[ASSISTANT]), min(here[ASSISTANT], INSERT + here[USER])
        out.append([min(here[NOTHING], INSERT + here[USER]), min(here[SYSTEM], INSERT + here[USER]), *here[2:]])
    return out[::-1]


def trace(codes: bytes, after: list[int], state: int, last: bool) -> tuple[str, int]:
    """The least letters of the cheapest edits from ``state`` on, and the state they end in.

    Insertions at the end belong to the next part, if there is one.
    """
    cost, letters, at = costs(codes, after), [], 0
    while at < len(codes) or (last and cost[at][state]):
        here = cost[at][state]
        edits = EDITS[codes[at]][state] if at < len(codes) else []
        best = next(((letter, to) for letter, price, to in edits if price + cost[at + 1][to] == here), None)
        if here == INSERT + cost[at][NEXT[state]] and (best is None or best[0] > "I"):
            best = ("I", NEXT[state])
        else:
            at += 1
        letters.append(best[0])
        state = best[1]
    return "".join(letters), state


def _mapped(df: DataFrame, row: Callable[[dict], dict], schema: str) -> DataFrame:
    """Each row of ``df`` through a function of dictionaries."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, 64):
                yield _batch([row(r) for r in batch.slice(at, 64).to_pylist()], names)
    names = [f.split(" ")[0] for f in schema.split(", ")]
    return df.mapInArrow(run, schema)


def _batch(rows: list[dict], names: list[str], types: dict[str, pa.DataType] | None = None) -> pa.RecordBatch:
    known = {"edits": pa.string(), "codes": pa.binary(), "roles": pa.list_(pa.string()), "texts": pa.list_(pa.string()),
             "after": pa.list_(pa.int64()), "before": pa.list_(pa.int64()), **(types or {})}
    return pa.RecordBatch.from_arrays([pa.array([r[n] for r in rows], known.get(n, pa.int64())) for n in names], names)


def _parts(turns: DataFrame) -> DataFrame:
    """Sorted turns in parts of bounded size; the numbers of a conversation's parts grow."""
    order = ["conv_id", "turn", "role", "text"]
    names = ["part", "conv_id", "roles", "texts", "first_turn", "last_turn", "turns"]
    conv_type = turns.schema["conv_id"].dataType.simpleString()

    def cut(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, size, current, done = TaskContext.get().partitionId() << 33, 0, None, []
        for batch in batches:
            kind = {"conv_id": batch.schema.field("conv_id").type}
            for conv_id, turn, role, text in zip(*(batch[n].to_pylist() for n in order)):
                full = current and (len(current["roles"]) >= PART_TURNS or size >= PART_BYTES)
                if current is None or current["conv_id"] != conv_id or full:
                    if current:
                        done.append(current)
                    if len(done) >= 256 or full:
                        yield _batch(done, names, kind)
                        done = []
                    current = {"part": part, "conv_id": conv_id, "roles": [], "texts": [], "first_turn": None,
                               "last_turn": None, "turns": 0}
                    part, size = part + 1, 0
                current["roles"].append(role)
                current["texts"].append(text)
                size += len(text) + len(role)
                if turn is not None and turn != current["last_turn"]:
                    current["turns"] += 1
                    current["last_turn"] = turn
                    if current["first_turn"] is None:
                        current["first_turn"] = turn
        if current:
            yield _batch([*done, current], names, kind)

    schema = (f"part bigint, conv_id {conv_type}, roles array<string>, texts array<string>, first_turn bigint, "
              "last_turn bigint, turns bigint")
    return turns.repartitionByRange(*order).sortWithinPartitions(*order).mapInArrow(cut, schema)


def _coded(parts: DataFrame) -> DataFrame:
    """What the search needs of each part: a byte per turn, counts of faults, and its place."""
    order = Window.partitionBy("conv_id").orderBy("part")
    initial = lambda roles, at: F.substring(F.element_at(roles, at), 1, 1)
    places = parts.select("part", "conv_id", "first_turn", "last_turn", initial("roles", 1).alias("opening"),
                          initial("roles", -1).alias("closing")).select(
        "part", F.lag("part").over(order).isNull().alias("first"), F.lead("part").over(order).isNull().alias("last"),
        F.lag("closing").over(order).alias("earlier"),
        F.coalesce(F.lag("last_turn").over(order) == F.col("first_turn"), F.lit(False)).alias("continued"))
    # Turns of conversations with several parts that an earlier part holds already.
    mark = lambda role, text: F.md5(F.concat(F.length(role).cast("string"), F.lit(":"), role, text))
    several = parts.join(places.where("not (first and last)"), "part").select(
        "conv_id", "part", F.explode(F.zip_with("roles", "texts", mark)).alias("mark")).distinct()
    first_seen = F.min("part").over(Window.partitionBy("conv_id", "mark"))
    seen = several.withColumn("since", first_seen).where("since < part").groupBy("part").agg(F.collect_list("mark").alias("seen"))

    def code(r: dict) -> dict:
        known = set(r["seen"] or ())
        codes, previous, counts = bytearray(), r["earlier"], [0, 0, 0, 0]
        held = set()
        for role, text in zip(r["roles"], r["texts"]):
            repeated = (role, text) in held or (known and hashlib.md5(f"{len(role)}:{role}{text}".encode()).hexdigest() in known)
            held.add((role, text))
            fault = 0 if _BLANK.match(text) else 1 if repeated else 2 if not _WHOLE.match(text) else None
            if fault is not None:
                counts[fault] += 1
            initial = role[:1]
            if previous is not None and previous + initial not in ("su", "ua", "au"):
                counts[3] += 1
            previous = initial
            number = INITIALS.index(initial) if initial and initial in INITIALS else 3
            codes.append(3 * number + (SOUND if fault is None else CUT_OFF if fault == 2 else UNFIT))
        return {"part": r["part"], "codes": bytes(codes), "blank": counts[0], "duplicate": counts[1],
                "truncated": counts[2], "illegal": counts[3]}

    found = _mapped(parts.join(places, "part").join(seen, "part", "left").select("part", "roles", "texts", "earlier", "seen"),
                    code, "part bigint, codes binary, blank bigint, duplicate bigint, truncated bigint, illegal bigint")
    kept = parts.select("part", "conv_id", "first_turn", "last_turn", "turns")
    return kept.join(found, "part").join(places.drop("earlier"), "part")


def _settled(coded: DataFrame) -> DataFrame:
    """Every part with its cost vectors, the constant missing in them, and the state it starts in."""
    order = Window.partitionBy("conv_id").orderBy("part")
    vector = "part bigint, before array<bigint>"
    step = lambda r: {"part": r["part"], "before": costs(r["codes"], r["after"])[0]}
    ends = F.array(*map(F.lit, END)).cast("array<bigint>")
    guess = coded.withColumn("after", F.when(F.col("last"), ends).otherwise(F.array_repeat(F.lit(0).cast("bigint"), 4)))
    while True:
        now = stored(guess.join(_mapped(guess.select("part", "codes", "after"), step, vector), "part"), "turn-costs")
        now = now.withColumn("due", F.coalesce(F.lead("before").over(order), "after"))
        now = now.withColumn("shifts", F.zip_with("due", "after", lambda x, y: x - y))
        off = F.array_max("shifts") != F.array_min("shifts")
        if now.where(off).isEmpty():
            break
        guess = now.withColumn("after", F.when(off, F.col("due")).otherwise(F.col("after"))).select(guess.columns)
    now = now.withColumn("shift", F.col("shifts")[0]).drop("due", "shifts")
    end = lambda r: {"part": r["part"], "state_after": trace(r["codes"], r["after"], r["state"], r["last"])[1]}
    guess = now.withColumn("state", F.when(F.col("first"), NOTHING).otherwise(ASSISTANT).cast("bigint"))
    while not guess.where("not first").isEmpty():
        ended = _mapped(guess.select("part", "codes", "after", "state", "last"), end, "part bigint, state_after bigint")
        now = stored(guess.join(ended, "part"), "turn-states")
        now = now.withColumn("due", F.coalesce(F.lag("state_after").over(order), "state"))
        if now.where("due <> state").isEmpty():
            break
        guess = now.withColumn("state", F.col("due")).select(guess.columns)
    return guess


def repair_conversations(turns: DataFrame, conv_id: str = "conv_id", turn: str = "turn", role: str = "role",
                         text: str = "text") -> DataFrame:
    """Repair each conversation with the cheapest edits; of equally cheap ones the least letters win.

    Keep (K) costs 0, Rerole to user or assistant (R) 2, Delete (D) 3, Insert an empty user or
    assistant turn (I) 2. Blank turns and those with role and text of an earlier one must go. A turn
    that stays without ending in ``.``, ``!`` or ``?`` costs 1 more. Turns are ordered by turn (NULL
    first), role and text; roles count by their first letter; NULL role or text is empty.

    Returns the conversations in parts, ordered by ``part``: conv_id, part, edits (letters), roles
    and texts (the repaired turns), cost, blank, duplicate, truncated (turns by their first fault),
    illegal (neighbours that no sound conversation has), first_turn, last_turn, turns (different
    numbers not in an earlier part). Only long conversations have several parts. No turns, no rows.
    """
    rows = turns.select(F.col(conv_id).alias("conv_id"), F.col(turn).cast("bigint").alias("turn"),
                        *[F.coalesce(F.col(c).cast("string"), F.lit("")).alias(n) for c, n in ((role, "role"), (text, "text"))])
    parts = stored(_parts(rows), "conversation-parts")
    settled = _settled(stored(_coded(parts), "turn-codes"))

    def rewrite(r: dict) -> dict:
        letters, _ = trace(r["codes"], r["after"], r["state"], r["last"])
        state, at, roles, texts = r["state"], 0, [], []
        for letter in letters:
            if letter in "IR":
                state = NEXT[state]
                roles.append(NAMES[state])
                texts.append("" if letter == "I" else r["texts"][at])
            elif letter == "K":
                state = r["codes"][at] // 3 + 1
                roles.append(r["roles"][at])
                texts.append(r["texts"][at])
            at += letter != "I"
        return {"part": r["part"], "edits": letters, "roles": roles, "texts": texts}

    edited = _mapped(parts.select("part", "roles", "texts").join(
        settled.select("part", "codes", "after", "state", "last"), "part"), rewrite,
        "part bigint, edits string, roles array<string>, texts array<string>")
    cost = F.col("shift") + F.when(F.col("first"), F.col("before")[NOTHING]).otherwise(0)
    known = settled.select("part", "conv_id", cost.alias("cost"), "blank", "duplicate", "truncated", "illegal", "first_turn",
                           "last_turn", (F.col("turns") - F.col("continued").cast("int")).alias("turns"))
    return known.join(edited, "part")


def repair_report(parts: DataFrame) -> DataFrame:
    """One row per repaired conversation: its gaps and faults, cost, edits and a digest of the result.

    ``gaps`` counts turn numbers missing between the first and last. The digest is the SHA-256 of
    the lines ``role:text``; it passes over a conversation's parts in order and holds one at a time.
    """
    conv_type = parts.schema["conv_id"].dataType.simpleString()
    counts = ["blank", "duplicate", "truncated", "illegal", "cost"]
    gaps = F.coalesce(F.max("last_turn") - F.min("first_turn") + 1 - F.sum("turns"), F.lit(0))
    totals = parts.groupBy("conv_id").agg(gaps.alias("gaps"), *[F.sum(c).alias(c) for c in counts])

    def digest(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current = None
        for batch in batches:
            kind, done = batch.schema.field("conv_id").type, []
            pack = lambda rows: pa.RecordBatch.from_arrays(
                [pa.array([r[0] for r in rows], kind), pa.array(["".join(r[1]) for r in rows], pa.string()),
                 pa.array([r[2].hexdigest() for r in rows], pa.string())], ["conv_id", "audit", "repaired_sha256"])
            for at in range(batch.num_rows):
                conv_id, edits, roles, texts = (batch[n][at].as_py() for n in ("conv_id", "edits", "roles", "texts"))
                if current is None or current[0] != conv_id:
                    if current:
                        done.append(current)
                    current = [conv_id, [], hashlib.sha256(), False]
                current[1].append(edits)
                for line in map(":".join, zip(roles, texts)):
                    current[2].update((f"\n{line}" if current[3] else line).encode())
                    current[3] = True
            if done:
                yield pack(done)
        if current:
            yield pack([current])

    ordered = parts.select("conv_id", "part", "edits", "roles", "texts").repartition("conv_id").sortWithinPartitions("conv_id", "part")
    digests = ordered.mapInArrow(digest, f"conv_id {conv_type}, audit string, repaired_sha256 string")
    same = F.col("t.conv_id").eqNullSafe(F.col("d.conv_id"))
    return totals.alias("t").join(digests.alias("d"), same).select("t.*", "d.audit", "d.repaired_sha256")

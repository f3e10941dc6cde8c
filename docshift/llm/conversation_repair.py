"""Repairing the structure of conversations at the least cost.

A sound conversation has an optional system turn, then user and assistant turns in
alternation, and ends with the assistant. Turns can be kept, given another role or
deleted, and empty turns can be inserted. Blank and repeated turns must go, and a
truncated one that stays costs extra.

The cheapest edits come from a walk over the turns with four states (nothing yet, after
system, after user, after assistant). Going backward, the least cost to the end is
computed for each state, but kept only at checkpoints, about as many as the square root
of the number of turns. Going forward, the costs of one block at a time are computed
again from its checkpoint, and at each turn the first edit by name that still leads to
the least cost is taken. So of all cheapest repairs the one whose edits read
alphabetically first is found, and n turns need memory for the costs of 2 * sqrt(n).

A conversation of up to ``BLOCK_TURNS`` turns is repaired by one task. Of longer ones,
only a letter per turn is brought together; their texts stay in blocks of so many turns.
"""

from __future__ import annotations

import hashlib
import math
from collections.abc import Iterator
from functools import lru_cache

import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from docshift.operators.keys import dense_ids
from docshift.sources.sinks import materialize

BLOCK_TURNS = 10_000
BLANKS = " \t\n\v\f\r"
ENDINGS = ".!?"
KEEP, REROLE, DELETE, INSERT = "K", "R", "D", "I"
COSTS = {REROLE: 3, DELETE: 4, INSERT: 3}
TRUNCATED_COST = 3
NEXT = {0: {"s": 1, "u": 2}, 1: {"u": 2}, 2: {"a": 3}, 3: {"u": 2}}  # state after a role's initial
ADDED = {0: "u", 1: "u", 2: "a", 3: "u"}                              # the role that an edit can bring in
COMPLETE = (0, 3)
NAMES = {"u": "user", "a": "assistant"}
Costs = tuple[int, int, int, int]

SUMMARY = "turns long, low long, high long, numbers long, blank long, duplicate long, truncated long, illegal long"
REPAIRED = "cost long, edits string, repaired array<string>"


# ---------------------------------------------------------------------------
# The cheapest edits of a string of letters, one per turn: the role's initial (or -),
# in upper case if the turn is truncated, or x if it must be deleted.


def _with_inserts(costs: list[int]) -> Costs:
    for _ in range(3):
        costs = [min(c, COSTS[INSERT] + costs[NEXT[q][ADDED[q]]]) for q, c in enumerate(costs)]
    return tuple(costs)


AT_END = _with_inserts([0, 10**9, 10**9, 0])


def _options(letter: str, state: int) -> list[tuple[str, int, int]]:
    """(edit, cost, next state) for a turn, by name of the edit."""
    out = [(DELETE, COSTS[DELETE], state)]
    if letter != "x":
        extra = TRUNCATED_COST if letter.isupper() else 0
        if letter.lower() in NEXT[state]:
            out.append((KEEP, extra, NEXT[state][letter.lower()]))
        out.append((REROLE, COSTS[REROLE] + extra, NEXT[state][ADDED[state]]))
    return out


OPTIONS = {letter: [_options(letter, q) for q in range(4)] for letter in "suaSUA-_x"}
OPTIONS["_"] = [[(e, c + (TRUNCATED_COST if e != DELETE else 0), q) for e, c, q in options] for options in OPTIONS["-"]]


def costs_before(letters: str, after: Costs) -> Costs:
    """The least cost from each state to the end, given that after ``letters``."""
    for letter in reversed(letters):
        after = _with_inserts([min(c + after[q] for _, c, q in options) for options in OPTIONS[letter]])
    return after


def edits_of_block(letters: str, after: Costs, state: int) -> tuple[str, int]:
    """The edits for ``letters`` from ``state`` on, and the state they lead to."""
    costs = [after]
    for letter in reversed(letters):
        costs.append(costs_before(letter, costs[-1]))
    out = []
    for letter in letters:
        here, then = costs.pop(), costs[-1]
        while True:
            options = [(e, q) for e, c, q in OPTIONS[letter][state] if c + then[q] == here[state]]
            added = NEXT[state][ADDED[state]]
            if COSTS[INSERT] + here[added] == here[state]:
                options.append((INSERT, added))
            edit, state = min(options)
            out.append(edit)
            if edit != INSERT:
                break
    return "".join(out), state


@lru_cache(maxsize=100_000)
def cheapest_edits(letters: str) -> tuple[int, tuple[str, ...]]:
    """The least cost and the edits of each block of about sqrt(n) letters."""
    size = max(1, math.isqrt(len(letters)))
    return edits_by_blocks([letters[k:k + size] for k in range(0, len(letters), size)])


def edits_by_blocks(blocks: list[str]) -> tuple[int, tuple[str, ...]]:
    """The least cost and the edits of each block. The last block's edits include
    the turns to add at the end."""
    checkpoints = [AT_END]
    for block in reversed(blocks):
        checkpoints.append(costs_before(block, checkpoints[-1]))
    cost, state, out = checkpoints.pop()[0], 0, []
    for block in blocks:
        edits, state = edits_of_block(block, checkpoints.pop(), state)
        out.append(edits)
    while state not in COMPLETE:
        state = NEXT[state][ADDED[state]]
        out[-1] += INSERT
    return cost, tuple(out)


def apply_edits(edits: str, roles: list[str], texts: list[str], state: int = 0) -> tuple[list[str], int]:
    """The repaired turns as ``role:text``, and the state after them."""
    out, k = [], 0
    for edit in edits:
        if edit == DELETE:
            k += 1
            continue
        initial = roles[k][:1] if edit == KEEP else ADDED[state]
        state = NEXT[state][initial]
        out.append(f"{roles[k] if edit == KEEP else NAMES[initial]}:{'' if edit == INSERT else texts[k]}")
        k += edit != INSERT
    return out, state


# ---------------------------------------------------------------------------
# Whole conversations


def letter_of(role: Column, text: Column, repeated: Column) -> Column:
    """The letter of a turn, as :func:`cheapest_edits` takes it, after its first fault:
    ``b`` blank, ``d`` repeated, else the role's initial, upper case if truncated."""
    body = F.rtrim(text, F.lit(BLANKS))
    initial = F.when(F.substring(role, 1, 1).isin("s", "u", "a"), F.substring(role, 1, 1)).otherwise(F.lit("-"))
    whole = F.substring(body, -1, 1).isin(*ENDINGS)
    return (F.when(body == "", F.lit("b")).when(repeated, F.lit("d")).when(whole, initial)
            .when(initial == "-", F.lit("_")).otherwise(F.upper(initial)))


def _summary(letters: str, roles: list[str], turns: list[int | None]) -> tuple[int, ...]:
    numbers = {t for t in turns if t is not None}
    initials = [r[:1] for r in roles]
    return (len(letters), min(numbers, default=None), max(numbers, default=None), len(numbers), letters.count("b"),
            letters.count("d"), sum(c in "SUA_" for c in letters),
            sum(a + b not in ("su", "ua", "au") for a, b in zip(initials, initials[1:])))


def _to_delete(letters: str) -> str:
    return letters.replace("b", "x").replace("d", "x")


def _repaired(conv_id: int, rows: list[tuple]) -> tuple:
    """One result row of a conversation, from its (turn, role, text, letter) in order."""
    seen: set[tuple[str, str]] = set()
    letters = []
    for _, role, text, letter in rows:
        letters.append("d" if letter != "b" and (role, text) in seen else letter)
        seen.add((role, text))
    turns, roles, texts, _ = map(list, zip(*rows))
    cost, edits = cheapest_edits(_to_delete("".join(letters)))
    edits = "".join(edits)
    return (conv_id, 0, *_summary("".join(letters), roles, turns), cost, edits, apply_edits(edits, roles, texts)[0])


COLUMNS = f"conv_id long, part long, {SUMMARY}, {REPAIRED}"
ARROW = pa.schema([(name, pa.list_(pa.string()) if kind.startswith("array") else pa.string() if kind == "string"
                    else pa.int64()) for name, kind in (c.split(" ") for c in COLUMNS.split(", "))])


def _repair_sorted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Repair the conversations of rows that come in order, each conversation in one run."""
    held: list[tuple] = []
    current, out = None, []
    for batch in batches:
        for conv_id, *row in zip(*(column.to_pylist() for column in batch.columns)):
            if held and conv_id != current:
                out.append(_repaired(current, held))
                held = []
            current = conv_id
            held.append(tuple(row))
        if out:
            yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*out), ARROW)], schema=ARROW)
            out = []
    if held:
        row = _repaired(current, held)
        yield pa.RecordBatch.from_arrays([pa.array([v], f.type) for v, f in zip(row, ARROW)], schema=ARROW)


def _order() -> list[Column]:
    return [F.col("turn").asc_nulls_first(), F.col("role"), F.col("text")]


def repair_conversations(turns: DataFrame, block_turns: int = BLOCK_TURNS) -> DataFrame:
    """Repaired conversations of rows (``conv_id``, ``turn``, ``role``, ``text``).

    Returns rows (``conv_id``, ``part``, ...): one per conversation, or one per block of
    a conversation of more than ``block_turns`` turns, numbered in order. ``edits`` has a
    letter per edit (K keep, R rerole, D delete, I insert), ``repaired`` the turns as
    ``role:text``. ``turns``, ``blank``, ``duplicate``, ``truncated`` count turns, the
    last three by their first fault, ``illegal`` pairs of neighbours whose roles cannot
    follow each other, and ``numbers`` the distinct turn numbers from ``low`` to ``high``;
    they and ``cost`` are of the whole conversation and stand in its part 0.

    Turns without a number come first, and turns of one number are ordered by role and
    text. A NULL role or text counts as empty; a turn whose role begins with neither s, u
    nor a can't be kept as it is. Rows with a NULL ``conv_id`` form one conversation.
    """
    short, long = _repaired_by_length(turns, block_turns)
    return short if long is None else short.unionByName(long)


def _repaired_by_length(turns: DataFrame, block_turns: int) -> tuple[DataFrame, DataFrame | None]:
    """The repaired conversations of at most ``block_turns`` turns, and the others."""
    rows = turns.select("conv_id", F.col("turn").cast("long").alias("turn"),
                        F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"))
    sizes = rows.groupBy("conv_id").count().filter(F.col("count") > block_turns).select(F.col("conv_id").alias("__long"))
    long_ids = materialize(sizes, "long-conversations")
    is_long = rows["conv_id"].eqNullSafe(long_ids["__long"])
    some_long = not long_ids.isEmpty()
    short = rows.join(long_ids, is_long, "left_anti") if some_long else rows
    coded = short.withColumn("letter", letter_of(F.col("role"), F.col("text"), F.lit(False)))
    done = (coded.repartition("conv_id").sortWithinPartitions(F.col("conv_id"), *_order())
            .mapInArrow(_repair_sorted, COLUMNS))
    return done, _repair_long(rows.join(long_ids, is_long, "left_semi"), block_turns) if some_long else None


def _repair_long(rows: DataFrame, block_turns: int) -> DataFrame:
    """As :func:`repair_conversations`, for conversations too long for one task."""
    first = rows.groupBy("conv_id", "role", "text").agg(F.min(F.struct(F.col("turn").isNotNull(), "turn")).alias("first"))
    key = [rows[c].eqNullSafe(first[c]) for c in ("conv_id", "role", "text")]
    marked = rows.join(first, key).select(
        rows["*"], (F.struct(F.col("turn").isNotNull(), "turn") > F.col("first")).alias("later"))
    placed = dense_ids(marked, [F.col("conv_id").asc_nulls_first(), *_order()], 0, "place")
    placed = placed.withColumn("part", F.floor(F.col("place") / block_turns))
    # A repetition within one turn number follows its twin directly.
    twin = placed.select((F.col("place") + 1).alias("place"), F.col("conv_id").alias("c"), F.col("turn").alias("t"),
                         F.xxhash64("role", "text").alias("h"), F.substring("role", 1, 1).alias("before"))
    same = (F.col("c").eqNullSafe(F.col("conv_id")) & F.col("t").eqNullSafe(F.col("turn"))
            & (F.col("h") == F.xxhash64("role", "text")))
    pair = F.concat("before", F.substring("role", 1, 1))
    coded = materialize(
        placed.join(twin, "place", "left").withColumns({
            "letter": letter_of(F.col("role"), F.col("text"), F.col("later") | F.coalesce(same, F.lit(False))),
            "illegal": F.col("before").isNotNull() & F.col("c").eqNullSafe(F.col("conv_id"))
            & ~pair.isin("su", "ua", "au")}).drop("c", "t", "h", "before", "later"), "long-conversation-turns")
    letters = coded.groupBy("conv_id", "part").agg(F.array_join(F.transform(
        F.array_sort(F.collect_list(F.struct("place", "letter"))), lambda x: x["letter"]), "").alias("letters"))

    def chained(blocks: pd.DataFrame) -> pd.DataFrame:
        blocks = blocks.sort_values("part")
        cost, edits = edits_by_blocks([_to_delete(x) for x in blocks["letters"]])
        state, states = 0, []
        for block, done in zip(blocks["letters"], edits):
            states.append(state)
            state = apply_edits(done, [{"-": "", "_": ""}.get(c, c.lower()) for c in block], [""] * len(block), state)[1]
        return blocks[["conv_id", "part"]].assign(cost=cost, edits=edits, state=states)

    solved = letters.groupBy("conv_id").applyInPandas(chained, "conv_id long, part long, cost long, edits string, state int")
    turn = F.struct("place", "role", "text")
    blocks = coded.groupBy("conv_id", "part").agg(F.array_sort(F.collect_list(turn)).alias("rows"))
    both = blocks.join(solved, blocks["conv_id"].eqNullSafe(solved["conv_id"]) & (blocks["part"] == solved["part"]))

    def applied(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for k in range(batch.num_rows):
                row = batch.slice(k, 1).to_pylist()[0]
                done, _ = apply_edits(row["edits"], [r["role"] for r in row["rows"]], [r["text"] for r in row["rows"]],
                                      row["state"])
                yield pa.RecordBatch.from_pydict({
                    "conv_id": pa.array([row["conv_id"]], pa.int64()), "part": pa.array([row["part"]], pa.int64()),
                    "cost": pa.array([row["cost"]], pa.int64()), "edits": pa.array([row["edits"]], pa.string()),
                    "repaired": pa.array([done], pa.list_(pa.string()))})

    repaired = both.select(blocks["conv_id"], blocks["part"], "rows", "cost", "edits", "state").mapInArrow(
        applied, "conv_id long, part long, " + REPAIRED)
    numbers = coded.groupBy("conv_id", "turn").agg(
        F.count("*").alias("n"), *[F.count_if(F.col("letter").isin(*found)).alias(name) for name, found in
                                   (("blank", "b"), ("duplicate", "d"), ("truncated", "SUA_"))],
        F.count_if("illegal").alias("illegal"), F.min("part").alias("part"))
    summary = numbers.groupBy(F.col("conv_id").alias("c")).agg(
        F.min("part").alias("first"), F.sum("n").alias("turns"), F.min("turn").alias("low"), F.max("turn").alias("high"),
        F.count("turn").alias("numbers"), *[F.sum(c).alias(c) for c in ("blank", "duplicate", "truncated", "illegal")])
    names = [c.split(" ")[0] for c in SUMMARY.split(", ")]
    joined = repaired.join(summary, F.col("conv_id").eqNullSafe(F.col("c")))
    here = F.col("part") == F.col("first")
    return joined.select("conv_id", (F.col("part") - F.col("first")).alias("part"),
                         *[F.when(here, F.col(c)).alias(c) for c in names],
                         F.when(here, F.col("cost")).alias("cost"), "edits", "repaired")


def _hash_parts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Edits and hash of conversations whose parts come in order."""
    current, digest, some, audit = None, None, False, []

    def row() -> pa.RecordBatch:
        return pa.RecordBatch.from_pydict({"c": pa.array([current], pa.int64()), "audit": pa.array(["".join(audit)]),
                                           "repaired_sha256": pa.array([digest.hexdigest()])})

    for batch in batches:
        for conv_id, edits, turns in zip(*(column.to_pylist() for column in batch.columns)):
            if digest is None or conv_id != current:
                if digest is not None:
                    yield row()
                current, digest, some, audit = conv_id, hashlib.sha256(), False, []
            if turns:
                digest.update((("\n" if some else "") + "\n".join(turns)).encode())
            some = some or bool(turns)
            audit.append(edits)
    if digest is not None:
        yield row()


def repair_report(turns: DataFrame, block_turns: int = BLOCK_TURNS) -> DataFrame:
    """One row per conversation: missing turn numbers (``gaps``), faults, cost, all
    edits (``audit``) and the SHA-256 of the repaired turns, joined by line feeds.

    Faults are those of :func:`repair_conversations`. The hash of a conversation in
    several parts is updated part by part, so no task holds its texts.
    """
    gaps = F.coalesce(F.col("high") - F.col("low") + 1 - F.col("numbers"), F.lit(0)).alias("gaps")
    faults = ["conv_id", gaps, "blank", "duplicate", "truncated", "illegal", "cost"]
    short, long = _repaired_by_length(turns, block_turns)
    report = short.select(*faults, F.col("edits").alias("audit"),
                          F.sha2(F.array_join("repaired", "\n"), 256).alias("repaired_sha256"))
    if long is None:
        return report
    parts = materialize(long, "long-conversations-repaired")
    hashes = (parts.select("conv_id", "part", "edits", "repaired").repartition("conv_id")
              .sortWithinPartitions("conv_id", "part").drop("part")
              .mapInArrow(_hash_parts, "c long, audit string, repaired_sha256 string"))
    whole = parts.filter("part = 0").select(*faults)
    return report.unionByName(whole.join(hashes, F.col("conv_id").eqNullSafe(F.col("c"))).drop("c"))

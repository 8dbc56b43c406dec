"""The cheapest edits that give each conversation a proper shape: perhaps a system turn, then user and assistant in turns.

Rows have faults: no text, text and role seen earlier in the conversation, or an end
without a stop.  Every row is kept, given the role due next, or deleted; turns
without text can be put in anywhere.  What is due next depends only on the last
turn, so four states suffice, and a row's effect is a 4 x 4 matrix of costs from
state to state, combined by adding and taking least sums.  Equal rows in a run share
one matrix, whose powers for 2, 4, 8, ... rows are kept; so are the choices
for a run.  Among equally cheap audits (one letter for each edit) the least comes out.

A conversation may be longer than one task can take.  Rows are therefore dealt out in
order, and a conversation may span tasks.  Two short passes over the first and last
conversation of each partition find what their parts cost and where they lead; the
driver joins these up, two small rows for each partition.

Rows come by turn, null first; rows of one turn by role, then by text.  Repeated rows count
as duplicates, a null role or text as empty.  A null conversation id is one too.
Roles count by their first letter; others than s, u and a fit nowhere.  Empty tables
give no rows.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import lru_cache, reduce
from itertools import groupby, islice

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType

from boxoffice.llm.common import NOT_SPACE, SPACE
from boxoffice.llm.merkle import spelled
from boxoffice.session import cut_lineage

DELETE_COST, INSERT_COST, REROLE_COST, TRUNCATED_COST = 4, 3, 3, 3
NEVER = float("inf")
#: States by the last turn: none, system, user, assistant.  In each, one role is due next.
STATES = range(4)
DUE = (2, 2, 3, 2)
INITIALS = ("", "s", "u", "a")
FOLLOWS = {"s": (0,), "u": (0, 1, 3), "a": (2,)}
#: What is still to pay at the end: nothing after no turn or an assistant's, else the turns that are missing.
END = (0, 2 * INSERT_COST, INSERT_COST, 0)
FORCED = "-"  # the symbol of a row that has to go
EDITS_OF_ROW = re.compile("I*[DKR]")
BATCH_ROWS = 10_000

Costs = tuple[float, ...]
Matrix = tuple[Costs, ...]


def _actions(symbol: str, state: int) -> Iterator[tuple[str, float, int]]:
    """Edits of a row other than inserts before it, least letter first: letter, cost and next state."""
    yield "D", DELETE_COST, state
    if symbol != FORCED:
        extra = TRUNCATED_COST if symbol.isupper() else 0
        if state in FOLLOWS.get(symbol.lower(), ()):
            yield "K", extra, INITIALS.index(symbol.lower())
        yield "R", REROLE_COST + extra, DUE[state]


@lru_cache(maxsize=None)
def _power(symbol: str, doublings: int) -> Matrix:
    """Least costs from state to state over 2 ** doublings rows of one symbol."""
    if doublings:
        half = _power(symbol, doublings - 1)
        return tuple(tuple(min(row[k] + half[k][to] for k in STATES) for to in STATES) for row in half)
    matrix = []
    for start in STATES:
        costs, state, paid = [NEVER] * 4, start, 0
        for _ in range(3):  # more than two inserts in a row only lead back
            for _, cost, to in _actions(symbol, state):
                costs[to] = min(costs[to], paid + cost)
            state, paid = DUE[state], paid + INSERT_COST
        matrix.append(tuple(costs))
    return tuple(matrix)


def _level(costs: Costs) -> Costs:
    """Only differences decide, and few different ones occur, so that results can be kept."""
    least = min(costs)
    return tuple(c - least for c in costs)


@lru_cache(maxsize=100_000)
def _before(symbol: str, length: int, ahead: Costs) -> Costs:
    """Costs to the end from before a run, if those after it are `ahead`."""
    for k in range(length.bit_length()):
        if length >> k & 1:
            ahead = tuple(min(c + a for c, a in zip(row, ahead, strict=True)) for row in _power(symbol, k))
    return _level(ahead)


@lru_cache(maxsize=100_000)
def _choices(symbol: str, length: int, state: int, ahead: Costs) -> tuple[str, int]:
    """The edits of a run from `state` on, and the state after it."""
    if length > 1:
        half = length // 2
        first, state = _choices(symbol, length - half, state, _before(symbol, half, ahead))
        second, state = _choices(symbol, half, state, ahead)
        return first + second, state
    inserts = ""
    here = [min(c + a for c, a in zip(row, ahead, strict=True)) for row in _power(symbol, 0)]
    while True:
        options = [(letter, to) for letter, cost, to in _actions(symbol, state) if cost + ahead[to] == here[state]]
        if INSERT_COST + here[DUE[state]] == here[state]:
            options.append(("I", DUE[state]))
        letter, after = min(options)
        if letter != "I":
            return inserts + letter, after
        inserts, state = inserts + "I", after


@lru_cache(maxsize=100_000)
def _then(matrix: Matrix, symbol: str, length: int) -> Matrix:
    """Costs from state to state over what `matrix` stands for and then a run."""
    for k in range(length.bit_length()):
        if length >> k & 1:
            more = _power(symbol, k)
            matrix = tuple(tuple(min(row[j] + more[j][to] for j in STATES) for to in STATES) for row in matrix)
    least = min(map(min, matrix))
    return tuple(tuple(c - least for c in row) for row in matrix)


Run = tuple[str, int]


def _runs(part: pa.Table) -> list[Run]:
    """Symbols of consecutive rows with their numbers.  Copies of a row have to go."""
    single = []
    for symbol, copies in zip(part["symbol"].to_pylist(), part["copies"].to_pylist(), strict=True):
        single.append((symbol, 1))
        if copies > 1:
            single.append((FORCED, copies - 1))
    return [(symbol, sum(n for _, n in same)) for symbol, same in groupby(single, key=lambda x: x[0])]


def _edits(runs: list[Run], state: int, ahead: Costs) -> tuple[str, int]:
    """The edits of consecutive runs from `state` on, and the state after them."""
    after = []
    for symbol, length in reversed(runs):
        after.append(ahead)
        ahead = _before(symbol, length, ahead)
    edits = []
    for (symbol, length), costs in zip(runs, reversed(after), strict=True):
        letters, state = _choices(symbol, length, state, costs)
        edits.append(letters)
    return "".join(edits), state


@lru_cache(maxsize=100_000)
def _turns_made(edits: str, initial: str, state: int) -> tuple[str, int]:
    """Initials of the turns that a row's edits leave, and the state after them."""
    made = ""
    for letter in edits:
        if letter != "D":
            state = INITIALS.index(initial) if letter == "K" else DUE[state]
            made += INITIALS[state]
    return made, state


def _parts(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[pa.Table, bool, bool]]:
    """The rows of each conversation in this partition, and whether it is the first and the last one here."""
    held: list[pa.RecordBatch] = []
    is_first = True
    for batch in batches:
        start = 0
        for end in pc.run_end_encode(batch["conv"]).run_ends.to_pylist():
            if held and held[0]["conv"][0].as_py() != batch["conv"][start].as_py():
                yield pa.Table.from_batches(held), is_first, False
                held, is_first = [], False
            held.append(batch.slice(start, end - start))
            start = end
    if held:
        yield pa.Table.from_batches(held), is_first, True


def _outer_costs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """What the first and last conversation of a partition cost here, from state to state."""
    rows = []
    for part, is_first, is_last in _parts(batches):
        if is_first or is_last:
            nothing = tuple(tuple(0 if a == b else NEVER for b in STATES) for a in STATES)
            costs = reduce(lambda m, run: _then(m, *run), _runs(part), nothing)
            place = {"pid": part["pid"][0].as_py(), "is_first": is_first, "is_last": is_last, "conv": part["conv"][0].as_py()}
            rows.append(place | {"costs": [float(c) for row in costs for c in row], "initial": part["initial"][-1].as_py()})
    fields = [("pid", pa.int32()), ("is_first", pa.bool_()), ("is_last", pa.bool_()), ("conv", pa.string()), ("costs", pa.list_(pa.float64()))]
    yield pa.RecordBatch.from_pylist(rows, pa.schema([*fields, ("initial", pa.string())]))


def _joined_parts(dealt: DataFrame) -> tuple[dict[int, tuple[int, str]], dict[int, Costs]]:
    """For partitions that go on with a conversation: state and last initial before it.  For those that break off in one: costs after it."""
    read = dealt.select("pid", "conv", "symbol", "copies", "initial")
    outer = "pid int, is_first boolean, is_last boolean, conv string, costs array<double>, initial string"
    parts = sorted(read.mapInArrow(_outer_costs, outer).collect(), key=lambda r: (r["pid"], r["is_last"]))
    ahead: dict[int, Costs] = {}
    for part, following in zip(reversed(parts[:-1]), reversed(parts[1:])):
        if part["is_last"] and part["conv"] == following["conv"]:
            costs = ahead.get(following["pid"], END) if following["is_last"] else END
            rows = [following["costs"][4 * s : 4 * s + 4] for s in STATES]
            ahead[part["pid"]] = _level(tuple(min(c + a for c, a in zip(row, costs, strict=True)) for row in rows))

    def leads_to(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part, _, is_last in _parts(batches):
            pid = part["pid"][0].as_py()
            if is_last and pid in ahead:
                states = [_edits(_runs(part), s, ahead[pid])[1] for s in STATES]
                yield pa.RecordBatch.from_pylist([{"pid": pid, "states": states}], pa.schema([("pid", pa.int32()), ("states", pa.list_(pa.int32()))]))

    leads = {r["pid"]: r["states"] for r in read.mapInArrow(leads_to, "pid int, states array<int>").collect()} if ahead else {}
    entered: dict[int, tuple[int, str]] = {}
    for part, following in zip(parts[:-1], parts[1:]):
        if part["is_last"] and part["pid"] in ahead:
            before = entered.get(part["pid"], (0, ""))[0] if part["is_first"] else 0
            entered[following["pid"]] = leads[part["pid"]][before], part["initial"]
    return entered, ahead


def _legal(first: str, second: str) -> bool:
    return first + second in ("su", "ua", "au")


def plan_repairs(turns: DataFrame) -> DataFrame:
    """One row for each different row of `turns` (conv_id, turn, role, text), without its text.

    `row_key` finds the text again (see `row_key`), `place` orders the rows of a conversation and `copies`
    counts equal ones.  `fault` is that of the first copy; the others are blank too, or duplicates.
    `edits` has a letter for each copy (Keep, Rerole, Delete) and each insert around them,
    `made` the initials of the turns that come of it.  `illegal` counts adjacent rows, up to this
    one, whose roles can't follow each other.
    """
    role, text = F.coalesce("role", F.lit("")), F.coalesce("text", F.lit(""))
    last = F.regexp_extract(text, f"({NOT_SPACE}){SPACE}*$", 1)
    fault = F.when(last == "", "blank").when(~last.isin(".", "!", "?"), "truncated")
    said = F.unhex(F.sha2(spelled(F.col("conv_id"), role, text), 256))
    facts = turns.select("conv_id", "turn", role.alias("role"), F.substring(text, 1, 64).alias("opening"), fault.alias("fault"), said.alias("said"), row_key().alias("row_key"))
    values = [F.any_value(c).alias(c) for c in ("conv_id", "turn", "role", "opening", "fault", "said")]
    rows = cut_lineage(facts.groupBy("row_key").agg(*values, F.count("*").alias("copies")))
    firsts = rows.groupBy("said").agg(F.min_by("row_key", F.struct("turn")).alias("row_key")).select("row_key", F.lit(True).alias("is_first"))
    fault = F.when(F.col("fault") == "blank", "blank").when(F.col("is_first").isNull(), "duplicate").otherwise(F.col("fault"))
    rows = rows.join(firsts, "row_key", "left").withColumn("fault", fault)
    initial = F.substring("role", 1, 1)
    known = F.when(initial.isin("s", "u", "a"), initial).otherwise("x")
    symbol = F.when(F.col("fault").isin("blank", "duplicate"), FORCED).when(F.col("fault") == "truncated", F.upper(known)).otherwise(known)
    order = ["conv_id", "turn", "role", "opening", "row_key"]
    n = int(turns.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    dealt = rows.repartitionByRange(n, *order).sortWithinPartitions(*order)
    dealt = cut_lineage(dealt.select(
        F.spark_partition_id().alias("pid"), F.col("conv_id").cast("string").alias("conv"), "conv_id", "turn", "row_key", "copies",
        "fault", symbol.alias("symbol"), initial.alias("initial"),
    ))
    entered, ahead = _joined_parts(dealt)

    def repair(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        done, plan, place = [], [], 0
        for part, is_first, is_last in _parts(batches):
            pid = part["pid"][0].as_py()
            state, before = entered.get(pid, (0, "")) if is_first else (0, "")
            goes_on = is_last and pid in ahead
            fresh = not (is_first and pid in entered)
            edits, _ = _edits(_runs(part), state, ahead[pid] if goes_on else END)
            letters = iter(EDITS_OF_ROW.findall(edits))
            rows = list(zip(part["copies"].to_pylist(), part["initial"].to_pylist(), strict=True))
            for i, (copies, initial) in enumerate(rows, 1):
                own = "".join(islice(letters, copies))
                made, state = _turns_made(own, initial, state)
                if i == len(rows) and not goes_on:
                    missing = "I" * (END[state] // INSERT_COST)
                    own, made = own + missing, made + _turns_made(missing, "", state)[0]
                illegal = copies - 1 + (not fresh and not _legal(before, initial))
                plan.append((pid << 40 | place, own, made, illegal))
                place, before, fresh = place + 1, initial, False
            done.append(part)
            if is_last or len(plan) >= BATCH_ROWS:
                table = pa.concat_tables(done).select(["conv_id", "turn", "row_key", "copies", "fault"])
                for name, values in zip(("place", "edits", "made", "illegal"), zip(*plan, strict=True), strict=True):
                    table = table.append_column(name, pa.array(values))
                yield from table.combine_chunks().to_batches()
                done, plan = [], []

    kept = dealt.select("conv_id", "turn", "row_key", "copies", "fault")
    added = {"place": LongType(), "edits": StringType(), "made": StringType(), "illegal": LongType()}
    schema = StructType([*kept.schema.fields, *[StructField(name, kind) for name, kind in added.items()]])
    return dealt.mapInArrow(repair, schema)


def row_key() -> Column:
    """Tells different rows of a table of turns apart."""
    role, text = F.coalesce("role", F.lit("")), F.coalesce("text", F.lit(""))
    return F.unhex(F.sha2(spelled(F.col("conv_id"), F.col("turn"), role, text), 256))


def repaired_turns(turns: DataFrame, plan: DataFrame) -> DataFrame:
    """The turns of each repaired conversation: conv_id, place, step (order within a place), role and text."""
    texts = turns.select(row_key().alias("row_key"), F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"))
    texts = texts.groupBy("row_key").agg(F.any_value("role").alias("role"), F.any_value("text").alias("text"))
    letters = F.split(F.translate("edits", "D", ""), "")
    named = plan.where("made != ''").select("conv_id", "place", "row_key", F.posexplode(F.arrays_zip(letters.alias("edit"), F.split("made", "").alias("made"))).alias("step", "x"))
    due = F.when(F.col("x.made") == "u", "user").otherwise("assistant")
    return named.join(texts, "row_key").select(
        "conv_id", "place", "step",
        F.when(F.col("x.edit") == "K", F.col("role")).otherwise(due).alias("role"),
        F.when(F.col("x.edit") == "I", "").otherwise(F.col("text")).alias("text"),
    )

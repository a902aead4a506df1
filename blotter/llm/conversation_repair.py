"""Repairing conversations: the cheapest edits after which user and assistant take turns.

A repaired conversation is empty, or pairs of a user and an assistant turn
behind at most one system turn. What an edit is worth depends on the costs of
everything after it, which are found from the end backwards (Viterbi).

A conversation may be of any length, so it is cut in chunks that are worked on
at once. Only differences between the costs of the states matter, and turns
soon make a chunk forget what follows it: vectors of costs that differ by a
constant are one vector, and there are few enough for a byte to name each. So

1. every chunk is worked through as if the conversation ended with it, and for
   all other vectors until they have met;
2. the true vector behind each chunk is handed on from the last chunk forward,
   and the chunk's turns are worked through again until the vectors agree;
3. edits are read off from the first turn on, along the costs of all chunks.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from blotter.sources.lineage import checkpoint

WHITE_SPACE = " \t\n\v\f\r"
DELETE, INSERT, REROLE, ADD_END = 4, 3, 3, 3
#: A conversation so far: nothing yet, or the role of its last turn.
NOTHING, SYSTEM, USER, ASSISTANT = range(4)
#: What follows a turn that may come next, by the turn's role. Other roles fit nowhere.
FITS = [{SYSTEM: SYSTEM, USER: USER}, {USER: USER}, {ASSISTANT: ASSISTANT}, {USER: USER}]
#: The turn that can always come next, and the letters for inserting it and for giving a turn its role.
NEXT = [USER, USER, ASSISTANT, USER]
INSERTED, REROLED = {USER: "u", ASSISTANT: "a"}, {USER: "U", ASSISTANT: "A"}
#: A turn's kind: its role (0 if another), 4 more if its text breaks off; or one of those that have to go.
TRUNCATED, BLANK, DUPLICATE = 4, 8, 9


class _Tables(NamedTuple):
    """The few vectors of costs that occur, by number; the first is that of a conversation's end.

    ``before[kind][v]`` is the vector before a turn that v follows. ``edits[v][kind][state]``
    are the letters of the best edits there, ``states[v][kind][state]`` is the state after them.
    """

    before: list[bytes]
    edits: list[list[list[str]]]
    states: list[list[bytes]]


def _options(after: tuple, kind: int, state: int) -> list[tuple[int, str, int]]:
    """Cost, letter and next state of what can be done with a turn, in the order of the edits' names."""
    role, end = kind % 4, ADD_END * (kind >= TRUNCATED)
    keep = [(end + after[to], "K", to) for fits, to in FITS[state].items() if fits == role]
    return [(DELETE + after[state], "D", state), *keep, (REROLE + end + after[NEXT[state]], REROLED[NEXT[state]], NEXT[state])]


def _solve(after: tuple, kind: int) -> tuple[tuple, list[str], list[int]]:
    """Costs, best edits and next state for each state before a turn."""
    options = [_options(after, kind, state) for state in range(4)]
    direct = [min(o)[0] for o in options]
    costs = [min(direct[s], INSERT + direct[NEXT[s]], 2 * INSERT + direct[NEXT[NEXT[s]]]) for s in range(4)]
    edits, states = [], []
    for state in range(4):
        letters = ""
        while True:
            # Of equally cheap edits, deleting comes first, then inserting, keeping and a new role.
            best = next(((letter, to) for cost, letter, to in options[state] if cost == costs[state]), None)
            if best and (best[0] == "D" or INSERT + costs[NEXT[state]] != costs[state]):
                break
            letters, state = letters + INSERTED[NEXT[state]], NEXT[state]
        edits.append(letters + best[0])
        states.append(best[1])
    return tuple(cost - min(costs) for cost in costs), edits, states


def _tables() -> _Tables:
    vectors = [(0, 2 * INSERT, INSERT, 0)]
    solved = []
    for after in vectors:
        solved.append([_solve(after, kind) for kind in range(BLANK)])
        vectors += dict.fromkeys(costs for costs, _, _ in solved[-1] if costs not in vectors)
    gone = [(after, ["D"] * 4, list(range(4))) for after in vectors]
    solved = [[*row, out, out] for row, out in zip(solved, gone)]
    return _Tables([bytes(vectors.index(row[kind][0]) for row in solved).ljust(256) for kind in range(DUPLICATE + 1)],
                   [[edits for _, edits, _ in row] for row in solved],
                   [[bytes(states).ljust(256) for _, _, states in row] for row in solved])


TABLES = _tables()
VECTORS = bytes(range(len(TABLES.edits)))
#: What has to be added at the end of a conversation, by its state.
CLOSING = ["", "ua", "a", ""]


def costs_from(kinds: bytes, end: int = 0) -> bytearray:
    """The vectors before each turn, and behind the last one ``end``."""
    costs = bytearray(len(kinds) + 1)
    costs[-1] = end
    for i in range(len(kinds) - 1, -1, -1):
        costs[i] = end = TABLES.before[kinds[i]][end]
    return costs


def responses(kinds: bytes, costs: bytes) -> bytes:
    """The vector before the first turn for every vector behind the last one."""
    found = VECTORS
    for kind in reversed(kinds):
        found = found.translate(TABLES.before[kind])
        if found.count(found[0]) == len(found):
            return costs[:1] * len(found)
    return found


def correct(kinds: bytes, costs: bytearray, end: int) -> None:
    """Change ``costs`` for the vector ``end`` behind the last turn, as far back as that makes a difference."""
    for i in range(len(kinds), -1, -1):
        if costs[i] == end:
            return
        costs[i] = end
        if i:
            end = TABLES.before[kinds[i - 1]][end]


def end_states(kinds: bytes, costs: bytes) -> bytes:
    """The state behind the last turn for every state before the first one."""
    states = bytes(range(4))
    for kind, after in zip(kinds, costs[1:]):
        states = states.translate(TABLES.states[after][kind])
    return states


def best_edits(kinds: bytes, costs: bytes, state: int, last: bool) -> list[str]:
    """The letters of the edits for each turn; with the last turn of all, also what follows it."""
    edits = []
    for kind, after in zip(kinds, costs[1:]):
        edits.append(TABLES.edits[after][kind][state])
        state = TABLES.states[after][kind][state]
    if last:
        edits[-1] += CLOSING[state]
    return edits


CHUNK = "conversation bigint, chunk bigint, ids array<bigint>, kinds binary, costs binary, responses binary"


def _chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The turns of each conversation in a batch. Only those at a batch's ends may have further chunks: ``responses``."""
    for batch in batches:
        key, ids, places = (batch.column(name) for name in ("conversation", "id", "place"))
        kinds, keys = bytes(batch.column("kind").to_pylist()), key.to_numpy()
        starts = [0, *(1 + (keys[1:] != keys[:-1]).nonzero()[0]).tolist()] if len(keys) else []
        parts = [kinds[a:b] for a, b in zip(starts, [*starts[1:], len(keys)])]
        costs = [bytes(costs_from(part)) for part in parts]
        rest = [responses(parts[i], costs[i]) if i in (0, len(parts) - 1) else None for i in range(len(parts))]
        yield pa.RecordBatch.from_arrays(
            [key.take(pa.array(starts, pa.int64())), places.take(pa.array(starts, pa.int64())),
             pa.ListArray.from_arrays(pa.array([*starts, len(keys)], pa.int32()), ids), pa.array(parts, pa.binary()),
             pa.array(costs, pa.binary()), pa.array(rest, pa.binary())],
            names=["conversation", "chunk", "ids", "kinds", "costs", "responses"])


def _settled(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Chunks with their true costs, for the vector ``came`` behind them, and the states that they end in."""
    for batch in batches:
        kinds, costs, ends = [], [], batch.column("came").to_pylist()
        for chunk, guess, end in zip(batch.column("kinds").to_pylist(), batch.column("costs").to_pylist(), ends):
            true = bytearray(guess)
            correct(chunk, true, end)
            kinds.append(chunk)
            costs.append(bytes(true))
        yield pa.RecordBatch.from_arrays(
            [*(batch.column(name) for name in ("conversation", "chunk", "ids", "kinds")), pa.array(costs, pa.binary()),
             pa.array(map(end_states, kinds, costs), pa.binary()), batch.column("outermost")],
            names=["conversation", "chunk", "ids", "kinds", "costs", "states", "last"])


def _handed_on(chunks: DataFrame, answers: str, first: int, backwards: bool = False) -> DataFrame:
    """``came``, what reaches each chunk of a conversation when every chunk hands on its answer, beginning with ``first``.

    A conversation's chunks are one task's work here, at some hundred bytes for thousands of turns.
    """
    def run(table: pa.Table) -> pa.Table:
        table = table.sort_by([("chunk", "descending" if backwards else "ascending")])
        came = [first]
        for answer in table.column(answers).to_pylist():
            came.append(answer[came[-1]])
        return pa.table({"conversation": table.column("conversation"), "chunk": table.column("chunk"),
                         "came": pa.array(came[:-1], pa.int32()),
                         "outermost": pa.array([i == 0 for i in range(table.num_rows)], pa.bool_())})

    return (chunks.select("conversation", "chunk", answers).groupBy("conversation")
            .applyInArrow(run, "conversation bigint, chunk bigint, came int, outermost boolean"))


def _edits(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """A row for each turn of the chunks: its place, kind and edits."""
    for batch in batches:
        for chunk in batch.to_pylist():
            edits = best_edits(chunk["kinds"], chunk["costs"], chunk["state"], chunk["last"])
            yield pa.RecordBatch.from_arrays(
                [pa.array(chunk["ids"], pa.int64()), pa.array(range(chunk["chunk"], chunk["chunk"] + len(edits)), pa.int64()),
                 pa.array(chunk["kinds"], pa.int32()), pa.array(edits, pa.string())], names=["_id", "place", "_kind", "_edits"])


def _kind(role: str, text: str) -> Column:
    end = F.substring(F.rtrim(F.col(text), F.lit(WHITE_SPACE)), -1, 1)
    initial = F.substring(role, 1, 1)
    known = F.when(initial == "s", SYSTEM).when(initial == "u", USER).when(initial == "a", ASSISTANT).otherwise(0)
    return (F.when(F.coalesce(end, F.lit("")) == "", BLANK)
            .otherwise(known + F.when(end.isin(".", "!", "?"), 0).otherwise(TRUNCATED)))


def repair_conversations(turns: DataFrame, conversation: str = "conv_id", turn: str = "turn", role: str = "role",
                         text: str = "text") -> DataFrame:
    """The cheapest edits that bring each conversation in order, a row for each edit.

    Turns follow each other by number, those without one first; turns with equal
    numbers by role, then by a hash of their text. ``fault`` is ``blank`` for a turn of
    white space or null, ``duplicate`` if the conversation had its role and text before, ``truncated``
    if it does not end with ``.``, ``!`` or ``?``, else null. ``edit`` is one of

    - ``K``, the turn stays (free);
    - ``R``, it gets the role ``new_role``, user or assistant (3);
    - ``D``, it goes (4), which blank and duplicate turns have to;
    - ``I``, a new turn with an empty text and the role ``new_role`` (3).

    Truncated turns that stay cost 3 more. Roles count by their initials s, u and
    a. Of equally cheap ways that is taken whose edits come first in the alphabet.
    ``place`` and ``step`` give the order; ``where("edit <> 'D'")`` is the repaired
    conversation. Turns without a conversation form one together. Input columns
    with an added column's name are replaced; inserted rows hold the conversation's id and nulls.
    """
    added = {"place", "step", "fault", "edit", "new_role"}
    turns = checkpoint(turns.drop(*[c for c in turns.columns if c.lower() in added])
                       .withColumn("_id", F.monotonically_increasing_id()))
    light = checkpoint(turns.select(
        F.xxhash64(conversation).alias("conversation"), F.col(turn).alias("turn"), F.col(role).alias("role"),
        F.xxhash64(conversation, role, F.col(role).isNull(), text).alias("same"), F.col("_id").alias("id"),
        _kind(role, text).alias("kind")))
    firsts = light.groupBy("same").agg(F.min(F.struct("turn", "id"))["id"].alias("id")).select("id", F.lit(True).alias("first"))
    again = F.col("first").isNull() & (F.col("kind") != BLANK)
    order = ["conversation", "turn", "role", "same", "id"]
    in_order = (light.join(firsts, "id", "left").withColumn("kind", F.when(again, DUPLICATE).otherwise(F.col("kind")))
                .repartitionByRange(*order).sortWithinPartitions(*order)
                .select("conversation", "id", "kind", F.monotonically_increasing_id().alias("place")))
    chunks = checkpoint(in_order.mapInArrow(_chunks, CHUNK))

    split = chunks.where(F.col("responses").isNotNull())
    settled = checkpoint(split.join(_handed_on(split, "responses", 0, backwards=True), ["conversation", "chunk"])
                         .mapInArrow(_settled, "conversation bigint, chunk bigint, ids array<bigint>, kinds binary, "
                                               "costs binary, states binary, last boolean"))
    columns = ["chunk", "ids", "kinds", "costs"]
    ready = (settled.join(_handed_on(settled, "states", NOTHING), ["conversation", "chunk"])
             .select(*columns, F.col("came").alias("state"), "last")
             .union(chunks.where(F.col("responses").isNull()).select(*columns, F.lit(NOTHING), F.lit(True))))
    edits = ready.mapInArrow(_edits, "_id bigint, place bigint, _kind int, _edits string")

    fault = (F.when(F.col("_kind") == BLANK, "blank").when(F.col("_kind") == DUPLICATE, "duplicate")
             .when(F.col("_kind") >= TRUNCATED, "truncated"))
    letter = F.col("_letter")
    inserted = letter.isin(*INSERTED.values())
    rows = (turns.join(edits, "_id").select("*", F.posexplode(F.split("_edits", "")).alias("step", "_letter"))
            .where("_letter <> ''"))
    own = [F.col(c) if c == conversation else F.when(inserted, F.lit("") if c == text else None).otherwise(F.col(c)).alias(c)
           for c in turns.columns if c != "_id"]
    return rows.select(*own, "place", "step", F.when(~inserted, fault).alias("fault"),
                       F.translate(letter, "uaUA", "IIRR").alias("edit"),
                       F.when(F.lower(letter) == "u", "user").when(F.lower(letter) == "a", "assistant")
                       .when(letter == "K", F.col(role)).alias("new_role"))


class _Report:
    """What is told of one conversation, edit by edit."""

    def __init__(self) -> None:
        self.first = self.latest = self.before = None
        self.faults = dict.fromkeys(["blank", "duplicate", "truncated"], 0)
        self.numbers = self.illegal = self.cost = 0
        self.audit: list[str] = []
        self.repaired, self.lines = hashlib.sha256(), 0

    def add(self, turn: int | None, role: str | None, text: str | None, fault: str | None, edit: str, new_role: str | None) -> None:
        self.audit.append(edit)
        self.cost += {"K": 0, "R": REROLE, "D": DELETE, "I": INSERT}[edit]
        if fault:
            self.faults[fault] += 1
            self.cost += ADD_END * (fault == "truncated" and edit != "D")
        if edit != "I":
            initial = (role or "-")[:1]
            self.illegal += self.before is not None and self.before + initial not in ("su", "ua", "au")
            self.before = initial
            if turn is not None and turn != self.latest:
                self.first, self.latest = turn if self.first is None else self.first, turn
                self.numbers += 1
        if edit != "D":
            self.repaired.update(f"{chr(10) * (self.lines > 0)}{new_role or ''}:{text or ''}".encode())
            self.lines += 1

    def row(self) -> tuple:
        gaps = self.latest - self.first + 1 - self.numbers if self.numbers else 0
        return (gaps, *self.faults.values(), self.illegal, self.cost, "".join(self.audit), self.repaired.hexdigest())


REPORT = ("gaps bigint, blank bigint, duplicate bigint, truncated bigint, illegal bigint, cost bigint, audit string, "
          "repaired_sha256 string")


def repair_report(repaired: DataFrame, conversation: str = "conv_id", turn: str = "turn", role: str = "role",
                  text: str = "text") -> DataFrame:
    """A row for each conversation of ``repair_conversations``: its faults, its edits and a digest of what they leave.

    ``gaps`` counts the numbers missing between the first turn and the last,
    ``illegal`` the neighbours whose roles may not follow each other before the
    repair, ``truncated`` and the like the turns with that fault. ``audit`` holds the
    edits in order. The digest is that of ``role:text`` lines, which have to be read
    in sequence: a conversation passes through one task, a turn at a time.
    """
    columns = [conversation, turn, role, text, "fault", "edit", "new_role"]
    name = repaired.select(F.col(conversation).alias("conversation")).schema[0]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current, report = None, None

        def done(ids: list, reports: list) -> pa.RecordBatch:
            rows = list(zip(*reports)) or [()] * 8
            return pa.RecordBatch.from_arrays(
                [pa.array(ids, kind), *(pa.array(column, pa.int64()) for column in rows[:6]),
                 *(pa.array(column, pa.string()) for column in rows[6:])], names=["conversation", *REPORT.replace(",", "").split()[::2]])

        kind = None
        for batch in batches:
            kind, ids, reports = batch.column(0).type, [], []
            for own, *values in zip(*(column.to_pylist() for column in batch.columns)):
                if report is None or own != current:
                    if report is not None:
                        ids.append(current)
                        reports.append(report.row())
                    current, report = own, _Report()
                report.add(*values)
            yield done(ids, reports)
        if report is not None:
            yield done([current], [report.row()])

    schema = f"conversation {name.dataType.simpleString()}, {REPORT}"
    return (repaired.repartition(conversation).sortWithinPartitions("place", "step").select(*columns)
            .mapInArrow(run, schema).withColumnRenamed("conversation", conversation))

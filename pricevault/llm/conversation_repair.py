"""The cheapest repair of each conversation into a system message, if any, and turns of user and assistant.

A message is kept (K), given the other speaker (R, costs 1), deleted (D, costs 2) or preceded by an
inserted empty one (I, costs 5). Blank and repeated messages must go; to leave one that breaks off costs 5.
Among the cheapest repairs the one whose letters come first in ASCII order is taken.

The cost of all that follows a message depends only on who spoke last, so it is a vector of four numbers,
and without their minimum only few different vectors exist. Tables tell for each of them
and for every ``BLOCK`` messages in a row which vector lies before them and what they cost. A
conversation is read from its end by one lookup for each block; then each block is expanded backward into
single messages, and its letters are chosen from the front, where ties can be told.
"""

from __future__ import annotations

import hashlib
import itertools
from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

BLOCK = 4
REROLE, DELETE, INSERT, BROKEN_OFF = 1, 2, 5, 5
SPACES = " \t\n\x0b\x0c\r"
# Who spoke last: nobody, the system, the user or the assistant; and who may speak next.
NOBODY, SYSTEM, USER, ASSISTANT = range(4)
NEXT = (USER, USER, ASSISTANT, USER)
ROLES = ("", "system", "user", "assistant")
# After the last message an open turn is closed by insertions.
END = (0, 2 * INSERT, INSERT, 0)
# Kinds of messages: the speaker (0 for any other), plus 4 if it breaks off; one that must go; no message.
MUST_GO, NONE, KINDS = 8, 9, 10


def _choices(kind: int, last: int) -> list[tuple[str, int, int]]:
    """``(letter, cost, speaker after it)`` of what can be done with a message, in ASCII order of the letters."""
    found = [("D", DELETE, last)]
    if kind != MUST_GO:
        speaker, left = kind % 4, BROKEN_OFF * (kind // 4)
        if speaker == NEXT[last] or (speaker == SYSTEM and last == NOBODY):
            found.append(("K", left, speaker))
        found.append(("R", left + REROLE, NEXT[last]))
    return found


def _before(kind: int, after: tuple[int, ...]) -> tuple[int, ...]:
    """The costs from before a message on, for those ``after`` it."""
    if kind == NONE:
        return after
    own = [min(cost + after[then] for _, cost, then in _choices(kind, last)) for last in range(4)]
    return tuple(min(own[last], INSERT + own[NEXT[last]], 2 * INSERT + own[NEXT[NEXT[last]]]) for last in range(4))


class BlockTables:
    """All cost vectors, and what each kind of message and each block of kinds turns them into."""

    def __init__(self):
        self.vectors, steps = [END], []
        known = {END: 0}
        for vector in self.vectors:  # grows until no message leads to a new vector
            row = []
            for kind in range(KINDS):
                costs = _before(kind, vector)
                least = min(costs)
                costs = tuple(c - least for c in costs)
                if costs not in known:
                    known[costs] = len(self.vectors)
                    self.vectors.append(costs)
                row.append((known[costs], least))
            steps.append(row)
        self.steps = steps
        before, cost = np.moveaxis(np.array(steps), 2, 0)
        self.before, self.cost = before, cost
        for _ in range(BLOCK - 1):  # one more message in front of the blocks so far
            front, added = before[self.before], cost[self.before]
            self.cost = (self.cost[:, None, :] + np.moveaxis(added, 2, 1)).reshape(len(steps), -1)
            self.before = np.moveaxis(front, 2, 1).reshape(len(steps), -1)

    @cache
    def letters(self, after: int, kind: int, last: int) -> tuple[str, int]:
        """The first letters, in ASCII order, of a cheapest way past a message, and who spoke last then."""
        costs, vector = _before(kind, self.vectors[after]), self.vectors[after]
        for letter, cost, then in _choices(kind, last):
            if letter > "I" and INSERT + costs[NEXT[last]] == costs[last]:
                break
            if cost + vector[then] == costs[last]:
                return letter, then
        more, then = self.letters(after, kind, NEXT[last])
        return "I" + more, then

    def repair(self, kinds: bytes) -> tuple[int, str]:
        """The cost and the letters of the cheapest repair of messages of these kinds."""
        kinds = bytes([NONE] * (-len(kinds) % BLOCK)) + kinds
        blocks = np.frombuffer(kinds, np.uint8).reshape(-1, BLOCK)
        codes = blocks @ (KINDS ** np.arange(BLOCK)[::-1])
        at, total, ends = 0, 0, []
        for code in codes[::-1].tolist():
            ends.append(at)
            total += int(self.cost[at, code])
            at = int(self.before[at, code])
        total += self.vectors[at][NOBODY]
        out, last = [], NOBODY
        for block, end in zip(blocks.tolist(), reversed(ends)):
            after = list(itertools.accumulate(reversed(block[1:]), lambda v, kind: self.steps[v][kind][0], initial=end))
            for kind, vector in zip(block, reversed(after)):
                if kind != NONE:
                    more, last = self.letters(vector, kind, last)
                    out.append(more)
        return total, "".join(out) + "I" * (END[last] // INSERT)


@cache
def block_tables() -> BlockTables:
    return BlockTables()


REPORT = ("gaps long, blank long, duplicate long, truncated long, illegal long, cost long, audit string")
_LEGAL = {"su", "ua", "au"}


def _plan(initials: str, kinds: bytes, faults: bytes, turns: tuple[int | None, int | None, int]) -> tuple:
    """A conversation's report; ``faults`` has 1 for a blank, 2 for a repeated and 3 for a broken-off message."""
    low, high, distinct = turns
    cost, audit = block_tables().repair(kinds)
    return (0 if low is None else high - low + 1 - distinct, *(faults.count(fault) for fault in (1, 2, 3)),
            sum(pair not in _LEGAL for pair in map("".join, zip(initials, initials[1:]))), cost, audit)


def _order() -> list[Column]:
    return [F.asc_nulls_first("turn"), F.asc("role"), F.asc("digest")]


def plan_repairs(messages: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """``(conv_id, gaps, blank, duplicate, truncated, illegal, cost, audit)`` of every conversation.

    ``messages`` has conv_id, turn, role and text. Each message counts for its first fault only.
    ``gaps`` is how many turns are missing between the first and the last, ``illegal`` how many neighbours may not follow each
    other, and ``audit`` holds the letters of the repair. Conversations of ``conversations`` (conv_id) are reported even
    if they have no message. Texts are not shuffled; a task holds two bytes for each message of a conversation.
    """
    said = F.rtrim("text", F.lit(SPACES))
    first = Window.partitionBy("conv_id", "role", "digest").orderBy(F.asc_nulls_first("turn"))
    rows = (_keyed(messages).withColumn("blank", said == "").withColumn("ended", F.right(said, F.lit(1)).isin(".", "!", "?")).drop("text")
            .withColumn("again", F.row_number().over(first) > 1)
            .select("conv_id", "turn", "role", "digest", F.when(F.col("blank"), 1).when(F.col("again"), 2).when(~F.col("ended"), 3).otherwise(0).alias("fault")))
    if conversations is not None:
        none = [F.lit(None).cast(rows.schema[c].dataType).alias(c) for c in ("turn", "role", "digest", "fault")]
        rows = rows.unionByName(conversations.select(F.col("conv_id").cast("long"), *none).distinct())

    def plan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        speakers = {role[0]: place for place, role in enumerate(ROLES) if role}
        key, initials, kinds, faults, turns = None, [], bytearray(), bytearray(), (None, None, 0)
        started = False
        for batch in batches:
            done = []
            for conv, turn, role, fault in zip(*(batch.column(i).to_pylist() for i in range(4))):
                if started and conv != key:
                    done.append((key, *_plan("".join(initials), bytes(kinds), bytes(faults), turns)))
                    initials, kinds, faults, turns = [], bytearray(), bytearray(), (None, None, 0)
                key, started = conv, True
                if fault is None:
                    continue
                initials.append(role[:1] or "-")
                faults.append(fault)
                kinds.append(MUST_GO if fault in (1, 2) else speakers.get(role[:1], 0) + 4 * (fault == 3))
                if turn is not None and turn != turns[1]:
                    turns = (turn if turns[0] is None else turns[0], turn, turns[2] + 1)
            yield _batch(done, f"conv_id long, {REPORT}")
        if started:
            yield _batch([(key, *_plan("".join(initials), bytes(kinds), bytes(faults), turns))], f"conv_id long, {REPORT}")

    return (rows.repartition("conv_id").sortWithinPartitions("conv_id", *_order()).select("conv_id", "turn", "role", "fault")
            .mapInArrow(plan, f"conv_id long, {REPORT}"))


def _keyed(messages: DataFrame) -> DataFrame:
    """Messages with a NULL role or text as one space, and the text's digest."""
    text = F.coalesce(F.col("text").cast("string"), F.lit(" "))
    return messages.select(F.col("conv_id").cast("long").alias("conv_id"), F.col("turn").cast("long").alias("turn"),
                           F.coalesce(F.col("role").cast("string"), F.lit(" ")).alias("role"), text.alias("text"), F.md5(text).alias("digest"))


def _batch(rows: list[tuple], schema: str) -> pa.RecordBatch:
    names, kinds = zip(*(field.split() for field in schema.split(", ")))
    types = [{"long": pa.int64(), "string": pa.string()}[kind] for kind in kinds]
    return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(list(zip(*rows)) or [()] * len(types), types)], list(names))


def _with_plans(messages: DataFrame, plans: DataFrame) -> DataFrame:
    """Each conversation's plan, then its messages in order."""
    report = [field.split()[0] for field in REPORT.split(", ")]
    rows = _keyed(messages).unionByName(plans.select("conv_id", F.struct(*report).alias("plan")), allowMissingColumns=True)
    return (rows.repartition("conv_id").sortWithinPartitions("conv_id", F.col("plan").isNull(), *_order())
            .select("conv_id", "role", "text", "plan.*"))


def _repaired(rows: Iterator[tuple]) -> Iterator[tuple[tuple | None, str, str, str]]:
    """``(plan, letter, role, text)``: the plan alone at a conversation's start, then each message that remains."""
    letters, last, open_plan = iter(""), NOBODY, None

    def inserted():
        nonlocal last
        last = NEXT[last]
        return None, "I", ROLES[last], ""

    for conv, role, text, *plan in rows:
        if text is None:
            yield from (inserted() for _ in letters)  # what closes the conversation before
            yield (conv, *plan), "", "", ""
            letters, last = iter(plan[-1]), NOBODY
            continue
        for letter in letters:
            if letter != "I":
                break
            yield inserted()
        if letter == "D":
            continue
        last = NEXT[last] if letter == "R" or role[0] != "s" else SYSTEM
        yield None, letter, ROLES[last] if letter == "R" else role, text
    yield from (inserted() for _ in letters)


def _rows(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
    for batch in batches:
        yield from zip(*(column.to_pylist() for column in batch.columns))


def repaired_messages(messages: DataFrame, plans: DataFrame) -> DataFrame:
    """``(conv_id, place, edit, role, text)`` of the repaired conversations; ``place`` counts from 0."""
    schema = "conv_id long, place long, edit string, role string, text string"

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        out, conv, place, size = [], None, 0, 0
        for plan, letter, role, text in _repaired(_rows(batches)):
            if plan is not None:
                conv, place = plan[0], 0
                continue
            out.append((conv, place, letter, role, text))
            place, size = place + 1, size + len(text)
            if len(out) >= 10_000 or size > 1 << 24:
                yield _batch(out, schema)
                out, size = [], 0
        yield _batch(out, schema)

    return _with_plans(messages, plans).mapInArrow(run, schema)


def repair_reports(messages: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """``plan_repairs`` with ``repaired_sha256``, the digest of the repaired ``role:text`` lines.

    Texts are hashed as they stream by, so that a conversation of any length fits in memory. NULL roles and texts count as
    one space; messages of one turn follow each other by role and digest; a NULL conv_id is a conversation of its
    own; no messages give no rows.
    """
    plans = plan_repairs(messages, conversations).checkpoint()
    schema = f"conv_id long, {REPORT}, repaired_sha256 string"

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        out, head, digest, lead = [], None, hashlib.sha256(), b""
        for plan, _, role, text in _repaired(_rows(batches)):
            if plan is None:
                digest.update(b"%s%s:%s" % (lead, role.encode(), text.encode()))
                lead = b"\n"
                continue
            if head is not None:
                out.append((*head, digest.hexdigest()))
            head, digest, lead = plan, hashlib.sha256(), b""
            if len(out) >= 10_000:
                yield _batch(out, schema)
                out = []
        yield _batch(out + ([(*head, digest.hexdigest())] if head is not None else []), schema)

    return _with_plans(messages, plans).mapInArrow(run, schema)

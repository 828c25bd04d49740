"""Repair of the turn structure of conversations.

A sound conversation has an optional system turn and then user and assistant turns in
alternation, ending with the assistant: ``(s?(ua)+)?`` in role initials.  Turns may be blank,
repeated or cut off, and turns or whole roles may be missing.  The cheapest edits mend that:

=======  ====  ==========================================================
keep     0     the turn stays as it is
rerole   3     the turn becomes one of the user or of the assistant
delete   4     the only edit for blank and repeated turns
insert   3     an empty turn of the user or of the assistant, anywhere
=======  ====  ==========================================================

A turn that is cut off and stays costs 3 more.  Of equally cheap edits, those with the least
initials in ASCII order are taken.

What edits cost depends only on the roles and faults of the turns, a short *signature* of each
conversation.  Signatures are merged from their ends into one automaton, in which conversations
that end alike share their nodes.  For each node and state of the grammar the cost to go and the
best edits from there are found once.  Sorting the different signatures backwards puts those that
share nodes next to each other, so a task keeps one path of the automaton and no more.

Turns are taken in order of ``turn`` (nulls first), those with the same number by role and a
digest of the text.  Null roles and texts count as empty; other columns are ignored.  An empty
table gives an empty result.  A conversation's turns pass through one task as a stream, because
its digest needs them in order; what is kept of them is a letter a turn.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from hashlib import sha256
from itertools import chain, groupby, islice

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from marginalia.session import materialize

REROLE, DELETE, INSERT, CUT_OFF = 3, 4, 3, 3
FILLED = r"[^\x20\x09-\x0D]"
ROLES = "sua"  # initials with a place in the grammar; any other one is "o"
# The grammar's states: at the start, after s, after u, after a.
START, NEEDS_USER, NEEDS_ASSISTANT, COMPLETE = range(4)
_KEPT = {(START, "s"): NEEDS_USER, (START, "u"): NEEDS_ASSISTANT, (NEEDS_USER, "u"): NEEDS_ASSISTANT,
         (NEEDS_ASSISTANT, "a"): COMPLETE, (COMPLETE, "u"): NEEDS_ASSISTANT}
_NEXT = (NEEDS_ASSISTANT, NEEDS_ASSISTANT, COMPLETE, NEEDS_ASSISTANT)  # after an inserted or changed turn
_MADE = "uuau"  # the role such a turn gets in each state
LEGAL_PAIRS = ("su", "ua", "au")

# A signature has one letter a turn: the role's initial, in upper case if the turn is cut off;
# "x" for a turn that must go.  A script has one letter an edit: K and D for keep and delete,
# U and A for a change to that role, u and a for an inserted turn.
_SCRIPT_TO_AUDIT = ("UAua", "RRII")


class SuffixAutomaton:
    """Costs and best edits of the signatures' ends, along the path read last.

    ``costs[i]`` and ``steps[i]`` belong to the last ``i`` letters, with one value a grammar state.
    """

    def __init__(self):
        self.path = ""
        self.costs = [(0, INSERT * 2, INSERT, 0)]
        self.steps = ["-ua-"]

    def _node(self, letter: str) -> tuple[tuple[int, ...], str]:
        after = self.costs[-1]
        role, extra = letter.lower(), CUT_OFF * letter.isupper()
        best = []
        for state in range(4):
            options = [(DELETE + after[state], "D", "D")]
            if letter != "x":
                kept = _KEPT.get((state, role))
                if kept is not None:
                    options.append((extra + after[kept], "K", "K"))
                options.append((REROLE + extra + after[_NEXT[state]], "R", _MADE[state].upper()))
            best.append(min(options))
        # An insert leads to another state of the same node.  Two in a row bring back the state
        # they began with, except from the start, so the last two states come first.
        for state in (NEEDS_ASSISTANT, COMPLETE, START, NEEDS_USER):
            best[state] = min(best[state], (INSERT + best[_NEXT[state]][0], "I", _MADE[state]))
        return tuple(b[0] for b in best), "".join(b[2] for b in best)

    def script(self, backwards: str) -> tuple[int, str]:
        """Cost and edits of a signature, given from its end.  Nodes shared with the last one stay."""
        shared = 0
        for a, b in zip(self.path, backwards, strict=False):
            if a != b:
                break
            shared += 1
        del self.costs[shared + 1:], self.steps[shared + 1:]
        for letter in backwards[shared:]:
            costs, steps = self._node(letter)
            self.costs.append(costs)
            self.steps.append(steps)
        self.path = backwards
        edits, state, left = [], START, len(backwards)
        while (edit := self.steps[left][state]) != "-":
            edits.append(edit)
            if edit == "K":
                state = _KEPT[state, backwards[left - 1].lower()]
            elif edit != "D":
                state = _NEXT[state]
            left -= not edit.islower()
        return self.costs[len(backwards)][START], "".join(edits)


def _turns(conversations: DataFrame) -> DataFrame:
    """The columns used, without nulls but in ``turn``; ``digest`` orders turns with equal numbers."""
    text = F.coalesce("text", F.lit(""))
    return conversations.select("conv_id", "turn", F.coalesce("role", F.lit("")).alias("role"), text.alias("text"),
                                F.md5(text.cast("binary")).alias("digest"))


def _signatures(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One row a conversation from its sorted turns, which may span batches."""

    def summary(conv: object, turns: Iterable[tuple]) -> tuple:
        letters, faults, illegal, last, low, high, distinct = [], {"b": 0, "d": 0, "t": 0, "": 0}, 0, None, None, None, 0
        for _, turn, initial, fault in turns:
            faults[fault] += 1
            illegal += last is not None and last + initial not in LEGAL_PAIRS
            last = initial
            letters.append("x" if fault in ("b", "d") else initial.upper() if fault else initial)
            if turn is not None:
                distinct += turn != high
                low, high = turn if low is None else low, turn
        gaps = high - low + 1 - distinct if distinct else 0
        return conv, gaps, faults["b"], faults["d"], faults["t"], illegal, "".join(letters)

    counts = {c: pa.int64() for c in ("gaps", "blank", "duplicate", "truncated", "illegal")}
    yield from _per_conversation(batches, summary, {**counts, "signature": pa.string()})


def _per_conversation(batches: Iterator[pa.RecordBatch], summary: Callable[[object, Iterable[tuple]], tuple],
                      columns: dict[str, pa.DataType], size: int = 4096) -> Iterator[pa.RecordBatch]:
    """A row for each run of rows with the same first column, which is ``conv_id``."""
    first = next(batches, None)
    if first is None:
        return
    columns = {"conv_id": first.schema.field(0).type, **columns}
    rows = (row for batch in chain([first], batches) for row in zip(*(c.to_pylist() for c in batch.columns), strict=True))
    found = (summary(conv, turns) for conv, turns in groupby(rows, key=lambda row: row[0]))
    while part := list(islice(found, size)):
        yield pa.RecordBatch.from_arrays([pa.array(values, kind) for values, kind in
                                          zip(zip(*part, strict=True), columns.values(), strict=True)], names=list(columns))


def faults(conversations: DataFrame) -> DataFrame:
    """``conv_id``, ``gaps``, ``blank``, ``duplicate``, ``truncated``, ``illegal`` and ``signature``.

    ``gaps`` counts the numbers missing between the first and the last turn, ``illegal`` the
    neighbouring turns whose roles may not follow each other.  Of several faults a turn has,
    the first in the order of the columns counts.
    """
    initial = F.substring("role", 1, 1)
    last = F.regexp_extract("text", rf"(?s)({FILLED})[\x20\x09-\x0D]*\z", 1)
    marked = _turns(conversations).select(
        "conv_id", "turn", "role", "digest", F.when(initial.isin(*ROLES), initial).otherwise("o").alias("initial"),
        F.when(last == "", "b").when(~last.isin(".", "!", "?"), "t").otherwise("").alias("fault"))
    # Both sorts below run inside the partitions made here.
    marked = marked.repartition("conv_id")
    again = F.row_number().over(Window.partitionBy("conv_id", "role", "digest").orderBy("turn")) > 1
    kind = conversations.schema["conv_id"].dataType.simpleString()
    return (marked.withColumn("again", again).sortWithinPartitions("conv_id", "turn", "role", "digest", "again")
            .select("conv_id", F.col("turn").cast("long"), "initial",
                    F.when((F.col("fault") != "b") & F.col("again"), "d").otherwise(F.col("fault")).alias("fault"))
            .mapInArrow(_signatures, f"conv_id {kind}, gaps long, blank long, duplicate long, truncated long, "
                                     "illegal long, signature string"))


def edit_scripts(signatures: DataFrame) -> DataFrame:
    """``signature``, ``cost`` and ``script`` of every different signature."""

    def scripts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        automaton = SuffixAutomaton()
        for batch in batches:
            found = [automaton.script(s) for s in batch.column(0).to_pylist()]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array([c for c, _ in found], pa.int64()), pa.array([s for _, s in found], pa.string())],
                names=["backwards", "cost", "script"])

    backwards = signatures.select(F.reverse("signature").alias("backwards")).distinct()
    return (backwards.repartitionByRange("backwards").sortWithinPartitions("backwards")
            .mapInArrow(scripts, "backwards string, cost long, script string")
            .select(F.reverse("backwards").alias("signature"), "cost", "script"))


def diagnose(conversations: DataFrame) -> DataFrame:
    """The :func:`faults` of each conversation with the ``cost``, ``script`` and ``audit`` of its repair.

    ``audit`` holds the initials of the edits in order: K, R, D and I.
    """
    found = materialize(faults(conversations), "conversation-faults")
    scripts = materialize(edit_scripts(found), "edit-scripts")
    return (found.join(scripts, "signature").drop("signature")
            .withColumn("audit", F.translate("script", *_SCRIPT_TO_AUDIT)))


def repaired_turns(conversations: DataFrame, diagnosis: DataFrame) -> DataFrame:
    """``conv_id``, ``role`` and ``text`` of the repaired turns; each conversation's turns lie together
    and in order within a partition."""
    kind = conversations.schema["conv_id"].dataType.simpleString()
    inserted = {"u": "user", "a": "assistant"}

    def apply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        script, at, conv = "", 0, None
        for batch in batches:
            out = []

            def insert() -> None:
                nonlocal at
                while at < len(script) and script[at].islower():
                    out.append((conv, inserted[script[at]], ""))
                    at += 1

            for conv, edits, role, text in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                if edits is not None:
                    script, at = edits, 0
                else:
                    edit = script[at]
                    at += 1
                    if edit != "D":
                        out.append((conv, inserted.get(edit.lower(), role), text))
                insert()
            kinds = batch.schema.field(0).type, pa.string(), pa.string()
            columns = zip(*out, strict=True) if out else ((), (), ())
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, kinds, strict=True)],
                                             names=["conv_id", "role", "text"])

    # Each conversation's script comes first, then its turns.
    turns = _turns(conversations).withColumn("script", F.lit(None).cast("string"))
    nothing = F.lit(None).cast("string")
    scripts = diagnosis.select("conv_id", F.lit(None).cast(turns.schema["turn"].dataType).alias("turn"), nothing.alias("role"),
                               nothing.alias("text"), nothing.alias("digest"), "script")
    return (turns.unionByName(scripts).repartition("conv_id")
            .sortWithinPartitions("conv_id", F.col("script").isNull(), "turn", "role", "digest")
            .select("conv_id", "script", "role", "text").mapInArrow(apply, f"conv_id {kind}, role string, text string"))


def turn_digests(turns: DataFrame) -> DataFrame:
    """``conv_id`` and ``repaired_sha256``, of ``role:text`` lines, from :func:`repaired_turns`."""

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def one(conv: object, lines: Iterable[tuple]) -> tuple:
            found, between = sha256(), ""
            for _, role, text in lines:
                found.update(f"{between}{role}:{text}".encode())
                between = "\n"
            return conv, found.hexdigest()

        yield from _per_conversation(batches, one, {"repaired_sha256": pa.string()})

    kind = turns.schema["conv_id"].dataType.simpleString()
    return turns.mapInArrow(digest, f"conv_id {kind}, repaired_sha256 string")


def repair_report(conversations: DataFrame) -> DataFrame:
    """Per conversation its faults, the cost and ``audit`` of its repair, and a digest of the result."""
    found = materialize(diagnose(conversations), "conversation-repairs")
    digests = turn_digests(repaired_turns(conversations, found))
    return (found.join(digests, "conv_id", "left")
            .select("conv_id", "gaps", "blank", "duplicate", "truncated", "illegal", "cost", "audit",
                    F.coalesce("repaired_sha256", F.lit(sha256().hexdigest())).alias("repaired_sha256")))

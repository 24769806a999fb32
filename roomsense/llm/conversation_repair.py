"""Repair conversations whose turns are missing, empty, doubled, cut off or under the wrong role.

A sound conversation is an optional system turn and then user and assistant turns in pairs. Each turn is reduced to one
letter for its role and fault, and each conversation to the word of its letters. Read from the end, the words of
all conversations form one automaton: conversations that end alike share its nodes. The cheapest repair of what
follows is worked out once for each node and each place in the grammar, not once for each conversation.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from roomsense.llm.storage import stored

BLANKS = " \t\n\v\f\r"
NO_FAULT, BLANK, DUPLICATE, TRUNCATED = range(4)

# Letters of turns: role s, u, a or other; in upper case if cut off; x if the turn has to go.
# Places in the grammar: at the start, after a system, a user and an assistant turn. NEXT has the places that roles lead to.
START, SYSTEM, USER, ASSISTANT = range(4)
NEXT = ({"s": SYSTEM, "u": USER}, {"u": USER}, {"a": ASSISTANT}, {"u": USER})
# Where a user or assistant turn leads that is put in or given the role that fits.
FITTED = (USER, USER, ASSISTANT, USER)
DELETE, INSERT, KEEP, REROLE, END = "DIKR."
COSTS = {DELETE: 4, INSERT: 3, REROLE: 3, "truncated": 3}
NEVER = 1 << 40

REPORT = "gaps long, blank long, duplicate long, truncated long, illegal long"
REPAIRED_SCHEMA = "conv_id long, position long, edit string, turn long, role string, text string"


def _with_inserts(options: list[tuple[int, str]]) -> tuple[str, int, tuple[int, ...]]:
    """The best first edit at each place, the least cost of all places, and what each place costs beyond it."""
    for _ in range(3):
        options = [min(own, (options[FITTED[q]][0] + COSTS[INSERT], INSERT)) for q, own in enumerate(options)]
    least = min(cost for cost, _ in options)
    return "".join(edit for _, edit in options), least, tuple(cost - least for cost, _ in options)


@lru_cache(maxsize=None)
def _node(letter: str, after: tuple[int, ...]) -> tuple[str, int, tuple[int, ...]]:
    """The node for a turn before a node whose places cost ``after``; equal costs go to the edit that sorts first."""
    options = []
    for place in range(4):
        found = [(after[place] + COSTS[DELETE], DELETE)]
        if letter != "x":
            more = COSTS["truncated"] * letter.isupper()
            found.append((after[FITTED[place]] + COSTS[REROLE] + more, REROLE))
            if (kept := NEXT[place].get(letter.lower())) is not None:
                found.append((after[kept] + more, KEEP))
        options.append(min(found))
    return _with_inserts(options)


class SharedEndings:
    """The automaton's path for one word, from the end; words given in order reuse what they share with the last one."""

    def __init__(self):
        edits, cost, places = _with_inserts([(0, END), (NEVER, END), (NEVER, END), (0, END)])
        self.word, self.edits, self.costs, self.places, self.audit = "", [edits], [cost], [places], ""

    def repair(self, word: str) -> tuple[int, str]:
        """Cost and edits of the cheapest repair; ``word`` is a conversation's letters from last to first."""
        if word != self.word:
            shared = next((i for i, (a, b) in enumerate(zip(word, self.word)) if a != b), min(len(word), len(self.word)))
            for path in (self.edits, self.costs, self.places):
                del path[shared + 1 :]
            for letter in word[shared:]:
                edits, cost, places = _node(letter, self.places[-1])
                self.edits.append(edits)
                self.costs.append(self.costs[-1] + cost)
                self.places.append(places)
            self.word = word
            self.audit = self._read()
        return self.costs[-1] + self.places[-1][START], self.audit

    def _read(self) -> str:
        audit, place, left = [], START, len(self.word)
        while (edit := self.edits[left][place]) != END:
            audit.append(edit)
            if edit == KEEP:
                place = NEXT[place][self.word[left - 1].lower()]
            elif edit != DELETE:
                place = FITTED[place]
            left -= edit != INSERT
        return "".join(audit)


def _marked_turns(turns: DataFrame) -> DataFrame:
    """Each turn without its text: its order, the role's letter and its first fault."""
    body = F.rtrim("text", F.lit(BLANKS))
    own = F.when(body == "", BLANK).when(~F.substring(body, -1, 1).isin(".", "!", "?"), TRUNCATED).otherwise(NO_FAULT)
    letter = F.substring("role", 1, 1)
    marked = turns.select("conv_id", "turn", "content", F.when(letter.isin("s", "u", "a"), letter).otherwise("o").alias("letter"), own.alias("fault"))
    copy = F.row_number().over(Window.partitionBy("conv_id", "content").orderBy("turn"))
    fault = F.when((F.col("copy") > 1) & (F.col("fault") != BLANK), DUPLICATE).otherwise(F.col("fault"))
    return marked.withColumn("copy", copy).withColumn("fault", fault)


def _conversation_words(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """``(conv_id, word, REPORT)`` of conversations whose turns follow one another in order."""
    names = ["conv_id", "word", "gaps", "blank", "duplicate", "truncated", "illegal"]
    open_id, faults, done = None, np.zeros(4, np.int64), []
    word, letter, illegal, first, last, turns = bytearray(), "", 0, None, None, 0

    def closed() -> tuple:
        gaps = 0 if first is None else last - first + 1 - turns
        return open_id, word[::-1].decode(), gaps, *faults[1:].tolist(), illegal

    for batch in batches:
        for conv, turn, role, fault in zip(*(batch.column(c).to_pylist() for c in ("conv_id", "turn", "letter", "fault"))):
            if conv != open_id:
                if open_id is not None:
                    done.append(closed())
                open_id, faults, word, letter, illegal, first, last, turns = conv, faults * 0, bytearray(), "", 0, None, None, 0
            illegal += bool(letter) and letter + role not in ("su", "ua", "au")
            letter = role
            faults[fault] += 1
            word += b"x" if fault in (BLANK, DUPLICATE) else (role.upper() if fault == TRUNCATED else role).encode()
            if turn is not None:
                first, turns, last = turn if first is None else first, turns + (turn != last), turn
        if done:
            yield pa.record_batch([pa.array(c) for c in zip(*done)], names)
            done = []
    if open_id is not None:
        yield pa.record_batch([pa.array([c]) for c in closed()], names)


def _audits(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    automaton = SharedEndings()
    for batch in batches:
        cost, audit = zip(*map(automaton.repair, batch.column("word").to_pylist())) if batch.num_rows else ((), ())
        kept = [c for c in batch.schema.names if c != "word"]
        columns = [batch.column(c) for c in kept] + [pa.array(cost, pa.int64()), pa.array(audit, pa.string())]
        yield pa.record_batch(columns, [*kept, "cost", "audit"])


def _apply_edits(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The repaired turns of conversations that come as their edits, followed by their turns in order."""
    audit, at, place, position, conv, done = "", 0, START, 0, None, []
    names = ["conv_id", "position", "edit", "turn", "role", "text"]
    types = [pa.int64(), pa.int64(), pa.string(), pa.int64(), pa.string(), pa.large_string()]

    def inserts() -> None:
        nonlocal at, place, position
        while audit[at : at + 1] == INSERT:
            place = FITTED[place]
            done.append((conv, position, "insert", None, "user" if place == USER else "assistant", ""))
            at, position = at + 1, position + 1

    def batch_done() -> pa.RecordBatch:
        arrays = [pa.array(c, t) for c, t in zip(zip(*done), types)]
        done.clear()
        return pa.record_batch([*arrays[:5], arrays[5].cast(pa.string())], names)

    for batch in batches:
        for row_conv, edits, turn, role, text in zip(*(batch.column(c).to_pylist() for c in ("conv_id", "audit", "turn", "role", "text"))):
            if edits is not None:
                inserts()
                audit, at, place, position, conv = edits, 0, START, 0, row_conv
                continue
            inserts()
            edit, at = audit[at], at + 1
            if edit == KEEP:
                place = NEXT[place][role[0]]
                done.append((conv, position, "keep", turn, role, text))
            elif edit == REROLE:
                place = FITTED[place]
                done.append((conv, position, "rerole", turn, "user" if place == USER else "assistant", text))
            position += edit != DELETE
        if done:
            yield batch_done()
    inserts()
    if done:
        yield batch_done()


def repair_conversations(turns: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Finds the cheapest repair of each conversation of ``turns(conv_id, turn, role, text)`` and applies it.

    Turns go in the order of ``turn``, nulls first; turns with the same number in an order that depends on their
    content alone. A null role or text counts as one space. A turn is blank if it has no text, a duplicate if role and text
    came before in its conversation, or truncated if the text does not end in ``.``, ``!`` or ``?``; only the first of these
    counts. Roles are told by their first letter.

    Blank and duplicate turns are deleted (4). Other turns are kept, given the role user or assistant that fits
    (3), or deleted (4); one that stays truncated costs 3 more. Empty user and assistant turns are inserted (3). Of equally cheap
    repairs the one whose ``audit``, the initials of its edits in order, sorts first is taken.

    Returns a report and the repaired turns. The report has a row for each conversation: ``conv_id``, ``gaps`` (turn numbers
    missing between the first and the last), ``blank``, ``duplicate``, ``truncated``, ``illegal`` (neighbours whose roles do
    not follow one another), ``cost`` and ``audit``. The repaired turns are ``(conv_id, position, edit, turn, role,
    text)``; those of a conversation follow one another in a partition. Rows without ``conv_id`` take no part.
    A conversation may be of any length: tasks hold its letters and edits, one byte a turn, but never all its texts.
    """
    known = turns.where("conv_id is not null").select(
        F.col("conv_id").cast("long"), F.col("turn").cast("long"), F.coalesce("role", F.lit(" ")).alias("role"), F.coalesce("text", F.lit(" ")).alias("text")
    )
    known = known.withColumn("content", F.unhex(F.md5(F.concat_ws(":", F.length("role"), "role", "text").cast("binary"))))
    ordered = _marked_turns(known).repartition("conv_id").sortWithinPartitions("conv_id", "turn", "content", "copy")
    words = stored(ordered.mapInArrow(_conversation_words, f"conv_id long, word string, {REPORT}"), "conversation-words")
    # Words that end alike meet in one task; a word that very many conversations share is spread by their ids.
    sorted_words = words.repartitionByRange("word", "conv_id").sortWithinPartitions("word")
    report = stored(sorted_words.mapInArrow(_audits, f"conv_id long, {REPORT}, cost long, audit string"), "conversation-audits")

    edits = report.select("conv_id", "audit", F.lit(None).cast("long").alias("turn"), *[F.lit(None).cast(t).alias(c) for c, t in (("role", "string"), ("text", "string"), ("content", "binary"))])
    rows = edits.unionByName(known.withColumn("audit", F.lit(None).cast("string")))
    together = rows.repartition("conv_id").sortWithinPartitions("conv_id", F.col("audit").isNull(), "turn", "content")
    return report, together.mapInArrow(_apply_edits, REPAIRED_SCHEMA)


def conversation_digests(repaired: DataFrame) -> DataFrame:
    """``(conv_id, repaired_sha256)`` of repaired turns as ``role:text``, joined by newlines, to compare or find equal conversations."""

    def digest(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        conv, state, done = None, None, []
        for batch in batches:
            for row_conv, position, role, text in zip(*(batch.column(c).to_pylist() for c in ("conv_id", "position", "role", "text"))):
                if position == 0:
                    if state is not None:
                        done.append((conv, state.hexdigest()))
                    conv, state = row_conv, hashlib.sha256()
                state.update(f"{chr(10) * (position > 0)}{role}:{text}".encode())
            if done:
                yield pa.record_batch([pa.array(c) for c in zip(*done)], ["conv_id", "repaired_sha256"])
                done = []
        if state is not None:
            yield pa.record_batch([pa.array([conv]), pa.array([state.hexdigest()])], ["conv_id", "repaired_sha256"])

    return repaired.select("conv_id", "position", "role", "text").mapInArrow(digest, "conv_id long, repaired_sha256 string")


def repair_report(turns: DataFrame) -> DataFrame:
    """The report of :func:`repair_conversations` with a digest of each repaired conversation."""
    report, repaired = repair_conversations(turns)
    found = report.join(conversation_digests(repaired), "conv_id", "left")
    return found.withColumn("repaired_sha256", F.coalesce("repaired_sha256", F.sha2(F.lit("").cast("binary"), 256)))

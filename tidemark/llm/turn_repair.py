"""Conversations mended with the fewest edits, so that their turns alternate.

A sound conversation has an optional system turn, then pairs of a user and an
assistant turn. Turns can be kept, given another role, deleted or inserted, each
at a price. What the rest of a conversation costs depends on the turn before it
alone, so it is a vector of four costs. Less their minimum, only a few vectors
exist, and tables tell for each of them and every block of ``BLOCK`` turns which
vector comes before the block. Long conversations are looked up block by block
from their end; the edits are then read off the other way, where each block is
expanded into its turns.

Texts play no part in that. A row is a few numbers until its edit is known.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.llm.common import map_rows, saved

#: What the edits cost; keeping or renaming a truncated turn costs ``TRUNCATED`` more.
DELETE, INSERT, RENAME, TRUNCATED = 3, 2, 2, 1
#: Turns that one table lookup passes over.
BLOCK = 4
#: Rows of a conversation that are gathered at once.
CHUNK_BITS = 12

WHITE = " \t\n\x0b\x0c\r"
START, SYSTEM, USER, ASSISTANT = range(4)
#: Which turn may follow which: system only at the start, then user and assistant by turns.
FOLLOWS = {START: (SYSTEM, USER), SYSTEM: (USER,), USER: (ASSISTANT,), ASSISTANT: (USER,)}
ROLES = {SYSTEM: "system", USER: "user", ASSISTANT: "assistant"}

# A row is one letter: its role (none of the three, system, user, assistant) and its fault.
SOUND, CUT_OFF, USELESS = range(3)
KINDS = 12


def edits_of(kind: int, before: int) -> list[tuple[str, int, int]]:
    """The edits of a row after a turn ``before``: letter, price and the turn before the next row."""
    role, fault = divmod(kind, 3)
    found = [("D", DELETE, before)]
    if fault != USELESS:
        for then in FOLLOWS[before]:
            if then == role:
                found.append(("K", TRUNCATED * fault, then))
            elif then != SYSTEM:
                found.append(("R", RENAME + TRUNCATED * fault, then))
    return found


EDITS = [[edits_of(kind, before) for before in range(4)] for kind in range(KINDS)]


def _with_inserts(costs: list[int]) -> tuple[int, ...]:
    """Costs per turn before, where up to two turns may be inserted first."""
    for _ in range(2):
        costs = [min(c, *(INSERT + costs[t] for t in FOLLOWS[q] if t != SYSTEM)) for q, c in enumerate(costs)]
    return tuple(costs)


class RepairTables:
    """Vectors of costs to finish, and what a row or a block of rows before them makes of them."""

    def __init__(self, block: int = BLOCK) -> None:
        far = 100
        self.vectors = [_with_inserts([0, far, far, 0])]
        number = {self.vectors[0]: 0}
        steps: list[list[tuple[int, int]]] = []
        for vector in self.vectors:  # grows until no row leads to a new one
            steps.append([])
            for kind in range(KINDS):
                costs = _with_inserts([min(p + vector[t] for _, p, t in EDITS[kind][q]) for q in range(4)])
                least = min(costs)
                costs = tuple(c - least for c in costs)
                if costs not in number:
                    number[costs] = len(self.vectors)
                    self.vectors.append(costs)
                steps[-1].append((number[costs], least))
        self.steps = steps
        then, price = np.array(steps).transpose(2, 0, 1)
        self.block, self.then, self.price = block, then, price
        for _ in range(block - 1):  # one more row in front of every known block
            self.price = (self.price[:, None, :] + price[self.then].transpose(0, 2, 1)).reshape(len(then), -1)
            self.then = then[self.then].transpose(0, 2, 1).reshape(len(then), -1)

    def repair(self, kinds: np.ndarray) -> tuple[int, str]:
        """The least cost for rows of these kinds, and the first in ASCII order of the cheapest edits."""
        head = kinds[: len(kinds) % self.block]
        blocks = kinds[len(head) :].reshape(-1, self.block)
        codes = blocks @ (KINDS ** np.arange(self.block)[::-1])
        ends, vector, cost = [], 0, 0  # the vector after each block
        for code in reversed(codes.tolist()):
            ends.append(vector)
            cost += int(self.price[vector, code])
            vector = int(self.then[vector, code])
        ends.append(vector)
        for kind in reversed(head.tolist()):
            vector, least = self.steps[vector][kind]
            cost += least
        cost += self.vectors[vector][START]
        audit: list[str] = []
        turns = {START}
        for rows, end in zip([head, *blocks], reversed(ends)):
            after = [end]
            for kind in reversed(rows.tolist()[1:]):
                after.append(self.steps[after[-1]][kind][0])
            for kind, vector in zip(rows.tolist(), reversed(after)):
                turns = self._edit(turns, kind, vector, audit)
        while self.vectors[0][min(turns)]:
            turns = {t for q in turns for t in FOLLOWS[q] if t != SYSTEM}
            audit.append("I")
        return cost, "".join(audit)

    def _edit(self, turns: set[int], kind: int, vector: int, audit: list[str]) -> set[int]:
        """Add a row's letter to ``audit``, after inserts that come first; returns what may now be the turn before."""
        now, least = self.steps[vector][kind]
        here, after = self.vectors[now], self.vectors[vector]
        while True:
            found: dict[str, set[int]] = {}
            for q in turns:
                for letter, price, then in EDITS[kind][q]:
                    if price + after[then] - least == here[q]:
                        found.setdefault(letter, set()).add(then)
                for then in FOLLOWS[q]:
                    if then != SYSTEM and INSERT + here[then] == here[q]:
                        found.setdefault("I", set()).add(then)
            letter = min(found)
            audit.append(letter)
            turns = found[letter]
            if letter != "I":
                return turns


@cache
def repair_tables() -> RepairTables:
    """The tables of this process; they take milliseconds to build."""
    return RepairTables()


def misplaced(kinds: np.ndarray) -> int:
    """Neighbours that may not follow each other, whatever their faults."""
    roles = kinds // 3
    sound = np.zeros((4, 4), bool)
    sound[SYSTEM, USER] = sound[USER, ASSISTANT] = sound[ASSISTANT, USER] = True
    return int(np.count_nonzero(~sound[roles[:-1], roles[1:]]))


def with_text_keys(turns: DataFrame) -> DataFrame:
    """``conv_id, turn, role, text`` with nulls of the last two as "", and two hashes of the row but for its turn."""
    role, text = F.coalesce("role", F.lit("")), F.coalesce("text", F.lit(""))
    rows = turns.select("conv_id", "turn", role.alias("role"), text.alias("text"))
    return rows.withColumns({"key": F.xxhash64("conv_id", "role", "text"), "key2": F.xxhash64("text", "role", "conv_id")})


def number_turns(turns: DataFrame) -> DataFrame:
    """A narrow row for each turn: ``seq`` follows the order of conversations and turns, ``kind`` is its letter.

    Turns of one number are ordered by role and the start of their text, then by
    hash. Rows are sorted by ranges, so a long conversation is spread over tasks.
    """
    end = F.rtrim("text", F.lit(WHITE))
    fault = F.when(end == "", USELESS).when(F.right(end, F.lit(1)).isin(".", "!", "?"), SOUND).otherwise(CUT_OFF)
    initial = F.left("role", F.lit(1))
    role = F.when(initial == "s", SYSTEM).when(initial == "u", USER).when(initial == "a", ASSISTANT).otherwise(START)
    rows = with_text_keys(turns).select(
        "conv_id", "turn", role.alias("who"), fault.alias("fault"), "key", "key2", "role", F.left("text", F.lit(100)).alias("start")
    )
    rows = rows.orderBy("conv_id", "turn", "role", "start", "key").drop("role", "start")
    rows = saved(rows.withColumn("seq", F.monotonically_increasing_id()), "turns")
    first = rows.groupBy("key", "key2").agg(F.min("seq").alias("seq")).select("seq", F.lit(True).alias("first"))
    rows = rows.join(first, "seq", "left")
    again = F.col("first").isNull() & (F.col("fault") != USELESS)
    kind = F.col("who") * 3 + F.when(again, USELESS).otherwise(F.col("fault"))
    return rows.select("conv_id", "turn", "seq", "key", "key2", "fault", again.alias("again"), F.char(kind + ord("a")).alias("kind"))


def audit_conversations(numbered: DataFrame) -> DataFrame:
    """A row for each conversation: its faults, the least cost of mending it and the edits.

    ``edits`` has a letter for each turn, K(eep), R(ename), D(elete), or I(nsert)
    for a new one. ``parts`` are the turns' letters by their first ``seq``.
    """
    in_order = F.array_sort(F.collect_list(F.struct("seq", "kind")))
    faults = {
        "blank": F.col("fault") == USELESS,
        "duplicate": F.col("again"),
        "truncated": (F.col("fault") == CUT_OFF) & ~F.col("again"),
    }
    chunks = numbered.groupBy("conv_id", F.shiftright("seq", CHUNK_BITS).alias("chunk")).agg(
        F.min("seq").alias("seq"), F.array_join(in_order["kind"], "").alias("kinds"), *(F.count_if(c).alias(n) for n, c in faults.items())
    )
    whole = chunks.groupBy("conv_id").agg(
        F.array_sort(F.collect_list(F.struct("seq", "kinds"))).alias("parts"), *(F.sum(n).alias(n) for n in faults)
    )

    names = list(faults)

    def rows(batch: pa.RecordBatch) -> dict:
        made = {name: batch.column(name) for name in ["conv_id", "parts", *names]}
        made |= {"misplaced": [], "cost": [], "edits": []}
        for parts in batch.column("parts").to_pylist():
            letters = "".join(p["kinds"] for p in parts).encode()
            kinds = np.frombuffer(letters, np.uint8).astype(np.int64) - ord("a")
            cost, edits = repair_tables().repair(kinds)
            made["misplaced"].append(misplaced(kinds))
            made["cost"].append(cost)
            made["edits"].append(edits)
        return made

    id_type = numbered.schema["conv_id"].dataType.simpleString()
    counts = ", ".join(f"{name} long" for name in [*names, "misplaced", "cost"])
    return map_rows(whole, rows, f"conv_id {id_type}, {counts}, edits string, parts array<struct<seq: long, kinds: string>>")


def _mended_rows(audits: DataFrame) -> DataFrame:
    """``conv_id, position, seq, role`` of the turns that a conversation ends up with; ``role`` only where it is new."""
    id_type = audits.schema["conv_id"].dataType.simpleString()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            out: list[tuple] = []
            for conv_id, parts, edits in zip(*(batch.column(c).to_pylist() for c in ["conv_id", "parts", "edits"])):
                seqs = (p["seq"] + i for p in parts for i in range(len(p["kinds"])))
                # An odd number of turns begins with a system turn.
                position, shift = 0, (len(edits) - edits.count("D")) % 2
                for letter in edits:
                    seq = None if letter == "I" else next(seqs)
                    if letter != "D":
                        role = ROLES[ASSISTANT if (position - shift) % 2 else USER]
                        out.append((conv_id, position, seq, None if letter == "K" else role))
                        position += 1
                    if len(out) == 10_000:
                        yield _turns(out, batch)
                        out = []
            if out:
                yield _turns(out, batch)

    return audits.select("conv_id", "parts", "edits").mapInArrow(run, f"conv_id {id_type}, position long, seq long, role string")


def _turns(rows: list[tuple], like: pa.RecordBatch) -> pa.RecordBatch:
    kinds = [like.schema.field("conv_id").type, pa.int64(), pa.int64(), pa.string()]
    return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*rows), kinds)], names=["conv_id", "position", "seq", "role"])


def repair_conversations(turns: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Mend the order of ``turns`` (``conv_id, turn, role, text``) with the fewest edits.

    A role counts by its first letter. Blank turns, and turns whose role and text
    came before in the conversation, are deleted. A turn that doesn't end in
    ``.``, ``!`` or ``?`` is truncated. Returns two tables:

    - per conversation ``gaps`` (turn numbers that are missing), ``blank``,
      ``duplicate``, ``truncated``, ``misplaced`` (neighbours in the wrong order),
      the ``cost`` and the ``edits``;
    - the mended turns: ``conv_id, position, role, text``. New ones have no text.

    Null roles and texts count as empty, null turn numbers come first, and rows
    without ``conv_id`` are one conversation. Other columns are left out.
    """
    numbered = saved(number_turns(turns), "numbered-turns")
    audits = saved(audit_conversations(numbered), "audits")
    missing = F.coalesce(F.max("turn") - F.min("turn") + 1 - F.count_distinct("turn"), F.lit(0))
    gaps = numbered.groupBy(F.col("conv_id").alias("_id")).agg(missing.alias("gaps"))
    report = audits.join(gaps, F.col("conv_id").eqNullSafe(F.col("_id"))).drop("_id", "parts")

    edits = _mended_rows(audits)
    texts = with_text_keys(turns).select("key", "key2", F.col("role").alias("old"), "text").dropDuplicates(["key", "key2"])
    kept = edits.where("seq IS NOT NULL").join(numbered.select("seq", "key", "key2"), "seq").join(texts, ["key", "key2"])
    kept = kept.select("conv_id", "position", F.coalesce("role", "old").alias("role"), "text")
    new = edits.where("seq IS NULL").select("conv_id", "position", "role", F.lit("").alias("text"))
    return report, kept.unionByName(new)


def conversation_digests(turns: DataFrame) -> DataFrame:
    """``conv_id, sha256`` of a conversation's ``role:text`` lines by ``position``, joined by line ends.

    Rows stream through in order, so a conversation of any length takes no memory.
    """
    line = F.concat("role", F.lit(":"), "text").alias("line")
    ordered = turns.select("conv_id", "position", line).repartition("conv_id").sortWithinPartitions("conv_id", "position")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        open_id, digest = None, None
        for batch in batches:
            done: list[tuple] = []
            for conv_id, position, text in zip(*(c.to_pylist() for c in batch.columns)):
                if position == 0:
                    if digest:
                        done.append((open_id, digest.hexdigest()))
                    open_id, digest = conv_id, hashlib.sha256()
                else:
                    digest.update(b"\n")
                digest.update(text.encode())
            yield _digests(done, batch.schema.field("conv_id").type)
            id_type = batch.schema.field("conv_id").type
        if digest:
            yield _digests([(open_id, digest.hexdigest())], id_type)

    return ordered.mapInArrow(run, f"conv_id {turns.schema['conv_id'].dataType.simpleString()}, sha256 string")


def _digests(rows: list[tuple], id_type: pa.DataType) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array([r[0] for r in rows], id_type), pa.array([r[1] for r in rows], pa.string())], names=["conv_id", "sha256"])

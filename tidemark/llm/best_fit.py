"""Documents packed whole into as few token sequences as possible.

Each task packs its own documents by best fit, the longest first. Nearly full
sequences are done. The others go up a tree as single items: a node packs those
of several tasks by best fit again, keeps what is nearly full or can no longer
be filled, and hands on the rest. Only a number and a length per sequence
travel; token ids stay where they were written.
"""

from __future__ import annotations

import json
import os
import re
from array import array
from collections.abc import Callable, Iterator

import pandas as pd
import pyarrow as pa
import regex
import tiktoken
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tidemark.llm.common import saved
from tidemark.sources.tables import read_table

#: Words whose ids a worker remembers.
REMEMBERED = 600_000
#: Words of plain Latin letters, digits and signs, and the parts of such a word that are encoded by themselves.
LATIN = re.compile("[!-~\u00a1-\u024f]+")
PARTS = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d|\p{L}+|\p{N}|[^\s\p{L}\p{N}]+")
#: A character that isn't in such words and marks their end.
END = "\x01"
#: Tokens that a task sorts by length together, and keeps in open sequences at most.
BLOCK = 1 << 22
#: A sequence is nearly full when less than this part of it is free.
SPARE = 64
#: Tasks or nodes below one node of the tree.
FAN_IN = 16


def byte_ranks(vocabulary: str) -> dict[bytes, int]:
    """The tokens of a byte-level vocabulary file as bytes, where ``END`` stands for the end of a word."""
    # Printable Latin characters stand for their own byte, those from 256 on for the other bytes in order.
    own = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [b for b in range(256) if b not in own]
    byte_of = {b: b for b in own} | {256 + i: b for i, b in enumerate(others)}
    model = json.loads(vocabulary)["model"]
    end, ranks = model["end_of_word_suffix"], {}
    for token, rank in model["vocab"].items():
        word = token.removesuffix(end)
        if all(ord(c) in byte_of for c in word):
            ranks[bytes(byte_of[ord(c)] for c in word) + END.encode() * (word != token)] = rank
    return ranks


class WordIds(dict):
    """Token ids of words, as packed 32-bit numbers. The vocabulary drops white space between words.

    Latin words are merged by ``tiktoken``, several times faster than by
    ``tokenizers`` and with the same ids. Other words are left to ``tokenizers``,
    whose rules for lower case and for accents are its own.
    """

    def __init__(self, vocabulary: str) -> None:
        super().__init__()
        self.vocabulary = vocabulary
        self.tokenizer = Tokenizer.from_str(vocabulary)
        self.tokenizer.encode_special_tokens = True  # their names in a text are text
        self.latin = tiktoken.Encoding("latin", pat_str=f"[^{END}]+{END}", mergeable_ranks=byte_ranks(vocabulary), special_tokens={})

    def __reduce__(self) -> tuple:
        return WordIds, (self.vocabulary,)

    def __missing__(self, word: str) -> bytes:
        if len(self) >= REMEMBERED:
            self.clear()
        if LATIN.fullmatch(word):
            low = word.lower()
            parts = [low] if low.isalpha() else PARTS.findall(low)
            ids = self.latin.encode_ordinary(END.join([*parts, ""]))
        else:
            ids = self.tokenizer.encode(word, add_special_tokens=False).ids
        packed = self[word] = array("I", ids).tobytes()
        return packed

    def encode(self, text: str) -> bytes:
        """The ids of ``text``, the same as for the text in one piece."""
        return b"".join(map(self.__getitem__, text.replace("\n", " ").split(" ")))


class BestFit:
    """Open bins by free space; an item goes where it leaves the least."""

    def __init__(self, size: int) -> None:
        self.size = size
        self.by_gap: list[list[list]] = [[] for _ in range(size + 1)]
        self.gaps = 0  # bit g is set if a bin has g free

    def put(self, item: object, length: int) -> None:
        fits = self.gaps >> length
        if fits:
            gap = length + (fits & -fits).bit_length() - 1
            chosen = self.by_gap[gap].pop()
            if not self.by_gap[gap]:
                self.gaps ^= 1 << gap
        else:
            gap, chosen = self.size, []
        chosen.append(item)
        self.by_gap[gap - length].append(chosen)
        self.gaps |= 1 << (gap - length)

    def take(self, most_free: int) -> Iterator[tuple[list, int]]:
        """Remove the bins with at most ``most_free`` free; yields each with its free space."""
        for gap in range(most_free + 1):
            for full in self.by_gap[gap]:
                yield full, gap
            self.by_gap[gap] = []
        self.gaps = self.gaps >> (most_free + 1) << (most_free + 1)


PIECES = "piece int, start long, length long, ids binary, bin long, at long, free long"


def pack_locally(docs: DataFrame, vocabulary: str, window: int, end_id: int) -> DataFrame:
    """Each task's documents as pieces in bins; ``free`` is what their bin has left. Bin numbers begin with the task's."""
    shared = docs.sparkSession.sparkContext.broadcast(WordIds(vocabulary))
    end = array("I", [end_id]).tobytes()
    kind = docs.schema["doc_id"].dataType.simpleString()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words = shared.value
        number = TaskContext.get().partitionId() << 33
        bins = BestFit(window)
        waiting: list[tuple] = []
        open_tokens = waiting_tokens = 0
        id_type = pa.int64()

        def rows(full: Iterator[tuple[list, int]]) -> Iterator[pa.RecordBatch]:
            nonlocal number, open_tokens
            out: list[tuple] = []
            for pieces, free in full:
                at = 0
                for doc_id, piece, ids in pieces:
                    out.append((doc_id, piece, piece * window, len(ids) // 4, ids, number, at, free))
                    at += len(ids) // 4
                number += 1
                open_tokens -= at
                if len(out) >= 2000:
                    yield _batch(out, id_type)
                    out = []
            if out:
                yield _batch(out, id_type)

        def pour() -> Iterator[pa.RecordBatch]:
            nonlocal open_tokens, waiting_tokens
            for item in sorted(waiting, key=lambda p: len(p[2]), reverse=True):
                bins.put(item, len(item[2]) // 4)
            open_tokens += waiting_tokens
            waiting_tokens = 0
            waiting.clear()
            yield from rows(bins.take(window // SPARE))
            if open_tokens > BLOCK:  # few of them will find a partner
                yield from rows(bins.take(window - 1))

        for batch in batches:
            id_type = batch.schema.field("doc_id").type
            for doc_id, text in zip(batch.column("doc_id").to_pylist(), batch.column("text").to_pylist()):
                ids = words.encode(text or "") + end
                for piece, start in enumerate(range(0, len(ids), 4 * window)):
                    waiting.append((doc_id, piece, ids[start : start + 4 * window]))
                waiting_tokens += len(ids) // 4
                if waiting_tokens >= BLOCK:
                    yield from pour()
        yield from pour()
        yield from rows(bins.take(window - 1))

    return docs.mapInArrow(run, f"doc_id {kind}, {PIECES}")


def _batch(rows: list[tuple], id_type: pa.DataType) -> pa.RecordBatch:
    long = pa.int64()
    kinds = [id_type, pa.int32(), long, long, pa.binary(), long, long, long]
    names = ["doc_id", "piece", "start", "length", "ids", "bin", "at", "free"]
    return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*rows), kinds)], names=names)


MERGED = "bin long, sequence_id long, shift long, free long, done boolean"


def merge_underfull(bins: DataFrame, window: int, fan_in: int = FAN_IN) -> DataFrame:
    """``bin, sequence_id, shift``: the sequence that takes in each of ``bins`` (``bin, free``), and where.

    After best fit no two bins of a node fit together, so each node has at most
    one that is half empty. It therefore hands on as many of its emptiest bins as
    there are nodes: the rest could not be filled any more, whatever others hold.
    """
    last = bins.agg(F.max(F.shiftright("bin", 33))).first()[0]
    level = bins.select("bin", F.col("bin").alias("sequence_id"), F.lit(0).cast("long").alias("shift"), "free")
    nodes, width = (last or 0) + 1, 1
    finished = level.limit(0)
    while last is not None:
        nodes, width = -(-nodes // fan_in), width * fan_in
        node = F.floor(F.shiftright("sequence_id", 33) / width)
        merged = saved(level.groupBy(node).applyInPandas(_merging(window, nodes), MERGED), "merged")
        finished = finished.unionByName(merged.where("done").drop("done"))
        level = merged.where("NOT done").drop("done")
        if nodes == 1:
            break
    return finished.select("bin", "sequence_id", "shift")


def _merging(window: int, nodes: int) -> Callable[[pd.DataFrame], pd.DataFrame]:
    """Packs the sequences of one node; all are done at the only node of a level."""

    def merge(rows: pd.DataFrame) -> pd.DataFrame:
        packed = BestFit(window)
        items = rows.drop_duplicates("sequence_id").sort_values(["free", "sequence_id"])
        for sequence, free in zip(items.sequence_id.tolist(), items.free.tolist()):
            packed.put((sequence, window - free), window - free)
        moved = {}
        for rank, (members, gap) in enumerate(reversed(list(packed.take(window)))):
            done, at = nodes == 1 or rank >= nodes or gap <= window // SPARE, 0
            for sequence, length in members:
                moved[sequence] = members[0][0], at, gap, done
                at += length
        into, shift, free, done = zip(*map(moved.__getitem__, rows.sequence_id.tolist()))
        return pd.DataFrame({"bin": rows.bin, "sequence_id": into, "shift": rows["shift"] + shift, "free": free, "done": done})

    return merge


def pack_whole_documents(
    docs: DataFrame, vocabulary_path: str, window: int = 2048, end_id: int = 0, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """Documents as pieces of at most ``window`` ids, in as few sequences as best fit finds.

    ``vocabulary_path`` is a tokenizer file whose words never reach over white
    space, read by the caller's machine only. ``end_id`` follows every document.
    Only documents longer than ``window`` are cut, into full windows and a rest.
    Returns one row per piece: ``doc_id``, ``piece`` from 0, ``start`` and
    ``length`` in the document's ids, the ``ids`` as little-endian 32-bit numbers,
    ``sequence_id`` and ``offset`` in the sequence, which has no gaps. A null or
    empty text is its end id alone. Repeated rows are packed each by itself.
    """
    with open(vocabulary_path, encoding="utf-8") as file:
        vocabulary = file.read()
    source = docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text"))
    pieces = saved(pack_locally(source, vocabulary, window, end_id), "pieces")
    underfull = pieces.where((F.col("at") == 0) & (F.col("free") > window // SPARE)).select("bin", "free")
    found = pieces.join(merge_underfull(underfull, window), "bin", "left")
    return found.select(
        "doc_id",
        "piece",
        "start",
        "length",
        "ids",
        F.coalesce("sequence_id", "bin").alias("sequence_id"),
        (F.col("at") + F.coalesce("shift", F.lit(0))).alias("offset"),
    )


def default_vocabulary() -> str:
    """The vocabulary file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def documents_in_few_sequences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ``documents`` table packed whole into sequences of 2048 tokens, with a checksum of each piece."""
    pieces = pack_whole_documents(read_table(spark, tables_dir, "documents"), default_vocabulary())
    return pieces.select("doc_id", "piece", "start", "length", F.crc32("ids").alias("ids_crc32"), "sequence_id", "offset")

"""Credentials in text, by pattern and by structure.

Patterns find assignments, access ids and long hex strings. Strings of
base64 or hex that may hold a key or a signed token are decoded as well, and
reported only if their inside is built like one.
"""

from __future__ import annotations

import base64
import binascii
import json
import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.llm.common import map_rows
from tidemark.sources.tables import read_table

#: In the order in which spans with the same start are listed.
KINDS = ("assign", "access", "hex", "private_key", "public_key", "signed_token")

ASSIGN = re.compile(
    r"""(?ai)(?:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
)
ACCESS = re.compile(r"AKIA[A-Z0-9]{12,}")
HEX = re.compile(r"[0-9a-f]{32,}")
TOKEN = re.compile(r"(?<![A-Za-z0-9_-])eyJ[A-Za-z0-9_-]+\.[A-Za-z0-9_-]+\.[A-Za-z0-9_-]*")
#: How keys begin in base64: nested tagged values, an OpenSSH private key, an SSH public key.
#: In JSON and settings a key can follow a line end that is written out as a backslash and a letter.
KEY_START = re.compile(r"(?:(?<![A-Za-z0-9+/])|(?<=\\[nr]))(?:M[A-P]|b3BlbnNz|AAAA[BC]3Nz)[A-Za-z0-9+/_-]{32}")
#: Standard and URL-safe base64 in one piece or in lines, as in key files. Text in the lines after a key may match too.
BASE64 = [re.compile(rf"[A-Za-z0-9{c}]{{40,}}(?:(?:\r?\n|(?:\\r)?\\n)[A-Za-z0-9{c}]+)*") for c in ("+/", "_-")]
LINE_END = re.compile(r"\s|\\[nr]")
#: Characters of an OpenSSH private key at most; one of 16,384 bits, the largest there is, takes three quarters of it.
LONGEST_OPENSSH = 20_000
HEX_KEY = re.compile(r"(?<![0-9A-Fa-f])30[0-9A-Fa-f]{62,}")

OPENSSH = b"openssh-key-v1\0"
SEQUENCE, INTEGER, BITS, OCTETS, OBJECT_ID = 0x30, 0x02, 0x03, 0x04, 0x06


def _decoded(text: str) -> bytes:
    """The bytes of a base64 text, with or without padding, or b""."""
    plain = text.rstrip("=").replace("-", "+").replace("_", "/")
    try:
        return base64.b64decode(plain + "=" * (-len(plain) % 4), validate=True)
    except binascii.Error:
        return b""


def _parts(data: bytes) -> list[tuple[int, bytes]] | None:
    """The tagged values of which ``data`` consists, or None if lengths don't add up."""
    found, at = [], 0
    while at < len(data):
        if at + 2 > len(data):
            return None
        tag, size, at = data[at], data[at + 1], at + 2
        if size & 0x80:
            more = size & 0x7F
            size, at = int.from_bytes(data[at : at + more], "big"), at + more
            if not 1 <= more <= 4:
                return None
        if at + size > len(data):
            return None
        found.append((tag, data[at : at + size]))
        at += size
    return found


def _fields(data: bytes) -> list[bytes] | None:
    """The length-prefixed fields of which ``data`` consists, or None if lengths don't add up."""
    found, at = [], 0
    while at < len(data):
        size = int.from_bytes(data[at : at + 4], "big")
        at += 4 + size
        if at > len(data):
            return None
        found.append(data[at - size : at])
    return found


def key_kind(data: bytes) -> str | None:
    """``private_key`` or ``public_key`` if ``data`` is the encoding of one.

    Known are the nested tagged values of RSA, EC and wrapped keys, and the
    length-prefixed fields of OpenSSH keys.
    """
    if data.startswith(OPENSSH):
        return "private_key" if _key_size(data) == len(data) else None
    if data[:4] in (b"\0\0\0\x07", b"\0\0\0\x0b"):
        name, *numbers = _fields(data) or [b""]
        sizes = [len(n) for n in numbers]
        rsa = name == b"ssh-rsa" and len(sizes) == 2 and 1 <= sizes[0] <= 8 and sizes[1] >= 64
        return "public_key" if rsa or name == b"ssh-ed25519" and sizes == [32] else None
    if data[:1] != b"\x30":
        return None
    outer = _parts(data)
    inner = _parts(outer[0][1]) if outer and len(outer) == 1 else None
    tags = [tag for tag, _ in inner or []]
    if len(tags) >= 9 and set(tags[:9]) == {INTEGER}:
        return "private_key"
    if tags[:2] == [INTEGER, OCTETS] and inner[0][1] == b"\x01":
        return "private_key"
    if tags[:3] == [INTEGER, SEQUENCE, OCTETS] and (_parts(inner[1][1]) or [(0, b"")])[0][0] == OBJECT_ID:
        return "private_key"
    if tags == [SEQUENCE, BITS] and (_parts(inner[0][1]) or [(0, b"")])[0][0] == OBJECT_ID:
        return "public_key"
    return None


def _key_size(data: bytes) -> int:
    """The length of the key with which ``data`` begins, as its own length fields say."""
    if data[:1] == b"\x30":
        more = data[1] & 0x7F if data[1] & 0x80 else 0
        return 2 + more + int.from_bytes(data[2 : 2 + more] if more else data[1:2], "big")
    if data.startswith(OPENSSH):  # cipher, derivation and its options, number of keys, public and private part
        at, sizes = 15, (0, 0, 0, 4, 0)
    else:
        at, sizes = 0, (0, 0, 0) if data[3:4] == b"\x07" else (0, 0)
    for skipped in sizes:
        at += skipped
        at += 4 + int.from_bytes(data[at : at + 4], "big")
    return at


def _base64_keys(text: str) -> Iterator[tuple[str, int, int]]:
    """Kind, start and end of every key in base64. A key ends where its own length says, whatever follows."""
    at = 0
    while found := KEY_START.search(text, at):
        start = found.start()
        at, limit = start + 1, start + LONGEST_OPENSSH
        if text[start] != "b":
            head = _decoded(found[0][: len(found[0]) // 4 * 4])
            size = _key_size(head)
            inner = 2 + (head[1] & 0x7F if head[1] & 0x80 else 0)
            if size > len(text) or text[start] == "M" and head[inner : inner + 1] not in (b"\x02", b"\x30"):
                continue
            limit = start + 6 * size + 40  # room for a written-out line end after every fourth character and more
        for pattern in BASE64:
            if run := pattern.match(text, start, limit):
                plain = LINE_END.sub("", run[0])
                data = _decoded(plain[: len(plain) - (len(plain) % 4 == 1)])
                size = _key_size(data)
                if size <= len(data) and (kind := key_kind(data[:size])):
                    at = re.compile(rf"(?:(?:\s|\\[nr])*[^\s\\]){{{-(-size * 4 // 3)}}}={{0,{-size % 3}}}").match(text, start).end()
                    yield kind, start, at
                    break


def _is_signed_token(text: str) -> bool:
    """Whether the first part is a JSON header that names a signature algorithm."""
    try:
        header = json.loads(_decoded(text.partition(".")[0]))
    except (ValueError, RecursionError):
        return False
    return isinstance(header, dict) and isinstance(header.get("alg"), str)


def find_secrets(text: str) -> list[tuple[str, int, int]]:
    """Kind, start and end of every secret in ``text``, by start, then as ``KINDS`` lists them."""

    def found() -> Iterator[tuple[str, int, int]]:
        for m in ASSIGN.finditer(text):
            if len(m[1]) >= 8:
                yield "assign", *m.span()
        for kind, pattern in (("access", ACCESS), ("hex", HEX)):
            for m in pattern.finditer(text):
                yield kind, *m.span()
        for m in TOKEN.finditer(text):
            if _is_signed_token(m[0]):
                yield "signed_token", *m.span()
        yield from _base64_keys(text)
        for m in HEX_KEY.finditer(text):
            data = bytes.fromhex(m[0][: len(m[0]) // 2 * 2])
            size = _key_size(data)
            if size <= len(data) and (kind := key_kind(data[:size])):
                yield kind, m.start(), m.start() + 2 * size

    return sorted(found(), key=lambda s: (s[1], KINDS.index(s[0]), s[2]))


def secret_spans(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``doc_id`` of every document with ``secrets``: kind, start and end of each.

    Offsets count characters, the end is exclusive. A null or empty text has no
    secrets; repeated rows stay repeated; other columns are left out.
    """

    def rows(batch: pa.RecordBatch) -> dict:
        spans = [[dict(zip(("kind", "start", "end"), s)) for s in find_secrets(t or "")] for t in batch.column("text").to_pylist()]
        return {"doc_id": batch.column("doc_id"), "secrets": spans}

    source = docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text"))
    kind = source.schema["doc_id"].dataType.simpleString()
    return map_rows(source, rows, f"doc_id {kind}, secrets array<struct<kind: string, start: long, end: long>>")


def document_secrets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Secrets of every document: counts by pattern, and all spans as ``kind:start:end``."""
    found = secret_spans(read_table(spark, tables_dir, "documents"))

    def listed(secrets):
        return F.array_join(F.transform(secrets, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    def of(*kinds):
        return F.filter("secrets", lambda s: s["kind"].isin(*kinds))

    return found.select(
        "doc_id",
        *(F.size(of(k)).cast("long").alias(f"n_{k}") for k in KINDS[:3]),
        F.sha2(listed(of(*KINDS[:3])).cast("binary"), 256).alias("base_sha256"),
        listed(F.col("secrets")).alias("spans"),
    )

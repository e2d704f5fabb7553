"""Tool calls of chats, linked to their results and put in order.

Calls and results are linked by chat and identifier; an identifier may come
again in later turns. Arguments are checked against the tool's schema. A call that uses another call's result, written as
``{"$result": "<id>"}`` anywhere in its arguments, comes in a later step.
"""

from __future__ import annotations

import json
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidemark.llm.common import map_rows, saved

TYPES = {"string": str, "number": (int, float), "integer": int, "boolean": bool, "object": dict, "array": list, "null": type(None)}
CALL = ["chat", "id"]
#: Stand for the unknown turn of a call and of an answer.
FIRST, LAST = -(1 << 63), (1 << 63) - 1


def _is_of(value, kind: str) -> bool:
    """Whether ``value`` has a JSON type; true and false aren't numbers."""
    return isinstance(value, TYPES.get(kind, ())) and not (isinstance(value, bool) and kind in ("number", "integer"))


def schema_error(value, schema: dict, at: str = "arguments") -> str | None:
    """The first fault of ``value`` against a JSON schema, or None.

    Known are type (one or a list), enum, properties, required,
    additionalProperties (true or false) and items. A reference to another
    call's result fits every schema.
    """
    if isinstance(value, dict) and set(value) == {"$result"}:
        return None
    kinds = schema.get("type", [])
    kinds = [kinds] if isinstance(kinds, str) else kinds
    if kinds and not any(_is_of(value, kind) for kind in kinds):
        return f"{at}: not of type {' or '.join(kinds)}"
    if "enum" in schema and value not in schema["enum"]:
        return f"{at}: not one of the allowed values"
    if isinstance(value, dict):
        known = schema.get("properties", {})
        for name in schema.get("required", ()):
            if name not in value:
                return f"{at}.{name}: missing"
        for name, inner in value.items():
            if name not in known and schema.get("additionalProperties") is False:
                return f"{at}.{name}: unknown"
            if error := schema_error(inner, known.get(name, {}), f"{at}.{name}"):
                return error
    if isinstance(value, list):
        for i, inner in enumerate(value):
            if error := schema_error(inner, schema.get("items", {}), f"{at}[{i}]"):
                return error
    return None


def _used_results(value) -> Iterator[str]:
    """Identifiers of the calls whose results ``value`` refers to."""
    if isinstance(value, dict):
        if set(value) == {"$result"}:
            yield str(value["$result"])
        value = list(value.values())
    if isinstance(value, list):
        for inner in value:
            yield from _used_results(inner)


def _canonical(value) -> str:
    return json.dumps(value, sort_keys=True, separators=(",", ":"), ensure_ascii=False, allow_nan=False)


def _no_constant(name: str) -> None:
    raise ValueError(f"{name} is not JSON")


def _read_arguments(text: str | None) -> tuple[object, list[str], str | None]:
    """The arguments of a call, the calls whose results they use, and why they can't be used."""
    try:
        arguments = json.loads(text or "{}", parse_constant=_no_constant)
        uses = sorted(set(_used_results(arguments)))
        _canonical([arguments, uses]).encode()
    except UnicodeEncodeError:
        return None, [], "arguments: half a character"
    except ValueError:
        return None, [], "arguments: not JSON"
    except RecursionError:
        return None, [], "arguments: nested too deeply"
    return arguments, uses, None


def _checked(call: dict, schemas: dict[str, dict]) -> dict:
    """Error, used calls and canonical JSON of one joined call."""
    error, arguments, uses = None, None, []
    if call["name"] is None:
        error = "result without an identifier" if call["id"] is None else "result without a call"
    else:
        arguments, uses, error = _read_arguments(call["arguments"])
        if error is None:
            schema = schemas.get(call["name"])
            error = schema_error(arguments, {"type": "object"} | schema) if schema is not None else "unknown tool"
    if error is None and not call["answered"]:
        error = "call without an identifier" if call["id"] is None else "call without a result"
    whole = {"arguments": arguments, "id": call["id"], "name": call["name"], "result": call["result"]}
    return {"error": error, "uses": uses, "json": _canonical(whole)}


def _linked(source: DataFrame) -> DataFrame:
    """Calls with their answers, and what has no counterpart by itself.

    An answer belongs to the latest turn before it that made a call with its
    identifier. If that turn made several, the first answer is the first call's.
    """
    call = source.where("role = 'assistant'").select("chat", "turn", F.posexplode("tool_calls").alias("at", "call"))
    calls = call.select("chat", "call.id", "turn", "at", F.struct("turn", F.coalesce("call.name", F.lit("")).alias("name"), "call.arguments").alias("call"))
    answers = source.where("role = 'tool'").select("chat", F.col("tool_call_id").alias("id"), "turn", F.struct("turn", "text").alias("answer"))
    both = calls.unionByName(answers, allowMissingColumns=True).withColumns(
        {"is_answer": F.col("answer").isNotNull(), "time": F.coalesce(F.col("turn").cast("long"), F.when(F.col("answer").isNull(), FIRST).otherwise(LAST))}
    )
    made = F.max(F.when(~F.col("is_answer"), F.col("time"))).over(Window.partitionBy(*CALL).orderBy("time", "is_answer"))
    nth = F.row_number().over(Window.partitionBy(*CALL, "made", "is_answer").orderBy("time", "at", "call", "answer"))
    named = both.where("id is not null").withColumn("made", made).withColumn("nth", nth)
    pairs = named.groupBy(*CALL, "made", "nth").agg(F.max("call").alias("call"), F.max("answer").alias("answer"))
    nameless = both.where("id is null").select(*CALL, F.lit(0).alias("nth"), "call", "answer")
    return pairs.drop("made").unionByName(nameless).select(
        *CALL,
        "nth",
        F.coalesce("call.turn", "answer.turn").alias("turn"),
        "call.name",
        "call.arguments",
        F.col("answer").isNotNull().alias("answered"),
        F.col("answer.text").alias("result"),
    )


def _links(calls: DataFrame) -> DataFrame:
    """``key`` of every call that uses another call's result, and that call's key as ``used``.

    Of calls with the same identifier the latest up to the turn of use counts,
    or else the first one. A call with the identifier it uses means an earlier one.
    """
    time = F.coalesce(F.col("turn").cast("long"), F.lit(FIRST)).alias("time")
    known = calls.where("id is not null").select(*CALL, time, F.lit(1).alias("place"), "nth", F.col("key").alias("used"))
    uses = calls.select("chat", F.col("id").alias("own"), time, "key", F.explode("uses").alias("id"))
    uses = uses.withColumn("place", F.when(F.col("own") == F.col("id"), 0).otherwise(2)).drop("own")
    order = Window.partitionBy(*CALL).orderBy("time", "place", "nth")
    latest = F.last("used", True).over(order.rowsBetween(Window.unboundedPreceding, Window.currentRow))
    first = F.first("used", True).over(order.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing))
    found = known.unionByName(uses, allowMissingColumns=True).select("key", F.coalesce(latest, first).alias("used"))
    return found.where("key is not null and used is not null")


def _steps(calls: DataFrame) -> DataFrame:
    """``step`` of every call: 0, or one more than the last step of a call that it uses.

    Calls that wait for each other in a circle are missing. Each round settles
    one step of all chats at once, so the rounds are as many as the longest chain.
    """
    links = saved(_links(calls), "call-links")
    ready = calls.select("key").join(links, "key", "left_anti")
    steps, step = ready.withColumn("step", F.lit(0)), 0
    while not links.isEmpty():
        step += 1
        left = saved(links.join(ready.select(F.col("key").alias("used")), "used", "left_anti"), "call-links")
        ready = saved(links.select("key").distinct().join(left, "key", "left_anti"), "call-steps")
        if ready.isEmpty():
            break
        steps, links = steps.unionByName(ready.withColumn("step", F.lit(step))), left
    return steps


def link_tool_calls(messages: DataFrame, schemas: dict[str, dict], chat_col: str = "conv_id") -> DataFrame:
    """Every tool call of every chat with its result, in an order in which the calls could run.

    ``messages`` has the chat, ``turn``, ``role``, ``text``, ``tool_calls`` (an
    array of ``id``, ``name`` and ``arguments`` as JSON) and ``tool_call_id`` of
    a tool's answer. ``schemas`` has a JSON schema for each tool. Returns the
    chat, ``step``, ``turn``, ``call_id``, ``name``, ``error`` (null for a
    valid, answered call) and ``json``, the call and its result with sorted keys
    and no spaces.

    Calls without a result and results without a call are kept and say so in
    ``error``, as do calls and results without an identifier, and calls that use
    each other in a circle, whose step is null. Arguments that aren't JSON, hold half
    a character or are nested too deeply count as null and are named there, too. Where an identifier comes again in
    a chat, each call has its own row and the answer that follows it. A null chat
    is left out. Sort by chat, step, turn and call for reading; only rows with the
    same chat and identifier are gathered in one task.
    """
    source = messages.select(F.col(chat_col).alias("chat"), "turn", "role", "text", "tool_calls", "tool_call_id").where("chat is not null")
    joined = _linked(source)
    carried = ["chat", "id", "nth", "turn", "name"]
    kinds = [joined.schema[c].dataType.simpleString() for c in carried]

    def rows(batch: pa.RecordBatch) -> dict:
        checked = [_checked(call, schemas) for call in batch.select(["id", "name", "arguments", "answered", "result"]).to_pylist()]
        return {c: batch.column(c) for c in carried} | {c: [x[c] for x in checked] for c in ("error", "uses", "json")}

    schema = ", ".join(f"{c} {k}" for c, k in zip(carried, kinds))
    checked = map_rows(joined, rows, f"{schema}, error string, uses array<string>, json string")
    calls = saved(checked.withColumn("key", F.monotonically_increasing_id()), "tool-calls")
    circle = F.when(F.col("step").isNull(), F.lit("calls use each other in a circle"))
    return calls.join(_steps(calls), "key", "left").select(
        F.col("chat").alias(chat_col), "step", "turn", F.col("id").alias("call_id"), "name", F.coalesce("error", circle).alias("error"), "json"
    )

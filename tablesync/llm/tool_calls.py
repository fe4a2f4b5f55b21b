"""Tool calls of conversations: linked to their results, ordered, checked, and written as canonical JSON."""

from __future__ import annotations

import json
import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablesync.llm.saving import saved
from tablesync.session import materialize

#: Types that a schema may ask for, as JSON names them.
TYPES = {"null": type(None), "string": str, "integer": int, "number": (int, float), "boolean": bool, "object": dict, "array": list}


def canonical(value: object) -> str:
    """JSON with sorted keys, no blanks and plain characters, the same for equal values; halves of characters are escaped."""
    text = json.dumps(value, sort_keys=True, separators=(",", ":"), ensure_ascii=False, allow_nan=False)
    return re.sub("[\ud800-\udfff]", lambda half: f"\\u{ord(half[0]):04x}", text)


def _is_of_type(value: object, wanted: str) -> bool:
    if isinstance(value, bool):
        return wanted == "boolean"
    return isinstance(value, TYPES[wanted]) if wanted in TYPES else True


def argument_problem(arguments: object, schema: dict | None) -> str | None:
    """What is wrong with a call's arguments, or None.

    A schema may have ``properties`` (name to ``{"type": ..., "enum": [...]}``, both optional, the type also a list) and
    ``required`` names. Arguments that its properties do not name are a problem, as is a tool without a schema; a schema
    without properties takes any arguments.
    """
    if schema is None:
        return "unknown tool"
    if not isinstance(arguments, dict):
        return "arguments are not an object"
    for name in schema.get("required", []):
        if name not in arguments:
            return f"missing argument: {name}"
    properties = schema.get("properties")
    for name, value in sorted(arguments.items()) if properties is not None else ():
        if name not in properties:
            return f"unknown argument: {name}"
        wanted = properties[name] if isinstance(properties[name], dict) else {}
        types = wanted.get("type", [])
        types = [types] if isinstance(types, str) else types
        if types and not any(_is_of_type(value, kind) for kind in types):
            return f"wrong type: {name}"
        if "enum" in wanted and value not in wanted["enum"]:
            return f"value not allowed: {name}"
    return None


def call_depths(spark: SparkSession, calls: DataFrame) -> DataFrame:
    """conv_id, call_id and ``depth``: how many calls must come before it; null within and below a circle.

    ``after`` names the call whose result a call uses. Every call jumps to the call that its own
    predecessor has reached, so that the number of rounds grows with the logarithm of the longest chain. A
    predecessor that is not in the table counts as none.
    """
    known = calls.select("conv_id", F.col("call_id").alias("after"))
    state = calls.select("conv_id", "call_id", "after").join(known.withColumn("known", F.lit(True)), ["conv_id", "after"], "left")
    total = calls.count()
    state = saved(state.select("conv_id", "call_id", F.when(F.col("known"), F.col("after")).alias("up"),
                                     F.coalesce(F.col("known").cast("long"), F.lit(0)).alias("depth")), spark, "depths", total)
    reach = 1
    while reach <= 2 * total and not state.where("up is not null").isEmpty():
        above = state.select("conv_id", F.col("call_id").alias("up"), F.col("up").alias("next"), F.col("depth").alias("more"))
        state = saved(state.join(above, ["conv_id", "up"], "left")
                            .select("conv_id", "call_id", F.col("next").alias("up"),
                                    (F.col("depth") + F.coalesce("more", F.lit(0))).alias("depth")), spark, "depths", total)
        reach *= 2
    return state.select("conv_id", "call_id", F.when(F.col("up").isNull(), F.col("depth")).alias("depth"))


def link_tool_calls(spark: SparkSession, calls: DataFrame, results: DataFrame, schemas: dict[str, dict]) -> DataFrame:
    """One row for each tool call, and for each result without a call.

    ``calls`` has conv_id, turn, call_id, after, name and arguments (JSON); ``results`` has conv_id, turn,
    call_id and content. Within a conversation, ``depth``, ``turn`` and ``call_id`` put the calls in an order in
    which each follows the call that it depends on. ``status`` is ``ok``, ``no result``, ``no call``, ``circular`` or
    what is wrong with the arguments, the last two before a missing result. ``call_message`` and
    ``result_message`` are canonical JSON; arguments that are no JSON stay a string.

    Calls and results are joined on conversation and id, however far apart they stand; a conversation is
    never gathered in one place. Of rows that repeat an id, the one of the earliest turn counts, of equal turns the
    first in order. Rows without conversation or id are left out.
    """
    def earliest(rows: DataFrame, columns: list[str]) -> DataFrame:
        rows = rows.where("conv_id is not null and call_id is not null").groupBy("conv_id", "call_id")
        return rows.agg(F.min(F.struct("turn", *columns)).alias("x")).select("conv_id", "call_id", "x.*")

    calls = materialize(earliest(calls, ["after", "name", "arguments"]), spark, "tool-calls")
    answers = earliest(results, ["content"]).select("conv_id", "call_id", F.col("turn").alias("result_turn"), "content", F.lit(True).alias("answered"))
    linked = (calls.withColumn("called", F.lit(True)).join(call_depths(spark, calls), ["conv_id", "call_id"])
              .join(answers, ["conv_id", "call_id"], "full"))

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = [_messages(row, schemas) for row in batch.to_pylist()]
            texts = [pa.array([row[k] for row in rows], pa.string()) for k in range(3)]
            yield pa.RecordBatch.from_arrays([*(batch.column(c) for c in ("conv_id", "depth", "turn", "call_id")), *texts],
                                             ["conv_id", "depth", "turn", "call_id", "status", "call_message", "result_message"])

    return linked.withColumn("turn", F.coalesce("turn", "result_turn")).mapInArrow(
        write, f"conv_id {calls.schema['conv_id'].dataType.simpleString()}, depth long, turn {calls.schema['turn'].dataType.simpleString()}, "
               "call_id string, status string, call_message string, result_message string")


def _messages(row: dict, schemas: dict[str, dict]) -> tuple[str, str | None, str | None]:
    result = canonical({"role": "tool", "tool_call_id": row["call_id"], "content": row["content"]}) if row["answered"] else None
    if not row["called"]:
        return "no call", None, result
    try:
        arguments = json.loads(row["arguments"] or "{}")
        canonical(arguments)  # refuses numbers that JSON lacks
        problem = argument_problem(arguments, schemas.get(row["name"]))
    except (ValueError, RecursionError):
        arguments, problem = row["arguments"], "arguments are not JSON"
    if row["depth"] is None:
        problem = "circular"
    call = {"role": "assistant", "tool_calls": [{"id": row["call_id"], "name": row["name"], "arguments": arguments}]}
    return problem or ("ok" if row["answered"] else "no result"), canonical(call), result

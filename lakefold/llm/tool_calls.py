"""Linking tool calls with their results, as training examples in canonical JSON.

Calls and results are joined by identifier. A call may wait for the result of
another one; its step is its place in that chain, found for all chains at once
by doubling, so long conversations need few passes and no task ever holds a
whole one. Arguments are checked against the tool's schema.

Defined results for odd input: a call without a result, with a repeated or
missing id, an unknown tool, bad arguments, or one that waits for itself or for
an unknown call is kept, with the reason in ``problem`` and its text as it is.
Exact repeats of a row count once.
"""

from __future__ import annotations

import json
import re

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakefold.llm.tables import stored

JSON_TYPES = {"string": str, "integer": int, "number": (int, float), "boolean": bool,
              "object": dict, "array": list, "null": type(None)}


def mismatch(value, schema: dict, at: str = "arguments") -> str | None:
    """The first way in which a value breaks a schema (type, enum, required, properties, items)."""
    kinds = schema.get("type", [])
    kinds = [kinds] if isinstance(kinds, str) else kinds
    if kinds and not any(isinstance(value, JSON_TYPES[kind])
                         and not (isinstance(value, bool) and kind in ("integer", "number")) for kind in kinds):
        return f"{at}: not of type {' or '.join(kinds)}"
    if "enum" in schema and value not in schema["enum"]:
        return f"{at}: not an allowed value"
    if isinstance(value, dict):
        properties = schema.get("properties", {})
        for name in schema.get("required", []):
            if name not in value:
                return f"{at}: {name} is missing"
        for name in sorted(value):
            if name in properties:
                if found := mismatch(value[name], properties[name], f"{at}.{name}"):
                    return found
            elif schema.get("additionalProperties") is False:
                return f"{at}: {name} is unknown"
    if isinstance(value, list) and "items" in schema:
        return next((m for i, v in enumerate(value) if (m := mismatch(v, schema["items"], f"{at}[{i}]"))), None)
    return None


def canonical(value) -> str:
    """JSON with sorted keys, no spaces, and characters as they are.

    Halves of surrogate pairs are no characters and stay escaped.
    """
    written = json.dumps(value, sort_keys=True, separators=(",", ":"), ensure_ascii=False)
    return re.sub("[\ud800-\udfff]", lambda m: f"\\u{ord(m[0]):04x}", written)


def _no_constant(name: str):
    raise ValueError(f"{name} is not JSON")


def _parsed(arguments: str | None):
    """The value of a JSON text and None, or the text itself and what is wrong with it."""
    try:
        value = json.loads(arguments, parse_constant=_no_constant)
        canonical(value)
        return value, None
    except (TypeError, ValueError):
        return arguments, "arguments: not JSON"
    except RecursionError:
        return arguments, "arguments: nested too deeply"


def _steps(calls: DataFrame) -> DataFrame:
    """``conv_id``, ``call_id`` and ``step``: 0 for calls that wait for none; null where
    the chain has no start."""
    chain = stored(calls.select("conv_id", "call_id", F.col("after").alias("up"), F.when(
        F.col("after").isNull(), 0).otherwise(1).cast("long").alias("step")), "call-chains")
    most = max(calls.count(), 1).bit_length() + 1
    for _ in range(most):
        if chain.where(F.col("up").isNotNull()).isEmpty():
            break
        above = chain.select(F.col("conv_id").alias("c"), F.col("call_id").alias("i"),
                             F.col("up").alias("next"), F.col("step").alias("more"))
        known = F.col("i").isNotNull()
        chain = stored(chain.join(above, (F.col("conv_id") == F.col("c")) & (F.col("up") == F.col("i")), "left")
                       .select("conv_id", "call_id", F.when(known, F.col("next")).alias("up"),
                               F.when(F.col("up").isNull(), F.col("step"))
                               .when(known, F.col("step") + F.col("more")).alias("step")), "call-chains")
    return chain.select("conv_id", "call_id", F.when(F.col("up").isNull(), F.col("step")).alias("step"))


def link_tool_calls(calls: DataFrame, results: DataFrame, schemas: dict[str, dict]) -> DataFrame:
    """One row per call: ``conv_id``, ``step``, ``turn``, ``call_id``, ``problem``, ``example``.

    ``calls`` has ``conv_id``, ``turn``, ``call_id``, ``name``, ``arguments`` (JSON text) and
    ``after`` (the call it waits for, or null); ``results`` has ``conv_id``, ``turn``, ``call_id``
    and ``content``. Of several results, the earliest counts. Ordered by ``conv_id``, ``step``,
    ``turn`` and ``call_id``, every call follows those it waits for.
    """
    calls = stored(calls.select("conv_id", "turn", "call_id", "name", "arguments", "after").distinct(),
                   "tool-calls")
    named = calls.where(F.col("conv_id").isNotNull() & F.col("call_id").isNotNull())
    uses = named.groupBy("conv_id", "call_id").agg(F.count("*").alias("uses"), F.min("after").alias("after"))
    steps = _steps(uses).join(uses.select("conv_id", "call_id", "uses"), ["conv_id", "call_id"])
    answers = results.groupBy("conv_id", "call_id").agg(
        F.min(F.struct("turn", "content")).alias("result"))

    @F.pandas_udf("problem string, example string")
    def written(call_id, name, arguments, content, known):
        import pandas as pd

        rows = []
        for i, n, a, c, problem in zip(call_id, name, arguments, content, known):
            value, wrong = _parsed(a)
            problem = problem or wrong
            if not problem:
                problem = mismatch(value, schemas[n]) if n in schemas else "unknown tool"
            rows.append((problem, canonical({"id": i, "name": n, "arguments": value, "result": c})))
        return pd.DataFrame(rows, columns=["problem", "example"])

    problem = (F.when(F.col("call_id").isNull() | F.col("conv_id").isNull(), "no id")
               .when(F.col("uses") > 1, "repeated id").when(F.col("step").isNull(), "waits for no known call")
               .when(F.col("result").isNull(), "no result"))
    keys = ["conv_id", "call_id"]
    linked = calls.join(steps, keys, "left").join(answers, keys, "left")
    return linked.withColumn("out", written("call_id", "name", "arguments", "result.content", problem)).select(
        "conv_id", "step", "turn", "call_id", "out.problem", "out.example")

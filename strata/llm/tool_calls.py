"""Link tool calls to their results and write chats as canonical JSON.

Messages may carry tool calls, as chat formats do: an assistant message lists
calls with an identifier, a tool name and JSON arguments, and a tool message
answers one call.  A call may name an earlier one in ``after`` whose result it
uses.  Logs often hold these out of order.
"""

from __future__ import annotations

import json
import re
from fractions import Fraction

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from strata.llm.storage import stored

CALL = "struct<id:string,name:string,arguments:string,after:string>"
TYPES = {"string": str, "integer": int, "number": (int, float), "boolean": bool, "array": list, "object": dict, "null": type(None)}

#: Keywords of JSON Schema that are checked, those that hold further schemas, and those that only describe.
CHECKED = frozenset(
    "type enum const minimum maximum exclusiveMinimum exclusiveMaximum multipleOf minLength maxLength pattern minItems maxItems uniqueItems"
    " required minProperties maxProperties".split()
)
NESTED = frozenset("properties additionalProperties items anyOf oneOf allOf not".split())
DESCRIBING = frozenset("title description default examples format deprecated readOnly writeOnly $schema $id $comment $defs definitions".split())


def canonical(value: object) -> str:
    """JSON with sorted keys, no spaces and no escapes that are not needed."""
    return json.dumps(value, sort_keys=True, separators=(",", ":"), ensure_ascii=False, allow_nan=False)


def _no_number(name: str) -> None:
    raise ValueError(f"{name} is not JSON")


def parsed(text: str | None) -> object:
    """Read JSON; NaN, infinities and values nested too deeply to be written again are errors too."""
    try:
        value = json.loads(text or "", parse_constant=_no_number)
        canonical(value)
    except RecursionError:
        raise ValueError("nested too deeply") from None
    return value


def unchecked(schema: dict | bool) -> set[str]:
    """Keywords anywhere in a JSON Schema that :func:`schema_errors` cannot check."""
    if isinstance(schema, bool):
        return set()
    found = set(schema) - CHECKED - NESTED - DESCRIBING
    try:
        re.compile(schema.get("pattern", ""))
    except re.error:
        found.add("pattern")
    for name in NESTED & set(schema):
        part = schema[name]
        if name == "items" and isinstance(part, list):
            found.add("items")
            continue
        for inner in part.values() if name == "properties" else part if isinstance(part, list) else [part]:
            found |= unchecked(inner)
    return found


def _same(a: object, b: object) -> bool:
    return a == b and isinstance(a, bool) == isinstance(b, bool)


def _is_multiple(value: float, step: float) -> bool:
    return (Fraction(str(value)) / Fraction(str(step))).denominator == 1


def schema_errors(value: object, schema: dict | bool, path: str = "$") -> list[str]:
    """Where ``value`` breaks a JSON Schema, as far as its keywords are not :func:`unchecked`."""
    if isinstance(schema, bool):
        return [] if schema else [f"{path}: not allowed"]
    kinds = schema.get("type", [])
    kinds = [kinds] if isinstance(kinds, str) else kinds
    fits = [k for k in kinds if isinstance(value, TYPES[k]) and not (isinstance(value, bool) and k in ("integer", "number"))]
    if kinds and not fits:
        return [f"{path}: not {' or '.join(kinds)}"]
    errors = []
    if "enum" in schema and value not in schema["enum"] or "const" in schema and not _same(value, schema["const"]):
        errors.append(f"{path}: not an allowed value")
    if isinstance(value, (int, float)) and not isinstance(value, bool):
        if value < schema.get("minimum", value) or value > schema.get("maximum", value):
            errors.append(f"{path}: out of bounds")
        elif "exclusiveMinimum" in schema and value <= schema["exclusiveMinimum"] or "exclusiveMaximum" in schema and value >= schema["exclusiveMaximum"]:
            errors.append(f"{path}: out of bounds")
        if "multipleOf" in schema and not _is_multiple(value, schema["multipleOf"]):
            errors.append(f"{path}: not a multiple of {schema['multipleOf']}")
    for kind, least, most in ((str, "minLength", "maxLength"), (list, "minItems", "maxItems"), (dict, "minProperties", "maxProperties")):
        if isinstance(value, kind) and not schema.get(least, 0) <= len(value) <= schema.get(most, len(value)):
            errors.append(f"{path}: wrong length")
    if isinstance(value, str) and "pattern" in schema and "pattern" not in unchecked({"pattern": schema["pattern"]}) and not re.search(schema["pattern"], value):
        errors.append(f"{path}: does not match the pattern")
    if isinstance(value, dict):
        known, others = schema.get("properties", {}), schema.get("additionalProperties", True)
        errors += [f"{path}.{name}: missing" for name in schema.get("required", []) if name not in value]
        for name, part in value.items():
            if name in known:
                errors += schema_errors(part, known[name], f"{path}.{name}")
            elif others is False:
                if "patternProperties" not in schema:
                    errors.append(f"{path}.{name}: unknown")
            elif "patternProperties" not in schema:
                errors += schema_errors(part, others, f"{path}.{name}")
    if isinstance(value, list):
        if isinstance(schema.get("items"), (dict, bool)):
            errors += [e for i, part in enumerate(value) for e in schema_errors(part, schema["items"], f"{path}[{i}]")]
        if schema.get("uniqueItems") and len({canonical(part) for part in value}) < len(value):
            errors.append(f"{path}: repeated items")
    errors += [e for part in schema.get("allOf", []) for e in schema_errors(value, part, path)]
    for name, right in (("anyOf", lambda n: n > 0), ("oneOf", lambda n: n == 1), ("not", lambda n: n == 0)):
        if name in schema and not unchecked({name: schema[name]}):
            parts = [schema[name]] if name == "not" else schema[name]
            if not right(sum(not schema_errors(value, part, path) for part in parts)):
                errors.append(f"{path}: breaks {name}")
    return errors


def _argument_errors(arguments: str | None, schema: str | None) -> str | None:
    """The first faults of a call's arguments, or NULL."""
    if schema is None:
        return "unknown tool"
    try:
        value = parsed(arguments)
    except ValueError:
        return "not JSON"
    try:
        rules = parsed(schema)
        errors = schema_errors(value, rules)
        errors += [f"not checked: {name}" for name in sorted(unchecked(rules))]
    except (ValueError, TypeError, AttributeError, KeyError, ArithmeticError, RecursionError):
        return "damaged schema"
    return "; ".join(errors) or None


@F.pandas_udf(StringType())
def argument_errors(arguments: pd.Series, schemas: pd.Series) -> pd.Series:
    return pd.Series([_argument_errors(a, s) for a, s in zip(arguments, schemas, strict=True)], dtype=object)


def _message(role: str | None, text: str | None, calls: str | None, answers: str | None) -> str:
    message: dict = {"role": role, "content": text}
    if calls:
        message["tool_calls"] = json.loads(calls)
        for call in message["tool_calls"]:
            try:
                call["arguments"] = parsed(call.get("arguments"))
            except ValueError:
                pass  # kept as the text it is, and reported as a fault of the call
    if answers is not None:
        message["tool_call_id"] = answers
    return canonical(message)


@F.pandas_udf(StringType())
def canonical_message(roles: pd.Series, texts: pd.Series, calls: pd.Series, answers: pd.Series) -> pd.Series:
    return pd.Series([_message(*row) for row in zip(roles, texts, calls, answers, strict=True)], dtype=object)


def place_calls(calls: DataFrame) -> DataFrame:
    """Give each call a place behind all calls it depends on.

    ``calls`` has ``conv_id, id, turn, after``, one row per conversation and
    identifier.  A call's place is the latest turn among itself and its chain
    of predecessors, then its depth in the chain.  Each round doubles the part
    of the chain that is known, so long chains need few rounds.  ``looped`` is
    true for calls whose chain never ends.
    """
    known = calls.select("conv_id", "id")
    links = calls.join(known.withColumnRenamed("id", "after"), ["conv_id", "after"], "left_semi").select("conv_id", "id", "after")
    state = stored(
        calls.drop("after").join(links, ["conv_id", "id"], "left").select("conv_id", "id", F.col("turn").alias("latest"), F.when(F.col("after").isNull(), 0).otherwise(1).alias("depth"), F.col("after").alias("next")), "calls"
    )
    waiting = state.where("next is not null").count()
    while waiting:
        ahead = state.select("conv_id", F.col("id").alias("next"), F.col("latest").alias("l"), F.col("depth").alias("d"), F.col("next").alias("n"))
        state = stored(
            state.join(ahead, ["conv_id", "next"], "left").select(
                "conv_id", "id", F.greatest("latest", "l").alias("latest"), (F.col("depth") + F.coalesce("d", F.lit(0))).alias("depth"), F.col("n").alias("next")
            ),
            "calls",
        )
        left = state.where("next is not null").count()
        if left == waiting:  # every chain that ends would have got shorter
            break
        waiting = left
    return state.select("conv_id", "id", "latest", F.when(F.col("next").isNull(), F.col("depth")).otherwise(0).alias("depth"), F.col("next").isNotNull().alias("looped"))


def link_tool_calls(messages: DataFrame, schemas: DataFrame) -> DataFrame:
    """Order the messages of every chat and serialise them.

    ``messages`` has ``conv_id, turn, role, text``, ``tool_calls`` (an array of
    ``id, name, arguments, after``) and ``tool_call_id``; ``schemas`` has ``name``
    and ``schema``, a JSON Schema for the arguments.  One row per message:
    ``conv_id, turn``, its place (``at_turn, depth, answer``: sort a chat by
    these, then by turn), ``message`` (canonical JSON), and ``fault``.

    A result comes right behind its call, and a call behind the results it
    uses.  Faults: arguments that break their schema, a tool without schema, an
    a schema that is damaged, an identifier used by several calls (the earliest counts), a chain of calls
    without end, a call without result, a result without call.  Messages with
    faults keep their place.  NULL roles and texts stay NULL in the JSON; a NULL
    conversation is never linked.  Repeated rows stay, each with its place.
    No chat is gathered in one task.
    """
    rows = stored(messages.select("conv_id", "turn", "role", "text", F.col("tool_calls").cast(f"array<{CALL}>").alias("tool_calls"), "tool_call_id", F.monotonically_increasing_id().alias("row")), "messages")
    every = rows.select("row", "conv_id", "turn", F.explode("tool_calls").alias("call")).select("row", "conv_id", "turn", "call.*")
    unique = every.where("id is not null").groupBy("conv_id", "id").agg(F.min(F.struct("turn", "row", "after")).alias("first"), F.count("*").alias("n"))
    unique = stored(unique.select("conv_id", "id", "first.turn", "first.row", "first.after", "n"), "calls")
    places = place_calls(unique.select("conv_id", "id", "turn", "after"))
    answered = rows.where("tool_call_id is not null").select("conv_id", F.col("tool_call_id").alias("id")).distinct().withColumn("answered", F.lit(True))
    placed = stored(unique.select("conv_id", "id", "n", F.col("row").alias("owner")).join(places, ["conv_id", "id"]).join(answered, ["conv_id", "id"], "left"), "places")
    tools = schemas.groupBy("name").agg(F.min("schema").alias("schema"))
    judged = every.join(tools, "name", "left").join(placed, ["conv_id", "id"], "left")
    fault = F.concat_ws(
        "; ",
        argument_errors("arguments", "schema"),
        F.when(F.col("id").isNull(), "no identifier"),
        F.when((F.col("n") > 1) & (F.col("row") != F.col("owner")), "repeated identifier"),
        F.when(F.col("looped"), "endless chain"),
        F.when(F.col("id").isNotNull() & F.col("answered").isNull(), "no result"),
    )
    callers = judged.withColumn("fault", fault).groupBy("row").agg(
        F.max(F.struct(F.coalesce("latest", "turn").alias("at_turn"), F.coalesce("depth", F.lit(0)).alias("depth"))).alias("place"),
        F.concat_ws(" | ", F.sort_array(F.collect_list(F.when(F.col("fault") != "", F.concat_ws(": ", "id", "fault"))))).alias("call_fault"),
    )
    callers = stored(callers, "callers")
    # A result stands where the message with its call stands.  Places are found
    # without the texts, which are joined once at the end.
    owners = placed.select("conv_id", F.col("id").alias("tool_call_id"), F.col("owner").alias("row")).join(callers.select("row", F.col("place").alias("call_place")), "row").drop("row")
    answers = rows.where("tool_call_id is not null").select("row", "conv_id", "tool_call_id").join(owners, ["conv_id", "tool_call_id"]).select("row", "call_place")
    joined = rows.join(callers.join(answers, "row", "full"), "row", "left")
    place = F.coalesce("call_place", "place")
    orphan = F.when(F.col("tool_call_id").isNotNull() & F.col("call_place").isNull(), "no call")
    return joined.select(
        "conv_id",
        "turn",
        F.coalesce(place["at_turn"], "turn").alias("at_turn"),
        F.coalesce(place["depth"], F.lit(0)).alias("depth"),
        F.col("call_place").isNotNull().alias("answer"),
        canonical_message("role", "text", F.to_json("tool_calls"), "tool_call_id").alias("message"),
        F.nullif(F.concat_ws(" | ", "call_fault", orphan), F.lit("")).alias("fault"),
    )

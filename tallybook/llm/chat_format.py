"""Chat transcripts with linked tool calls as canonical JSON lines.

Tool results are joined to their calls by identifier, calls are ordered so that
one follows those whose results it needs, arguments are checked against the
tools' schemas, and every message becomes one line of JSON that is the same
for equal content: sorted keys, no spare white space.
"""

from __future__ import annotations

import json
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallybook.llm.storage import stored

_KINDS = {"string": str, "object": dict, "array": list, "boolean": bool, "null": type(None)}


def canonical_json(value: object) -> str:
    return json.dumps(value, sort_keys=True, separators=(",", ":"), ensure_ascii=False, allow_nan=False)


def schema_error(value: object, schema: dict, where: str = "arguments") -> str | None:
    """First violation of a JSON schema (type, enum, properties, required, additionalProperties, items), or None."""
    kind = schema.get("type")
    if kind in ("integer", "number"):
        fits = isinstance(value, (int, float) if kind == "number" else int) and not isinstance(value, bool)
    else:
        fits = kind is None or isinstance(value, _KINDS[kind])
    if not fits:
        return f"{where} is not of type {kind}"
    if "enum" in schema and value not in schema["enum"]:
        return f"{where} is not an allowed value"
    if isinstance(value, dict):
        known = schema.get("properties", {})
        for name in schema.get("required", []):
            if name not in value:
                return f"{where}.{name} is missing"
        for name in sorted(value):
            if name not in known and schema.get("additionalProperties", True) is False:
                return f"{where}.{name} is unknown"
            if name in known and (error := schema_error(value[name], known[name], f"{where}.{name}")):
                return error
    if isinstance(value, list) and "items" in schema:
        return next((e for i, v in enumerate(value) if (e := schema_error(v, schema["items"], f"{where}[{i}]"))), None)
    return None


def order_calls(calls: DataFrame) -> DataFrame:
    """Add step: 0 for calls that need no other, else one more than the last call they need.

    calls has conv_id, call_id and needs (call ids of the same conversation).
    Needs that name no call are ignored. Calls in a circle, or behind one, get
    NULL. One round settles all calls of a step, in all conversations at once.
    """
    keys = ["conv_id", "call_id"]
    known = calls.select(*keys).distinct()
    needs = stored(calls.select(*keys, F.explode("needs").alias("need")).distinct()
                   .join(known.withColumnRenamed("call_id", "need"), ["conv_id", "need"]), "needs")
    done = stored(known.join(needs, keys, "left_anti").withColumn("step", F.lit(0)), "steps")
    latest, step = done, 0
    while not latest.isEmpty():
        step += 1
        left = needs.join(done.select("conv_id", F.col("call_id").alias("need"), F.lit(True).alias("met")), ["conv_id", "need"], "left")
        ready = left.groupBy(*keys).agg(F.count("*").alias("n"), F.count("met").alias("n_met")).filter("n = n_met")
        latest = stored(ready.select(*keys).join(done, keys, "left_anti").withColumn("step", F.lit(step)), "steps")
        done = done.union(latest)
    return calls.join(done, keys, "left")


def format_chats(messages: DataFrame, calls: DataFrame, results: DataFrame, schemas: dict[str, dict]) -> DataFrame:
    """One canonical JSON line per message, call and result.

    messages: conv_id, turn, role, text. calls: conv_id, turn, call_id, tool,
    arguments (JSON text), needs (array of call ids). results: conv_id,
    call_id, content. Returns conv_id, turn, step, call_id, part, error and
    line; ordering by conv_id, turn, step, call_id, part gives the transcript.

    error says what is wrong with a call: broken JSON, an unknown tool,
    arguments against the schema, a circular need, a missing or second result,
    an id that an earlier call has. A result without a call is kept at turn NULL
    with an error. Fully equal calls count as one, and so do equal results of one
    id. Of different calls with one id, the first by turn, tool and arguments is
    the one that results and needs refer to. part numbers the lines of an id: its
    calls from 0, then its results. NULL texts are empty. Rows without a conv_id
    are left out.
    """
    messages, calls, results = (df.filter("conv_id IS NOT NULL") for df in (messages, calls, results))
    keys = ["conv_id", "call_id"]
    call = F.struct("turn", "tool", "arguments", F.array_sort(F.array_distinct(F.coalesce("needs", F.array().cast("array<string>")))).alias("needs"))
    distinct = (calls.groupBy(*keys).agg(F.sort_array(F.collect_set(call)).alias("calls"))
                .select(*keys, F.size("calls").alias("n_calls"), F.posexplode("calls").alias("nth", "c")).select(*keys, "n_calls", "nth", "c.*"))
    # later calls of an id get a key of their own, which no result or need names
    keyed = distinct.withColumn("own_id", F.col("call_id")).withColumn("call_id", F.when(F.col("nth") == 0, F.col("call_id")).otherwise(F.concat("call_id", F.lit("\0"), "nth")))
    answers = (results.groupBy(*keys).agg(F.sort_array(F.collect_set(F.struct("content"))).alias("found"))
               .select(*keys, F.col("found.content").alias("contents")))
    linked = (order_calls(keyed).withColumn("is_call", F.lit(True)).join(answers, keys, "full")
              .withColumn("call_id", F.coalesce("own_id", "call_id")))
    texts = messages.select("conv_id", "turn", F.lit(-1).alias("step"), F.lit(None).cast("string").alias("call_id"), "role", F.coalesce("text", F.lit("")).alias("text"),
                            *[F.lit(None).cast(kind).alias(name) for name, kind in (("tool", "string"), ("arguments", "string"), ("contents", "array<string>"), ("n_calls", "int"), ("nth", "int"), ("is_call", "boolean"))])
    rows = texts.unionByName(linked.select("conv_id", "turn", "step", "call_id", F.lit(None).cast("string").alias("role"), F.lit(None).cast("string").alias("text"),
                                           "tool", "arguments", "contents", "n_calls", "nth", "is_call"))

    def lines(row: dict) -> Iterator[tuple[int, str | None, dict]]:
        contents = row["contents"] or []
        if not row["is_call"] and not contents:
            yield 0, None, {"role": row["role"], "content": row["text"]}
            return
        error = None
        if row["is_call"]:
            try:
                arguments = json.loads(row["arguments"] or "{}", parse_constant=lambda c: c)
                tool = schemas.get(row["tool"])
                error = f"unknown tool {row['tool']}" if tool is None else schema_error(arguments, tool)
            except ValueError:
                arguments, error = row["arguments"], "arguments are not JSON"
            if row["step"] is None:
                error = error or "needs itself in a circle"
            if row["nth"]:
                error = error or "an earlier call has the same id"
            if len(contents) != 1:
                error = error or ("no result" if not contents else "more than one result")
            yield row["nth"], error, {"role": "assistant", "tool_call": {"id": row["call_id"], "name": row["tool"], "arguments": arguments}}
        else:
            error = "result without a call"
        for part, content in enumerate(contents, start=row["n_calls"] or 1):
            yield part, error, {"role": "tool", "tool_call_id": row["call_id"], "content": content}

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            origin, part, errors, text = [], [], [], []
            for i, row in enumerate(batch.to_pylist()):
                for number, error, line in lines(row):
                    origin.append(i)
                    part.append(number)
                    errors.append(error)
                    text.append(canonical_json(line))
            kept = batch.select(["conv_id", "turn", "step", "call_id"]).take(pa.array(origin, pa.int64()))
            yield pa.RecordBatch.from_arrays([*kept.columns, pa.array(part, pa.int32()), pa.array(errors, pa.string()), pa.array(text, pa.string())],
                                             names=["conv_id", "turn", "step", "call_id", "part", "error", "line"])

    kinds = {f.name: f.dataType.simpleString() for f in rows.schema}
    return rows.mapInArrow(run, f"conv_id {kinds['conv_id']}, turn {kinds['turn']}, step int, call_id string, part int, error string, line string")

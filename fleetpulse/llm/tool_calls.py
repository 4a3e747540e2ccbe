"""Linking tool calls with their results in chat transcripts.

An assistant message may be a JSON object with ``tool_calls``: a list of
``{"id", "name", "arguments", "after"}``, where ``after`` names calls whose
results it needs. A tool message is ``{"tool_call_id", "content"}``. Each
result belongs to the latest call before it with its identifier, which may be
used again later in the conversation. Calls are put in the order of
their dependencies, validated against the tools' schemas, and written as
canonical JSON (sorted keys, no white space).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fleetpulse.llm.storage import written

CALLS = "tool_calls array<struct<id string, name string, arguments string, after array<string>>>"
# JSON schema types and what a parsed value of each type is called.
TYPES = {"integer": "^BIGINT$", "number": "^(BIGINT|DECIMAL|DOUBLE|FLOAT)", "string": "^STRING$", "boolean": "^BOOLEAN$", "array": "^ARRAY", "object": "^OBJECT"}


def _with_call(asking: DataFrame, calls: DataFrame, or_later: bool = False) -> DataFrame:
    """Add ``found``, the latest call up to ``turn`` with the identifier ``call_id``, or else the next one if ``or_later``."""
    made = calls.select("conv_id", "call_id", "turn", "place", F.col("call").alias("found"), F.lit(False).alias("asks"))
    both = made.unionByName(asking.withColumn("asks", F.lit(True)), allowMissingColumns=True)
    same = Window.partitionBy("conv_id", "call_id").rowsBetween(Window.unboundedPreceding, 0)
    found = F.last("found", ignorenulls=True).over(same.orderBy("turn", "asks", "place"))
    if or_later:
        found = F.coalesce(found, F.last("found", ignorenulls=True).over(same.orderBy(F.desc("turn"), "asks", F.desc("place"))))
    return both.withColumn("found", found).where("asks").drop("asks", "place")


def _levels(calls: DataFrame) -> DataFrame:
    """``call, level``: calls after all those that they need; none for circular calls.

    One pass for each level; calls of a level are found together, in every
    conversation at once.
    """
    needs = calls.select("conv_id", "turn", F.col("call").alias("by"), F.explode("after").alias("call_id"))
    needs = _with_call(needs, calls, or_later=True).where("found IS NOT NULL")
    needs = written(needs.select(F.col("by").alias("call"), F.col("found").alias("needed")).distinct(), "call-needs")
    level, ready = 0, calls.select("call").join(needs, "call", "left_anti").withColumn("level", F.lit(0))
    done = ready = written(ready, "call-levels")
    while not needs.isEmpty() and not ready.isEmpty():
        level += 1
        left = written(needs.join(ready.select(F.col("call").alias("needed")), "needed", "left_anti").select("call", "needed"), "call-needs")
        freed = needs.select("call").distinct().join(left, "call", "left_anti")
        ready, needs = written(freed.withColumn("level", F.lit(level)), "call-levels"), left
        done = done.union(ready)
    return done


def _errors(calls: DataFrame, schemas: DataFrame) -> DataFrame:
    """``call, errors``: missing, unknown and mistyped arguments, for calls that have any."""
    parsed = calls.select("call", "name", F.try_parse_json("arguments").alias("parsed"))
    keys = F.map_keys(F.from_json(F.to_json("parsed"), "map<string,string>"))
    named = parsed.withColumn("keys", F.coalesce(keys, F.array().cast("array<string>")))
    tools = schemas.groupBy("name").agg(F.collect_list(F.struct("param", "type", "required")).alias("params"))
    both = named.join(tools, "name", "left")
    values = F.from_json(F.to_json("parsed"), "map<string,variant>")
    both = both.withColumn("kinds", F.transform_values(values, lambda k, v: F.schema_of_variant(v)))
    pattern = F.create_map(*[F.lit(x) for pair in TYPES.items() for x in pair])
    missing = F.transform(F.filter("params", lambda p: p.required & ~F.array_contains("keys", p.param)), lambda p: F.concat(F.lit("missing "), p.param))
    unknown = F.transform(F.array_except("keys", F.transform("params", lambda p: p.param)), lambda k: F.concat(F.lit("unknown "), k))
    wrong = F.filter("params", lambda p: F.array_contains("keys", p.param) & ~F.regexp_like(F.element_at("kinds", p.param), F.element_at(pattern, p.type)))
    mistyped = F.transform(wrong, lambda p: F.concat(F.lit("mistyped "), p.param))
    errors = (
        F.when(F.col("params").isNull(), F.array(F.lit("unknown tool")))
        .when(F.col("kinds").isNull(), F.array(F.lit("arguments are not an object")))
        .otherwise(F.array_sort(F.concat(missing, unknown, mistyped)))
    )
    return both.select("call", errors.alias("errors"))


def link_tool_calls(messages: DataFrame, schemas: DataFrame) -> DataFrame:
    """One row per call and per result without a call; a call with several results has a row for each.

    ``messages`` has ``conv_id, turn, role, text``; ``schemas`` has a row
    ``name, param, type, required`` for each parameter of a tool. Returned
    are ``conv_id, call_id, turn, result_turn, level, status, errors, json``.
    ``level`` orders the calls of a conversation so that each comes after
    those it needs. ``status`` is ``ok``, ``invalid`` (see ``errors``),
    ``circular``, ``unanswered`` or ``orphan`` (a result without a call).

    Messages that are NULL or not such JSON hold no call. Messages
    that are repeated as a whole count once. Rows with a NULL conversation or identifier are left out, as nothing can link
    them. Empty tables give no rows; other columns are not read.
    """
    said = messages.select("conv_id", "turn", "role", "text").where("conv_id IS NOT NULL")
    calls = said.where("role = 'assistant'").select("conv_id", "turn", F.posexplode(F.from_json("text", CALLS)["tool_calls"]).alias("place", "made"))
    calls = calls.where("made.id IS NOT NULL").select("conv_id", "turn", "place", F.col("made.id").alias("call_id"), "made.name", "made.arguments", "made.after")
    calls = written(calls.distinct().withColumn("call", F.monotonically_increasing_id()), "tool-calls")
    answer = F.from_json("text", "tool_call_id string, content string")
    results = said.where("role = 'tool'").select("conv_id", "turn", answer.alias("r")).where("r.tool_call_id IS NOT NULL")
    results = results.select("conv_id", F.col("r.tool_call_id").alias("call_id"), "turn", F.struct("turn", "r.content").alias("result")).distinct()
    results = _with_call(results, calls).select(F.col("found").alias("call"), F.struct("conv_id", "call_id").alias("to"), "result")

    linked = calls.join(_levels(calls), "call", "left").join(_errors(calls, schemas), "call", "left").join(results, "call", "full")
    keys = ["conv_id", "call_id"]
    linked = linked.withColumns({k: F.coalesce(k, f"to.{k}") for k in keys})
    status = (
        F.when(F.col("call").isNull(), "orphan")
        .when(F.size("errors") > 0, "invalid").when(F.col("level").isNull(), "circular").when(F.col("result").isNull(), "unanswered").otherwise("ok")
    )
    shown = F.to_json(F.struct(F.try_parse_json("arguments").alias("arguments"), F.col("call_id").alias("id"), "name", F.col("result.content").alias("result")))
    return linked.select(*keys, "turn", F.col("result.turn").alias("result_turn"), "level", status.alias("status"), "errors", shown.alias("json"))

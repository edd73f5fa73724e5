"""Link tool calls in chats with their results, in DataFrame operations only.

Calls and results are joined by their identifier, put into an order in which
every call follows the call whose result it builds on, checked against the
tools' parameter schemas, and written as canonical JSON.
"""

from __future__ import annotations

import json

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from keyedjobs.storage import store

# The types that schema_of_variant gives to the values of each JSON schema type.
VALUE_TYPES = {
    "string": "STRING",
    "integer": "BIGINT",
    "number": "BIGINT|DOUBLE|FLOAT|DECIMAL.*",
    "boolean": "BOOLEAN",
    "array": "ARRAY.*",
    "object": "OBJECT.*",
    "null": "VOID",
}


def call_steps(calls: DataFrame) -> DataFrame:
    """(conv_id, call_id, step): 0 for calls that build on no known call, else one more than the call before.

    Each round doubles the distance that a call looks back, so long chains
    take few rounds. Calls on a cycle, or after one, have no step: they still
    look back once the distance exceeds the number of calls.
    """
    known = calls.select("conv_id", F.col("call_id").alias("after"))
    state = store(
        calls.select("conv_id", "call_id", "after").join(known.withColumn("known", F.lit(True)), ["conv_id", "after"], "left")
        .select("conv_id", "call_id", F.when(F.col("known"), F.col("after")).alias("back"), F.when(F.col("known"), 1).otherwise(0).cast("bigint").alias("step")),
        "call-steps",
    )
    total, distance = state.count(), 1
    while distance <= total and not state.where("back is not null").isEmpty():
        further = state.select("conv_id", F.col("call_id").alias("back"), F.col("back").alias("next"), F.col("step").alias("more"))
        state = store(
            state.join(further, ["conv_id", "back"], "left")
            .select("conv_id", "call_id", F.col("next").alias("back"), (F.col("step") + F.coalesce("more", F.lit(0))).alias("step")),
            "call-steps",
        )
        distance *= 2
    return state.select("conv_id", "call_id", F.when(F.col("back").isNull(), F.col("step")).alias("step"))


def argument_problems(tool: Column, arguments: Column, schemas: dict[str, dict]) -> Column:
    """What is wrong with a call's JSON arguments, as an array of messages.

    ``schemas`` has a JSON schema for each tool; its ``properties`` with their
    ``type``, ``required`` and ``additionalProperties`` are checked.
    """
    rules = {
        name: {
            "types": {key: VALUE_TYPES.get(rule.get("type"), ".*") for key, rule in schema.get("properties", {}).items()},
            "required": schema.get("required", []),
            "closed": schema.get("additionalProperties", True) is False,
        }
        for name, schema in schemas.items()
    }
    table = F.from_json(F.lit(json.dumps(rules)), "map<string,struct<types:map<string,string>,required:array<string>,closed:boolean>>")
    rule = F.try_element_at(table, tool)
    given = F.transform_values(F.from_json(arguments, "map<string,variant>"), lambda _, value: F.coalesce(F.schema_of_variant(value), F.lit("VOID")))
    types = rule["types"]
    missing = F.transform(F.array_except(rule["required"], F.map_keys(given)), lambda key: F.concat(F.lit("missing "), key))
    unknown = F.when(rule["closed"], F.transform(F.array_except(F.map_keys(given), F.map_keys(types)), lambda key: F.concat(F.lit("unknown "), key)))
    wrong = F.transform(
        F.filter(F.map_entries(given), lambda e: ~F.coalesce(F.regexp_like(e["value"], F.concat(F.lit("^("), F.try_element_at(types, e["key"]), F.lit(")$"))), F.lit(True))),
        lambda e: F.concat(F.lit("wrong type of "), e["key"]),
    )
    none = F.array().cast("array<string>")
    return (
        F.when(rule.isNull(), F.array(F.lit("unknown tool")))
        .when(given.isNull(), F.array(F.lit("arguments are not a JSON object")))
        .otherwise(F.array_sort(F.concat(missing, F.coalesce(unknown, none), wrong)))
    )


def link_tool_calls(calls: DataFrame, results: DataFrame, schemas: dict[str, dict]) -> DataFrame:
    """One row per call identifier, ordered by conversation and step: conv_id, step, call_id, problems, record.

    ``calls`` has conv_id, call_id, turn, tool, arguments (JSON text) and
    after (the call_id whose result it builds on, or null); ``results`` has
    conv_id, call_id, turn and content. ``record`` is JSON with sorted keys
    and no blanks. Sorting by step puts every call after the one it builds on.

    Of different calls, or results, with one identifier the first by turn
    counts, and a problem says so; exact repeats are no problem. Calls without
    a result and results without a call have rows too. Rows with a null
    conv_id or call_id cannot be linked and are left out.
    """

    def first(df: DataFrame, name: str, *columns: str) -> DataFrame:
        row = F.struct("turn", *columns)
        return df.where("conv_id is not null and call_id is not null").groupBy("conv_id", "call_id").agg(
            F.min(row).alias(name), (F.min(row) != F.max(row)).alias(f"{name}_repeated")
        )

    called = store(first(calls, "call", "tool", "arguments", "after"), "tool-calls")
    steps = call_steps(called.select("conv_id", "call_id", "call.after"))
    linked = called.join(steps, ["conv_id", "call_id"]).join(
        first(results, "result", "content"), ["conv_id", "call_id"], "full_outer"
    )
    tool, arguments = F.col("call.tool"), F.col("call.arguments")
    problem = lambda condition, text: F.when(condition, F.array(F.lit(text))).otherwise(F.array().cast("array<string>"))
    is_call = F.col("call").isNotNull()
    problems = F.concat(
        problem(~is_call, "result without call"),
        problem(is_call & F.col("result").isNull(), "call without result"),
        problem(is_call & F.col("step").isNull(), "builds on itself"),
        problem(F.coalesce("call_repeated", F.lit(False)), "repeated call identifier"),
        problem(F.coalesce("result_repeated", F.lit(False)), "repeated result identifier"),
        F.when(is_call, argument_problems(tool, arguments, schemas)).otherwise(F.array().cast("array<string>")),
    )
    # Fields of a record in alphabetical order; parsing sorts the keys inside arguments.
    record = F.to_json(F.struct(
        F.coalesce(F.try_parse_json(arguments), F.to_variant_object(F.array(arguments))).alias("arguments"),
        F.col("call_id").alias("id"), tool.alias("name"), F.col("result.content").alias("result"),
    ))
    return linked.select("conv_id", "step", "call_id", problems.alias("problems"), record.alias("record")).orderBy("conv_id", "step", "call_id")

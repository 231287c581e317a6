"""Chat messages with linked, ordered and checked tool calls as canonical JSON lines.

A conversation's messages carry calls (an identifier, a tool name and arguments as JSON)
and results that name the call they answer. Calls and results are paired by conversation
and identifier; if an identifier is used again, its calls and results pair up in their
order. A call may use the result of another through ``{"$ref": "<identifier>"}``
anywhere in its arguments, so calls get steps: one more than the highest step they refer
to. Arguments are checked against the tools' parameters. All of it is joins, aggregates
and SQL functions; no conversation is ever gathered in one row.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from aerolith.llm.storage import lookup, stored

REFERENCE = r'"\$ref":"((?:[^"\\]|\\.)*)"'
NUMBER = r"^(BIGINT|DECIMAL\(.*|DOUBLE|FLOAT)$"


def _type_fits(value: Column, kind: Column) -> Column:
    """Whether a variant has the JSON type; a reference stands for a value of any type."""
    found = F.schema_of_variant(value)
    return (
        F.when(found.startswith("OBJECT<`$ref`") | found.startswith("OBJECT<$ref"), True)
        .when(kind == "string", found == "STRING")
        .when(kind == "integer", found.rlike(r"^(BIGINT|DECIMAL\(\d+,0\))$"))
        .when(kind == "number", found.rlike(NUMBER))
        .when(kind == "boolean", found == "BOOLEAN")
        .when(kind == "array", found.startswith("ARRAY"))
        .when(kind == "object", found.startswith("OBJECT"))
        .otherwise(False)
    )


def linked_calls(messages: DataFrame) -> DataFrame:
    """A row for each call with its result, and for each result that is left without a call.

    Columns: key (a number of the row's own), conv_id, call_id, turn, name, arguments (as a
    variant), result, called and answered (whether the row has a call and a result), and
    the counts of calls and results with that identifier. The k-th call of an identifier
    goes with its k-th result; a call without an identifier has none.
    """
    each = messages.select("conv_id", "turn", F.posexplode("tool_calls").alias("at", "call")).filter("call is not null")
    each = each.select("conv_id", F.col("call.id").alias("call_id"), F.struct("turn", "at", "call.name", "call.arguments").alias("c"))
    answers = messages.filter("tool_call_id is not null").select("conv_id", F.col("tool_call_id").alias("call_id"), F.struct("turn", "text").alias("r"))
    same = Window.partitionBy("conv_id", "call_id")
    both = each.filter("call_id is not null").unionByName(answers, allowMissingColumns=True).withColumn("called", F.col("c").isNotNull())
    both = both.withColumn("k", F.row_number().over(Window.partitionBy("conv_id", "call_id", "called").orderBy("c", "r")))
    both = both.withColumns({"calls": F.count("c").over(same), "results": F.count("r").over(same)})
    paired = both.groupBy("conv_id", "call_id", "k", "calls", "results").agg(F.max("c").alias("c"), F.max("r").alias("r")).drop("k")
    nameless = each.filter("call_id is null").withColumns({"calls": F.lit(1), "results": F.lit(0)})
    return paired.unionByName(nameless, allowMissingColumns=True).select(
        F.monotonically_increasing_id().alias("key"), "conv_id", "call_id", F.when(F.col("c").isNotNull(), F.col("c.turn")).otherwise(F.col("r.turn")).alias("turn"),
        "c.name", F.coalesce(F.try_parse_json("c.arguments"), F.col("c.arguments").cast("variant")).alias("arguments"), F.col("r.text").alias("result"),
        F.col("c").isNotNull().alias("called"), F.col("r").isNotNull().alias("answered"), "calls", "results",
    )


def call_references(calls: DataFrame) -> DataFrame:
    """key and needs: the keys of the calls that a call refers to.

    An identifier stands for its latest call up to the turn that refers to it, or else for
    its first one. References to no call of the conversation are left out.
    """
    names = F.explode(F.array_distinct(F.regexp_extract_all(F.to_json("arguments"), F.lit(REFERENCE)))).alias("call_id")
    named = calls.filter("called and call_id is not null").select("conv_id", "call_id", "turn", F.col("key").alias("needs"))
    rows = named.unionByName(calls.filter("called").select("conv_id", names, "turn", "key"), allowMissingColumns=True)
    order = Window.partitionBy("conv_id", "call_id").orderBy("turn", F.col("key").isNotNull(), "needs")
    latest = F.last("needs", ignorenulls=True).over(order.rowsBetween(Window.unboundedPreceding, Window.currentRow))
    first = F.first("needs", ignorenulls=True).over(order.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing))
    return rows.select("key", F.coalesce(latest, first).alias("needs")).filter("key is not null and needs is not null")


def call_steps(calls: DataFrame) -> DataFrame:
    """key and step of every call whose references can be put in order.

    A call without references to calls of its conversation is at step 1. Every round places
    the calls whose references all have a step; those in a circle never get one.
    """
    needs = stored(call_references(calls), "call-references")
    placed = stored(calls.filter("called").select("key").join(needs, "key", "left_anti").withColumn("step", F.lit(1)), "call-steps")
    fresh = placed
    while not fresh.isEmpty():
        known = needs.join(placed.withColumnRenamed("key", "needs"), "needs", "left")
        ready = known.groupBy("key").agg((F.max("step") + 1).alias("step"), F.count(F.lit(1)).alias("n"), F.count("step").alias("known"))
        fresh = stored(ready.filter("n = known").select("key", "step").join(placed, "key", "left_anti"), "call-steps")
        placed = placed.unionByName(fresh)
    return placed


def checked_calls(calls: DataFrame, tools: DataFrame) -> DataFrame:
    """``calls`` with ``problems``, an array of texts that is empty for a sound call.

    ``tools`` has a row for each parameter: tool, parameter, type (a JSON type name) and
    required; a tool without parameters has one row with null in these.
    """
    known = tools.groupBy(F.col("tool").alias("name")).agg(
        F.array_sort(F.collect_set(F.when(F.col("parameter").isNotNull(), F.struct("parameter", "type", "required")))).alias("parameters")
    )
    joined = calls.join(lookup(known, "tools"), "name", "left")
    given = F.try_variant_get("arguments", "$", "map<string,variant>")
    joined = joined.withColumn("given", given)
    missing = F.transform(F.filter("parameters", lambda p: p["required"] & ~F.map_contains_key("given", p["parameter"])), lambda p: F.concat(F.lit("missing "), p["parameter"]))
    wrong = F.transform(
        F.filter("parameters", lambda p: F.map_contains_key("given", p["parameter"]) & ~_type_fits(F.element_at("given", p["parameter"]), p["type"])),
        lambda p: F.concat(F.lit("not of type "), p["type"], F.lit(": "), p["parameter"]),
    )
    extra = F.transform(F.array_sort(F.array_except(F.map_keys("given"), F.transform("parameters", lambda p: p["parameter"]))), lambda k: F.concat(F.lit("unknown "), k))
    problems = (
        F.when(~F.col("called"), F.array(F.lit("result without a call")))
        .when(F.col("parameters").isNull(), F.array(F.lit("unknown tool")))
        .when(F.col("given").isNull(), F.array(F.lit("arguments are no JSON object")))
        .otherwise(F.concat(missing, wrong, extra))
    )
    flaw = lambda when, text: F.when(when, F.array(F.lit(text))).otherwise(F.array().cast("array<string>"))
    problems = F.concat(
        problems, flaw(F.col("call_id").isNull(), "no identifier"), flaw(F.col("calls") > 1, "repeated identifier"), flaw(~F.col("answered"), "no result"),
        flaw((F.col("results") > 1) & (F.col("results") > F.col("calls")), "repeated result"),
    )
    return joined.withColumn("problems", problems).drop("parameters", "given")


def format_messages(messages: DataFrame, tools: DataFrame) -> DataFrame:
    """One JSON line for each spoken message and each tool call.

    ``messages`` has conv_id, turn, role, text, tool_calls (an array of id, name and
    arguments) and tool_call_id. Returns conv_id, turn, step, call_id, problems and json;
    in the order of turn, step and call_id the lines make up the conversation. Messages have
    step 0 and null as call_id. Results appear with their call, those left over on their own. Keys are sorted, white space
    between tokens and null fields are left out. Arguments that are no JSON appear as the text
    they are. A call in a circle of references has step -1 and says so. Null and empty texts
    are messages without content and with an empty one; an empty table gives no lines.
    """
    calls = stored(linked_calls(messages), "linked-calls")
    stepped = checked_calls(calls, tools).join(call_steps(calls), "key", "left")
    circle = F.col("called") & F.col("step").isNull()
    call = F.to_json(F.struct("arguments", F.col("call_id").alias("id"), "name", "result", F.lit("tool").alias("role")))
    lines = stepped.select(
        "conv_id", "turn", F.coalesce("step", F.when(circle, -1).otherwise(1)).alias("step"), "call_id",
        F.when(circle, F.array_append("problems", F.lit("circular reference"))).otherwise(F.col("problems")).alias("problems"), call.alias("json"),
    )
    said = messages.filter("tool_call_id is null").select(
        "conv_id", "turn", F.lit(0).alias("step"), F.lit(None).cast("string").alias("call_id"), F.array().cast("array<string>").alias("problems"),
        F.to_json(F.struct(F.col("text").alias("content"), "role")).alias("json"),
    )
    return said.unionByName(lines)

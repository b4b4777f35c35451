"""Tool calls of chat conversations, linked, ordered, validated and serialised.

Calls and results meet in a hash join on conversation and call id. A call may
need the results of others; repeated joins over those needs give its order.
Arguments are held against each tool's parameters, and every call becomes one
canonical JSON line: keys sorted, no white space. Everything is DataFrame
expressions, and no step gathers a conversation in one place.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from usagecast.llm.storage import Workspace

_KEY = ["conv_id", "call_id"]


def call_order(calls: DataFrame, work: Workspace) -> DataFrame:
    """Rows (conv_id, call_id, order, cyclic): 0 for calls that need no other.

    A call comes one step after the last call it needs. Calls that need each
    other in a circle, and those that wait for them, are cyclic.
    """
    needs = work.store(calls.select(*_KEY, F.explode("needs").alias("need")).distinct(), "needs")
    waiting = work.store(calls.select(*_KEY).distinct(), "step-0")
    steps, size, step = [waiting.withColumn("order", F.lit(0))], waiting.count(), 0
    while True:
        above = waiting.select("conv_id", F.col("call_id").alias("need"))
        step += 1
        waiting = work.store(needs.join(above, ["conv_id", "need"], "left_semi").select(*_KEY).distinct(), f"step-{step}")
        left = waiting.count()
        if left in (0, size):
            break
        steps.append(waiting.withColumn("order", F.lit(step)))
        size = left
    levels = steps[0]
    for more in steps[1:]:
        levels = levels.union(more)
    levels = levels.withColumn("cyclic", F.lit(False)).union(waiting.select(*_KEY, F.lit(step), F.lit(True)))
    return levels.groupBy(*_KEY).agg(F.max("order").alias("order"), F.max("cyclic").alias("cyclic"))


def _json_type(value: F.Column) -> F.Column:
    kind = F.schema_of_variant(value)
    return (F.when(kind == "STRING", "string").when(kind == "BOOLEAN", "boolean").when(kind == "BIGINT", "integer")
            .when(kind.startswith("ARRAY"), "array").when(kind.startswith("OBJECT"), "object")
            .when(kind == "VOID", "null").otherwise("number"))


def _argument_errors() -> F.Column:
    """What is wrong with the map `given` under the parameters of the tool, sorted."""
    def kind_differs(p: F.Column) -> F.Column:
        actual = _json_type(F.col("given")[p["parameter"]])
        return (F.map_contains_key("given", p["parameter"]) & (actual != p["type"])
                & ~((actual == "integer") & (p["type"] == "number")))

    missing = F.filter("parameters", lambda p: p["required"] & ~F.map_contains_key("given", p["parameter"]))
    wrong = F.filter("parameters", kind_differs)
    known = F.transform("parameters", lambda p: p["parameter"])
    return F.when(F.col("parameters").isNull(), F.array(F.lit("unknown tool"))).when(
        F.col("given").isNull(), F.array(F.lit("arguments are not a JSON object"))).otherwise(F.array_sort(F.concat(
            F.transform(missing, lambda p: F.concat(F.lit("missing "), p["parameter"])),
            F.transform(wrong, lambda p: F.concat(p["parameter"], F.lit(" is not of type "), p["type"])),
            F.transform(F.array_except(F.map_keys("given"), known), lambda k: F.concat(F.lit("unexpected "), k)))))


def format_tool_calls(calls: DataFrame, results: DataFrame, tools: DataFrame) -> DataFrame:
    """One row per call: conv_id, call_id, turn, order, valid, answered and json.

    `calls` has conv_id, turn, call_id, name, arguments (JSON text) and needs
    (array of call ids); `results` has conv_id, turn, call_id and content;
    `tools` has name, parameter, type and required. Sorting a conversation by
    (order, turn, call_id) runs every call after those it needs. Of repeated
    calls or results with one id the first by turn counts. A call without id
    is dropped, since nothing can refer to it; null or malformed arguments
    and unknown tools make a call invalid, and an unanswered call has a null
    result. Needs that name no call are ignored.
    """
    work = Workspace(calls.sparkSession)
    first = F.min(F.struct("turn", "name", "arguments", "needs"))
    calls = work.store(calls.where("conv_id is not null and call_id is not null").groupBy(*_KEY).agg(first.alias("c"))
                       .select(*_KEY, "c.*"), "calls")
    answers = results.groupBy(*_KEY).agg(F.min(F.struct("turn", "content")).alias("answer"))
    parameters = tools.groupBy("name").agg(F.sort_array(F.collect_set(F.struct("parameter", "type", "required"))).alias("parameters"))
    rows = (calls.join(answers, _KEY, "left").join(call_order(calls, work), _KEY).join(parameters, "name", "left")
            .withColumn("body", F.try_parse_json("arguments"))
            .withColumn("given", F.when(F.schema_of_variant("body").startswith("OBJECT"), F.from_json("arguments", "map<string,variant>")))
            .withColumn("errors", F.concat(_argument_errors(), F.when(F.col("cyclic"), F.array(F.lit("circular needs"))).otherwise(F.array()))))
    line = F.to_json(F.struct(F.col("body").alias("arguments"), "errors", F.col("call_id").alias("id"), "name",
                              F.array_sort("needs").alias("needs"), F.col("answer.content").alias("result")), {"ignoreNullFields": "false"})
    return rows.select(*_KEY, "turn", "order", (F.size("errors") == 0).alias("valid"),
                       F.col("answer").isNotNull().alias("answered"), line.alias("json"))

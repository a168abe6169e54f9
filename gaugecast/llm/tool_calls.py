"""Convert chat logs with tool calls into canonical JSON records, using only DataFrame operations.

Logs record events as they happened: parallel calls in arbitrary order, and results in arrival order. For training,
each call must follow the calls it depends on, and results must follow the message that requested them.
"""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gaugecast.llm.json_schemas import Schema, collect_flags, find_schema_violations
from gaugecast.operators.lookup import broadcast_if_small
from gaugecast.scratch import materialize

CALLS_TYPE = "array<struct<id: string, name: string, arguments: string>>"
# Arguments reference the result of another call as ${call_id}.
_REFERENCE_PATTERN = r"\$\{([\w.:-]+)\}"
_CALL_KEY = ["conv_id", "call_id"]


def format_conversations(
    messages: DataFrame, tools: Mapping[str, Schema], record_turns: int = 1024
) -> DataFrame:
    """Link, order, validate and serialize messages. `tools` maps each tool name to the JSON Schema of its arguments.

    Messages have `conv_id`, `turn`, `role` and `text`. They may also have `tool_calls` (each with an `id`, a `name`
    and JSON `arguments`) or, for tool results, the `tool_call_id` they respond to.

    Returns `conv_id`, `first_turn`, `part`, `n_messages`, `n_calls`, `n_results`, `problems`, `valid` and `json`.
    The JSON has recursively sorted keys, no whitespace and no null fields; arguments are strings in the same format.
    To bound row size, a record covers `record_turns` turn numbers starting at `first_turn`, and is split into parts if
    it has more than four times that many entries. Most conversations fit in a single record.

    Invalid messages are kept and reported as `<call id>: <problem>`: missing_id, duplicate_id (the first call keeps
    the id), unknown_tool, malformed_arguments, a schema violation, cycle, unknown_reference, forward_reference,
    no_result, several_results, or orphan_result (the result stays at its own turn).

    Rows with a null `conv_id` are dropped, and duplicate rows count once. A null turn becomes -1, and messages in the
    same turn are ordered by content hash. Other columns are ignored, and empty input gives no records.
    """
    messages = _normalize_messages(messages)
    call_messages = _validate_tool_calls(messages.filter(F.size("calls") > 0), tools)
    results = messages.filter((F.size("calls") == 0) & F.col("call_id").isNotNull())
    plain_messages = messages.filter((F.size("calls") == 0) & F.col("call_id").isNull())

    calls = call_messages.select(
        "conv_id", "turn", "message", F.posexplode_outer("calls").alias("step", "call")
    ).select(
        "conv_id",
        F.col("call.id").alias("call_id"),
        _sort_key(F.col("step") + 1).alias("place"),
        "call.needs",
        "call.problems",
    )
    calls = materialize(calls)
    id_usage = materialize(_aggregate_call_id_usage(calls, results))
    linked_results = results.join(
        id_usage.select(*_CALL_KEY, "owner").hint("shuffle_hash"), _CALL_KEY, "left"
    )
    entries = (
        _build_entries(plain_messages, _sort_key(F.lit(0)))
        .union(_build_entries(call_messages, _sort_key(F.lit(0))))
        .union(_build_entries(linked_results, F.coalesce("owner", _sort_key(F.lit(0)))))
        .unionByName(_find_call_errors(calls, id_usage), allowMissingColumns=True)
    )
    return _build_records(entries, record_turns)


def _normalize_messages(messages: DataFrame) -> DataFrame:
    """Normalize messages to a common schema, and add a content hash as `message`."""
    calls = (
        F.col("tool_calls")
        if "tool_calls" in messages.columns
        else F.lit(None).cast(CALLS_TYPE)
    )
    tool_call_id = (
        F.col("tool_call_id") if "tool_call_id" in messages.columns else F.lit(None)
    )
    normalized_calls = F.transform(
        F.array_compact(calls),
        lambda call: _select_fields(call, "id", "name", "arguments"),
    )
    normalized = messages.filter(F.col("conv_id").isNotNull()).select(
        "conv_id",
        F.coalesce(F.col("turn").cast("long"), F.lit(-1)).alias("turn"),
        "role",
        "text",
        F.coalesce(normalized_calls, F.array().cast(CALLS_TYPE)).alias("calls"),
        tool_call_id.cast("string").alias("call_id"),
    )
    return normalized.withColumn(
        "message", F.xxhash64(F.to_json(F.struct("role", "text", "calls", "call_id")))
    )


def _select_fields(value: Column, *names: str) -> Column:
    return F.struct(*(value[name].alias(name) for name in names))


def _sort_key(step: Column) -> Column:
    """Build an entry's sort key. Step 0 is the message itself, and step n belongs to its n-th call."""
    return F.struct("turn", "message", step.alias("step"))


def _validate_tool_calls(
    call_messages: DataFrame, tools: Mapping[str, Schema]
) -> DataFrame:
    """Canonicalize and validate each message's calls, and sort them in dependency order."""

    def parse_arguments(call: Column) -> Column:
        return call.withField(
            "parsed", F.try_parse_json(F.coalesce(call["arguments"], F.lit("{}")))
        )

    def validate_call(call: Column) -> Column:
        errors = F.when(call["parsed"].isNull(), F.array(F.lit("malformed_arguments")))
        for name, schema in tools.items():
            errors = errors.when(
                call["name"] == name, find_schema_violations(call["parsed"], schema)
            )
        references = F.regexp_extract_all(
            F.coalesce(call["arguments"], F.lit("")), F.lit(_REFERENCE_PATTERN)
        )
        return F.struct(
            call["id"].alias("id"),
            call["name"].alias("name"),
            F.coalesce(F.to_json(call["parsed"]), call["arguments"]).alias("arguments"),
            F.array_distinct(references).alias("needs"),
            errors.otherwise(F.array(F.lit("unknown_tool"))).alias("problems"),
        )

    return call_messages.withColumn(
        "calls",
        _topological_sort(
            F.transform(F.transform("calls", parse_arguments), validate_call)
        ),
    )


def _topological_sort(calls: Column) -> Column:
    """Sort one message's calls with Kahn's algorithm, repeatedly emitting those with no pending dependencies.

    Calls from earlier messages are already ordered by turn. Independent calls keep their original order, and calls
    that are in a cycle or depend on one go last.
    """

    def emit_ready_calls(state: Column, _: Column) -> Column:
        def is_blocked(call: Column) -> Column:
            return F.arrays_overlap(
                call["needs"], F.array_compact(state["waiting"]["id"])
            )

        ready = F.filter(state["waiting"], lambda call: ~is_blocked(call))
        blocked = F.filter(state["waiting"], is_blocked)
        return F.struct(
            F.concat(state["done"], ready).alias("done"), blocked.alias("waiting")
        )

    def finalize(state: Column) -> Column:
        def flag_cycle(call: Column) -> Column:
            return call.withField("problems", F.array_append(call["problems"], "cycle"))

        return F.concat(state["done"], F.transform(state["waiting"], flag_cycle))

    def sort_calls(all_calls: Column) -> Column:
        initial_state = F.struct(
            F.slice(all_calls, 1, 0).alias("done"), all_calls.alias("waiting")
        )
        return F.aggregate(all_calls, initial_state, emit_ready_calls, finalize)

    # Bind the calls to a lambda argument so their validation is evaluated once rather than at every reference.
    return F.transform(F.array(calls), sort_calls)[0]


def _build_entries(messages: DataFrame, sort_key: Column) -> DataFrame:
    calls = F.when(
        F.size("calls") > 0,
        F.transform(
            "calls", lambda call: _select_fields(call, "arguments", "id", "name")
        ),
    )
    fields = (
        F.col("text").alias("content"),
        "role",
        F.col("call_id").alias("tool_call_id"),
        calls.alias("tool_calls"),
    )
    return messages.select(
        "conv_id",
        sort_key.alias("place"),
        "turn",
        "message",
        F.size("calls").alias("n_calls"),
        ((F.size("calls") == 0) & F.col("call_id").isNotNull()).alias("is_result"),
        F.to_json(F.struct(*fields), {"ignoreNullFields": "true"}).alias("json"),
    )


def _aggregate_call_id_usage(calls: DataFrame, results: DataFrame) -> DataFrame:
    """Aggregate calls, results and references into one row per call id in each conversation.

    `owner` and `result` are the sort keys of the id's first call and first result, and `first_mention` is the first
    turn that references it. `several_calls` and `several_results` ignore duplicate rows.
    """
    call_rows = calls.select(*_CALL_KEY, F.col("place").alias("call"))
    result_rows = results.select(*_CALL_KEY, _sort_key(F.lit(0)).alias("answer"))
    reference_rows = calls.select(
        "conv_id",
        F.explode("needs").alias("call_id"),
        F.col("place.turn").alias("mention"),
    )
    return (
        call_rows.unionByName(result_rows, allowMissingColumns=True)
        .unionByName(reference_rows, allowMissingColumns=True)
        .dropna(subset="call_id")
        .groupBy(_CALL_KEY)
        .agg(
            F.min("call").alias("owner"),
            F.min("answer").alias("result"),
            F.min("mention").alias("first_mention"),
            (F.min("call") != F.max("call")).alias("several_calls"),
            (F.min("answer") != F.max("answer")).alias("several_results"),
        )
    )


def _find_call_errors(calls: DataFrame, id_usage: DataFrame) -> DataFrame:
    """Return `conv_id`, `place` and `problem` per error. Calls are joined only to invalid ids, which are usually few."""
    owner, result = F.col("owner"), F.col("result")
    result_checks = {
        "no_result": owner.isNotNull() & result.isNull(),
        "several_results": owner.isNotNull() & F.col("several_results"),
        "orphan_result": owner.isNull() & result.isNotNull(),
    }
    result_errors = id_usage.withColumns(
        {"place": F.coalesce(owner, result), "problems": collect_flags(result_checks)}
    )

    has_forward_reference = F.col("first_mention") < owner["turn"]
    invalid_ids = id_usage.filter(
        F.col("several_calls") | owner.isNull() | has_forward_reference
    )
    invalid_ids = broadcast_if_small(invalid_ids.select(*_CALL_KEY, owner))
    id_checks = {
        "missing_id": F.col("call_id").isNull(),
        "duplicate_id": F.col("place") != owner,
    }
    call_errors = calls.join(invalid_ids, _CALL_KEY, "left").withColumn(
        "problems", F.concat("problems", collect_flags(id_checks))
    )

    reference_checks = {
        "unknown_reference": owner.isNull(),
        "forward_reference": owner["turn"] > F.col("place.turn"),
    }
    reference_errors = (
        calls.withColumn("needed", F.explode("needs"))
        .join(invalid_ids.withColumnRenamed("call_id", "needed"), ["conv_id", "needed"])
        .withColumn("problems", collect_flags(reference_checks))
    )

    def explode_errors(df: DataFrame) -> DataFrame:
        error_messages = F.transform(
            "problems", lambda error: F.concat_ws(": ", F.col("call_id"), error)
        )
        return df.select("conv_id", "place", F.explode(error_messages).alias("problem"))

    return (
        explode_errors(call_errors)
        .union(explode_errors(reference_errors))
        .union(explode_errors(result_errors))
    )


def _build_records(entries: DataFrame, record_turns: int) -> DataFrame:
    """Group entries into size-bounded records, with a single shuffle that spreads long conversations across tasks."""
    turn = F.col("place.turn")
    first_turn = F.greatest(turn - turn % record_turns, F.lit(0))
    record_window = Window.partitionBy("conv_id", "first_turn").orderBy(
        "place", "turn", "message", "problem"
    )
    is_first_occurrence = F.rank().over(record_window) == F.row_number().over(
        record_window
    )
    records = (
        entries.withColumn("first_turn", first_turn)
        .withColumns(
            {
                "number": F.dense_rank().over(record_window),
                "is_new": is_first_occurrence,
            }
        )
        .filter("is_new")
        .groupBy(
            "conv_id",
            "first_turn",
            F.floor((F.col("number") - 1) / (4 * record_turns)).alias("part"),
        )
        .agg(
            F.count("json").alias("n_messages"),
            F.coalesce(F.sum("n_calls"), F.lit(0)).alias("n_calls"),
            F.count_if("is_result").alias("n_results"),
            F.sort_array(F.collect_set("problem")).alias("problems"),
            (F.count("problem") == 0).alias("valid"),
            F.sort_array(F.collect_list(F.struct("number", "json"))).alias("json"),
        )
    )
    return records.withColumn(
        "json",
        F.concat(F.lit('{"messages":['), F.array_join("json.json", ","), F.lit("]}")),
    )

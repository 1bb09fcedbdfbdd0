"""Repair conversations so that each consists of an optional system turn followed by complete user-assistant exchanges.

Faults are detected with built-in functions. Only a one-character code per turn is passed to Python, where
``turn_alignment`` selects the edits. Long conversations are split into segments, which are aligned independently
for every possible grammar state. Segment costs are combined by tree reduction, so no task holds an entire
conversation, and the result is identical to aligning it without segmentation.
"""

import hashlib
import math
from collections.abc import Callable, Iterable, Iterator
from functools import cache
from itertools import batched, groupby, pairwise

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_compact,
    array_distinct,
    array_join,
    array_max,
    array_min,
    arrow_udf,
    ceil,
    coalesce,
    col,
    collect_list,
    concat_ws,
    count,
    expr,
    get,
    left,
    length,
    lit,
    monotonically_increasing_id,
    posexplode,
    regexp_count,
    replace,
    right,
    row_number,
    rtrim,
    sha2,
    size,
    sort_array,
    spark_partition_id,
    split,
    struct,
    transform,
    unhex,
    upper,
    when,
)
from pyspark.sql.pandas.types import to_arrow_schema, to_arrow_type
from pyspark.sql.types import DataType

from kinetrace.llm.corpus import text_or_empty, expand_struct
from kinetrace.llm.scratch import materialise
from kinetrace.llm.turn_alignment import (
    END,
    FORCED_DELETE,
    START,
    Transition,
    best_repair,
    chain_transitions,
    passages_of,
)
from kinetrace.operators.frames import Lookup
from kinetrace.operators.skew import salted_join
from kinetrace.sources.tables import get_table_path

FAULTS = ("blank", "duplicate", "truncated")
SEGMENT_TURNS = 64

_FAN_IN = 4096
_REPORTS_PER_BATCH = 2000
_SORT_COLUMNS = ("conv", "turn", "role", "text")
_WHITESPACE = " \t\n\v\f\r"
_TRANSITIONS_SCHEMA = "array<struct<before: string, after: string, cost: bigint>>"
_TOTAL_COLUMNS = ("gaps", *FAULTS, "illegal", "cost")


def read_conversations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the conversation turns: ``conv_id``, ``turn``, ``role`` and ``text``."""
    return spark.read.parquet(get_table_path(data_dir, "conversations"))


def repair_conversations(
    turns: DataFrame, segment_turns: int = SEGMENT_TURNS
) -> DataFrame:
    """Repair conversations, returning one row per ``conv_id`` and ``segment`` of up to ``segment_turns`` turns.

    ``turns`` lists the segment's rows with the first ``fault`` that applies: ``blank``, ``duplicate`` (same role
    and text as an earlier row) or ``truncated`` (does not end in one of ``.!?``). ``audit`` holds the initials of
    the minimum-cost edits, with ties broken in ASCII order, and ``repaired`` lists the resulting roles and texts.
    Keep has a ``cost`` of 0, Rerole 2, Insert 2 and Delete 3, and each retained truncated row adds 1. Blank and
    duplicate rows are always deleted.

    Rows are ordered by ``turn`` (nulls first), then by role and text, so a repeated row counts as a duplicate.
    Null text is blank, and a null role is invalid in every position. Rows with a null ``conv_id`` form a single
    conversation. Other columns are dropped, and empty input produces no rows.
    """
    # Wrap the ID in a struct to make the join key null-safe.
    normalised = turns.select(
        struct("conv_id").alias("conv"),
        col("turn").cast("long"),
        coalesce(col("role").cast("string"), lit("")).alias("role"),
        text_or_empty().alias("text"),
    )
    long_convs = Lookup.of(
        normalised.groupBy("conv").count().where(col("count") > segment_turns),
        "long-conversations",
    )
    if max_turns := long_convs.rows.agg(F.max("count")).first()[0]:
        long_segments = materialise(
            _segment_long_conversations(
                normalised.join(long_convs.side, "conv", "left_semi"), segment_turns
            ),
            "segments",
        )
        transitions = _make_memoized_udf(passages_of, _TRANSITIONS_SCHEMA)(
            "run", expr("segment = 0"), expr("segment = n_segments - 1")
        )
        states = _resolve_boundary_states(
            long_segments.select("conv", "segment", transitions.alias("ways")),
            math.ceil(max_turns / segment_turns),
        )
        short_segments = _segment_short_conversations(
            normalised.join(long_convs.side, "conv", "left_anti")
        )
        segments = short_segments.unionByName(
            long_segments.join(states, ["conv", "segment"])
        )
    else:
        segments = _segment_short_conversations(normalised)
    repair = _make_memoized_udf(
        best_repair, "struct<cost: bigint, audit: string, target: string>"
    )("run", "before", "after")
    return expand_struct(segments, repair).select(
        "conv.conv_id",
        "segment",
        "n_segments",
        "turns",
        "cost",
        "audit",
        _apply_turn_edits().alias("repaired"),
    )


def build_repair_report(
    segments: DataFrame, expected: DataFrame | None = None
) -> DataFrame:
    """Aggregate the output of ``repair_conversations`` by ``conv_id``.

    The report contains ``gaps`` (turn numbers missing between the minimum and maximum), a row count per fault,
    ``illegal`` (invalid adjacent role pairs before repair), ``cost``, ``audit`` and ``repaired_sha256`` (the hash
    of the ``role:text`` lines). IDs in ``expected`` that have no rows are reported as empty conversations.
    """
    turn_numbers = array_distinct(array_compact("turns.turn"))
    segment_stats = segments.select(
        "conv_id",
        "segment",
        "n_segments",
        array_min(turn_numbers).alias("low"),
        array_max(turn_numbers).alias("high"),
        coalesce(
            array_max(turn_numbers) - array_min(turn_numbers) + 1 - size(turn_numbers),
            lit(0),
        ).alias("gaps"),
        *(
            expr(
                f"bigint(size(filter(turns.fault, fault -> fault = '{name}'))) AS {name}"
            )
            for name in FAULTS
        ),
        "cost",
        "audit",
        array_join(transform("turns.role", lambda role: _role_initial(role)), "").alias(
            "initials"
        ),
        array_join(
            transform("repaired", lambda row: concat_ws(":", row.role, row.text)), "\n"
        ).alias("lines"),
    )
    output_template = segment_stats.select(
        "conv_id",
        "gaps",
        *FAULTS,
        "cost",
        "audit",
        "initials",
        col("lines").alias("digest"),
    )
    arrow_schema = to_arrow_schema(output_template.schema)

    def aggregate_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        conversations = groupby(
            (row for batch in batches for row in batch.to_pylist()),
            lambda row: row["conv_id"],
        )
        for reports in batched(
            (_aggregate_segments(*conversation) for conversation in conversations),
            _REPORTS_PER_BATCH,
        ):
            yield pa.RecordBatch.from_pylist(reports, arrow_schema)

    # Partial digests cannot be merged, so stream each long conversation's segments through one task in order.
    sorted_segments = (
        segment_stats.where("n_segments > 1")
        .repartition("conv_id")
        .sortWithinPartitions("conv_id", "segment")
    )
    short_report, long_report = (
        df.mapInArrow(aggregate_partition, output_template.schema)
        for df in (segment_stats.where("n_segments = 1"), sorted_segments)
    )
    illegal_count = regexp_count("initials", lit("(?!su|ua|au).(?=.)")).cast("long")
    report = (
        short_report.union(long_report)
        .withColumns({"illegal": illegal_count, "conv": struct("conv_id")})
        .drop("conv_id")
    )
    if expected is not None:
        report = report.join(
            expected.select(struct("conv_id").alias("conv")).distinct(), "conv", "full"
        )
        report = report.fillna(
            {
                **dict.fromkeys(_TOTAL_COLUMNS, 0),
                "audit": "",
                "digest": hashlib.sha256().hexdigest(),
            }
        )
    return report.select(
        "conv.conv_id", *_TOTAL_COLUMNS, "audit", col("digest").alias("repaired_sha256")
    )


def conversation_faults(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each conversation's faults and the minimum-cost edits that make it well-formed."""
    return build_repair_report(
        repair_conversations(read_conversations(spark, data_dir))
    )


def repaired_turns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per repaired turn. ``segment`` and ``place`` define the order within a conversation."""
    segments = repair_conversations(read_conversations(spark, data_dir))
    exploded = segments.select(
        "conv_id", "segment", posexplode("repaired").alias("place", "row")
    )
    return exploded.select("conv_id", "segment", "place", "row.*")


def _segment_short_conversations(turns: DataFrame) -> DataFrame:
    """Collect each short conversation into one segment, using a single shuffle."""
    is_duplicate = (
        row_number().over(Window.partitionBy("conv", "role", "text").orderBy("turn"))
        > 1
    )
    segments = _collect_segment_turns(
        turns.repartition("conv").withColumn("is_repeat", is_duplicate), "conv"
    )
    return segments.selectExpr(
        "*",
        "0L AS segment",
        "1L AS n_segments",
        f"'{START}' AS before",
        f"'{END}' AS after",
    )


def _segment_long_conversations(turns: DataFrame, segment_turns: int) -> DataFrame:
    """Sort long conversations across partitions, number their rows and group them into segments."""
    # Identical rows alone can overload a task. Range bounds are sampled, so materialise the result to keep it stable.
    partitioned = turns.withColumn(
        "place", monotonically_increasing_id()
    ).repartitionByRange(*_SORT_COLUMNS, "place")
    position_columns = {
        "part": spark_partition_id(),
        "place": monotonically_increasing_id(),
    }
    sorted_turns = materialise(
        partitioned.sortWithinPartitions(*_SORT_COLUMNS).withColumns(position_columns),
        "sorted-turns",
    )
    conv_window = Window.partitionBy("conv")
    cumulative_count = F.sum(count("*")).over(conv_window.orderBy("part"))
    partition_offsets = sorted_turns.groupBy("conv", "part").agg(
        (cumulative_count - count("*") - F.min("place")).alias("shift"),
        ceil(F.sum(count("*")).over(conv_window) / segment_turns).alias("n_segments"),
    )
    hashed = sorted_turns.withColumn("wording", unhex(sha2("text", 256)))
    dedup_keys = ["conv", "role", "wording"]
    duplicates = hashed.groupBy(*dedup_keys).agg(
        F.min("place").alias("first"), count("*").alias("count")
    )
    duplicates = materialise(duplicates.where("count > 1"), "repeated-turns")
    joined = salted_join(
        hashed, duplicates, dedup_keys, "place", "left", sizes=duplicates
    )
    segmented = joined.join(
        Lookup.of(partition_offsets, "turn-ranges").side, ["conv", "part"]
    ).selectExpr(
        "*",
        "coalesce(place > first, false) AS is_repeat",
        f"(place + shift) div {segment_turns} AS segment",
    )
    return _collect_segment_turns(segmented, "conv", "segment", "n_segments")


def _collect_segment_turns(turns: DataFrame, *keys: str) -> DataFrame:
    """Collect each segment's ordered ``turns`` with their faults, encoded as one character per turn in ``run``."""

    def encode_turn(row: Column) -> Column:
        role_code = _role_initial(row.role)
        return (
            when(row.fault.isNull(), role_code)
            .when(row.fault == "truncated", upper(role_code))
            .otherwise(FORCED_DELETE)
        )

    last_char = right(rtrim("text", lit(_WHITESPACE)), lit(1))
    fault = (
        when(last_char == "", "blank")
        .when(col("is_repeat"), "duplicate")
        .when(~last_char.isin(*".!?"), "truncated")
    )
    sorted_turns = sort_array(
        collect_list(struct(*_SORT_COLUMNS[1:], "is_repeat", fault.alias("fault")))
    )
    segments = turns.groupBy(*keys).agg(
        transform(sorted_turns, lambda row: row.dropFields("is_repeat")).alias("turns")
    )
    return segments.withColumn("run", array_join(transform("turns", encode_turn), ""))


def _role_initial(role: Column) -> Column:
    initial = left(role, lit(1))
    return when(initial.isin(*"sua"), initial).otherwise("o")


def _resolve_boundary_states(segments: DataFrame, max_segments: int) -> DataFrame:
    """Return the states ``before`` and ``after`` each ``segment`` on its conversation's optimal path.

    The transitions (``ways``) of consecutive segments are merged by tree reduction. The selected states are then
    propagated from the root back to the segments.
    """
    ordered_transitions = sort_array(
        collect_list(struct("segment", "ways"))
    ).ways.alias("parts")
    groups = segments.groupBy("conv", expr(f"segment div {_FAN_IN} AS segment")).agg(
        ordered_transitions
    )
    if max_segments <= _FAN_IN:
        groups = groups.withColumns({"before": lit(START), "after": lit(END)})
    else:
        groups = materialise(groups, "segment-groups")
        merged_transitions = _make_memoized_udf(
            lambda records: list(_chain_transition_records(records)),
            _TRANSITIONS_SCHEMA,
        )("parts").alias("ways")
        parent_states = _resolve_boundary_states(
            groups.select("conv", "segment", merged_transitions),
            math.ceil(max_segments / _FAN_IN),
        )
        groups = groups.join(parent_states, ["conv", "segment"])
    state_pairs = _make_memoized_udf(
        _get_state_pairs, "array<struct<before: string, after: string>>"
    )("parts", "before", "after")
    child_states = groups.select("conv", "segment", posexplode(state_pairs))
    return child_states.selectExpr(
        "conv", f"segment * {_FAN_IN} + pos AS segment", "col.*"
    )


def _chain_transition_records(segments: list[list[dict]]) -> dict[Transition, str]:
    return chain_transitions(
        [[Transition(**record) for record in segment] for segment in segments]
    )


def _get_state_pairs(
    parts: list[list[dict]], before: str, after: str
) -> list[tuple[str, str]]:
    return next(
        list(pairwise(states))
        for transition, states in _chain_transition_records(parts).items()
        if transition[:2] == (before, after)
    )


def _apply_turn_edits() -> Column:
    """Apply the edits in ``audit`` to ``turns`` and return the repaired roles and texts."""

    def apply_edit(edit: Column, edit_index: Column) -> Column:
        source_index, target_index = (
            length(replace(left("audit", edit_index), lit(skipped_edit)))
            for skipped_edit in "ID"
        )
        row = get("turns", source_index)
        target_role = when(
            col("target").substr(target_index + 1, lit(1)) == "u", "user"
        ).otherwise("assistant")
        role = when(edit == "K", row.role).otherwise(target_role)
        text = when(edit == "I", "").otherwise(row.text)
        return when(edit != "D", struct(role.alias("role"), text.alias("text")))

    return array_compact(transform(split("audit", ""), apply_edit))


def _aggregate_segments(conv_id: object, parts: Iterable[dict]) -> dict:
    """Aggregate one conversation's ordered segment statistics, hashing its text incrementally."""
    totals = dict.fromkeys(("gaps", *FAULTS, "cost"), 0)
    digest = hashlib.sha256()
    audit = bytearray()
    initials = bytearray()
    prev_max_turn = None
    separator = b""
    for segment in parts:
        for name in totals:
            totals[name] += segment[name]
        if prev_max_turn is not None:
            totals["gaps"] += max(segment["low"] - prev_max_turn - 1, 0)
        if segment["lines"]:
            digest.update(separator + segment["lines"].encode())
            separator = b"\n"
        audit += segment["audit"].encode()
        initials += segment["initials"].encode()
        prev_max_turn = segment["high"]
    string_fields = {
        "audit": audit.decode(),
        "initials": initials.decode(),
        "digest": digest.hexdigest(),
    }
    return {"conv_id": conv_id, **totals, **string_fields}


def _make_memoized_udf(function: Callable, return_type: str) -> Callable[..., Column]:
    """Wrap ``function`` in an Arrow UDF, caching non-nested inputs per batch because most conversations are similar."""
    arrow_type = to_arrow_type(DataType.fromDDL(return_type))

    def evaluate_batch(*columns: pa.Array) -> pa.Array:
        compute = (
            function
            if any(pa.types.is_nested(column.type) for column in columns)
            else cache(function)
        )
        return pa.array(
            list(map(compute, *(column.to_pylist() for column in columns))), arrow_type
        )

    return arrow_udf(evaluate_batch, return_type)

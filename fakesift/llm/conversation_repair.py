"""Repair chat transcripts so that user and assistant turns alternate, using minimum-cost edits with an audit trail.

A valid conversation is either empty, or an optional system turn followed by user/assistant pairs; only the first letter
of a role is compared. A row is kept (K), relabelled as ``user`` or ``assistant`` (R) or deleted (D), and a turn with
empty text may be inserted anywhere (I). Ties in cost go to the repair whose audit string sorts first.

A row has at most one fault, the first that applies. It is ``blank`` if it contains only whitespace and a ``duplicate``
if an earlier row has the same role and text, both of which force its deletion. It is ``truncated`` unless it ends in a
full stop, an exclamation mark or a question mark.

Rows are ordered by turn (nulls first), then by role and text. A null role or text is treated as empty, rows without a
conversation id form one conversation, other columns are ignored, and empty input gives empty output. Texts of any
length stay in the JVM; the search receives only each row's role initial and fault.

The repair is optimal for conversations of any length. Long ones are sorted across tasks and split into segments,
identified by the ``stretch`` column. Each segment is reduced to one small row holding the minimum-cost path between
every pair of states, and those rows determine the states at the segment boundaries.
"""

import hashlib
from collections import Counter
from collections.abc import Iterator
from functools import cache
from itertools import groupby
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    col,
    collect_list,
    count,
    count_distinct,
    expr,
    least,
    lit,
    monotonically_increasing_id,
    right,
    row_number,
    rtrim,
    sha2,
    sort_array,
    spark_partition_id,
    struct,
    unhex,
    when,
    zeroifnull,
)

from fakesift.llm.kernels.edit_paths import (
    BLANK,
    DONE,
    DUPLICATE,
    FAULTS,
    START,
    TRUNCATED,
    Edge,
    EditCosts,
    find_min_cost_repair,
    build_segment_edges,
    find_boundary_states,
)
from fakesift.llm.rows import WHITE_SPACE, text_or_empty
from fakesift.operators.partitioning import lookup
from fakesift.schema import to_ddl
from fakesift.sources.frames import ddl_to_arrow_schema
from fakesift.sources.scratch import materialize

# Maximum rows per segment. This bounds how many consecutive rows of a conversation a task holds at once.
STRETCH_ROWS = 1_024
DEFAULT_COSTS = EditCosts()
SUMMARY_COLUMNS = (*FAULTS, "illegal", "cost")

_EDGE_SCHEMA = "source int, target int, cost bigint, digits string"
_REPAIR_SCHEMA = (
    "cost bigint, audit string, turns array<struct<row_no int, role string>>"
)


def repair_conversations(
    turns: DataFrame,
    costs: EditCosts = DEFAULT_COSTS,
    id_column: str = "conv_id",
    turn_column: str = "turn",
    role_column: str = "role",
    text_column: str = "text",
) -> DataFrame:
    """Repair conversations, returning one row per ``conv_id`` and ``stretch`` (an ascending segment id).

    All but very long conversations have a single segment, flagged by ``is_whole``. ``turns`` holds the repaired
    ``role`` and ``text`` in order, and ``audit`` holds the edits. :data:`SUMMARY_COLUMNS` give the number of rows with
    each fault, the number of ``illegal`` role transitions, and the total edit cost.
    """
    if min(costs) < 0 or not costs.insert:
        raise ValueError(
            "no edit may cost less than nothing, and an insertion must cost something"
        )
    rows = turns.select(
        struct(col(id_column).alias("id")).alias("key"),
        col(turn_column).alias("turn"),
        text_or_empty(role_column).alias("role"),
        text_or_empty(text_column).alias("text"),
    )
    long_conversations = materialize(
        rows.groupBy("key").count().filter(col("count") > STRETCH_ROWS),
        "long-conversations",
    )
    if long_conversations.isEmpty():
        return _repair_segments(_group_short_conversations(rows), costs)
    short_rows, long_rows = (
        lookup(
            rows,
            long_conversations.select("key"),
            "key",
            how,
            spread_by="turn",
            counts=long_conversations,
        )
        for how in ("left_anti", "left_semi")
    )
    return _repair_segments(_group_short_conversations(short_rows), costs).union(
        _repair_segments(_split_long_conversations(long_rows, costs), costs)
    )


def summarize_repairs(repairs: DataFrame) -> DataFrame:
    """Return the :data:`SUMMARY_COLUMNS`, ``audit`` and ``repaired_sha256`` of each ``conv_id``.

    The digest covers the ``role:text`` lines and must be computed sequentially, so the segments of a long conversation
    stream through a single task in order.
    """
    transcript = expr(
        r"array_join(transform(turns, turn -> turn.role || ':' || turn.text), '\n')"
    )
    transcripts = repairs.withColumn("transcript", transcript.cast("binary")).drop(
        "turns"
    )
    short_summaries = transcripts.filter("is_whole").selectExpr(
        "conv_id", *SUMMARY_COLUMNS, "audit", "sha2(transcript, 256) AS repaired_sha256"
    )
    schema = ddl_to_arrow_schema(to_ddl(dict(short_summaries.dtypes)))

    def merge_segments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        segments = (segment for batch in batches for segment in batch.to_pylist())
        for conv_id, conv_segments in groupby(segments, itemgetter("conv_id")):
            totals = Counter()
            audits = []
            digest = hashlib.sha256()
            separator = b""
            for conv_segment in conv_segments:
                totals.update({name: conv_segment[name] for name in SUMMARY_COLUMNS})
                audits.append(conv_segment["audit"])
                if conv_segment["transcript"]:
                    digest.update(separator + conv_segment["transcript"])
                    separator = b"\n"
            summary = {
                "conv_id": conv_id,
                **totals,
                "audit": "".join(audits),
                "repaired_sha256": digest.hexdigest(),
            }
            yield pa.RecordBatch.from_pylist([summary], schema)

    sorted_segments = (
        transcripts.filter("NOT is_whole")
        .repartition("conv_id")
        .sortWithinPartitions("conv_id", "stretch")
    )
    return short_summaries.union(
        sorted_segments.mapInArrow(merge_segments, to_ddl(dict(short_summaries.dtypes)))
    )


def count_turn_gaps(
    turns: DataFrame, id_column: str = "conv_id", turn_column: str = "turn"
) -> DataFrame:
    """Count the missing turn numbers between the first and last turn of each ``conv_id``, as ``gaps``.

    Null turns are ignored, and the count is capped at the maximum bigint value.
    """
    turn = col(turn_column)
    n_missing = F.max(turn).cast("decimal(21)") - F.min(turn) + 1 - count_distinct(turn)
    gaps = least(zeroifnull(n_missing), lit(2**63 - 1)).cast("bigint")
    return turns.groupBy(col(id_column).alias("conv_id")).agg(gaps.alias("gaps"))


def _group_short_conversations(rows: DataFrame) -> DataFrame:
    """Group each short conversation into a single segment, shuffling the texts only once."""
    duplicate_rank = row_number().over(
        Window.partitionBy("key", "role", "text").orderBy("turn")
    )
    flagged = rows.repartition("key").withColumns(
        {"is_repeat": duplicate_rank > 1, "stretch": expr("0L")}
    )
    boundary_columns = {
        "source": lit(START),
        "goal": lit(DONE),
        "before": expr("string(NULL)"),
        "is_whole": lit(True),
    }
    return _collect_segments(flagged).withColumns(boundary_columns)


def _split_long_conversations(rows: DataFrame, costs: EditCosts) -> DataFrame:
    """Split long conversations into segments, each with its boundary states and the preceding role initial (``before``)."""
    # Sorting by input partition id as well lets even exact duplicate rows be split across partitions.
    sorted_rows = rows.withColumn("origin", spark_partition_id()).orderBy(
        "key", "turn", "role", "text", "origin"
    )
    dedup_key = struct("key", "role", unhex(sha2("text", 256)).alias("digest"))
    indexed = materialize(
        sorted_rows.withColumns(
            {"place": monotonically_increasing_id(), "content": dedup_key}
        ),
        "turns",
    )
    duplicates = indexed.groupBy("content").agg(
        F.min("place").alias("first_place"), count("*").alias("count")
    )
    duplicates = materialize(duplicates.filter("count > 1"), "repeated-turns")
    flagged = lookup(
        indexed,
        duplicates.drop("count"),
        "content",
        spread_by="place",
        counts=duplicates,
    ).withColumns(
        {
            "is_repeat": expr("(place > first_place) IS TRUE"),
            "stretch": expr(f"place DIV {STRETCH_ROWS}"),
        }
    )
    segments = materialize(_collect_segments(flagged), "stretches")
    return segments.join(
        _resolve_boundary_states(segments, costs), ["key", "stretch"]
    ).withColumn("is_whole", lit(False))


def _collect_segments(flagged: DataFrame) -> DataFrame:
    """Collect the sorted ``rows`` per ``key`` and ``stretch``, plus ``shape``: the role initials and faults to search over."""
    last_char = right(rtrim("text", lit(WHITE_SPACE)), lit(1))
    fault = (
        when(last_char == "", BLANK)
        .when(col("is_repeat"), DUPLICATE)
        .when(~last_char.isin(*".!?"), TRUNCATED)
    )
    row = struct("turn", "role", "text", "is_repeat", fault.alias("fault"))
    segments = flagged.groupBy("key", "stretch").agg(
        sort_array(collect_list(row)).alias("rows")
    )
    return segments.selectExpr(
        "*",
        "transform(rows, row -> (left(row.role, 1) AS initial, row.fault)) AS shape",
    )


def _resolve_boundary_states(segments: DataFrame, costs: EditCosts) -> DataFrame:
    edge_list_type = pa.list_(pa.struct(ddl_to_arrow_schema(_EDGE_SCHEMA)))

    @arrow_udf(f"array<struct<{_EDGE_SCHEMA}>>")
    def segment_edges_udf(shapes: pa.Array) -> pa.Array:
        return pa.array(
            [
                build_segment_edges(
                    [tuple(row.values()) for row in shape.as_py()], costs
                )
                for shape in shapes
            ],
            edge_list_type,
        )

    @arrow_udf("array<int>")
    def boundary_states_udf(conversations: pa.Array) -> pa.Array:
        graphs = (
            [[Edge(**edge) for edge in layer.as_py()] for layer in graph]
            for graph in conversations
        )
        return pa.array(
            [find_boundary_states(graph, costs) for graph in graphs],
            pa.list_(pa.int32()),
        )

    with_edges = segments.withColumns(
        {
            "edges": segment_edges_udf("shape"),
            "last": expr("element_at(shape, -1).initial"),
        }
    )
    by_conversation = with_edges.groupBy("key").agg(
        expr("sort_array(collect_list((stretch, last, edges))) AS parts")
    )
    boundary_sql = "(part.stretch, states[at] AS source, states[at + 1] AS goal, get(parts, at - 1).last AS before)"
    return by_conversation.withColumn(
        "states", boundary_states_udf("parts.edges")
    ).selectExpr("key", f"inline(transform(parts, (part, at) -> {boundary_sql}))")


def _repair_segments(segments: DataFrame, costs: EditCosts) -> DataFrame:
    repair_type = pa.struct(ddl_to_arrow_schema(_REPAIR_SCHEMA))

    @arrow_udf(_REPAIR_SCHEMA)
    def repair_udf(shapes: pa.Array, sources: pa.Array, goals: pa.Array) -> pa.Array:
        cached_repair = cache(lambda *args: find_min_cost_repair(*args, costs))
        rows = (tuple(tuple(row.values()) for row in shape.as_py()) for shape in shapes)
        return pa.array(
            list(map(cached_repair, rows, sources.to_pylist(), goals.to_pylist())),
            repair_type,
        )

    transition_sql = "if(at = 0, before, shape[at - 1].initial) || row.initial"
    original_row_sql = "get(rows, turn.row_no)"
    turn_sql = f"(coalesce(turn.role, {original_row_sql}.role) AS role, coalesce({original_row_sql}.text, '') AS text)"
    return segments.withColumn(
        "repair", repair_udf("shape", "source", "goal")
    ).selectExpr(
        "key.id AS conv_id",
        "stretch",
        "is_whole",
        *[
            f"bigint(size(filter(shape, row -> row.fault = '{fault}'))) AS {fault}"
            for fault in FAULTS
        ],
        f"bigint(size(filter(shape, (row, at) -> {transition_sql} NOT IN ('su', 'ua', 'au')))) AS illegal",
        "repair.cost",
        "repair.audit",
        f"transform(repair.turns, turn -> {turn_sql}) AS turns",
    )

"""Match web captures against URL blocklists and allowlists as of each capture's fetch time.

Each list is a changelog of dated entries. A pattern's entries are converted to validity intervals, and an as-of join
finds the intervals that cover each capture's fetch time. A site that was later cleaned up or sold is therefore
classified by its status at the time.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_contains,
    array_join,
    array_position,
    array_remove,
    coalesce,
    col,
    collect_list,
    concat_ws,
    date_from_unix_date,
    element_at,
    explode,
    expr,
    floor,
    greatest,
    lag,
    lead,
    length,
    lit,
    lower,
    max_by,
    nullif,
    octet_length,
    regexp_extract,
    regexp_replace,
    replace,
    reverse,
    size,
    split,
    struct,
    transform,
    trim,
    try_reflect,
    unix_seconds,
    url_decode,
    when,
)

from fakesift.llm.rows import (
    array_literal,
    let,
    restore_columns,
    row_key,
    stash_columns,
    text_or_empty,
)
from fakesift.operators.partitioning import lookup, materialize_for_size_estimate
from fakesift.schema import require_columns
from fakesift.sources.scratch import materialize

# Valid actions, in order of precedence for entries with the same pattern, list and date.
ACTIONS = ("block", "allow", "remove")
VERDICT_COLUMNS = ("host", "blocked", "pattern", "list_name", "valid_from", "valid_to")

# Captures the host and path; the scheme, user, port, query and fragment are ignored.
_SCHEME_PATTERN = r"(?:(?i:https?):/*+|(?:[A-Za-z][A-Za-z0-9+.-]*+:)?//)?+"
_URL_PATTERN = (
    rf"^\s*+{_SCHEME_PATTERN}(?:[^/?#]*@)?(\[[^\]]*\]|[^/?#:\s]*)[^/?#]*([^?#]*)"
)
# Host label separators: the ASCII dot and its ideographic, full-width and half-width forms.
_DOT_PATTERN = "[.。．｡]"
_MAX_DATE = "DATE '9999-12-31'"


def build_validity_intervals(entries: DataFrame) -> DataFrame:
    """Build validity intervals from ``pattern``, ``list_name``, ``action`` and ``effective_on`` (a date).

    An interval runs from the start of the entry's UTC date (``valid_from``) until the action next changes for that
    pattern and list (``valid_to``, null for open intervals). ``remove`` only closes an interval.
    Entries without a host, a date or a known action are ignored. A null list name is treated as a separate list.

    Entries are first deduplicated to one per day, which bounds each window partition by the number of days.
    """
    require_columns(
        entries, ["pattern", "list_name", "action", "effective_on"], "the list entries"
    )
    actions = lit(list(ACTIONS))
    valid_entries = entries.select(
        _build_pattern(_host_labels("pattern"), _path_segments("pattern")).alias(
            "pattern"
        ),
        col("list_name").cast("string"),
        col("effective_on").try_cast("date").alias("valid_from"),
        array_position(actions, lower("action")).cast("int").alias("precedence"),
    ).filter("pattern RLIKE '^[^/]' AND valid_from IS NOT NULL AND precedence > 0")
    daily = valid_entries.groupBy("pattern", "list_name", "valid_from").agg(
        element_at(actions, F.min("precedence")).alias("action")
    )
    window = Window.partitionBy("pattern", "list_name").orderBy("valid_from")
    changes = daily.withColumn("before", lag("action").over(window)).filter(
        "NOT action <=> before"
    )
    intervals = changes.withColumn("valid_to", lead("valid_from").over(window)).filter(
        "action != 'remove'"
    )
    return intervals.select("pattern", "list_name", "action", "valid_from", "valid_to")


def flag_blocked_captures(
    captures: DataFrame,
    entries: DataFrame,
    id_column: str = "page_id",
    url_column: str = "url",
    time_column: str = "fetched_at",
) -> DataFrame:
    """Add each capture's ``host``, a ``blocked`` flag, and the highest-precedence matching interval, if any.

    A pattern is a host, which also matches subdomains, plus an optional path prefix, matched on whole segments.
    Active intervals are ranked by longest host, then longest path, then block over allow, then ascending list name.
    An allow entry can therefore exempt part of a blocked site.

    URLs and patterns are normalized as in a browser: backslashes become slashes, percent-escapes are decoded, dot
    segments are resolved, and Unicode hosts are converted to ASCII.

    A null or hostless URL matches nothing. Captures with a null fetch time are matched against open intervals.
    Duplicate rows are preserved. :data:`VERDICT_COLUMNS` replace any columns of the same name. URLs are never
    truncated. Empty ``captures`` gives an empty result, and empty ``entries`` blocks nothing.
    """
    timelines = materialize(
        _group_intervals_by_pattern(build_validity_intervals(entries)), "url-timelines"
    )
    utc_day = date_from_unix_date(
        floor(unix_seconds(col(time_column).cast("timestamp")) / 86_400).cast("int")
    )
    keyed = stash_columns(
        captures,
        key=row_key(id_column, url_column, time_column),
        labels=_host_labels(url_column),
        segments=_path_segments(url_column),
        day=coalesce(utc_day, expr(_MAX_DATE)),
    )
    candidates = keyed.select(
        "key", "day", explode(_candidate_patterns(timelines)).alias("pattern")
    )
    matches = lookup(candidates, timelines, "pattern", "inner", spread_by="key")
    as_of = expr(
        "array_min(filter(timeline, span -> span.valid_from <= day AND (day < span.valid_to) IS NOT FALSE))"
    )
    active_matches = matches.withColumn("span", as_of).filter("span IS NOT NULL")
    best_matches = active_matches.groupBy("key").agg(
        max_by(struct("pattern", "span.*"), "depth").alias("entry")
    )
    flagged = keyed.join(
        materialize_for_size_estimate(best_matches), "key", "left"
    ).select(
        "*",
        "entry.*",
        nullif(array_join("labels", "."), lit("")).alias("host"),
        expr("entry.allows IS FALSE").alias("blocked"),
    )
    return restore_columns(flagged, *VERDICT_COLUMNS)


def _group_intervals_by_pattern(intervals: DataFrame) -> DataFrame:
    """Return one row per pattern with its intervals and ``depth`` (host label and path segment counts)."""
    interval = struct(
        expr("action = 'allow'").alias("allows"), "list_name", "valid_from", "valid_to"
    )
    parts = split("pattern", "/")
    depth = array(size(split(parts[0], r"\.")), size(parts) - 1)
    return (
        intervals.groupBy("pattern")
        .agg(collect_list(interval).alias("timeline"))
        .withColumn("depth", depth)
    )


def _candidate_patterns(timelines: DataFrame) -> Column:
    """Generate the patterns that could match a capture, limited to the depths present in ``timelines``."""
    depths = array_literal(
        sorted(row.depth for row in timelines.select("depth").distinct().collect()),
        "array<array<int>>",
    )
    eligible = F.filter(
        depths,
        lambda depth: (depth[0] <= size("labels")) & (depth[1] <= size("segments")),
    )
    return transform(
        eligible,
        lambda depth: _build_pattern(
            F.slice("labels", -depth[0], depth[0]), F.slice("segments", 1, depth[1])
        ),
    )


def _host_labels(url: str) -> Column:
    def to_ascii(label: Column) -> Column:
        converted = try_reflect(lit("java.net.IDN"), lit("toASCII"), label, lit(1))
        return coalesce(when(octet_length(label) > length(label), converted), label)

    return transform(
        array_remove(
            split(lower(_decoded(_extract_url_part(url, 1))), _DOT_PATTERN), ""
        ),
        to_ascii,
    )


def _path_segments(url: str) -> Column:
    def fold_segment(acc: Column, segment: Column) -> Column:
        n_to_skip = when(segment == "..", acc["pending"] + 1).otherwise(
            greatest(acc["pending"] - 1, lit(0))
        )
        retained = when((segment != "..") & (acc["pending"] == 0), segment)
        return struct(
            n_to_skip.alias("pending"),
            concat_ws("/", retained, acc["path"]).alias("path"),
        )

    def resolve_parent_segments(segments: Column) -> Column:
        path = aggregate(
            reverse(segments), expr("(0 AS pending, '' AS path)"), fold_segment
        )["path"]
        return when(array_contains(segments, ".."), split(path, "/")).otherwise(
            segments
        )

    # Keep percent-encoded slashes encoded so they are not treated as path separators.
    decoded = transform(
        split(_extract_url_part(url, 2), "/"),
        lambda raw: replace(_decoded(raw), lit("/"), lit("%2F")),
    )
    return array_remove(let(array_remove(decoded, "."), resolve_parent_segments), "")


def _extract_url_part(url: str, group: int) -> Column:
    cleaned = replace(
        regexp_replace(trim(text_or_empty(url)), r"[\t\n\r]", ""), lit("\\"), lit("/")
    )
    return regexp_extract(cleaned, _URL_PATTERN, group)


def _decoded(text: Column) -> Column:
    """Percent-decode text, leaving plus signs and malformed escapes unchanged."""
    escaped = replace(
        regexp_replace(text, "%(?![0-9A-Fa-f]{2})", "%25"), lit("+"), lit("%2B")
    )
    return when(text.contains("%"), url_decode(escaped)).otherwise(text)


def _build_pattern(labels: Column, segments: Column) -> Column:
    return concat_ws("/", array_join(labels, "."), segments)

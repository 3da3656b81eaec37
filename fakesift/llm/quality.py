"""Filter out documents whose quality signals are outliers for their language and source.

A global threshold tuned for English news would reject German compounds and every page of a programming forum.
Instead, each signal gets a quantile sketch per group, and thresholds derived from the group's quartiles are joined
back to the documents. Groups with too few documents fall back to the merged sketches of their language, then of the
whole corpus.

A null text has no words, so it fails the base rule like an empty one. A null language or source forms a regular
group. Thresholds are inclusive. Duplicate rows are all counted and get the same result. Texts are never truncated,
other columns are ignored regardless of their names, and empty input produces empty output.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_join,
    array_union,
    col,
    concat_ws,
    explode,
    get,
    greatest,
    length,
    lit,
    max_by,
    regexp_count,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
)

from fakesift.llm import quantiles
from fakesift.llm.rows import (
    WORD_PATTERN,
    let,
    restore_columns,
    row_key,
    stash_columns,
    text_or_empty,
    words,
)
from fakesift.llm.sieve import split_by_bloom_filter
from fakesift.operators.partitioning import lookup, spread
from fakesift.sources.scratch import materialize

SYMBOL_PATTERN = "[#*$%&|<>]"
COUNT_COLUMNS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
# Documents too short to measure or mostly repetitive are rejected in every group and excluded from threshold fitting.
BASE_RULE = "n_words < 50 OR 100 * n_repeat_words > 50 * n_words"


@dataclass(frozen=True)
class Signal:
    """A SQL ratio of counts from :func:`compute_quality_metrics`, checked for high and optionally low outliers.

    ``resolution`` is the smallest meaningful difference. It is a lower bound on the interquartile range, which matters
    when, for example, most documents in a group contain no symbols.
    """

    name: str
    ratio: str
    resolution: float
    is_two_sided: bool = False


@dataclass(frozen=True)
class QualityRules:
    """Quality filter settings. A signal passes if it is within ``reach`` interquartile ranges of its group's quartiles.

    ``group_by`` is ordered from coarsest to finest. A group with fewer than ``min_documents`` falls back to a coarser
    group by dropping trailing columns.
    """

    group_by: Sequence[str] = ("lang", "source")
    signals: Sequence[Signal] = (
        Signal("word_length", "word_chars / n_words", 0.4, is_two_sided=True),
        Signal("symbols", "n_symbols / n_words", 0.02),
        Signal("repeated_lines", "n_dup_lines / n_lines", 0.1),
        Signal("capitals", "n_capitals / word_chars", 0.06),
    )
    reach: float = 5.0
    min_documents: int = 100


DEFAULT_RULES = QualityRules()


def evaluate_quality(
    docs: DataFrame,
    rules: QualityRules = DEFAULT_RULES,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Return each input row's id, :data:`COUNT_COLUMNS`, ``base_failed``, ``kept`` and ``failed_signals``."""
    decisions = _compute_quality_decisions(docs, rules, id_column, text_column)
    return decisions.select(
        col("key.id").alias(id_column),
        *COUNT_COLUMNS,
        "base_failed",
        "kept",
        "failed_signals"
    )


def drop_low_quality(
    docs: DataFrame,
    rules: QualityRules = DEFAULT_RULES,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Return the rows that pass :func:`evaluate_quality`, preserving all columns. Nearly all rows avoid a shuffle."""
    rejected = materialize(
        _compute_quality_decisions(docs, rules, id_column, text_column)
        .filter("NOT kept")
        .select("key"),
        "rejected",
    )
    candidates, passthrough = split_by_bloom_filter(
        stash_columns(docs, key=row_key(id_column, text_column, *rules.group_by)),
        rejected,
        "key",
    )
    return restore_columns(
        passthrough.unionByName(
            candidates.join(rejected.distinct(), "key", "left_anti")
        )
    )


def compute_quality_metrics(
    docs: DataFrame,
    group_by: Sequence[str],
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Compute each row's ``key``, ``group``, :data:`COUNT_COLUMNS`, ``n_lines``, ``n_capitals`` and ``base_failed``."""
    text = text_or_empty(text_column)
    parsed = spread(docs.select(id_column, text_column, *group_by)).select(
        row_key(id_column, text_column, *group_by).alias("key"),
        array(*[col(name).cast("string") for name in group_by])
        .cast("array<string>")
        .alias("group"),
        words(text).alias("words"),
        F.filter(split(text, "\n"), lambda line: line.rlike(WORD_PATTERN)).alias(
            "lines"
        ),
        regexp_count(text, lit(SYMBOL_PATTERN)).alias("n_symbols"),
        regexp_count(text, lit(r"\p{Lu}")).alias("n_capitals"),
    )
    count_exprs = {
        "n_words": size("words"),
        "word_chars": length(array_join("words", "")),
        "n_symbols": col("n_symbols"),
        "n_dup_lines": size("lines") - size(array_distinct("lines")),
        "n_repeat_words": _count_repeated_words(col("words")),
        "n_lines": size("lines"),
        "n_capitals": col("n_capitals"),
    }
    metrics = parsed.select(
        "key",
        "group",
        *[expr.cast("bigint").alias(name) for name, expr in count_exprs.items()]
    )
    return metrics.withColumn("base_failed", F.expr(BASE_RULE))


def sketch_signals(
    metrics: DataFrame, rules: QualityRules = DEFAULT_RULES
) -> DataFrame:
    """Build a quantile sketch per ``group`` and ``signal``. Sketches of several corpora can be combined by union."""
    ratios = [
        F.expr(signal.ratio).cast("double").alias(signal.name)
        for signal in rules.signals
    ]
    values = (
        metrics.filter("NOT base_failed")
        .select("group", *ratios)
        .unpivot("group", None, "signal", "value")
    )
    return quantiles.build_sketch(values, ["group", "signal"], "value")


def fit_thresholds(
    sketches: DataFrame, rules: QualityRules = DEFAULT_RULES
) -> DataFrame:
    """Return each ``group`` with its ``count``, the sketch ``pool`` it uses, and low and high ``limits`` per signal."""
    group_prefixes = explode(
        array(*[F.slice("group", 1, depth) for depth in range(len(rules.group_by) + 1)])
    )
    quartiles = quantiles.estimate_quantiles(
        sketches.withColumn("pool", group_prefixes),
        ["pool", "signal"],
        {"first": 0.25, "third": 0.75},
    )
    limits = struct(
        *[
            _signal_thresholds(signal, rules.reach).alias(signal.name)
            for signal in rules.signals
        ]
    )
    pools = materialize(
        quartiles.groupBy("pool").agg(
            F.max("count").alias("count"), limits.alias("limits")
        ),
        "limits",
    )
    groups = pools.filter(size("pool") == len(rules.group_by)).select(
        col("pool").alias("group"), "count"
    )
    eligible_pools = pools.filter(
        (col("count") >= rules.min_documents) | (size("pool") == 0)
    ).drop("count")
    candidates = lookup(
        groups.withColumn("pool", group_prefixes),
        eligible_pools,
        "pool",
        "inner",
        spread_by="group",
    )
    finest_pool = max_by(struct("pool", "limits"), size("pool"))
    return (
        candidates.groupBy("group", "count")
        .agg(finest_pool.alias("chosen"))
        .select("group", "count", "chosen.*")
    )


def apply_thresholds(
    metrics: DataFrame, thresholds: DataFrame, rules: QualityRules = DEFAULT_RULES
) -> DataFrame:
    """Add comma-separated ``failed_signals`` and a ``kept`` flag. Groups without thresholds use only the base rule."""

    def get_name_if_failed(signal: Signal) -> Column:
        limits = col("limits")[signal.name]
        is_outlier = ~F.expr(signal.ratio).between(limits["low"], limits["high"])
        return when(col("base_failed"), None).when(is_outlier, signal.name)

    limits = thresholds.select("group", "limits")
    joined = lookup(
        metrics,
        limits,
        "group",
        spread_by="key",
        counts=thresholds.select("group", "count"),
    )
    evaluated = joined.withColumn(
        "failed_signals", concat_ws(",", *map(get_name_if_failed, rules.signals))
    )
    return evaluated.withColumn(
        "kept", F.expr("NOT base_failed AND failed_signals = ''")
    ).drop("limits")


def _compute_quality_decisions(
    docs: DataFrame, rules: QualityRules, id_column: str, text_column: str
) -> DataFrame:
    metrics = materialize(
        compute_quality_metrics(docs, rules.group_by, id_column, text_column),
        "measures",
    )
    thresholds = materialize(
        fit_thresholds(sketch_signals(metrics, rules), rules), "thresholds"
    )
    return apply_thresholds(metrics, thresholds, rules)


def _signal_thresholds(signal: Signal, iqr_multiplier: float) -> Column:
    """Build an aggregate expression for a pool's low and high thresholds from its quartile row for ``signal``."""
    margin = iqr_multiplier * greatest(
        col("third") - col("first"), lit(signal.resolution)
    )
    low = col("first") - margin if signal.is_two_sided else lit(0.0)
    limits = struct(low.alias("low"), (col("third") + margin).alias("high"))
    return F.max(when(col("signal") == signal.name, limits))


def _count_repeated_words(all_words: Column, width: int = 3) -> Column:
    """Count the words covered by a repeated n-gram of ``width`` words. Sorting makes duplicate n-grams adjacent."""

    def find_duplicate_starts(sorted_ngrams: Column) -> Column:
        def is_duplicate(item: Column, i: Column) -> Column:
            return item["window"].isin(
                get(sorted_ngrams, i - 1)["window"], get(sorted_ngrams, i + 1)["window"]
            )

        return F.filter(sorted_ngrams, is_duplicate)["start"]

    def count_covered_positions(starts: Column) -> Column:
        return size(
            reduce(
                array_union,
                [_shift_positions(starts, offset) for offset in range(width)],
            )
        )

    def count_words_in_duplicates(ngrams: Column) -> Column:
        indexed_ngrams = transform(
            ngrams, lambda ngram, i: struct(ngram.alias("window"), i.alias("start"))
        )
        n_repeated = let(
            let(sort_array(indexed_ngrams), find_duplicate_starts),
            count_covered_positions,
        )
        return when(size(array_distinct(ngrams)) == size(ngrams), 0).otherwise(
            n_repeated
        )

    ngram_end_words = F.slice(all_words, width, size(all_words))
    ngrams = transform(
        ngram_end_words,
        lambda _, i: concat_ws(
            " ", *[all_words[i + offset] for offset in range(width)]
        ),
    )
    return let(ngrams, count_words_in_duplicates)


def _shift_positions(positions: Column, offset: int) -> Column:
    return transform(positions, lambda position: position + offset)

"""Resample a corpus with Poisson sampling so that each source makes up its target share.

A source's sampling rate is its target size divided by its actual size in bytes. Each document's copy count is drawn
from a Poisson distribution with that mean, by evaluating the inverse CDF at a hash of the document. This handles both
downsampling and upsampling, samples documents independently, and is deterministic across task retries.
"""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    ceil,
    col,
    explode,
    expr,
    floor,
    greatest,
    lit,
    sequence,
    sqrt,
    struct,
    try_divide,
    xxhash64,
    zeroifnull,
)

from fakesift.functions.chance import DEFAULT_SEED, uniform
from fakesift.llm.rows import (
    array_literal,
    let,
    restore_columns,
    stash_columns,
    stored_size,
)
from fakesift.operators.partitioning import lookup, task_count
from fakesift.sources.scratch import materialize

# Copies are generated in runs of this size, so a heavily upsampled document is split across tasks to avoid skew.
COPIES_PER_RUN = 32


def poisson_quantile(probability: Column, mean: Column) -> Column:
    """Return the smallest count whose Poisson CDF exceeds ``probability``.

    Terms are summed relative to the first count considered, because ``exp(-mean)`` underflows for a large mean. Counts
    beyond nine standard deviations are ignored, as their total probability is below double precision.
    """
    margin = 9 * sqrt(mean)
    min_count = greatest(floor(mean - margin), lit(0))
    counts = sequence(min_count, ceil(mean + margin) + 20)

    def make_state(term: Column, total: Column, count: Column) -> Column:
        return struct(term.alias("term"), total.alias("total"), count.alias("count"))

    def accumulate_cdf(limit: Column) -> Column:
        def add_term(acc: Column, count: Column) -> Column:
            total = acc["total"] + acc["term"]
            return make_state(
                acc["term"] * mean / (count + 1),
                total,
                acc["count"] + (total <= limit).cast("int"),
            )

        return aggregate(counts, make_state(lit(1.0), lit(0.0), min_count), add_term)

    return let(probability * accumulate_cdf(lit(0.0))["total"], accumulate_cdf)["count"]


def compute_source_rates(
    docs: DataFrame,
    weights: Mapping[str | None, float] | None = None,
    exponent: float = 0.5,
    epochs: float = 1.0,
    source_column: str = "source",
    text_column: str = "text",
) -> DataFrame:
    """Compute the document ``count``, ``n_bytes``, ``target_share`` of bytes and sampling ``rate`` per ``source``.

    Shares are proportional to ``weights``; unlisted sources get a zero share, and weights of absent sources are
    ignored. Without weights, shares are proportional to each source's bytes raised to ``exponent``, so values below 1
    upweight small sources. The mixture is ``epochs`` times the corpus size. Null is treated as a separate source, and
    a null or empty text counts as one byte.
    """
    if epochs < 0 or any(
        not 0 <= weight < float("inf") for weight in (weights or {}).values()
    ):
        raise ValueError("weights and epochs must be finite and not negative")
    by_source = docs.groupBy(col(source_column).cast("string").alias("source"))
    sizes = by_source.agg(
        F.count("*").alias("count"), F.sum(stored_size(text_column)).alias("n_bytes")
    )
    sizes = materialize(sizes, "source-sizes")
    if weights is None:
        weighted = sizes.withColumn("weight", F.pow("n_bytes", exponent))
    else:
        weight_rows = [
            {"name": name, "weight": weight} for name, weight in weights.items()
        ]
        weight_table = docs.sparkSession.tvf.inline(
            array_literal(weight_rows, "array<struct<name string, weight double>>")
        )
        weighted = sizes.join(weight_table, expr("source <=> name"), "left")
    share = zeroifnull(try_divide("weight", weighted.agg(F.sum("weight")).scalar()))
    rate = (
        col("target_share")
        * epochs
        * sizes.agg(F.sum("n_bytes")).scalar()
        / col("n_bytes")
    )
    return weighted.select(
        "source", "count", "n_bytes", share.alias("target_share")
    ).withColumn("rate", rate)


def mix_sources(
    docs: DataFrame,
    rates: DataFrame,
    seed: int = DEFAULT_SEED,
    id_column: str = "doc_id",
    source_column: str = "source",
    text_column: str = "text",
) -> DataFrame:
    """Resample rows at the rates from :func:`compute_source_rates` and return them in a global pseudo-random order.

    Adds the zero-based ``copy`` index, the source's ``rate`` and ``target_share``, and the sort key ``position`` in
    [0, 1), overwriting any columns with those names. Sampling depends only on the seed, id and text, so duplicate rows
    get the same draws. The id and text may be null. Sources without a rate are dropped. Texts are copied in full
    regardless of length, and empty input produces empty output.
    """
    rates = materialize(rates.withColumn("source", array("source")), "rates")
    n_bytes, max_rate = rates.selectExpr(
        "zeroifnull(sum(rate * n_bytes))", "zeroifnull(max(rate))"
    ).first()
    n_tasks = task_count(docs, n_bytes)
    rows = stash_columns(
        docs,
        source=array(col(source_column).cast("string")),
        key=xxhash64(text_column, id_column),
    )
    rate_lookup = rates.select("source", "rate", "target_share")
    with_rates = lookup(
        rows,
        rate_lookup,
        "source",
        "inner",
        spread_by="key",
        counts=rates.select("source", "count"),
    )
    with_copy_counts = with_rates.withColumn(
        "n_copies", poisson_quantile(uniform(seed, "copies", "key"), col("rate"))
    )

    run_starts = expr(
        f"if(n_copies > 0, sequence(0L, n_copies - 1, {COPIES_PER_RUN}), NULL)"
    )
    runs = with_copy_counts.withColumn("first_copy", explode(run_starts))
    if max_rate > COPIES_PER_RUN:
        runs = runs.repartition(n_tasks, "key", "first_copy")
    copy_indices = expr(
        f"sequence(first_copy, least(first_copy + {COPIES_PER_RUN}, n_copies) - 1)"
    )
    copies = runs.withColumn("copy", explode(copy_indices)).withColumn(
        "position", uniform(seed, "order", "key", "copy")
    )
    # Positions are uniformly distributed, so equal-width ranges give balanced partitions without a sampling pass.
    shuffled = copies.repartitionById(n_tasks, (col("position") * n_tasks).cast("int"))
    return restore_columns(
        shuffled.sortWithinPartitions("position"),
        "copy",
        "rate",
        "target_share",
        "position",
    )

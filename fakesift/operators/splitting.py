"""Reproducible validation splits and mini-batch assignments with exact sizes."""

import logging
import math
from dataclasses import dataclass
from fractions import Fraction

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import col, expr, lit, row_number, shiftright, when

from fakesift.functions.chance import DEFAULT_SEED, seeded_hash
from fakesift.operators.ordering import Ordering, get_slice_count, with_row_numbers
from fakesift.schema import LABEL
from fakesift.sources.frames import collect_small_table
from fakesift.sources.scratch import cached

logger = logging.getLogger(__name__)

TRAIN, VALID = "train", "valid"
IS_TRAIN = f"split = '{TRAIN}'"
IS_VALID = f"split = '{VALID}'"
VALID_SHARE = 0.1
BATCH_SIZE = 64
MAX_LABELS = 100
_BITS_PER_PASS = 10


@dataclass(frozen=True)
class StratifiedSplit:
    """Holds out the rows with the lowest id hashes within each label.

    Only the cutoff hash per label is stored, so applying the split is a simple comparison with no shuffle.
    """

    seed: int
    cutoffs: dict[int, int]
    n_train: int
    n_valid: int

    @classmethod
    def fit(
        cls,
        labelled: DataFrame,
        valid_share: float = VALID_SHARE,
        seed: int = DEFAULT_SEED,
    ) -> "StratifiedSplit":
        """Find the cutoffs that hold out exactly ``ceil(valid_share * N)`` rows. Row ids must be unique."""
        if not 0 <= valid_share <= 1:
            raise ValueError(
                f"the validation share must lie between 0 and 1, not {valid_share}"
            )
        with cached(labelled.select(LABEL, _split_hash(seed).alias("draw"))) as hashes:
            count_rows = collect_small_table(
                hashes.groupBy(LABEL).count(), MAX_LABELS, "the set of labels"
            ).to_pylist()
            label_counts = {row[LABEL]: row["count"] for row in count_rows}
            quotas = allocate_validation_counts(label_counts, valid_share)
            cutoffs = _find_hashes_at_ranks(
                hashes,
                {label: quota for label, quota in quotas.items() if quota},
                label_counts,
            )
        n_valid = sum(quotas.values())
        n_train = sum(label_counts.values()) - n_valid
        logger.info(
            "Split into %d training and %d validation listings", n_train, n_valid
        )
        return cls(seed, cutoffs, n_train, n_valid)

    def transform(self, labelled: DataFrame) -> DataFrame:
        """Add a ``split`` column with the value ``train`` or ``valid``."""
        return labelled.withColumn(
            "split",
            when(
                _split_hash(self.seed) <= _value_by_label(self.cutoffs), VALID
            ).otherwise(TRAIN),
        )


def allocate_validation_counts(
    label_counts: dict[int, int], valid_share: float
) -> dict[int, int]:
    """Allocate validation rows in proportion to ``label_counts``, using the largest remainder method."""
    total = sum(label_counts.values())
    n_valid = math.ceil(total * Fraction(str(valid_share)))
    quotas = {label: count * n_valid // total for label, count in label_counts.items()}
    by_remainder = sorted(
        label_counts,
        key=lambda label: (-(label_counts[label] * n_valid % total), label),
    )
    for label in by_remainder[: n_valid - sum(quotas.values())]:
        quotas[label] += 1
    return quotas


def assign_ordered_batches(
    df: DataFrame, batch_size: int = BATCH_SIZE, n_rows: int | None = None
) -> DataFrame:
    """Add ``row_no`` and ``batch_no`` ordered by the unique ``id``, which is the order used for evaluation."""
    return with_row_numbers(df, "id", n_rows).selectExpr(
        "*", f"row_no DIV {batch_size} AS batch_no"
    )


def assign_shuffled_batches(
    df: DataFrame,
    epochs: int,
    batch_size: int = BATCH_SIZE,
    seed: int = DEFAULT_SEED,
    n_rows: int | None = None,
) -> DataFrame:
    """Repeat each row per ``epoch`` (1-based), adding ``row_no`` and ``batch_no`` in a per-epoch random order."""
    order = Ordering.by_hash(
        seeded_hash(seed, "shuffle", "epoch", "id"),
        df.count() if n_rows is None else n_rows,
    )
    exploded = df.withColumn("epoch", expr(f"explode(sequence(1, {epochs}))"))
    ranked = order.running_totals(exploded, ["epoch"], {"_place": lit(1)})
    return ranked.selectExpr(
        "* EXCEPT (_place)",
        "_place - 1 AS row_no",
        f"(_place - 1) DIV {batch_size} AS batch_no",
    )


def _split_hash(seed: int) -> Column:
    return seeded_hash(seed, "split", expr("bigint(id)"))


def _value_by_label(values: dict[int, int]) -> Column:
    cases = "".join(f"WHEN {label} THEN {value}L " for label, value in values.items())
    return expr(f"CASE {LABEL} {cases}END" if values else "bigint(NULL)")


def _find_hashes_at_ranks(
    hashes: DataFrame, ranks: dict[int, int], label_counts: dict[int, int]
) -> dict[int, int]:
    """Find the hash at the given 1-based rank for each label, using radix selection to avoid a full sort.

    Each pass buckets the candidates by their next few bits and keeps only the bucket containing the target rank.
    The remaining candidates are sorted once they fit in a single task.
    """
    if not ranks:
        return {}
    ranks = dict(ranks)
    label_counts = dict(label_counts)
    shift = 64
    while get_slice_count(max(label_counts.values())) > 1 and shift > 0:
        shift = max(shift - _BITS_PER_PASS, 0)
        bucket = shiftright("draw", shift)
        selected_buckets, label_counts = {}, {}
        for label, prefix, count in sorted(
            hashes.groupBy(LABEL, bucket).count().collect()
        ):
            if label in selected_buckets or label not in ranks:
                continue
            if count < ranks[label]:
                ranks[label] -= count
            else:
                selected_buckets[label], label_counts[label] = prefix, count
        hashes = hashes.filter(bucket == _value_by_label(selected_buckets))
    ranked = hashes.withColumn(
        "rank", row_number().over(Window.partitionBy(LABEL).orderBy("draw"))
    )
    return dict(
        ranked.filter(col("rank") == _value_by_label(ranks))
        .select(LABEL, "draw")
        .collect()
    )

"""Bloom filter pre-filtering to avoid shuffling rows whose join key cannot match."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import bit_or, broadcast, col, expr, pmod, xxhash64

# Limits on the filter's size in 64-bit words and on its load. With more keys, most rows would be false positives.
MAX_WORDS = 1 << 22
MAX_KEYS_PER_WORD = 24
# Target load while below the size limit, giving a false positive rate of one in a few hundred.
KEYS_PER_WORD = 3


def split_by_bloom_filter(
    df: DataFrame, keys: DataFrame, key: str
) -> tuple[DataFrame, DataFrame]:
    """Split ``df`` into rows whose ``key`` may be in the materialized table ``keys`` and definite non-matches.

    A broadcast Bloom filter classifies rows map-side, so only the candidates need an exact join. If there are too
    many keys for the maximum filter size, all rows are returned as candidates.
    """
    n_keys = keys.count()
    if n_keys > MAX_WORDS * MAX_KEYS_PER_WORD:
        return df, df.limit(0)
    word_index = pmod(xxhash64(key), min(n_keys // KEYS_PER_WORD + 1, MAX_WORDS))
    bitmask = expr(
        " | ".join(f"shiftleft(1L, hash({key}) >> {shift})" for shift in (0, 6, 12))
    )
    bloom_filter = keys.groupBy(word_index.alias("word")).agg(
        bit_or(bitmask).alias("bits")
    )
    probed = df.withColumn("word", word_index).join(
        broadcast(bloom_filter), "word", "left"
    )
    may_match = col("bits").bitwiseAND(bitmask).eqNullSafe(bitmask)
    return probed.filter(may_match).drop("word", "bits"), probed.filter(
        ~may_match
    ).drop("word", "bits")

"""Find all brand spellings within edit distance 2 of a more frequent brand, without a cross join.

Two edits leave at least one of a brand's three segments unchanged, so segments are used as blocking keys first. This
is cheap, but a hot segment would pair up all the brands that share it. Those brands are matched on their deletion
variants instead, which costs more per brand but avoids the pairwise cost.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    explode,
    expr,
    floor,
    levenshtein,
    lit,
    row_number,
    size,
    substring,
    xxhash64,
)

from fakesift.functions.text import normalize_name
from fakesift.operators.partitioning import (
    get_core_count,
    lookup,
    materialize_for_size_estimate,
    spread,
)
from fakesift.schema import LABEL
from fakesift.sources.scratch import materialize

MIN_LENGTH = 5
# A segment shared by more than this many brands is treated as a hot key.
MAX_RIVALS_PER_THIRD = 100

_BRAND_COUNT_COLUMNS = ("brand", "n_listings", "n_counterfeit")
# Sorts by descending listing count, then by brand in code point order.
_CANDIDATE_STRUCT = "named_struct('rank', -n_listings, 'brand', brand)"
# Feasible alignments: the index of the candidate's unchanged segment, its position shift, and the brand's length minus
# the candidate's (Li, Deng, Wang and Feng, 2011).
_ALIGNMENTS = [
    (segment, shift, shift + suffix_length_diff)
    for segment in range(3)
    for shift in range(-segment, segment + 1)
    for suffix_length_diff in range(segment - 2, 3 - segment)
]


def brand_counts(labelled: DataFrame, min_length: int = MIN_LENGTH) -> DataFrame:
    """Count listings and counterfeits per normalized brand, excluding brands too short for a meaningful fuzzy match."""
    grouped = labelled.groupBy(normalize_name("brand_name").alias("brand"))
    counts = grouped.agg(
        expr("count(*) AS n_listings"), expr(f"sum({LABEL}) AS n_counterfeit")
    )
    return counts.filter(f"length(brand) >= {min_length}")


def find_lookalikes(counts: DataFrame) -> DataFrame:
    """Match each brand in :func:`brand_counts` to a more frequent brand (``resembles``) within edit distance 2.

    If several brands match, prefer the highest listing count, then the smallest distance, then code point order.
    """
    matches = _candidates_by_segment(materialize(counts, "brands"))
    is_hot_key = size("rivals") > MAX_RIVALS_PER_THIRD
    skewed = (
        matches.filter(is_hot_key)
        .select(*_BRAND_COUNT_COLUMNS)
        .repartition(get_core_count(counts), "brand")
        .distinct()
    )
    return (
        matches.filter(~is_hot_key)
        .select(*_BRAND_COUNT_COLUMNS, explode("rivals").alias("rival"))
        .unionByName(_candidates_by_deletion(skewed))
        .filter("-rival.rank > n_listings")
        .withColumn("distance", levenshtein("brand", "rival.brand", 2))
        .filter("distance >= 0")
        .groupBy(*_BRAND_COUNT_COLUMNS)
        .agg(expr("min((rival.rank, distance, rival.brand)) AS best"))
        .selectExpr(
            *_BRAND_COUNT_COLUMNS,
            "best.brand AS resembles",
            "best.distance",
            "-best.rank AS resembles_listings",
        )
    )


def _candidates_by_segment(brands: DataFrame) -> DataFrame:
    """Find candidates (``rivals``) sharing a segment, per brand and alignment. One over the limit marks a hot key."""
    length = F.length("brand")
    segment_index = (
        brands.filter("n_listings > 1")
        .withColumn("third", expr("explode(array(0, 1, 2))"))
        .select(_segment_key(length, lit(0)), expr(_CANDIDATE_STRUCT).alias("rival"))
        .withColumn(
            "place", row_number().over(Window.partitionBy("key").orderBy("rival"))
        )
        .filter(col("place") <= MAX_RIVALS_PER_THIRD + 1)
        .groupBy("key")
        .agg(collect_list("rival").alias("rivals"))
    )
    alignments = expr(
        f"inline(array({', '.join(map(str, _ALIGNMENTS))})) AS (third, shift, growth)"
    )
    join_key = _segment_key(length - col("growth"), col("shift"))
    probes = (
        spread(brands).select("*", alignments).select(*_BRAND_COUNT_COLUMNS, join_key)
    )
    return lookup(
        probes,
        materialize_for_size_estimate(segment_index),
        "key",
        "inner",
        spread_by="brand",
    )


def _segment_key(candidate_length: Column, shift: Column) -> Column:
    """Build a join key from the substring of ``brand`` at the candidate's segment ``third``, offset by ``shift``."""
    start = floor(col("third") * candidate_length / 3)
    end = floor((col("third") + 1) * candidate_length / 3)
    return xxhash64(
        candidate_length, "third", substring("brand", 1 + start + shift, end - start)
    ).alias("key")


def _candidates_by_deletion(brands: DataFrame) -> DataFrame:
    """Find candidates by symmetric deletion: brands within two edits share a variant with up to two characters deleted.

    Brands that produce the same variant by deleting the same positions differ only at those positions, so they are
    equally close to any match under that alignment. Only the most frequent can be the best match, so only it is joined.
    Each brand therefore gets at most one candidate per variant and position pair, however many brands share a variant.

    A long brand has thousands of variants, so variant rows carry only hashes and the deleted characters. Within an
    alignment, sorting by the deleted characters is equivalent to sorting by the full brand name.
    """
    brands = brands.withColumn("own", xxhash64("brand"))
    deleted = " || ".join(
        f"IF({position} = 0, '', substr(brand, {position}, 1))"
        for position in ("earlier", "later")
    )
    variants = (
        brands.selectExpr("*", "explode(sequence(0, length(brand))) AS later")
        .selectExpr("*", "explode(sequence(0, greatest(later - 1, 0))) AS earlier")
        .selectExpr(
            "*",
            f"xxhash64({_delete_char_sql(_delete_char_sql('brand', 'later'), 'earlier')}) AS rest",
        )
    )
    alignments = variants.filter("n_listings > 1").groupBy("rest", "earlier", "later")
    top_brands = alignments.agg(
        expr(f"min_by(own, (-n_listings, {deleted})) AS leader")
    ).select("rest", "leader")
    pairs = (
        variants.join(top_brands.hint("merge"), "rest")
        .select("own", "leader")
        .distinct()
    )
    candidates = brands.selectExpr("own AS leader", f"{_CANDIDATE_STRUCT} AS rival")
    return (
        pairs.join(candidates, "leader")
        .join(brands, "own")
        .select(*_BRAND_COUNT_COLUMNS, "rival")
    )


def _delete_char_sql(text: str, position: str) -> str:
    return f"IF({position} = 0, {text}, overlay({text}, '', {position}, 1))"

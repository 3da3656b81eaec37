"""Detect and collapse periodic runs: spans of text that repeat the same word sequence consecutively.

A run is a maximal span of words with smallest period ``q``, meaning that words ``q`` positions apart are identical.
Each text is scanned once from left to right. Every earlier occurrence of a word extends the match at the
corresponding lag, and a match is emitted as soon as it ends, provided it is long enough.

Texts are processed map-side without truncation. Running time is nearly linear in text length, even with few distinct
words, and memory usage is about ten times the size of the longest text.
"""

from collections.abc import Iterator
from itertools import pairwise
from operator import itemgetter

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import aggregate, array, arrow_udf, explode, get, when

from fakesift.kernels.arrays import lengths_to_offsets, to_lists
from fakesift.llm.kernels.diagonals import outside_repeats, periodic_runs
from fakesift.llm.kernels.words import iter_slices, split_words
from fakesift.llm.rows import restore_columns, stash_columns, text_or_empty
from fakesift.operators.partitioning import spread
from fakesift.sources.frames import ddl_to_arrow_schema

RUN_FIELDS = "start bigint, length bigint, period bigint"
MIN_LENGTH = 6
MIN_PERIODS = 4


def find_periodic_runs(
    docs: DataFrame,
    min_length: int = MIN_LENGTH,
    min_periods: int = MIN_PERIODS,
    text_column: str = "text",
) -> DataFrame:
    """Add ``runs`` and ``collapsed`` text to every row, including duplicates, overwriting columns with those names.

    A run must span at least ``min_length`` words and ``min_periods`` periods. Its schema is :data:`RUN_FIELDS`,
    measured in words with a zero-based start. Runs may overlap or nest, and are sorted by start and then by period.
    The collapsed text drops the words after the first period of each run and joins the rest with single spaces.

    Words are split on ASCII whitespace and compared exactly. A null or empty text has no runs and collapses to an
    empty string. Empty input produces empty output.
    """
    if min_periods < 3:
        raise ValueError("a run must have at least three periods")
    runs_type = pa.list_(pa.struct(ddl_to_arrow_schema(RUN_FIELDS)))

    def find_and_collapse_runs(texts: pa.Array) -> pa.Array:
        offsets, words = split_words(texts)
        word_ids = words.indices.to_numpy()
        runs = [
            sorted(
                periodic_runs(word_ids[start:end], min_length, min_periods),
                key=itemgetter(0, 2),
            )
            for start, end in pairwise(offsets)
        ]
        keep_mask = np.concatenate(list(map(outside_repeats, np.diff(offsets), runs)))
        retained_words = to_lists(
            lengths_to_offsets(keep_mask)[offsets],
            words.filter(keep_mask).cast(pa.string()),
        )
        return pa.StructArray.from_arrays(
            [pa.array(runs, runs_type), pc.binary_join(retained_words, " ")],
            ["runs", "collapsed"],
        )

    @arrow_udf(f"runs array<struct<{RUN_FIELDS}>>, collapsed string")
    def find_runs(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            yield from map(find_and_collapse_runs, iter_slices(batch))

    # Wrapping the UDF in a generator keeps it a separate plan step, whatever expression produces the texts.
    rows = stash_columns(
        spread(docs), found=explode(array(find_runs(text_or_empty(text_column))))
    )
    return restore_columns(rows.select("*", "found.*"), "runs", "collapsed")


def most_repeated_run(runs: Column | str) -> Column:
    """Return the run with the highest exact length-to-period ratio (the first on ties), or null if there is none."""

    def select_more_repeated(best: Column, run: Column) -> Column:
        return when(
            run["length"] * best["period"] > best["length"] * run["period"], run
        ).otherwise(best)

    return aggregate(runs, get(runs, 0), select_more_repeated)

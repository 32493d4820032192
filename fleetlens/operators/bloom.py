"""Bloom filtering of a join input to reduce the number of rows shuffled.

This is a split-block Bloom filter (Putze, Sanders and Singler, 2007). A key's hash selects one block of four words,
and one bit in each word. Each block is a row, so the filter is built with one aggregation and applied with one
broadcast join. It uses two bytes per key, regardless of the number of key columns.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Spark's size limit for runtime Bloom filters also applies here, if set in the session. Otherwise the limit is 32 MB.
MAX_BITS_SETTING = "spark.sql.optimizer.runtime.bloomFilter.maxNumBits"
_MAX_BITS = 2**28

# The false positive rate is 0.3% at the default bits per key, and about 30% at the minimum.
_BITS_PER_KEY, _FEWEST_BITS_PER_KEY = 16, 3

_WORDS_PER_BLOCK = 4
_BLOCK_BITS = 64 * _WORDS_PER_BLOCK


def bloom_prefilter(
    probe_df: DataFrame, build_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return the rows of ``probe_df`` whose keys occur in ``build_df``, plus some false positives. Nulls match nulls.

    The filter is sized from the approximate distinct key count of ``build_df`` and never exceeds the size limit.
    Trailing key columns are dropped until the keys fit, so list low-cardinality columns first. If even the first
    column has too many values, all rows are returned. ``build_df`` is scanned at least twice.
    """
    if probe_df.select(*keys).dtypes != build_df.select(*keys).dtypes:
        raise TypeError(f"the key {list(keys)} must have the same types on both sides")
    max_blocks = max(
        int(probe_df.sparkSession.conf.get(MAX_BITS_SETTING, str(_MAX_BITS)))
        // _BLOCK_BITS,
        1,
    )
    for prefix_length in range(len(keys), 0, -1):
        key_hash = f"xxhash64({', '.join(keys[:prefix_length])})"
        (distinct_count,) = build_df.selectExpr(
            f"approx_count_distinct({key_hash})"
        ).first()
        if distinct_count * _FEWEST_BITS_PER_KEY <= max_blocks * _BLOCK_BITS:
            return _apply_bloom_filter(
                probe_df,
                build_df,
                key_hash,
                min(distinct_count * _BITS_PER_KEY // _BLOCK_BITS + 1, max_blocks),
            )
    return probe_df


def _apply_bloom_filter(
    probe_df: DataFrame, build_df: DataFrame, key_hash: str, num_blocks: int
) -> DataFrame:
    masks = {
        f"_word{word}": f"shiftleft(1L, int(shiftright({key_hash}, {6 * word}) & 63))"
        for word in range(_WORDS_PER_BLOCK)
    }
    block_index = (
        f"shiftrightunsigned({key_hash}, {6 * _WORDS_PER_BLOCK}) % {num_blocks}"
    )
    word_exprs = (F.expr(f"bit_or({mask}) AS {word}") for word, mask in masks.items())
    bloom_filter = build_df.groupBy(F.expr(f"{block_index} AS _block")).agg(*word_exprs)
    join_condition = " AND ".join(
        [
            f"{block_index} = _block",
            *(f"({word} & {mask}) != 0" for word, mask in masks.items()),
        ]
    )
    return probe_df.join(F.broadcast(bloom_filter), F.expr(join_condition), "left_semi")

"""Deduplication and top-N selection by key.

Spark plans a filter on `row_number` as a window group limit on both sides of the shuffle, so each
map task emits only its top rows and a skewed key does not overload one task.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from rinkflow.operators.reshape import aggregate

# Number of 64-bit words in the Bloom filter's bitmap, which bounds its broadcast size.
BLOOM_FILTER_WORDS = 1 << 20


def top_n_per_key(
    df: DataFrame,
    key_columns: Sequence[str],
    order_by: Sequence[str],
    n: int,
    rank_column: str,
) -> DataFrame:
    """Return the top `n` rows per key, ranked from 1. `order_by` holds SQL sort expressions."""
    window = f"PARTITION BY {', '.join(key_columns)} ORDER BY {', '.join(order_by)}"
    ranked_df = df.selectExpr("*", f"row_number() OVER ({window}) AS {rank_column}")
    return ranked_df.filter(f"{rank_column} <= {n}")


def first_per_key(
    df: DataFrame, key_columns: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Return the first row per key when sorted by `order_by`."""
    return top_n_per_key(df, key_columns, order_by, 1, "_rank").drop("_rank")


def last_per_key(
    df: DataFrame, key_columns: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Return the last row per key when sorted by `order_by`."""
    return first_per_key(df, key_columns, [f"{column} DESC" for column in order_by])


def split_by_bloom_filter(
    df: DataFrame, keys_df: DataFrame, key_columns: Sequence[str]
) -> tuple[DataFrame, DataFrame]:
    """Split `df`, without shuffling it, into rows definitely not in `keys_df` and possible matches.

    Each key in `keys_df` sets one bit of a Bloom filter. The false positive rate grows with the
    number of keys, so the possible matches still need an exact comparison.
    """
    hash_expr = f"xxhash64({', '.join(key_columns)})"
    word_index = f"pmod({hash_expr}, {BLOOM_FILTER_WORDS})"
    bit_mask = f"shiftleft(1L, int(shiftrightunsigned({hash_expr}, 58)))"
    bits_df = keys_df.selectExpr(f"{word_index} AS sieve_word", f"{bit_mask} AS bit")
    bloom_df = aggregate(bits_df, ["sieve_word"], sieve_bits="bit_or(bit)")
    joined_df = df.join(
        bloom_df.hint("broadcast"), expr(f"sieve_word = {word_index}"), "left"
    )
    is_absent = f"coalesce(sieve_bits & {bit_mask}, 0) = 0"
    return (
        joined_df.filter(is_absent)[df.columns],
        joined_df.filter(f"NOT ({is_absent})")[df.columns],
    )


def deduplicate_by_key(df: DataFrame, key_columns: Sequence[str]) -> DataFrame:
    """Keep any one row per key. For wide, mostly unique rows: only possible duplicates shuffle."""
    duplicate_keys_df = aggregate(df, key_columns, copies="count(*)").filter(
        "copies > 1"
    )
    unique_df, candidates_df = split_by_bloom_filter(df, duplicate_keys_df, key_columns)
    return unique_df.unionByName(candidates_df.dropDuplicates(list(key_columns)))

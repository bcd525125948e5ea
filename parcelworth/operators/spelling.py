"""Fuzzy matching of strings within a Levenshtein distance of 1, without a cross join."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    ceil,
    col,
    explode,
    floor,
    length,
    levenshtein,
    lit,
    sequence,
    substr,
    substring,
    xxhash64,
)


def find_one_edit_pairs(
    df: DataFrame, reference_df: DataFrame, group_col: str, text_col: str
) -> DataFrame:
    """Match each group's distinct strings to those in `reference_df` at most one edit away.

    Both inputs need `group_col` and `text_col`. The result adds `known_text` and `edits`.

    Each string is expanded into patterns with one wildcard that replaces a character or is inserted
    between two. Strings share a pattern only if they are within one edit of each other, so joining
    on the pattern produces only true matches.
    """
    reference_df = _generate_wildcard_keys(reference_df, group_col, text_col).toDF(
        "known_group", "known_text", "pattern"
    )
    return (
        _generate_wildcard_keys(df, group_col, text_col)
        .join(reference_df, "pattern")
        .filter(col(group_col) == col("known_group"))
        .select(group_col, text_col, "known_text")
        .distinct()
        .withColumn("edits", levenshtein(text_col, "known_text", threshold=1))
        .filter(col("edits") >= 0)
    )


def _generate_wildcard_keys(df: DataFrame, group_col: str, text_col: str) -> DataFrame:
    # An even `gap` inserts the wildcard between characters and an odd one replaces a character.
    # The join key is a hash of the pattern.
    prefix = substring(text_col, 1, floor(col("gap") / 2).cast("int"))
    suffix = substr(text_col, ceil(col("gap") / 2).cast("int") + 1)
    return (
        df.select(group_col, text_col)
        .dropna()
        .distinct()
        .withColumn("gap", explode(sequence(lit(0), 2 * length(text_col))))
        .select(
            group_col, text_col, xxhash64(group_col, prefix, suffix).alias("pattern")
        )
    )

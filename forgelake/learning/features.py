"""Feature engineering with fixed dimensionality, independent of data size."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml.feature import HashingTF
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    expr,
    lit,
    lower,
    regexp_extract_all,
)

from forgelake.functions.numbers import zero_if_null
from forgelake.operators.joins import lookup_join

# Number of examples at which a group's mean gets the same weight as the global mean.
SMOOTHING_WEIGHT = 5.0
BINS_PER_STDDEV = 10


def words(text_col: str) -> Column:
    """Tokenize text into lowercase Unicode words and question marks. Return an empty array for null."""
    return regexp_extract_all(
        lower(coalesce(text_col, lit(""))), lit(r"[\p{L}\p{M}\p{N}]+|\?"), 0
    )


def with_features(df: DataFrame, num_features: int) -> DataFrame:
    """Add ``features``, a sparse binary vector of each row's hashed ``terms``."""
    return HashingTF(
        inputCol="terms", outputCol="features", numFeatures=num_features, binary=True
    ).transform(df)


def with_target_encoding(
    df: DataFrame, keys: Sequence[str], global_mean: float, stddev: float
) -> DataFrame:
    """Append a binned target encoding to ``terms`` for each key: the group's mean ``label`` minus ``global_mean``.

    The encoding is leave-one-out and uses only labeled rows. Small and unseen groups are shrunk
    towards zero. One term is added for each bin from zero to the encoded value, which avoids a separate
    coefficient per repository or author.
    """
    residual = col("label") - global_mean
    leave_one_out_count = zero_if_null("_examples") - col("label").isNotNull().cast(
        "int"
    )
    encoding = zero_if_null(
        (col("_surplus") - zero_if_null(residual))
        / (leave_one_out_count + SMOOTHING_WEIGHT)
    )
    encoded_df = df
    for key in keys:
        group_stats_df = df.groupBy(key).agg(
            F.sum(residual).alias("_surplus"), count("label").alias("_examples")
        )
        encoded_df = (
            lookup_join(encoded_df, group_stats_df, [key])
            .withColumn(
                "_steps", F.round(encoding / stddev * BINS_PER_STDDEV).cast("int")
            )
            .withColumn(
                "terms",
                expr(
                    f"terms || transform(sequence(0, _steps), step -> '{key}=' || step)"
                ),
            )
            .select(*df.columns)
        )
    return encoded_df

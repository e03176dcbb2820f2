"""Deterministic stratified sampling with a fixed sample size per group."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from chargelake.operators.frames import fingerprint, join_null_safe
from chargelake.operators.prefilter import bloom_filter_settings
from chargelake.sources.scratch import stored

_CONTENT = ["content_1", "content_2"]


def sample_per_group(df: DataFrame, key: str, size: int, seed: int) -> DataFrame:
    """Sample ``size`` rows per group without replacement, keeping all rows of smaller groups.

    Adds ``draw_no``, ``group_rows`` and the sampling ``weight``. The sample depends only on the
    seed and the row values, not on row order or task retries.

    Each row gets an exponentially distributed sort key, and the rows with the lowest are selected.
    Duplicate rows hash identically, so their lowest sort keys are generated directly: among n
    copies, the i-th lowest exceeds the previous one by an exponential variate divided by n - i + 1.

    Sampling runs on fingerprints; the remaining columns are fetched only for the selected rows.
    """
    fingerprinted = df.withColumns(dict(zip(_CONTENT, fingerprint(df.columns))))
    frequency = F.col("copies")
    candidates = (
        fingerprinted.groupBy(key, *_CONTENT)
        .agg(F.count("*").alias("copies"))
        .withColumn("luck", F.xxhash64(*_CONTENT, F.lit(seed)))
        .withColumn(
            "copy_no", F.explode(F.sequence(F.lit(1), F.least(frequency, F.lit(size))))
        )
    )
    sort_key = F.aggregate(
        F.sequence(F.lit(1), "copy_no"),
        F.lit(0.0),
        lambda acc, i: acc
        + _exponential_variate(F.xxhash64("luck", i)) / (frequency - i + 1),
    )
    # Spark applies the rank limit in each task before the shuffle, so large groups shuffle few rows.
    sample_rank = F.row_number().over(
        Window.partitionBy(key).orderBy("ticket", *_CONTENT, "copy_no")
    )
    sampled_fingerprints = (
        candidates.withColumn("ticket", sort_key)
        .select(key, *_CONTENT, "copy_no", sample_rank.alias("draw_no"))
        .filter(F.col("draw_no") <= size)
    )
    group_sizes = df.groupBy(key).agg(F.count("*").alias("group_rows"))
    sampled_fingerprints = stored(
        join_null_safe(sampled_fingerprints, group_sizes, [key]).drop(key), "drawn"
    )
    # A row's first copy has its lowest sort key, so this keeps each sampled fingerprint exactly once.
    distinct_fingerprints = sampled_fingerprints.filter(F.col("copy_no") == 1)
    matched_rows = fingerprinted.join(
        distinct_fingerprints, _CONTENT, "left_semi"
    ).dropDuplicates(_CONTENT)
    with bloom_filter_settings(distinct_fingerprints):
        sample = stored(
            matched_rows.join(sampled_fingerprints, _CONTENT).drop(
                *_CONTENT, "copy_no"
            ),
            "winners",
        )
    return sample.withColumn(
        "weight", F.col("group_rows") / F.least("group_rows", F.lit(size))
    )


def _exponential_variate(random_bits: Column) -> Column:
    return -F.log((F.shiftrightunsigned(random_bits, 12) + 0.5) / 2**52)

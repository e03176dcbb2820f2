"""Bloom filter settings that reduce the shuffle in selective joins against a large table."""

from contextlib import AbstractContextManager

from pyspark.sql import DataFrame

from chargelake.session import session_settings

_BLOOM_FILTER_CONF_PREFIX = "spark.sql.optimizer.runtime.bloomFilter"
# Gives a false positive rate of about 2%.
_BITS_PER_KEY = 8
# Allows tens of millions of keys, enough to saturate the largest filter that Spark builds.
_CREATION_SIDE_THRESHOLD = "512m"


def bloom_filter_settings(keys_df: DataFrame) -> AbstractContextManager[None]:
    """Return a context in which joins with ``keys_df`` drop most unmatched rows before the shuffle.

    This uses Spark's runtime Bloom filter, which is capped at 8 MB per key column (``maxNumBits``),
    so the false positive rate rises beyond eight million keys. The join result remains exact.

    The join must execute inside the context, and ``keys_df`` must be a materialised table with a
    filter predicate; otherwise Spark does not build the Bloom filter.
    """
    key_count = max(keys_df.count(), 1)
    settings = {
        f"{_BLOOM_FILTER_CONF_PREFIX}.applicationSideScanSizeThreshold": "0",
        f"{_BLOOM_FILTER_CONF_PREFIX}.creationSideThreshold": _CREATION_SIDE_THRESHOLD,
        f"{_BLOOM_FILTER_CONF_PREFIX}.expectedNumItems": str(key_count),
        f"{_BLOOM_FILTER_CONF_PREFIX}.maxNumItems": str(key_count),
        f"{_BLOOM_FILTER_CONF_PREFIX}.numBits": str(key_count * _BITS_PER_KEY),
        # Hot keys pass the filter. Split skewed partitions even if the next step groups by that key.
        "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    }
    return session_settings(keys_df.sparkSession, settings)

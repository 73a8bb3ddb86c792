"""Mergeable sketches for approximate distinct counts of IDs."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def id_sketch(id_col: str, lg_config_k: int) -> Column:
    """Aggregate non-null IDs into a HyperLogLog sketch with 2^lg_config_k registers.

    IDs are hashed first because the sketch would ignore the empty string, which is a valid ID.
    """
    return F.hll_sketch_agg(
        F.when(F.isnotnull(id_col), F.xxhash64(id_col)), lg_config_k
    )

"""Shuffle packed records into their buckets, for any number of buckets."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql.functions import lit, pmod, xxhash64

from askalike.llm.kernels.packs import pack_schema, range_width, repack_by_bucket


def group_by_bucket(packed: DataFrame, dtype: np.dtype, buckets: int) -> GroupedData:
    """Group the rows produced by ``kernels.packs.pack`` by ``bucket``.

    If the rows were packed by bucket range, an extra shuffle first co-locates many rows of each range, which are then
    repacked by bucket. Each range is salted with as many values as it has buckets, so a task in that shuffle receives
    no more than one bucket's worth of data.
    """
    buckets_per_range = range_width(buckets)
    if buckets_per_range > 1:
        salt = pmod(xxhash64("within", dtype.names[0]), lit(buckets_per_range))
        repartitioned = packed.repartition("bucket", salt).sortWithinPartitions(
            "bucket"
        )
        is_binary = dict(packed.dtypes)[dtype.names[0]] == "binary"
        packed = repartitioned.mapInArrow(
            lambda batches: repack_by_bucket(batches, dtype, is_binary),
            pack_schema(dtype, 1, is_binary),
        )
    return packed.groupBy("bucket")

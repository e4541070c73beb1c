"""Ordered scans over each patient's timeline that stay balanced under skew.

Several reports need, for every row, an aggregate over the rows of the same
key that come before it (or after it) in time: the previous visit, the
running count of visits, the latest discharge so far, the next admission.
A plain window partitioned by patient would put all of one patient's rows
into one task, and one patient may own a large share of the table.

``prefix_scan`` therefore splits each key's timeline into time buckets and
works in two levels:

1. a window partitioned by (key, bucket) scans the rows inside each bucket;
2. one summary row per (key, bucket) is aggregated (partial aggregation
   before the shuffle), and a second window over these small summaries,
   partitioned by key alone, folds the buckets that come earlier;
3. the two parts are joined on (key, bucket) and combined.

A hot key is thus spread over as many tasks as it has buckets, and the
per-key window only sees one row per bucket.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from carelens.functions.columns import micros_between

# Default bucket width: one calendar day of the ordering timestamp.
DAY_SECONDS = 86_400


@dataclass(frozen=True)
class ScanAgg:
    """One aggregate of a scan: ``kind`` is 'max', 'min' or 'sum'."""

    name: str
    kind: str
    value: Column


_FOLD = {"max": F.max, "min": F.min, "sum": F.sum}


def time_bucket(ts: str | Column, width_seconds: int = DAY_SECONDS) -> Column:
    """Bucket number of a zone-less timestamp: whole widths since the epoch."""
    c = F.col(ts) if isinstance(ts, str) else ts
    epoch = F.lit("1970-01-01 00:00:00").cast("timestamp_ntz")
    micros = micros_between(epoch, c)
    return F.floor(micros / F.lit(width_seconds * 1_000_000)).cast("bigint")


def _combine(kind: str, inside: Column, earlier: Column) -> Column:
    if kind == "max":
        return F.greatest(inside, earlier)
    if kind == "min":
        return F.least(inside, earlier)
    return F.coalesce(inside, F.lit(0)) + F.coalesce(earlier, F.lit(0))


def prefix_scan(df: DataFrame, keys: list[str], order: list[str], bucket: str,
                aggs: list[ScanAgg], include_current: bool = False,
                descending: bool = False, repartition: bool = True) -> DataFrame:
    """Add, for each row, aggregates over the earlier rows of its key.

    ``order`` must be a total order within a key (end it with a unique id)
    and ``bucket`` a non-NULL column that never decreases along it.  With
    ``include_current`` the row itself is part of its own aggregate.  With
    ``descending`` the scan runs from the latest row backwards, giving
    aggregates over the *later* rows.  Pass ``repartition=False`` when
    ``df`` is the output of another scan over the same keys and buckets: it
    is then already hash-partitioned by them and needs no new shuffle.
    """
    sort = [F.col(c).desc() if descending else F.col(c).asc() for c in order]
    end = Window.currentRow if include_current else -1
    inner = (Window.partitionBy(*keys, bucket).orderBy(*sort)
             .rowsBetween(Window.unboundedPreceding, end))
    # One exchange by (key, bucket) feeds both the in-bucket window and the
    # bucket summaries; Spark reuses it, so the input is computed once.
    parts = df.repartition(*keys, bucket) if repartition else df
    scanned = parts.select(
        "*", *[_FOLD[a.kind](a.value).over(inner).alias(f"_in_{a.name}") for a in aggs]
    )
    summaries = parts.groupBy(*keys, bucket).agg(
        *[_FOLD[a.kind](a.value).alias(f"_all_{a.name}") for a in aggs]
    )
    bucket_sort = F.col(bucket).desc() if descending else F.col(bucket).asc()
    outer = (Window.partitionBy(*keys).orderBy(bucket_sort)
             .rowsBetween(Window.unboundedPreceding, -1))
    earlier = summaries.select(
        *keys, bucket,
        *[_FOLD[a.kind](F.col(f"_all_{a.name}")).over(outer).alias(f"_before_{a.name}")
          for a in aggs],
    )
    joined = scanned.join(earlier, [*keys, bucket], "left")
    return joined.select(
        *df.columns,
        *[_combine(a.kind, F.col(f"_in_{a.name}"), F.col(f"_before_{a.name}")).alias(a.name)
          for a in aggs],
    )

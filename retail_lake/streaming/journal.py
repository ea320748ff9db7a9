"""History of previous micro-batches, for the few keys whose state alone is not enough to compute a delta."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import lit, pmod, xxhash64

from retail_lake.operators.frames import union_all
from retail_lake.operators.joins import semi_join
from retail_lake.schemas import STATE
from retail_lake.sources.lake import Lake, get_tier_sizes

BUCKET = "key_bucket"
NUM_BUCKETS = 1 << 14


@dataclass(frozen=True)
class Journal:
    """A job's row history as of one batch, stored in size-tiered tables sorted by key hash.

    A batch never overwrites a tier that it reads, so a retry sees the same rows.
    """

    lake: Lake
    name: str
    key: Sequence[str]
    batch_no: int

    def add(self, df: DataFrame) -> None:
        """Store this batch's rows for later batches, compacting them with the smaller tiers."""
        tier_size = get_tier_sizes(self.batch_no + 1)[0]
        merged_df = union_all(
            [
                df.withColumn(BUCKET, self._bucket()),
                *map(self._tier, get_tier_sizes(tier_size - 1)),
            ]
        )
        sorted_df = merged_df.hint("rebalance", BUCKET).sortWithinPartitions(BUCKET)
        self.lake.write(STATE, f"{self.name}_{tier_size}", sorted_df, in_place=True)

    def earlier(self, keys_df: DataFrame | None = None) -> DataFrame:
        """Return the rows of previous batches. Must be called after ``add``.

        If ``keys_df`` is given, filter to those keys and read only the row groups containing their hash buckets.
        """
        df = (
            union_all(map(self._tier, get_tier_sizes(self.batch_no)))
            if self.batch_no
            else self._tier(1).limit(0)
        )
        if keys_df is not None and self.batch_no:
            buckets = ", ".join(
                str(bucket)
                for (bucket,) in keys_df.select(self._bucket()).distinct().collect()
            )
            df = (
                semi_join(df.filter(f"{BUCKET} IN ({buckets})"), keys_df, *self.key)
                if buckets
                else df.limit(0)
            )
        return df.drop(BUCKET)

    def _bucket(self) -> Column:
        return pmod(xxhash64(*self.key), lit(NUM_BUCKETS)).cast("int")

    def _tier(self, size: int) -> DataFrame:
        return self.lake.read(STATE, f"{self.name}_{size}")

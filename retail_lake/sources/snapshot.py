"""Read a snapshot folder containing ``raw_<source>.parquet`` tables and two Parquet tables of landing files."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from retail_lake.schemas import LANDING_SCHEMA, raw_schema
from retail_lake.sources.landing import union_feeds


@dataclass(frozen=True)
class Snapshot:
    """Read-only access to externally loaded raw tables. Explicit schemas avoid a schema inference job."""

    spark: SparkSession
    folder: str

    def raw(self, source: str) -> DataFrame:
        """Read a source's raw table."""
        return self.spark.read.schema(raw_schema(source)).parquet(
            f"{self.folder}/raw_{source}.parquet"
        )

    def landing_files(self) -> DataFrame:
        """Read the landing CSV files awaiting ingestion, one file per row."""
        return self.spark.read.schema(LANDING_SCHEMA).parquet(
            f"{self.folder}/landing_files.parquet"
        )

    def partner_files(self) -> DataFrame:
        """Read the partner feed's files, which may be malformed or have a different schema."""
        return self.spark.read.schema(LANDING_SCHEMA).parquet(
            f"{self.folder}/partner_files.parquet"
        )

    def deliveries(self) -> DataFrame:
        """Union the landing files (feed 0) and partner files (feed 1)."""
        return union_feeds(self.landing_files(), self.partner_files())

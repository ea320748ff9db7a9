"""Materialize intermediate results so they are computed once and survive executor loss."""

from pyspark.sql import DataFrame

from retail_lake.sources.storage import escape_glob, parquet_codec, scratch_folder


def materialize(df: DataFrame) -> DataFrame:
    """Eagerly write ``df`` as Parquet to the shared checkpoint directory and read it back.

    Unlike ``checkpoint()``, this gives the optimizer the actual size. Small results are then broadcast without first
    shuffling the other side, and size estimates do not grow without bound across loop iterations.
    """
    path = f"{scratch_folder(df.sparkSession)}/rows"
    df.write.parquet(path, compression=parquet_codec(df.sparkSession))
    return df.sparkSession.read.schema(df.schema).parquet(escape_glob(path))

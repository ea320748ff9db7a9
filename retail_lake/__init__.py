"""A layered Parquet data lake for marketplace data, built, validated and analysed with PySpark."""

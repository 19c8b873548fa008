"""Reader for the Parquet tables in a corpus directory."""

from pyspark.sql import DataFrame, SparkSession


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read `<name>.parquet` from a corpus directory without enforcing a schema.

    The jobs require `documents` (doc_id, text, source), `benchmark` (item_id, text),
    `labels` (doc_id, quality, toxic) and `pages` (page_id, url).
    """
    return spark.read.parquet(f"{data_dir}/{name}.parquet")

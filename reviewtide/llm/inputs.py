"""Read corpus tables from a data directory, where each is stored as ``NAME.parquet``.

- ``documents``: ``doc_id``, ``text``, ``lang``, ``source`` and ``n_chars``.
- ``labels``: ``doc_id`` and ``quality`` (0 or 1) for a subset of the documents.
- ``pages``: ``page_id``, ``url`` and ``html``.
- ``embeddings``: ``vec_id`` and ``embedding``.
"""

from pyspark.sql import DataFrame, SparkSession

from reviewtide.sources.inputs import input_location


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(input_location(spark, data_dir, name).path)

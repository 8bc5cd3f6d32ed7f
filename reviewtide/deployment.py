"""A root directory holding the topics, subscriptions, checkpoints and tables for a set of jobs."""

from pyspark.sql import SparkSession

from reviewtide.sources.broker import Broker
from reviewtide.sources.locations import Location
from reviewtide.sources.warehouse import Warehouse

DEFAULT_PROJECT = "demo-main"


class Deployment:
    """A broker and a warehouse under ``root``, which must be on durable storage shared by all executors."""

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        project: str = DEFAULT_PROJECT,
        catalog_prefix: str | None = None,
    ) -> None:
        self.spark = spark
        self.root = Location(spark, root)
        self.broker = Broker(self.root / "broker")
        self.warehouse = Warehouse(self.root / "warehouse", project, catalog_prefix)

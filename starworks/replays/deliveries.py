"""Split exported history into deliveries to simulate incremental loads."""

import uuid
from collections.abc import Iterator, Mapping
from dataclasses import dataclass
from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit
from pyspark.sql.types import StructType

from starworks.functions.dates import timestamp_ntz_literal
from starworks.plans.silver import CLEANERS
from starworks.plans.warehouse import Warehouse
from starworks.schemas import ENTITY_SCHEMAS
from starworks.session import run_concurrently
from starworks.sources.feeds import read_feed
from starworks.sources.scratch import new_scratch_path
from starworks.sources.tables import COMPACT_PARQUET_OPTIONS

# Timestamps of the two runs. The first loads rows landed before CUTOVER; the second loads the rest.
CUTOVER = datetime(2024, 1, 1)
LAST_RUN = datetime(2025, 3, 1)


@dataclass(frozen=True)
class Delivery:
    """The batch of new rows from all feeds for a single run."""

    spark: SparkSession
    data_dir: str
    number: int
    run_time: datetime

    def bronze(self, entity: str) -> DataFrame:
        """Return the raw rows. Feeds without ``landed_at`` arrive in full in the first delivery."""
        feed_df = read_feed(self.spark, self.data_dir, entity)
        in_first_delivery = lit(True)
        if "landed_at" in feed_df.columns:
            in_first_delivery = col("landed_at") < timestamp_ntz_literal(CUTOVER)
        return feed_df.filter(
            in_first_delivery if self.number == 1 else ~in_first_delivery
        )

    def silver(self, entity: str) -> DataFrame:
        """Return the cleaned rows."""
        return CLEANERS[entity](self.bronze(entity))

    def land(self, source_dir: str, *entities: str) -> None:
        """Append the raw rows to ``source_dir/<entity>`` as new Parquet files."""

        def write_entity(entity: str) -> None:
            writer = self.bronze(entity).write.options(**COMPACT_PARQUET_OPTIONS)
            writer.parquet(f"{source_dir}/{entity}", mode="append")

        run_concurrently(
            self.spark, *(partial(write_entity, entity) for entity in entities)
        )


def iter_deliveries(spark: SparkSession, data_dir: str) -> Iterator[Delivery]:
    """Yield the two deliveries in order."""
    yield Delivery(spark, data_dir, 1, CUTOVER)
    yield Delivery(spark, data_dir, 2, LAST_RUN)


def create_scratch_warehouse(
    spark: SparkSession, schemas: Mapping[str, StructType] = ENTITY_SCHEMAS
) -> Warehouse:
    """Return an empty warehouse with a unique directory and SQL name prefix."""
    return Warehouse(
        spark, new_scratch_path(spark), f"replay_{uuid.uuid4().hex[:12]}_", schemas
    )


def create_loaded_warehouse(
    spark: SparkSession, data_dir: str, single_load: bool = False
) -> Warehouse:
    """Return a scratch warehouse loaded per delivery, or once at the end if ``single_load``."""
    warehouse = create_scratch_warehouse(spark)
    source_dir = new_scratch_path(spark)
    for delivery in iter_deliveries(spark, data_dir):
        delivery.land(source_dir, *ENTITY_SCHEMAS)
        if delivery.run_time == LAST_RUN or not single_load:
            warehouse.load(source_dir, delivery.run_time)
    return warehouse

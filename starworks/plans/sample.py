"""A small, referentially consistent sample of the star schema for development."""

from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import lit, pmod, xxhash64

from starworks.operators.joins import lookup_join
from starworks.sources.tables import Table

_HASH_RANGE = 1 << 32


class StarSample(NamedTuple):
    """The sampled tables, read back from storage."""

    customers: DataFrame
    lines: DataFrame
    products: DataFrame


def is_sampled_customer(rate: float, seed: int) -> Column:
    """Return a deterministic sampling predicate that hashes only ``customer_id`` and ``seed``."""
    if not 0 <= rate <= 1:
        raise ValueError(f"The rate must lie between 0 and 1, not {rate}.")
    customer_hash = xxhash64(lit(seed).cast("bigint"), "customer_id")
    return pmod(customer_hash, _HASH_RANGE) < int(rate * _HASH_RANGE)


def write_sample(
    customers: DataFrame,
    lines: DataFrame,
    products: DataFrame,
    path: str,
    rate: float = 0.1,
    seed: int = 0,
) -> StarSample:
    """Write the sampled customers, all their order lines and the products on those lines."""

    def write_and_read(name: str, df: DataFrame) -> DataFrame:
        return (
            Table(df.sparkSession, f"{path}/{name}", packed=True).overwrite(df).read()
        )

    is_sampled = is_sampled_customer(rate, seed)
    customers = write_and_read("customers", customers.filter(is_sampled))
    customer_ids = customers.select("customer_id")
    lines = write_and_read(
        "lines",
        lookup_join(
            lines.filter(is_sampled), customer_ids, ["customer_id"], "left_semi"
        ),
    )
    product_ids = lines.select("product_id").distinct()
    products = write_and_read(
        "products", products.join(product_ids, "product_id", "left_semi")
    )
    return StarSample(customers, lines, products)

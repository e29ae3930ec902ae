"""Tests for the shuffle and sort volume of jobs. All orders, names and places are synthetic."""

import re
from collections import Counter
from datetime import date, datetime, timedelta
from pathlib import Path

import pytest
from pyspark.sql import DataFrameWriter
from pyspark.sql.functions import isnull, lit, spark_partition_id, xxhash64

from starworks.models import recommendations
from starworks.operators import joins, sieve
from starworks.operators.merge import upsert
from starworks.plans import facts
from starworks.plans.customers import load_dim_customers, restate_dim_customers
from starworks.plans.erasure import blanked
from starworks.plans.history_star import HistoryStar
from starworks.plans.sample import write_sample
from starworks.plans.star import deduplicate_order_lines, product_versions
from starworks.plans.stored import WarehouseTables
from starworks.quality.validation import build_line_lineage
from starworks.quality.warehouse_audit import audit_warehouse
from starworks.replays.facts import fact_late_dimension_repair
from starworks.schemas import ENTITY_SCHEMAS
from starworks.sources.files import read_parquet_stream
from starworks.sources.merged import MergedTable
from starworks.sources.tables import Table
from starworks.streaming.orders import maintain_flat_orders
from tests.helpers import (
    multiset,
    write_landing_file,
    feed,
    make_df,
    get_physical_plan,
    collect_rows,
    silver,
)

NUM_LINES = 2000


class ShuffleMetrics:
    """Operator counts and per-column shuffled row counts from executed plans."""

    def __init__(self):
        self.reset()

    def reset(self):
        self.shuffled, self.steps = Counter(), Counter()

    def run(self, df):
        result = collect_rows(df)
        self.record(df)
        return result

    def record(self, executed_df):
        stack = [executed_df._jdf.queryExecution().executedPlan()]
        while stack:
            node = stack.pop()
            node_name, children = node.nodeName(), node.children()
            self.steps[node_name] += 1
            stack += [children.apply(i) for i in range(children.size())]
            if node_name == "AdaptiveSparkPlan":
                stack.append(node.executedPlan())
            elif node_name.endswith("QueryStage"):
                stack.append(node.plan())
            elif node_name == "Exchange":
                count = node.metrics().apply("shuffleRecordsWritten").value()
                self.shuffled.update(dict.fromkeys(node.schema().fieldNames(), count))


@pytest.fixture
def traffic(configure, monkeypatch):
    """Record shuffle metrics for every Parquet write, with automatic broadcast joins disabled."""
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    metrics = ShuffleMetrics()
    original_write = DataFrameWriter.parquet

    def write_and_record(writer, *args, **kwargs):
        original_write(writer, *args, **kwargs)
        writer._df.collect()
        metrics.record(writer._df)

    monkeypatch.setattr(DataFrameWriter, "parquet", write_and_record)
    return metrics


def make_orders(order_ids=range(NUM_LINES)):
    """Return one order per ID, distributed across 50 customers and 7 products."""
    return [
        {"record_id": n, "order_id": n, "customer_id": n % 50, "product_id": n % 7}
        for n in order_ids
    ]


def test_deduplication_shuffles_only_duplicate_lines(spark, traffic):
    correction = {"record_id": NUM_LINES, "order_id": 0, "product_id": 0}
    orders = silver(spark, "orders", *make_orders(), correction, correction)
    result = traffic.run(
        deduplicate_order_lines(orders).select("record_id", "total_amount")
    )
    assert result == multiset(*((n + 1, 10) for n in range(NUM_LINES)))
    assert traffic.shuffled["total_amount"] < 10


def test_prefilter_loses_no_rows_when_saturated_or_key_types_differ(spark, monkeypatch):
    df = spark.range(100)
    candidates, non_candidates = sieve.split_candidate_matches(
        df, make_df(spark, "id int", [(7,)]), ["id"]
    )
    assert (7,) in collect_rows(candidates)
    assert collect_rows(candidates) + collect_rows(non_candidates) == collect_rows(df)
    monkeypatch.setattr(sieve, "_WORD_BITS", 1)
    lines = deduplicate_order_lines(
        silver(spark, "orders", *make_orders(), *make_orders(range(80)))
    )
    assert collect_rows(lines, "record_id") == multiset(*zip(range(NUM_LINES)))


def test_restated_customers_are_shuffled_once_and_keep_surrogate_keys(
    spark, tmp_path, traffic
):
    def make_customers(state, ids):
        rows = ({"record_id": id, "customer_id": id, "state": state} for id in ids)
        return silver(spark, "customers", *rows)

    table = MergedTable(spark, str(tmp_path))
    loaded_at = datetime(2024, 1, 1)
    restated_at = datetime(2025, 1, 1)
    load_dim_customers(make_customers("north", range(1, 101)), table, loaded_at)
    traffic.reset()
    restated = restate_dim_customers(
        make_customers("NORTH", range(100)), table, restated_at
    )
    assert traffic.shuffled["email"] < 150
    assert restated.counters["last_key"] == 101
    columns = "customer_id", "dim_customer_key", "state", "create_date", "update_date"
    assert collect_rows(restated.read(), *columns) == multiset(
        (0, 101, "NORTH", restated_at, restated_at),
        *((id, id, "NORTH", loaded_at, restated_at) for id in range(1, 100)),
        (100, 100, "north", loaded_at, loaded_at),
    )


def test_upsert_on_string_keys_shuffles_only_matched_rows(spark, tmp_path, traffic):
    def make_batch(value, ids):
        return make_df(
            spark, "id string, value int", [(f"O{id:05}", value) for id in ids]
        )

    target = MergedTable(spark, str(tmp_path)).overwrite(
        make_batch(1, range(NUM_LINES))
    )
    batch = make_batch(2, [0, 900, *range(NUM_LINES, 2 * NUM_LINES)])
    merged = upsert(target, batch, ["id"], known_unique=True)
    assert traffic.shuffled["id"] < 10
    assert collect_rows(merged.read(), "value") == {
        (1,): NUM_LINES - 2,
        (2,): NUM_LINES + 2,
    }


@pytest.mark.parametrize("longest", [6, 1200])
def test_only_long_product_histories_require_multiple_shuffles(spark, traffic, longest):
    lengths = dict(enumerate([longest, *[6] * 100]))
    times = [
        datetime(2023, 1, 1, 23, 58) + timedelta(seconds=0.3 * n)
        for n in range(longest)
    ]
    changes = [
        {
            "record_id": revision,
            "product_id": id,
            "changed_at": times[n],
            "price": revision * (n // 3),
        }
        for id, length in lengths.items()
        for n in range(length)
        for revision in (0, 1)
    ]
    history = product_versions(silver(spark, "products", *changes))
    assert traffic.run(
        history.select("product_id", "price", "start_at", "end_at")
    ) == Counter(
        (id, n // 3, times[n], times[n + 3] if n + 3 < length else None)
        for id, length in lengths.items()
        for n in range(0, length, 3)
    )
    assert traffic.shuffled["price"] <= len(changes) + 3 * longest


def test_erasure_shuffles_only_requested_customers(spark, tmp_path, traffic):
    erasure_list = Table(spark, str(tmp_path)).overwrite(
        make_df(spark, "customer_id long", [(3,)])
    )
    customers = silver(
        spark, "customers", *({"customer_id": id} for id in [None, *range(500)])
    )
    result = traffic.run(
        blanked(customers, erasure_list).select("customer_id", isnull("email"))
    )
    assert result == multiset(*((id, id == 3) for id in [None, *range(500)]))
    assert traffic.shuffled["email"] < 10


def make_customers_and_products(spark):
    """Return the customer and product dimensions referenced by :func:`make_orders`."""
    customers = spark.range(50).selectExpr(
        "id customer_id", "id dim_customer_key", "'North' state"
    )
    products = spark.range(7).selectExpr(
        "id product_id", "'Tools' category", "date(null) end_at"
    )
    return customers, products


def test_audit_shuffles_amounts_only_for_failing_lines(spark, tmp_path, traffic):
    warehouse, (customers, products) = WarehouseTables(
        spark, str(tmp_path)
    ), make_customers_and_products(spark)
    orders = (
        warehouse.silver["orders"]
        .overwrite(silver(spark, "orders", *make_orders()))
        .read()
    )
    lines = orders.selectExpr(
        "*", "customer_id dim_customer_key", "product_id dim_product_key"
    )
    warehouse.dim_customers.overwrite(customers)
    warehouse.dim_products.overwrite(products)
    warehouse.fact_orders.overwrite(
        lines.filter("order_id > 1").union(lines.filter("order_id = 9"))
    )
    checks = traffic.run(
        audit_warehouse(spark, warehouse.path).checks.filter("failed > 0")
    )
    assert checks == multiset(("missing_line", 2, 20), ("repeated_line", 1, 10))
    assert traffic.shuffled["total_amount"] < 10
    assert traffic.shuffled["order_id"] < 2.1 * NUM_LINES


def test_recent_changes_do_not_shuffle_old_lines(spark, tmp_path, traffic):
    def make_customer_changes(name, changed_at, ids):
        values = {"first_name": name, "changed_at": changed_at}
        rows = (
            {"record_id": changed_at.month * 100 + id, "customer_id": id, **values}
            for id in ids
        )
        return spark.createDataFrame(
            feed("customers", *rows), ENTITY_SCHEMAS["customers"]
        )

    star = HistoryStar(spark, str(tmp_path))
    orders = silver(spark, "orders", *make_orders())
    products = silver(spark, "products", {"record_id": 1, "product_id": 1})
    star.load(
        orders, make_customer_changes("Ada", datetime(2023, 1, 1), range(50)), products
    )
    traffic.reset()
    late_changes = make_customer_changes("Bea", datetime(2023, 5, 1), [0])
    recent_changes = make_customer_changes("Cleo", datetime(2023, 9, 1), range(50))
    lines = star.load(
        orders.limit(0), late_changes.union(recent_changes), products
    ).fact_orders
    assert traffic.shuffled["quantity"] < NUM_LINES / 5
    assert collect_rows(lines, "dim_customer_key") == {
        (key,): NUM_LINES // 50 for key in range(2, 52)
    }


def test_upsert_staging_size_is_comparable_to_output_size(spark, monkeypatch, tmp_path):
    target = MergedTable(spark, str(tmp_path)).overwrite(spark.range(1))
    sizes = []
    original_write = DataFrameWriter.parquet

    def write_and_measure(writer, path, **kwargs):
        original_write(writer, path, **kwargs)
        files = Path(path.removeprefix("file:")).glob("*.parquet")
        sizes.append(sum(file.stat().st_size for file in files))

    monkeypatch.setattr(DataFrameWriter, "parquet", write_and_measure)
    upsert(target, spark.range(1, 100_000), ["id"], known_unique=True)
    assert 0 < sizes[0] < 2 * sizes[-1]


def test_unresolved_lines_are_tracked_without_reshuffling_batch(
    spark, tmp_path, traffic
):
    fact_table = MergedTable(spark, str(tmp_path), partition_by="year")
    unresolved = (
        {"record_id": -1, "order_id": id, "customer_id": 99} for id in (-1, 1)
    )
    facts.load_fact(
        silver(spark, "orders", *unresolved),
        *make_customers_and_products(spark),
        fact_table,
    )
    traffic.reset()
    facts.load_fact(
        silver(spark, "orders", *make_orders()),
        *make_customers_and_products(spark),
        fact_table,
    )
    assert traffic.shuffled["order_id"] < 1.1 * NUM_LINES
    assert collect_rows(
        facts.get_unresolved_lines_table(fact_table).read(), "order_id"
    ) == multiset((-1,))


def test_scd2_key_lookup_requires_no_sort(spark, traffic):
    customers, products = make_customers_and_products(spark)
    customers = customers.selectExpr(
        "*", "DATE '2023-01-01' effective_date", "date(null) end_date"
    )
    products = products.selectExpr(
        "*", "product_id dim_product_key", "DATE '2023-01-01' start_at"
    )
    keyed_lines = facts.with_history_keys(
        silver(spark, "orders", *make_orders()), customers, products
    )
    result = traffic.run(keyed_lines.select(*facts.FOREIGN_KEYS))
    assert result == multiset(*((n % 50, n % 7) for n in range(NUM_LINES)))
    assert traffic.steps["Sort"] == 0


def test_read_with_many_replaced_keys_avoids_full_table_shuffle(
    spark, tmp_path, traffic
):
    target, batch = (
        spark.range(n).select(xxhash64("id").alias("id")) for n in (150_000, 20_000)
    )
    merged = MergedTable(spark, str(tmp_path)).overwrite(target).replace(batch, batch)
    assert traffic.run(merged.read()) == collect_rows(target)
    assert traffic.shuffled["id"] < 65_000


def test_fact_key_lookup_uses_hash_join_and_no_window(spark, traffic):
    orders = silver(
        spark, "orders", *make_orders(), {"order_id": -1, "customer_id": 99}
    )
    lines = facts.build_fact_rows(
        orders, *make_customers_and_products(spark), facts.UNKNOWN_MEMBER
    )
    result = traffic.run(lines.select(*facts.FOREIGN_KEYS))
    assert result == multiset(
        (facts.UNKNOWN_MEMBER, 1), *((n % 50, n % 7) for n in range(NUM_LINES))
    )
    assert traffic.steps["Window"] == 0
    assert traffic.steps["ShuffledHashJoin"] == 1


def test_two_loads_shuffle_each_line_once(spark, tmp_path, traffic):
    fact_table = MergedTable(spark, str(tmp_path), partition_by="year")
    for order_ids in range(NUM_LINES), [
        *range(0, NUM_LINES, 100),
        *range(NUM_LINES, 2 * NUM_LINES),
    ]:
        facts.load_fact(
            silver(spark, "orders", *make_orders(order_ids)),
            *make_customers_and_products(spark),
            fact_table,
        )
    assert traffic.shuffled["order_id"] < 2.1 * NUM_LINES
    assert collect_rows(fact_table.read(), "order_id") == multiset(
        *zip(range(2 * NUM_LINES))
    )


def test_streamed_lines_are_shuffled_once_per_dimension(spark, tmp_path, traffic):
    write_landing_file(tmp_path / "orders", feed("orders", *make_orders()))
    stream = read_parquet_stream(
        spark, str(tmp_path / "orders"), ENTITY_SCHEMAS["orders"]
    )
    flat_table = MergedTable(spark, str(tmp_path / "flat"), partition_by="year")
    customers, products = make_customers_and_products(spark)
    products = products.withColumn("brand", lit("A"))
    result = maintain_flat_orders(stream, customers, products, flat_table).read()
    assert collect_rows(result, "state", "category") == {("North", "Tools"): NUM_LINES}
    assert traffic.shuffled["total_amount"] == 2 * NUM_LINES
    assert traffic.steps["SortMergeJoin"] == 0


def test_candidate_scoring_is_partition_local_and_independent_of_page_size(
    spark, monkeypatch, traffic
):
    purchases = (
        {"order_id": n, "customer_id": n // 4, "product_id": n % 37} for n in range(400)
    )
    lines = silver(spark, "orders", *purchases)

    def build_offers():
        return recommendations.recommend(
            lines, date(2024, 1, 1), offers=3, groups=4, passes=1
        )

    offers = build_offers()
    traffic.reset()
    result = traffic.run(offers)
    assert result.total() == 300
    assert "rangepartitioning(customer_id" in get_physical_plan(offers)
    assert traffic.shuffled["taste"] < 600
    monkeypatch.setattr(recommendations, "_PLACES_PER_PAGE", 2)
    assert collect_rows(build_offers()) == result


def test_sampling_shuffles_only_sampled_lines(spark, tmp_path, traffic):
    customers, products = make_customers_and_products(spark)
    lines = deduplicate_order_lines(silver(spark, "orders", *make_orders()))
    sample = write_sample(customers, lines, products, str(tmp_path), rate=0.2)
    num_sampled_lines = sample.customers.count() * NUM_LINES // 50
    assert 0 < num_sampled_lines == sample.lines.count() < NUM_LINES / 2
    assert traffic.shuffled["total_amount"] == num_sampled_lines


def test_line_lineage_sorts_records_only_once(spark, traffic):
    dimensions = (
        df.selectExpr("*", "5L record_id", "null landed_at")
        for df in make_customers_and_products(spark)
    )
    lineage = build_line_lineage(
        silver(spark, "orders", *make_orders(), *make_orders()), *dimensions
    )
    result = traffic.run(
        lineage.select("source_records", "customer_record", "product_record")
    )
    assert result == {(1, 5, 5): NUM_LINES}
    assert traffic.steps["Sort"] == 1


def test_lines_with_skewed_or_missing_customers_are_balanced_across_partitions(
    spark, monkeypatch
):
    monkeypatch.setattr(joins, "_ROWS_PER_TASK", NUM_LINES // 10)
    customer_ids = [(7, None, 99, n % 50)[n % 4] for n in range(NUM_LINES)]
    orders = (
        row | {"customer_id": customer_id}
        for row, customer_id in zip(make_orders(), customer_ids, strict=True)
    )
    lines = facts.build_fact_rows(
        silver(spark, "orders", *orders), *make_customers_and_products(spark), -1
    )
    expected_keys = [
        -1 if customer_id in (None, 99) else customer_id for customer_id in customer_ids
    ]
    assert collect_rows(lines, "order_id", "dim_customer_key") == multiset(
        *enumerate(expected_keys)
    )
    partition_counts = collect_rows(lines.select(spark_partition_id()))
    assert max(partition_counts.values()) < NUM_LINES / 5
    assert len(partition_counts) == 10


@pytest.mark.parametrize("kind", ["bigint", "int"])
def test_balanced_lookup_join_matches_left_join_on_skewed_keys(
    spark, monkeypatch, kind
):
    monkeypatch.setattr(joins, "_ROWS_PER_TASK", 100)
    df = make_df(
        spark, "line int, id bigint", [(n, (1, 2, None, n)[n % 4]) for n in range(400)]
    )
    dimension = make_df(
        spark, f"id {kind}, name string", [(1, "a"), (1, "b"), (None, "c"), (3, "d")]
    )
    result = joins.balanced_lookup_join(
        df, dimension, "id", df.filter("line < 200"), ["line"]
    )
    assert result.columns == ["line", "id", "name"]
    assert collect_rows(result) == collect_rows(
        df.join(dimension, "id", "left"), *result.columns
    )


def test_late_dimension_repair_report_does_not_shuffle_unaffected_lines(
    spark, tmp_path, monkeypatch, traffic
):
    monkeypatch.setattr("starworks.sources.merged._FEW_KEYS_BYTES", 0)
    early, late = ({"landed_at": datetime(year, 6, 1)} for year in (2023, 2024))
    arrivals = enumerate([late, *[early] * 49])
    feeds = {
        "orders": [row | early for row in make_orders()],
        "customers": [
            {"record_id": n, "customer_id": n, **arrival} for n, arrival in arrivals
        ],
        "products": [{"record_id": n, "product_id": n, **early} for n in range(7)],
    }
    for entity, rows in feeds.items():
        write_landing_file(tmp_path / f"raw_{entity}.parquet", feed(entity, *rows))
    report = fact_late_dimension_repair(spark, str(tmp_path))
    traffic.reset()
    result = traffic.run(report.select("customer_id", "dim_customer_key", "repaired"))
    assert result == {(0, 50, 1): NUM_LINES // 50}
    assert traffic.shuffled["order_id"] < NUM_LINES / 5


def test_unknown_products_do_not_cause_extra_line_shuffle(spark, traffic):
    customers, products = make_customers_and_products(spark)
    orders = silver(spark, "orders", *make_orders())
    lines = facts.build_fact_rows(orders, customers, products.filter("product_id > 1"))
    result = traffic.run(lines.select(*facts.FOREIGN_KEYS, "total_amount"))
    assert result == multiset(
        *((n % 50, n % 7 if n % 7 > 1 else None, 10) for n in range(NUM_LINES))
    )
    assert traffic.shuffled["total_amount"] == NUM_LINES


def test_customer_upsert_shuffles_only_customers_in_batch(spark, tmp_path, traffic):
    def make_customers(state, record_offset, ids):
        rows = (
            {"record_id": record_offset + id, "customer_id": id, "state": state}
            for id in ids
        )
        return silver(spark, "customers", *rows)

    table = MergedTable(spark, str(tmp_path))
    loaded_at = datetime(2024, 1, 1)
    load_dim_customers(make_customers("North", 0, range(NUM_LINES)), table, loaded_at)
    traffic.reset()
    merged = load_dim_customers(
        make_customers("South", NUM_LINES, [3, NUM_LINES]), table, loaded_at
    )
    assert traffic.shuffled["email"] < 20
    assert collect_rows(merged.read(), "state") == {
        ("North",): NUM_LINES - 1,
        ("South",): 2,
    }


@pytest.mark.parametrize("count", [NUM_LINES // 4, NUM_LINES])
def test_duplicate_detection_partitions_scale_with_line_count(
    spark, monkeypatch, count
):
    monkeypatch.setattr(joins, "_ROWS_PER_TASK", 100)
    orders = silver(
        spark, "orders", *make_orders(range(count - 10)), *make_orders(range(10))
    )
    lines = deduplicate_order_lines(orders).select("record_id")
    metrics = ShuffleMetrics()
    assert metrics.run(lines) == multiset(*zip(range(count - 10)))
    assert "count" not in metrics.shuffled
    assert re.search(
        rf"hashpartitioning\(_print#\w+, {count // 100}\)", get_physical_plan(lines)
    )

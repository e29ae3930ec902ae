"""Check physical plans for scalability problems that small inputs would not reveal."""

import re

from pyspark.sql import Window
from pyspark.sql.functions import expr, rank

from starworks.operators.merge import find_stored_matches
from starworks.sources.scratch import staged
from starworks.sources.tables import Table
from tests.helpers import get_physical_plan
from tests.queries.cases import QUERIES, parametrize_queries

ROW_BY_ROW_PATTERN = re.compile(
    "CartesianProduct|BroadcastNestedLoopJoin|BatchEvalPython"
)
SINGLE_PARTITION_SORT_PATTERN = re.compile(r"\bSort .*\n.*Exchange SinglePartition")


@parametrize_queries(QUERIES, ["sample_dir"])
def test_plan_has_no_cross_join_row_wise_udf_or_single_partition_sort(plan):
    assert not ROW_BY_ROW_PATTERN.search(plan)
    assert not SINGLE_PARTITION_SORT_PATTERN.search(plan)


def test_patterns_detect_inefficient_plans(spark):
    df = spark.range(9)
    assert ROW_BY_ROW_PATTERN.search(
        get_physical_plan(df.join(df.toDF("other"), expr("id < other")))
    )
    assert SINGLE_PARTITION_SORT_PATTERN.search(
        get_physical_plan(df.select(rank().over(Window.orderBy("id"))))
    )


def test_small_batch_is_matched_without_shuffling_target_table(spark, tmp_path):
    target_df = Table(spark, str(tmp_path)).overwrite(spark.range(10_000)).read()
    with staged(spark.range(40, 43)) as batch_df:
        plan = get_physical_plan(find_stored_matches(target_df, batch_df, ["id"], []))
    assert "GreaterThanOrEqual(id,40), LessThanOrEqual(id,42)" in plan
    assert "Exchange hashpartitioning" not in plan

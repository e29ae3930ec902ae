"""Named row-level data quality rules. Each is a SQL predicate or Column; null counts as failed."""

from collections.abc import Mapping
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql.functions import (
    array,
    coalesce,
    concat_ws,
    count,
    count_if,
    expr,
    inline,
    lit,
    struct,
    when,
)

from starworks.functions.amounts import ratio

Rules = Mapping[str, Column | str]


def _evaluate_rules(rules: Rules) -> dict[str, Column]:
    return {
        name: coalesce(expr(rule) if isinstance(rule, str) else rule, lit(False))
        for name, rule in rules.items()
    }


def passes_all(rules: Rules) -> Column:
    """Return whether a row passes every rule. The result is never null."""
    return reduce(and_, _evaluate_rules(rules).values(), lit(True))


def failed_rules(rules: Rules) -> Column:
    """Return the comma-separated names of a row's failed rules, in rule order."""
    return concat_ws(
        ",", *(when(~passed, name) for name, passed in _evaluate_rules(rules).items())
    )


def expect_all_or_drop(df: DataFrame, rules: Rules) -> tuple[DataFrame, Observation]:
    """Drop rows that fail any rule, and count violations per rule in the same pass.

    The counts are available from ``Observation.get`` once the returned DataFrame has been written.
    """
    observation = Observation()
    counts = [
        count_if(~passed).alias(name) for name, passed in _evaluate_rules(rules).items()
    ]
    return df.observe(observation, *counts).filter(passes_all(rules)), observation


def compute_rule_metrics(df: DataFrame, rules: Rules) -> DataFrame:
    """Count passing and failing rows per rule and for all rules combined ('all'), in one scan."""
    checks = [*_evaluate_rules(rules).items(), ("all", passes_all(rules))]
    metrics = [
        struct(
            lit(name).alias("rule_name"),
            count_if(passed).alias("passed"),
            count_if(~passed).alias("failed"),
            ratio(count_if(~passed), count("*")).alias("failed_share"),
        )
        for name, passed in checks
    ]
    return df.agg(array(*metrics).alias("results")).select(inline("results"))

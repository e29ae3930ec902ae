"""Tests for rules registered as SQL functions."""

import pytest

from starworks.functions.rules import (
    UPPER_CASE_RULE,
    register_discount,
    register_text_rule,
)
from tests.helpers import multiset, make_df, collect_rows, silver, unique_name


def test_sql_discount_matches_silver_column(spark):
    register_discount(spark)
    prices = [19.99, 0.0, -5.0]
    products_df = silver(
        spark, "products", *({"price": price} for price in [*prices, None])
    )
    result_df = products_df.selectExpr("discounted_price", "discount(price)")
    assert collect_rows(result_df) == multiset(
        (None, None), *((price * 0.9, price * 0.9) for price in prices)
    )


@pytest.mark.parametrize("rule", [UPPER_CASE_RULE, str.upper], ids=["sql", "python"])
def test_text_rule_applies_full_unicode_case_mapping_and_propagates_nulls(spark, rule):
    cases = {
        "Weiß": "WEISS",
        "ﬁn": "FIN",
        "iı": "II",
        " é中 ": " É中 ",
        "": "",
        None: None,
    }
    name = unique_name()
    register_text_rule(spark, name, rule)
    brands_df = make_df(spark, "brand string", [(brand,) for brand in cases])
    assert dict(brands_df.selectExpr("brand", f"{name}(brand)").collect()) == cases

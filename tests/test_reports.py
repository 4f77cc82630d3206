"""Tests for reports with no plain SQL equivalent: approximations and identity resolution."""

import re
from collections import Counter, defaultdict
from itertools import pairwise

import pytest

from tallyhouse.queries.plain_sql import load_sql
from tallyhouse.queries.reports import (
    approx_order_value_quantiles,
    approx_unique_customers,
    customer_identity_groups,
)
from tests.brute_force import find_connected_components
from tests.compare import assert_rows, run_sql


@pytest.fixture(params=["large_sample_feeds", "hostile_feeds", "empty_feeds"])
def feeds(request):
    return request.getfixturevalue(request.param)


def get_dated_sales(source):
    return [sale for sale in run_sql(load_sql("sales"), source) if sale["order_date"]]


def test_approx_unique_customers_are_within_three_percent(spark, feeds):
    customer_ids_by_period = defaultdict(list)
    for sale in get_dated_sales(feeds):
        day = sale["order_date"]
        month = sale["month_start"]
        for period in (
            ("day", day),
            ("month", month),
            ("year", month.replace(month=1)),
        ):
            customer_ids_by_period[period].append(sale["customer_id"])

    estimates = approx_unique_customers(spark, feeds).collect()

    assert len(estimates) == len(customer_ids_by_period)
    for row in estimates:
        ids = customer_ids_by_period[row.grain, row.period_start]
        assert row.orders_count == len(ids)
        assert row.unique_customers == pytest.approx(len(set(ids) - {None}), rel=0.03)


def test_approx_quantiles_are_observed_prices_within_rank_tolerance(spark, feeds):
    prices_by_month = defaultdict(list)
    for sale in get_dated_sales(feeds):
        if sale["total_price"] is not None:
            prices_by_month[sale["month_start"]].append(sale["total_price"])
            prices_by_month[None].append(sale["total_price"])

    estimates = approx_order_value_quantiles(spark, feeds).collect()

    assert len(estimates) == len(prices_by_month)
    for row in estimates:
        values = sorted(prices_by_month[row.month_start])
        count = len(values)
        assert (row.orders_count, row.min_value, row.max_value) == (
            count,
            values[0],
            values[-1],
        )
        for quantile, estimate in ((0.5, row.p50), (0.9, row.p90), (0.99, row.p99)):
            ranks = [
                rank for rank, value in enumerate(values, start=1) if value == estimate
            ]
            assert (
                min(abs(rank - quantile * count) for rank in ranks) <= 0.001 * count + 1
            )


def test_identity_groups_link_shared_contacts_transitively(spark, feeds):
    accounts = [
        *run_sql(load_sql("stg_customers"), feeds),
        *run_sql(load_sql("stg_pay_customers"), feeds),
    ]
    ids_by_contact = defaultdict(list)
    for account in accounts:
        email = (account["email"] or "").strip(" ")
        phone = re.sub("[^0-9]", "", account.get("phone") or "")
        ids_by_contact["email", email].append(account["customer_id"])
        ids_by_contact["phone", phone].append(account["customer_id"])
    edges = [
        edge
        for (_, contact), ids in ids_by_contact.items()
        if contact
        for edge in pairwise(ids)
    ]
    groups = {account["customer_id"]: account["customer_id"] for account in accounts}
    groups |= find_connected_components(edges)
    group_sizes = Counter(groups.values())

    expected = [
        (customer_id, group_id, group_sizes[group_id])
        for customer_id, group_id in groups.items()
    ]
    assert_rows(customer_identity_groups(spark, feeds), expected)

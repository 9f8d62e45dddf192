"""Check that address history is the same for a customer with few orders and for a hot key with many."""

from datetime import datetime
from unittest import mock

import pytest

from martwright.operators import timelines
from martwright.plans.customers import PERSON_KEY, build_address_history
from tests import made_up
from tests.comparison import assert_rows

pytestmark = pytest.mark.usefixtures("as_if_large")

DAYS = [datetime(2018, month, day) for month in (1, 6, 9) for day in (1, 2)]


def build_history(spark, orders, customers):
    orders = [
        ("o", customer_id, "created", timestamp and str(timestamp))
        for customer_id, timestamp in orders
    ]
    source_dfs = made_up.table(spark, "shop_orders", orders), made_up.table(
        spark, "shop_customers", customers
    )
    return build_address_history(*source_dfs)


def test_handles_ties_reverts_nulls_and_duplicates_and_splits_only_hot_keys(spark):
    customers = [(f"c{n}", f"p{n}", None, "tarvel", "AA") for n in range(400)]
    orders = [(f"c{n}", DAYS[0]) for n in range(400)]
    expected = [(f"p{n}", 1, "AA", "tarvel", DAYS[0], None) for n in range(400)]
    for person_id, num_copies in (("rare", 2), ("hot", 30)):
        home_id, away_id, invalid_id = (
            f"{person_id} {name}" for name in ("home", "away", "unusable")
        )
        customers += [
            (home_id, person_id, None, "tarvel", "AA"),
            (away_id, person_id, None, "", "BB"),
        ] * 2
        customers += [
            (invalid_id, person_id, None, None, "A"),
            (invalid_id, person_id, None, "a", None),
        ]
        customers += [
            (invalid_id, None, None, "a", "A"),
            (None, person_id, None, "a", "A"),
        ]
        ties = [(away_id, DAYS[0]), (away_id, DAYS[1])]
        ignored = [
            (invalid_id, DAYS[0]),
            (None, DAYS[0]),
            (away_id, None),
            (away_id, "2018-02-30 00:00:00"),
        ]
        orders += [
            *ties,
            *zip((home_id, home_id, home_id, away_id, away_id, home_id), DAYS),
            *ignored,
        ] * num_copies
        expected += [
            (person_id, 1, "AA", "tarvel", DAYS[0], DAYS[3]),
            (person_id, 2, "BB", "", DAYS[3], DAYS[5]),
            (person_id, 3, "AA", "tarvel", DAYS[5], None),
        ]
    with mock.patch.object(
        timelines, "_periods_by_slot", wraps=timelines._periods_by_slot
    ) as periods_by_slot_spy:
        assert_rows(build_history(spark, orders, customers), expected)
    assert_rows(
        periods_by_slot_spy.call_args.args[0].select(PERSON_KEY).distinct(), [("hot",)]
    )


def test_history_is_empty_without_orders(spark):
    assert_rows(build_history(spark, [], [("c", "p", None, "tarvel", "AA")]), [])

"""Deliveries are checked before they are appended; a faulty one is refused whole."""

from __future__ import annotations

from martkit.plans import feed, sales
from martkit.plans.deliveries import append_deliveries

from .conftest import sf_dir
from .helpers import make_source
from .test_feed import BASE, change

# Made-up deliveries: 2 has a State that is too long, 3 a date that can't be read, 4 no new line.
DELIVERIES = [
    change(1, 1, "insert", 10, "Dee Park", "Vise", city="Denver"), change(1, 1, "insert", 10,
                                                                          "Dee Park", "Vise",
                                                                          city="Denver"),
    change(2, 2, "insert", 11, "Ana Ray", "Anvil"), change(3, 2, "insert", 12, state="x" * 61),
    change(4, 3, "insert", 13, order_date="2020-13-45"), change(5, 4, "delete", 1),
    change(6, 5, "insert", 14, "Dee Park", "Lathe", city=""), change(7, 5, "insert", 15, "Dee Park",
                                                                     "Lathe", city="Denver")]


def test_faulty_deliveries_are_refused_whole(spark):
    src = make_source(spark, sf_dir("sf0.001"), BASE, DELIVERIES)
    want = [(1, 1, 0, True, 1, 3), (2, 2, 1, False, 0, 0), (3, 1, 1, False, 0, 0),
            (4, 0, 0, True, 0, 0), (5, 1, 0, True, 1, 1)]
    for _ in range(2):
        got = append_deliveries(spark, src, feed.feed(spark, src))
        assert sorted(map(tuple, got.collect())) == want
        n = sales.main_part(spark, src).count()
        assert spark.table(f"{sales.NAMESPACE}.orders").count() == n + 2

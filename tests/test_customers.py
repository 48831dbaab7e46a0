"""Products bought together: large baskets in blocks, and orders that do not count."""

from __future__ import annotations

from itertools import combinations

from martwright.plans import customers


def test_baskets_larger_than_a_block_give_each_pair_once(spark):
    baskets = {1: range(40), 2: range(0, 40, 3), 3: [5], 4: [5, 6]}
    rows = [(user, product) for user, products in baskets.items() for product in products] * 2 + [(None, 1), (1, None)]
    expected = {}
    for products in baskets.values():
        for pair in combinations(sorted(products), 2):
            expected[pair] = expected.get(pair, 0) + 1
    buyers = {p: sum(p in b for b in baskets.values()) for p in range(40)}
    orders = spark.createDataFrame(rows, "user_id long, product_id long")
    got = customers.products_bought_together(orders, block=6).collect()
    assert len(got) == len(expected)
    assert {tuple(r) for r in got} == {(a, b, n, buyers[a], buyers[b]) for (a, b), n in expected.items()}

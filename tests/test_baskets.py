"""Products bought together against a count of every possible set, on made-up purchases."""

from __future__ import annotations

import random
from collections import Counter
from itertools import combinations
from math import ceil, prod

import pytest

from marketlens.plans.baskets import products_bought_together
from shop import customer, item, order, shop


def _expected(bought: dict[str, set], least: int) -> dict[tuple, tuple]:
    times = Counter(s for b in bought.values() for k in range(1, len(b) + 1) for s in combinations(sorted(b), k))
    people = len(bought)
    return {s: (n, n / people, n / people / prod(times[p,] / people for p in s))
            for s, n in times.items() if len(s) > 1 and n >= least}


@pytest.mark.parametrize("min_share", [0.0001, 0.1])
def test_sets_of_any_size_with_support_and_lift(spark, min_share):
    chance = random.Random(6)
    orders, items, people, bought = [], [], [], {}
    for n in range(70):
        person = f"u{n % 45}"
        people.append(customer(f"c{n}", person, "N"))
        orders.append(order(f"o{n}", f"c{n}", "canceled" if n % 11 == 5 else "delivered", "2017-05-01"))
        for product in chance.choices("abcdefghij", weights=range(10, 0, -1), k=chance.randrange(1, 7)):
            items += [item(f"o{n}", product, "s", 1)] * chance.choice((1, 1, 2))
            if n % 11 != 5:
                bought.setdefault(person, set()).add(product)
        items.append(item(f"o{n}", None, "s", 1))
    got = products_bought_together(shop(spark, orders=orders, items=items, customers=people), min_share=min_share).collect()
    expected = _expected(bought, max(2, ceil(len(bought) * min_share)))
    assert {tuple(r.products): r.people for r in got} == {s: v[0] for s, v in expected.items()} and max(map(len, expected)) > 2
    for r in got:
        assert (r.support, r.lift) == pytest.approx(expected[tuple(r.products)][1:])


def test_one_person_with_thousands_of_products(spark):
    products = [f"p{n}" for n in range(3000)]
    people = [customer("all", "all", "N"), *(customer(p, p, "N") for p in products)]
    orders = [order(p, p, "delivered", "2017-05-01") for p in ["all", *products]]
    items = [item("all", p, "s", 1) for p in products] + [item(p, p, "s", 1) for p in products]
    items.append(item("p7", "p2000", "s", 1))
    got = products_bought_together(shop(spark, orders=orders, items=items, customers=people)).collect()
    assert [(r.products, r.people) for r in got] == [(["p2000", "p7"], 2)]


def test_no_purchases(spark):
    assert products_bought_together(shop(spark)).count() == 0

"""Orders drawing on common stock, against an exhaustive cut over sets of orders."""

from __future__ import annotations

import random
from itertools import combinations

import pytest

from conftest import rows
from supplyplan.plans.joint import joint_order_shortfall, most_drawn


def least_missing(needs, stock, links):
    """By the max-flow min-cut law: the worst set of orders, less all stock it can reach."""
    worst = 0
    for size in range(1, len(needs) + 1):
        for chosen in combinations(needs, size):
            reached = {s for o, s in links if o in chosen}
            worst = max(worst, sum(needs[o] for o in chosen) - sum(stock[s] for s in reached))
    return worst


def random_case(draw):
    needs = {f"o{i}": draw.randint(1, 60) for i in range(draw.randint(1, 7))}
    stock = {f"s{i}": draw.randint(1, 50) for i in range(draw.randint(1, 6))}
    links = [(o, s) for o in needs for s in stock if draw.random() < 0.45]
    return needs, stock, links


def test_most_drawn_equals_the_smallest_cut():
    draw = random.Random(2)
    for _ in range(400):
        needs, stock, links = random_case(draw)
        assert sum(needs.values()) - most_drawn(needs, stock, links) == least_missing(needs, stock, links)


@pytest.mark.parametrize("task_links", [20_000, 0])
def test_shared_stock_serves_one_order(spark, task_links):
    draw = random.Random(9)
    cases = {(1, "Rifle"): ({"o1": 50, "o2": 50}, {"A": 30, "B": 30, "C": 30},
                            [("o1", "A"), ("o1", "B"), ("o2", "B"), ("o2", "C")])}
    for i in range(25):
        cases[i % 3 + 2, f"Item {i}"] = random_case(draw)
    lines, links, stock, want = [], set(), [], set()
    for (tenant, item), (needs, held, own_links) in cases.items():
        # Links belong to orders, so every case has orders and sites of its own.
        def own(name, item=item):
            return f"{item}/{name}"
        alone = {o: max(0, n - sum(held[s] for q, s in own_links if q == o)) for o, n in needs.items()}
        lines += [(tenant, own(o), item, n, alone[o]) for o, n in needs.items()]
        links |= {(tenant, own(o), own(s)) for o, s in own_links}
        stock += [(tenant, own(s), item, n) for s, n in held.items()]
        required, missing = sum(needs.values()), least_missing(needs, held, own_links)
        want.add((tenant, item, len(needs), required, required - missing, missing, sum(alone.values())))
    lines.append((1, "Rifle/o1", "Free", 0, 0))
    found = joint_order_shortfall(
        spark.createDataFrame(lines, "tenant_id long, order_name string, item string, required long, missing long"),
        spark.createDataFrame(sorted(links), "tenant_id long, order_name string, site_name string"),
        spark.createDataFrame(stock, "tenant_id long, site_name string, item string, amount long"), task_links)
    assert rows(found) == want
    assert (1, "Rifle", 2, 100, 90, 10, 0) in want

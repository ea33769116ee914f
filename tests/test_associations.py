"""Association rules against counting every set of every small made-up basket, limits met exactly included."""

import random
from collections import Counter
from fractions import Fraction
from itertools import combinations

from tallybook.plans.associations import product_association_rules
from tests.frames import D, frame


def _lines(spark, baskets):
    rows = [(order, product) for order, basket in enumerate(baskets) for product in basket]
    return frame(spark, "order_items", [(k, order, product, 1, D(1), None) for k, (order, product) in enumerate(rows)])


def _counted(baskets, support, confidence):
    baskets = [b for b in ({p for p in basket if p is not None} for basket in baskets) if b]
    held = Counter(s for b in baskets for size in range(1, len(b) + 1) for s in combinations(sorted(b), size))
    rules = {}
    for items, n in held.items():
        for consequent in items if len(items) > 1 else ():
            rest = tuple(p for p in items if p != consequent)
            if n >= support * len(baskets) and Fraction(n, held[rest]) >= confidence:
                rules[rest, consequent] = (n, n / len(baskets), n / held[rest], n * len(baskets) / held[rest] / held[consequent,])
    return rules


def test_rules_equal_counting_every_set(spark):
    made = random.Random(3)
    baskets = [[made.choice([*range(8), None]) for _ in range(made.randrange(1, 7))] for _ in range(100)]
    for support, confidence in (("0.07", "0.3"), ("0.29", "0.5"), ("0.01", "0")):
        wanted = _counted(baskets, Fraction(support), Fraction(confidence))
        rows = product_association_rules(_lines(spark, baskets), float(support), float(confidence)).collect()
        found = {(tuple(r["antecedent"]), r["consequent"]): tuple(r)[2:] for r in rows}
        assert len(rows) == len(found) and found.keys() == wanted.keys()
        assert all(abs(a - b) < 1e-9 for rule in wanted for a, b in zip(found[rule], wanted[rule], strict=True))
    assert wanted


def test_nothing_to_learn_from(spark):
    assert product_association_rules(_lines(spark, [])).count() == 0
    assert product_association_rules(_lines(spark, [[1], [2], [None]])).count() == 0


def test_one_order_of_very_many_products(spark):
    baskets = [range(100, 3100), *[[1, 2]] * 250]
    rows = product_association_rules(_lines(spark, baskets)).collect()
    assert {(tuple(r["antecedent"]), r["consequent"], r["n_orders"]) for r in rows} == {((1,), 2, 250), ((2,), 1, 250)}

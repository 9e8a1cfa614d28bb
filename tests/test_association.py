"""Association rules and suggestions against a count of all sets of products."""

import itertools
import re
from collections import Counter
from fractions import Fraction

import pytest

from tabular_insights.config import read_table
from tabular_insights.operators.association import association_rules, basket_sets, product_sets, suggest_products
from tabular_insights.plans.basket_queries import basket_offers


def expected_rules(baskets, support, confidence):
    """All rules by growing frequent sets one product at a time."""
    total, counts = len(baskets), {}
    level = {(): None}
    products = Counter(p for b in baskets for p in b)
    products = sorted(p for p, n in products.items() if Fraction(n, total) >= support)
    while level:
        wider = {(*items, p) for items in level for p in products if not items or p > items[-1]}
        kept = [b & set(products) for b in baskets]
        level = Counter(c for b in kept for c in itertools.combinations(sorted(b), len(next(iter(wider), ()))) if c in wider) if wider else {}
        level = {items: n for items, n in level.items() if Fraction(n, total) >= support}
        counts |= level
    rules = {}
    for items, n in counts.items():
        for p in items if len(items) > 1 else ():
            rest = tuple(x for x in items if x != p)
            if Fraction(n, counts[rest]) >= confidence:
                rules[rest, p] = (n, n / total, n / counts[rest], n / counts[rest] / (counts[p,] / total))
    return rules


def check(baskets, support=Fraction(1, 100), confidence=Fraction(3, 10)):
    sets = {r.line_id: set(r.products) for r in baskets.collect()}
    expected = expected_rules(list(sets.values()), support, confidence)
    rules = association_rules(baskets, float(support), float(confidence))
    rows = rules.collect()
    found = {(tuple(r.antecedent), r.consequent): tuple(r)[2:] for r in rows}
    assert len(rows) == len(found) and found.keys() == expected.keys()
    assert all(found[k] == pytest.approx(expected[k], rel=1e-12) for k in found)
    offers = suggest_products(baskets, rules).collect()
    assert len(offers) == len(sets)
    for r in offers:
        own = sets[r.line_id]
        fitting = [(-v[2], c) for (a, c), v in found.items() if own.issuperset(a) and c not in own]
        assert (r.confidence and -r.confidence, r.suggestion) == min(fitting, default=(None, None))
    return found


def test_stored_baskets(spark, data_dir):
    assert check(basket_sets(read_table(spark, f"{data_dir}/sf0.001", "basket_lines")))


def test_rules_at_the_bounds(spark):
    """700 baskets: 7 are exactly one in a hundred, and 7 of 23 are just above three in ten."""
    lines = ['a,b,"",a'] * 7 + ["a"] * 16 + ["c,d"] * 6 + ["c"] + ["e,f,g,h"] * 9 + ["e,f,g"] * 21 + [""] * 640
    rows = [(i, "s", None, None, line) for i, line in enumerate(lines)]
    table = spark.createDataFrame(rows + rows[:3], "line_id bigint, store_code string, bought_at timestamp, received_at timestamp, line string")
    found = check(basket_sets(table))
    assert (("a",), "b") in found and (("c",), "d") not in found and (("e", "f", "g"), "h") in found
    assert association_rules(basket_sets(table.limit(0))).isEmpty()
    assert suggest_products(basket_sets(table), association_rules(basket_sets(table), 0.99)).where("suggestion is null").count() == 700


def test_rules_are_read_without_a_join(spark, capsys):
    """Frequent sets are few and at hand when rules are made of them, so nothing is shuffled again."""
    table = spark.createDataFrame([(1, ["a", "b", "c"]), (2, ["a", "b"]), (3, []), (4, None)], "line_id bigint, products array<string>")
    rules = association_rules(table, 0.5, 0.6)
    assert sorted(map(tuple, rules.collect())) == [(["a"], "b", 2, 0.5, 1.0, 2.0), (["b"], "a", 2, 0.5, 1.0, 2.0)]
    capsys.readouterr()
    rules.explain()
    assert "Exchange" not in capsys.readouterr().out


def test_suggestions_shuffle_no_baskets(spark, capsys):
    """Only line ids and rule numbers cross the network, however many products a basket holds."""
    rows = [(i, [*"ab"[: 1 + i % 3], *map(str, range(i, i + 200))]) for i in range(60)]
    baskets = spark.createDataFrame([*rows, *rows[:5], (60, []), (61, None)], "line_id bigint, products array<string>")
    rules = spark.createDataFrame([(["a"], "b", 0.5), (["a", "b"], "c", 0.4), (["b"], "a", 0.9)], "antecedent array<string>, consequent string, confidence double")
    offers = suggest_products(baskets, rules)
    expected = {i: ("b", 0.5) if i % 3 == 0 else ("c", 0.4) for i in range(60)} | {60: (None, None), 61: (None, None)}
    assert sorted(map(tuple, offers.collect())) == [(i, *offer) for i, offer in sorted(expected.items())]
    capsys.readouterr()
    offers.explain("formatted")
    shuffled = re.findall(r"\) Exchange\nInput \[\d+\]: \[(.*)\]", capsys.readouterr().out)
    assert shuffled and not any("products" in columns for columns in shuffled)


def test_offers_read_the_lines_once(spark, tmp_path):
    """One pass over the lines serves rules and offers, also with copies, blank and missing lines and ids."""
    texts = ["a,b"] * 6 + ["a", "a,a", "b,x", "x,,a", "", None]
    rows = [(i, "s", None, None, text) for i, text in enumerate(texts)] + [(None, "s", None, None, "b")] * 2
    table = spark.createDataFrame(rows + rows[4:9], "line_id bigint, store_code string, bought_at timestamp, received_at timestamp, line string")
    table.write.parquet(f"{tmp_path}/basket_lines.parquet")
    offers = basket_offers(spark, str(tmp_path))
    assert not offers.inputFiles()
    found = {r.line_id: r.suggestion for r in offers.collect()}
    assert offers.count() == len(found) == 13
    assert [found[i] for i in (6, 7, 10, 11, None)] == ["b", "b", None, None, "a"]
    lines = read_table(spark, str(tmp_path), "basket_lines")
    apart = suggest_products(product_sets(lines), association_rules(basket_sets(lines)))
    assert {tuple(r) for r in offers.collect()} == {tuple(r) for r in apart.collect()}

"""Mistyped streets against a comparison of all pairs. All streets are made up for the test."""

import random
from collections import Counter

from conveyance.operators import street_typos


def slip_apart(a, b):
    if len(a) > len(b):
        a, b = b, a
    if a == b or len(b) - len(a) > 1:
        return False
    if len(a) < len(b):
        return any(b[:k] + b[k + 1:] == a and not b[k].isdigit() for k in range(len(b)))
    differ = [k for k in range(len(a)) if a[k] != b[k]]
    letters = not any(x[k].isdigit() for x in (a, b) for k in differ)
    swapped = len(differ) == 2 and differ[1] == differ[0] + 1 and a[differ[0]] == b[differ[1]] and a[differ[1]] == b[differ[0]]
    return letters and (len(differ) == 1 or swapped)


def test_equals_all_pairs(spark):
    rng = random.Random(3)
    streets = ["1 ROW", "2 ROW", "A1 ROW", "1A ROW", "ROW", "RWO", "ROOW", "É", "", "12", "21"]
    streets += ["".join(rng.choices("AB1 ", k=rng.randint(1, 5))) for _ in range(80)]
    lines = [(rng.choice(["P", "Q"]), s) for s in streets for _ in range(rng.randint(1, 6))] + [(None, "ROW"), ("P", None)]
    counts = Counter(x for x in lines if None not in x)
    expected = set()
    for (place, street), n in counts.items():
        near = [(-m, other) for (p, other), m in counts.items() if p == place and m > n and slip_apart(street, other)]
        if near:
            expected.add((place, street, n, min(near)[1], -min(near)[0]))
    found = street_typos.correct_streets(spark.createDataFrame(lines, "postcode string, street string")).collect()
    assert len(found) == len(expected) and {tuple(r) for r in found} == expected

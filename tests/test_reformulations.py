"""The next search of a visitor, found slot by slot, against a plain loop over all of a visitor's searches."""

from __future__ import annotations

import random
from collections import Counter

from shelfmap.operators.requests import reformulations


def expected(searches, clicked, gap):
    times, misses = Counter(), Counter()
    for visitor in {v for _, v, _, _ in searches}:
        own = sorted((ts, request, word) for request, v, ts, word in searches if v == visitor)
        for (ts, request, word), after in zip(own, [*own[1:], None]):
            if request not in clicked:
                misses[word] += 1
                if after and after[1] in clicked and after[0] - ts <= gap and after[2] != word:
                    times[word, after[2]] += 1
    return {pair: (n, n / misses[pair[0]]) for pair, n in times.items()}


def test_next_search_across_slots(spark):
    draw = random.Random(3)
    # Made-up searches, many at the same time or just at the edge of a slot.
    searches = [(k, draw.choice("xxy"), draw.choice([draw.randrange(3000), 100 * draw.randrange(30)]), draw.choice("abc")) for k in range(400)]
    clicked = {k for k in range(400) if draw.random() < 0.5}
    requests = spark.createDataFrame(searches, "request_id long, visitor_id string, ts long, key_word string")
    actions = spark.createDataFrame([(k, "click") for k in sorted(clicked)], "request_id long, action string")
    got = {(r["from_query"], r["to_query"]): (r["times"], r["share"]) for r in reformulations(requests, actions, gap_ms=100).collect()}
    assert got == expected(searches, clicked, 100)

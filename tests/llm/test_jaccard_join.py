"""The near-duplicate join against comparing all pairs."""

from __future__ import annotations

import random
import re

from shelfmap.llm import jaccard_join


def expected(rows):
    sets = []
    for r in rows:
        words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), r[1] or ""))
        sets.append({tuple(words[k : k + 5]) for k in range(max(1, len(words) - 4))} if words else set())
    label = list(range(len(rows)))
    for i, a in enumerate(sets):
        for j in range(i):
            if a and 100 * len(a & sets[j]) >= 75 * len(a | sets[j]) and label[i] != label[j]:
                old, new = label[i], label[j]
                label = [new if x == old else x for x in label]
    out = []
    for r, s, x in zip(rows, sets, label):
        ids = [q[0] for q, y in zip(rows, label) if y == x and q[0] is not None]
        out.append((r[0], len(s), min(ids, default=None)))
    return sorted(out, key=repr)


def near_copies(seed=3, families=6, copies=25):
    """Made-up families of texts with a few words changed, so that some pairs lie on either side of the limit."""
    pick = random.Random(seed)
    word = lambda: "".join(pick.choices("abcdefgh", k=4))
    shared, rows = " ".join(word() for _ in range(60)), []
    for _ in range(families):
        base = [word() for _ in range(pick.randint(6, 150))]
        for _ in range(copies):
            text = list(base)
            for _ in range(pick.randint(0, max(1, len(base) // 25))):
                text[pick.randrange(len(text))] = word()
            rows.append((len(rows), " ".join(text) + (" " + shared) * (pick.random() < 0.2), "en", "host", 0))
    return rows


def as_tuples(df):
    return sorted((tuple(r[:3]) for r in df.collect()), key=repr)


def test_components_equal_all_pairs(docs, rows):
    assert as_tuples(jaccard_join.near_duplicates(docs)) == expected(rows)


def test_only_chosen_documents_are_compared(spark, docs, rows):
    """Ids may be null or come twice; some blocks hold none of the chosen documents."""
    table = spark.createDataFrame(rows + near_copies(), docs.schema).repartition(5)
    for chosen in ({r[0] for r in rows[::2]} | {None}, {rows[0][0]}, set()):
        among = spark.createDataFrame([(x,) for x in chosen], "doc_id long")
        own = [r for r in rows + near_copies() if r[0] in chosen]
        assert as_tuples(jaccard_join.near_duplicates(table, among)) == expected(own)


def test_near_copies_in_small_tiles(spark, docs, monkeypatch):
    rows = near_copies()
    monkeypatch.setattr(jaccard_join, "TILE_DOCUMENTS", 7)
    table = spark.createDataFrame(rows, docs.schema).repartition(5)
    assert as_tuples(jaccard_join.near_duplicates(table)) == expected(rows)


def test_a_large_family_of_copies_is_one_before_documents_visit_other_tiles(spark, docs, monkeypatch):
    travelled, visits = [], jaccard_join.visits

    def counted(*args):
        travelled.append(visits(*args).count())
        return visits(*args)

    monkeypatch.setattr(jaccard_join, "TILE_DOCUMENTS", 10)
    monkeypatch.setattr(jaccard_join, "visits", counted)
    pick = random.Random(8)
    base = [str(pick.randrange(10**6)) for _ in range(120)]
    rows = [(k, " ".join(base[: k % 120] + [f"new{k}"] + base[k % 120 + 1 :]), "en", "host", 0) for k in range(300)]
    found = jaccard_join.near_duplicates(spark.createDataFrame(rows, docs.schema)).select("component_id").distinct().collect()
    assert [r[0] for r in found] == [0] and travelled == [0]


def test_one_document_of_each_group_stays(spark, docs):
    rows = near_copies(seed=5, families=3, copies=6)
    kept = jaccard_join.one_of_each(spark.createDataFrame(rows + rows[:4], docs.schema))
    assert kept.columns == docs.columns
    assert sorted(r["doc_id"] for r in kept.collect()) == sorted({c for _, _, c in expected(rows)})


def test_empty_table(no_docs):
    assert jaccard_join.near_duplicates(no_docs).collect() == []

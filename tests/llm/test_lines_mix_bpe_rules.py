"""Line deduplication, source mix, byte-pair encoding and quality rules against plain Python."""

from __future__ import annotations

import re
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from shelfmap.llm import bpe, line_dedup, mixing, quality_rules
from shelfmap.llm.line_dedup import NO_ID

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def bag(rows):
    return Counter(map(tuple, rows))


def expected_lines(rows):
    key = lambda x: re.sub("[A-Z]", lambda m: m[0].lower(), x.strip(" \t\n\x0b\x0c\r"))
    holders = defaultdict(set)
    for r in rows:
        for x in (r[1] or "").split("\n"):
            holders[key(x)].add(NO_ID if r[0] is None else r[0])
    out = []
    for r in rows:
        lines = (r[1] or "").split("\n")
        own = NO_ID if r[0] is None else r[0]
        kept = [x for x in lines if len(key(x)) < 10 or min(holders[key(x)]) == own]
        out.append((r[0], "\n".join(kept), len(lines), len(lines) - len(kept)))
    return bag(out)


@pytest.mark.parametrize("batches,fanout", [(1, 2), (5, 2)])
def test_repeated_lines_stay_in_the_first_document(docs, rows, monkeypatch, batches, fanout):
    monkeypatch.setattr(line_dedup, "repeated_lines", lambda d, f=line_dedup.repeated_lines: f(d, batches, fanout))
    more = docs.withColumns({c: F.lit("extra") for c in ("doc", "n_lines", "n_dropped", "row")})
    got = line_dedup.dedup_lines(more)
    assert got.select("row.*").columns == more.columns
    assert bag(got.select("row.doc_id", "row.text", "n_lines", "n_dropped").collect()) == expected_lines(rows)


def test_runs_are_merged_level_by_level(spark):
    runs = line_dedup.LineRuns(spark, fanout=2)
    for k in range(5):
        runs.add(spark.range(k * 10, k * 10 + 15).selectExpr("id + 100 doc", "id high", "id low"))
    assert [len(x) for x in runs.levels] == [1, 0, 1]
    assert bag(runs.owners().select("high", "first_doc").collect()) == bag((k, k + 100) for k in range(55))


def test_targets_fill_up_to_three_times_the_source(spark):
    sizes = {"a": 10, "b": 400, "c": 100, "d": 0, "e": 30, None: 7}
    got = {r["source"]: r["target"] for r in mixing.source_targets(spark.createDataFrame(list(sizes.items()), "source string, size long")).collect()}
    weights, left, want = dict(zip(["a", "b", "c", "d", "e", None], [5, 2, 1, 5, 2, 1])), sum(sizes.values()), {}
    while True:
        share = left / sum(weights.values())
        full = [s for s, w in weights.items() if share * w > 3 * sizes[s]]
        if not full:
            break
        for s in full:
            want[s] = 3 * sizes[s]
            left -= want[s]
            del weights[s]
    want |= {s: share * w for s, w in weights.items()}
    assert got == pytest.approx(want)


def test_mix_comes_near_each_target_and_repeats_itself(docs, rows):
    got = mixing.mixed_sizes(docs).collect()
    assert bag((r["doc_id"], r["size"]) for r in got) == bag((r[0], len(WORD.findall(r[1] or ""))) for r in rows)
    taken, largest, target = Counter(), Counter(), {}
    for r in got:
        assert 0 <= r["times"] <= 3
        taken[r["source"]] += r["size"] * r["times"]
        largest[r["source"]] = max(largest[r["source"]], r["size"])
        target[r["source"]] = r["target"]
    assert all(abs(taken[s] - target[s]) <= largest[s] for s in target)
    mix = mixing.mixed_documents(docs.withColumn("below", F.lit(1)))
    assert mix.columns == [*docs.columns, "below"]
    assert bag(r[:2] for r in mix.collect()) == sum((bag([(r["doc_id"], t)] * n) for r, t, n in mixed_texts(got, rows)), Counter())


def mixed_texts(got, rows):
    texts = defaultdict(list)
    for r in rows:
        texts[r[0], len(WORD.findall(r[1] or ""))].append(r[1])
    return [(r, texts[r["doc_id"], r["size"]].pop(), r["times"]) for r in got]


ODD_TEXTS = ["áé I'LL we've it's", "x<|startoftext|>y", "日本語 テキスト", "1234  x y", "a\x00b \x1f\x1c", "ΣΑΣ Σ", "😀😀 é", "</w> w>", "ﬁ K Å", "b" * 3000]


def test_ids_and_decoded_text_equal_the_library(spark, docs, rows):
    library = Tokenizer.from_file(bpe.tokenizer_path())
    more = [(k, t) for k, t in enumerate(ODD_TEXTS, 10_000)]
    table = docs.select("doc_id", "text").union(spark.createDataFrame(more, "doc_id long, text string"))
    want = []
    for doc, text in [r[:2] for r in rows] + more:
        ids = library.encode(text or "", add_special_tokens=False).ids
        want.append((doc, tuple(ids), library.decode(ids, skip_special_tokens=False)))
    assert bag((r["doc_id"], tuple(r["ids"]), r["text"]) for r in bpe.decode(bpe.encode(table)).collect()) == bag(want)


def test_a_word_is_encoded_once_whatever_surrounds_it():
    with open(bpe.tokenizer_path(), encoding="utf-8") as file:
        model = bpe.WordBpe(file.read())
    pieces, encode_piece = [], bpe.WordBpe.encode_piece
    model.words.make = lambda letters: pieces.append(letters) or encode_piece(model, letters)
    model.encode(b"strawberry Strawberry, (strawberry) STRAWBERRY.")
    assert pieces.count("strawberry") == 1


def expected_measures(text):
    text = text or ""
    words = WORD.findall(text)
    windows = [tuple(words[k : k + 5]) for k in range(len(words) - 4)]
    count = Counter(windows)
    inside = {k + j for k, w in enumerate(windows) if count[w] > 1 for j in range(5)}
    lines = [x for x in text.split("\n") if WORD.search(x)]
    return len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(inside)


def test_rule_counts_equal_plain_python(docs, rows):
    got = quality_rules.judge(docs).collect()
    names = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
    assert bag((r["doc_id"], *[r[n] for n in names]) for r in got) == bag((r[0], *expected_measures(r[1])) for r in rows)
    for r in got:
        assert r["base_failed"] == (r["n_words"] < 10 or 100 * r["n_repeat_words"] > 20 * r["n_words"])
        assert r["kept"] == (not r["base_failed"] and r["quality"] >= 0.5)


def test_rule_accuracies_are_recovered(spark):
    """Invented votes of rules with known accuracies."""
    import random

    pick = random.Random(1)
    right = [0.9, 0.6, 0.8, 0.9, 0.7, 0.85, 0.75]
    votes = []
    for _ in range(6000):
        truth = 1 if pick.random() < 0.7 else -1
        votes.append(([0 if pick.random() < 0.2 else truth if pick.random() < a else -truth for a in right], 1))
    patterns = spark.createDataFrame(votes, "votes array<int>, n long").groupBy("votes").agg(F.sum("n").alias("n"))
    model = quality_rules.rule_accuracies(patterns).first()["model"]
    assert model["prior"] == pytest.approx(0.7, abs=0.05)
    assert model["accuracy"] == pytest.approx(right, abs=0.05)


def test_empty_tables(no_docs):
    for result in (line_dedup.dedup_lines(no_docs), mixing.mixed_sizes(no_docs), mixing.mixed_documents(no_docs), bpe.decode(bpe.encode(no_docs)), quality_rules.judge(no_docs)):
        assert result.collect() == []

"""Each stage of the corpus pipeline on made-up documents: what it keeps, and in which columns."""

from __future__ import annotations

import random
import re

import corpus_pipeline
import pytest

COLUMNS = ["doc_id", "text", "lang", "source", "n_chars"]


@pytest.fixture(scope="module")
def folder(spark, docs, tmp_path_factory):
    """Families of near copies with a changed word in some lines, and documents of their own."""
    pick = random.Random(9)
    word = lambda: "".join(pick.choices("abcdefghijkl", k=6))
    rows = []
    for family in range(12):
        lines = [[word() for _ in range(12)] for _ in range(20)]
        for copy in range(1 + 4 * (family % 2)):
            own = [list(x) for x in lines]
            for k in range(min(copy, 3)):
                own[5 * k + copy][3] = word()
            text = "\n".join(" ".join(x) for x in own)
            rows.append((len(rows), text, "en", f"host{family % 3}", len(text)))
    root = str(tmp_path_factory.mktemp("corpus"))
    spark.createDataFrame(rows, docs.schema).write.parquet(f"{root}/documents.parquet")
    spark.createDataFrame([(r[0], 1, 0) for r in rows], "doc_id long, quality int, toxic int").write.parquet(f"{root}/labels.parquet")
    return root


def test_no_scraps_of_near_copies_stay(spark, folder):
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    lines = corpus_pipeline.unique_lines(spark, docs, folder)
    assert lines.columns == COLUMNS and lines.count() > 12
    assert all(r["n_chars"] == len(r["text"]) for r in lines.collect())
    unique = corpus_pipeline.unique_documents(spark, lines, folder)
    assert unique.columns == COLUMNS
    # One document of each family is left, and whole.
    assert {r["doc_id"]: r["text"] for r in unique.collect()} == {r["doc_id"]: r["text"] for r in docs.collect() if r["doc_id"] in (0, 1, 6, 7, 12, 13, 18, 19, 24, 25, 30, 31)}


def test_near_copies_among_other_menus_are_found_once_the_menus_are_gone(spark, docs, tmp_path):
    """Made-up sites with a long menu each, and one article on two of them with a changed word."""
    pick = random.Random(5)
    line = lambda n: " ".join("".join(pick.choices("abcdefghijkl", k=6)) for _ in range(n))
    menus, article = [line(60), line(60)], line(80)
    texts = [f"{menus[0]}\n{line(80)}", f"{menus[1]}\n{line(80)}", f"{menus[0]}\n{article}", f"{menus[1]}\n{article} changed"]
    table = spark.createDataFrame([(k, t, "en", "host", len(t)) for k, t in enumerate(texts)], docs.schema)
    table.write.parquet(f"{tmp_path}/documents.parquet")
    lines = corpus_pipeline.unique_lines(spark, table, str(tmp_path))
    assert lines.count() == 4
    unique = corpus_pipeline.unique_documents(spark, lines, str(tmp_path)).collect()
    assert {r["doc_id"]: r["text"] for r in unique} == {0: texts[0], 1: texts[1], 2: article}


def test_texts_are_shuffled_once_to_drop_near_copies(spark, folder):
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        unique = corpus_pipeline.unique_documents(spark, docs, folder)
        plan = unique._jdf.queryExecution().explainString(unique._sc._jvm.org.apache.spark.sql.execution.ExplainMode.fromString("formatted"))
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)
    exchanges = [x for x in plan.split("\n\n") if re.match(r"\s*\(\d+\) Exchange", x)]
    assert len(exchanges) > 1 and sum("text#" in x.split("Input", 1)[1].split("\n")[0] for x in exchanges) == 1


def test_stages_keep_columns_and_odd_rows(spark, docs, no_docs, folder):
    good = corpus_pipeline.good_quality(spark, docs, folder)
    assert good.columns == COLUMNS and good.count() <= docs.count()
    mixed = corpus_pipeline.mixed_sources(spark, docs, folder)
    assert mixed.columns == COLUMNS and mixed.count() > 0
    assert corpus_pipeline.tokens(spark, docs, folder).count() == docs.count()
    for _, stage in corpus_pipeline.STAGES:
        assert stage(spark, no_docs, folder).collect() == []

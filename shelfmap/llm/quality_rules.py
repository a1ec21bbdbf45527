"""Quality rules that vote, weighed by weak supervision, in built-in functions only.

Each rule votes 1 (good), -1 (poor) or 0 (abstains). How often a rule is right is
not known; expectation-maximisation estimates it from how the rules agree, on the
counts of each combination of votes. The posterior probability of good quality then
decides, so one rule alone does not throw a document out.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfmap.llm.tables import stored

SPACES = r"[\x20\x09-\x0D]+"
WINDOW = 5
ROUNDS = 25
# Rule: (measure, good below, poor above); between the two it abstains.
RULES = {
    "symbols": ("try_divide(n_symbols, n_words)", 0.05, 0.15),
    "shouting": ("try_divide(n_marks, n_words)", 0.05, 0.2),
    "capitals": ("try_divide(n_capitals, word_chars)", 0.15, 0.4),
    "repetition": ("try_divide(n_repeat_words, n_words)", 0.05, 0.15),
    "line_repeats": ("try_divide(n_dup_lines, n_lines)", 0.1, 0.3),
    "word_length": ("abs(try_divide(word_chars, n_words) - 6)", 3.0, 6.0),
    "shortness": ("try_divide(30, n_words)", 1.0, 2.0),
}


def measures(docs: DataFrame) -> DataFrame:
    """doc_id and the counts that the rules use, from whole texts.

    ``n_repeat_words`` counts words in runs of five words that occur twice or more in
    the text. Window hashes are sorted with their positions; equal neighbours are
    repeats, and each repeated window adds the words that the one before didn't cover.
    """
    text = F.coalesce("text", F.lit(""))
    split = docs.select(
        F.col("doc_id"),
        text.alias("text"),
        F.filter(F.split(text, SPACES), lambda w: w != "").alias("words"),
        F.filter(F.split(text, "\n"), lambda x: x.rlike(r"[^\x20\x09-\x0D]")).alias("lines"),
    )
    hashed = split.select(
        "doc_id",
        F.size("words").cast("long").alias("n_words"),
        F.length(F.array_join("words", "")).cast("long").alias("word_chars"),
        F.regexp_count("text", F.lit(r"[#*$%&|<>]")).cast("long").alias("n_symbols"),
        F.regexp_count("text", F.lit(r"[!?]")).cast("long").alias("n_marks"),
        F.regexp_count("text", F.lit(r"\p{Lu}")).cast("long").alias("n_capitals"),
        F.size("lines").cast("long").alias("n_lines"),
        (F.size("lines") - F.size(F.array_distinct("lines"))).cast("long").alias("n_dup_lines"),
        F.transform("words", lambda w: F.xxhash64(w)).alias("hashes"),
    )
    last = F.size("hashes") - WINDOW
    window = F.transform(
        F.sequence(F.lit(0), last), lambda i: F.xxhash64(*[F.get("hashes", i + k) for k in range(WINDOW)])
    )
    windows = hashed.withColumn("windows", F.when(last >= 1, window).otherwise(F.array().cast("array<bigint>")))
    repeats = F.size("windows") > F.size(F.array_distinct("windows"))
    ordered = F.array_sort(F.transform("windows", lambda h, i: F.struct(h.alias("h"), i.alias("i"))))
    found = windows.withColumn("ordered", F.when(repeats, ordered)).drop("hashes", "windows")

    def is_repeat(x: Column, k: Column) -> Column:
        same = lambda other: F.coalesce(F.get("ordered", other)["h"] == x["h"], F.lit(False))
        return same(k - 1) | same(k + 1)

    places = F.array_sort(F.transform(F.filter("ordered", is_repeat), lambda x: x["i"]))
    covered = F.aggregate(
        places,
        F.struct(F.lit(0).cast("long").alias("n"), F.lit(-WINDOW).alias("at")),
        lambda s, i: F.struct((s["n"] + F.least(i - s["at"], F.lit(WINDOW))).alias("n"), i.alias("at")),
        lambda s: s["n"],
    )
    return found.withColumn("n_repeat_words", F.coalesce(covered, F.lit(0).cast("long"))).drop("ordered")


def votes() -> Column:
    """One vote for each rule, as an array."""
    each = [F.when(F.expr(m) < good, 1).when(F.expr(m) > poor, -1).otherwise(0) for m, good, poor in RULES.values()]
    return F.array(*[v.cast("int") for v in each])


def rule_accuracies(patterns: DataFrame, rounds: int = ROUNDS) -> DataFrame:
    """One row (prior, accuracy per rule) from (votes, n), by expectation-maximisation.

    There are at most 3 to the number of rules combinations of votes, so they fit one
    row. Rules are taken to be right more often than wrong.
    """
    n_rules = len(RULES)
    start = F.struct(F.lit(0.8).alias("prior"), F.array_repeat(F.lit(0.8), n_rules).alias("accuracy"))

    def refine(model: Column, _: Column) -> Column:
        good = F.transform(
            "patterns", lambda p: F.struct(p["votes"].alias("votes"), p["n"].alias("n"), posterior(p["votes"], model).alias("q"))
        )

        def update(good: Column) -> Column:
            total = lambda value: F.aggregate(good, F.lit(0.0), lambda s, p: s + p["n"] * value(p))

            def accuracy(rule: Column) -> Column:
                vote = lambda p: F.get(p["votes"], rule)
                right = total(lambda p: F.when(vote(p) == 1, p["q"]).when(vote(p) == -1, 1 - p["q"]).otherwise(0.0))
                given = total(lambda p: F.abs(vote(p)).cast("double"))
                return F.greatest(F.lit(0.55), F.least(F.lit(0.95), (right + 0.8) / (given + 1)))

            prior = total(lambda p: p["q"]) / F.greatest(total(lambda p: F.lit(1.0)), F.lit(1.0))
            return F.struct(
                F.greatest(F.lit(0.05), F.least(F.lit(0.95), prior)).alias("prior"),
                F.transform(F.sequence(F.lit(0), F.lit(n_rules - 1)), accuracy).alias("accuracy"),
            )

        # A one-element array holds the posteriors, so that they are computed once a round.
        return F.get(F.transform(F.array(good), update), F.lit(0))

    gathered = patterns.agg(F.collect_list(F.struct("votes", "n")).alias("patterns"))
    return gathered.select("patterns", F.aggregate(F.sequence(F.lit(1), F.lit(rounds)), start, refine).alias("model"))


def posterior(given: Column, model: Column) -> Column:
    """Probability of good quality under ``model``, from the votes."""
    odds = F.aggregate(
        F.zip_with(given, model["accuracy"], lambda v, a: v * F.ln(a / (1 - a))),
        F.ln(model["prior"] / (1 - model["prior"])),
        lambda s, x: s + x,
    )
    return 1 / (1 + F.exp(-odds))


def judge(docs: DataFrame) -> DataFrame:
    """doc_id, the counts, ``votes``, ``base_failed``, ``quality`` and ``kept`` of every row.

    ``base_failed`` is set for fewer than 10 words, or more than a fifth of the words in
    repeated windows. Other rows are kept when ``quality`` is at least one half. A null
    text has no words. Repeated rows are judged alike; other columns are left out.
    """
    failed = (F.col("n_words") < 10) | (100 * F.col("n_repeat_words") > 20 * F.col("n_words"))
    ruled = stored(measures(docs).withColumn("votes", votes()).withColumn("base_failed", failed), "votes")
    model = rule_accuracies(ruled.groupBy("votes").agg(F.count("*").alias("n")))
    # At most 3 to the number of rules rows.
    scored = model.select(F.explode("patterns.votes").alias("votes"), "model").select("votes", posterior(F.col("votes"), F.col("model")).alias("quality"))
    return ruled.join(F.broadcast(scored), "votes").withColumn("kept", ~F.col("base_failed") & (F.col("quality") >= 0.5))

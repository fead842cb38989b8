"""Quality rules whose cutoffs carry a statistical guarantee.

Each rule measures one fault of a text (symbols per word, share of repeated words, ...)
and rejects texts above a cutoff.  Cutoffs come from labelled documents, separately per
stratum: a cutoff is admissible when an exact binomial test shows that it rejects at most
the allowed share of good documents.  Admissible cutoffs of a rule are tested from lenient
to strict, and as stricter ones reject more good documents the tests are nested, so the
level is divided only among rules and strata (Bonferroni), not among cutoffs.  Of the
admissible cutoffs the one that best separates bad from good labels is used; a rule
without an admissible cutoff rejects nothing in that stratum.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyflow.llm.common import WORD_PATTERN, join_small, let, read_table, text_or_empty
from tallyflow.runtime import cut_lineage, scratch_path

MIN_WORDS = 50
MAX_REPEAT_PERCENT = 50


@dataclass(frozen=True)
class Rule:
    """A fault measured from the ``m`` struct of :func:`measures`, and the cutoffs to try."""

    name: str
    value: str
    cutoffs: tuple[float, ...]


RULES = (
    Rule("symbols_per_word", "m.n_symbols / m.n_words", (0.02, 0.05, 0.1, 0.2, 0.5, 1.0)),
    Rule("capital_share", "m.n_capitals / m.word_chars", (0.1, 0.2, 0.3, 0.5, 0.7)),
    Rule("repeat_share", "m.n_repeat_words / m.n_words", (0.05, 0.1, 0.2, 0.3, 0.4)),
    Rule("duplicate_lines_per_word", "m.n_dup_lines / m.n_words", (0.005, 0.01, 0.02, 0.05, 0.1)),
    Rule("mean_word_length", "m.word_chars / m.n_words", (8.0, 9.0, 10.0, 12.0, 15.0)),
)


def _repeated_words(words: Column) -> Column:
    """Number of words covered by three-word windows that occur at least twice.

    Windows are hashed; a sorted copy of the hashes whose low bits hold the window's
    position brings equal windows together, and the covered words are summed over the
    repeated positions in text order.
    """

    def over_hashes(hashes: Column, low: Column) -> Column:
        coded = F.sort_array(F.transform(hashes, lambda h, i: h.bitwiseAND(F.bitwise_not(low)).bitwiseOR(i.cast("long"))))

        def same(a: Column, b: Column) -> Column:
            at = lambda x: F.get(hashes, x.bitwiseAND(low).cast("int"))
            return (a.bitwiseAND(F.bitwise_not(low)) == b.bitwiseAND(F.bitwise_not(low))) & (at(a) == at(b))

        repeated = let(coded, lambda s: F.filter(s, lambda x, i: same(x, F.get(s, i - 1)) | same(x, F.get(s, i + 1))))
        positions = F.sort_array(F.transform(repeated, lambda x: x.bitwiseAND(low)))
        return F.aggregate(
            positions,
            F.struct(F.lit(0).cast("long").alias("n"), F.lit(0).cast("long").alias("end")),
            lambda a, q: F.struct((a["n"] + 3 - F.greatest(a["end"] - q, F.lit(0).cast("long"))).alias("n"), (q + 3).alias("end")),
            lambda a: a["n"],
        )

    windows = F.transform(
        F.sequence(F.lit(0), F.size(words) - 3),
        lambda i: F.xxhash64(F.get(words, i), F.get(words, i + 1), F.get(words, i + 2)),
    )
    # the smallest 2^k - 1 that can hold every position
    low = (F.pow(F.lit(2.0), F.ceil(F.log2(F.size(words).cast("double")))) - 1).cast("long")
    covered = let(windows, lambda h: let(low, lambda m: over_hashes(h, m)))
    return F.when(F.size(words) >= 3, covered).otherwise(F.lit(0).cast("long"))


def measures(text: Column) -> Column:
    """Struct of counts over one whole text (all long): ``n_words``, ``word_chars`` (code
    points in words), ``n_symbols``, ``n_capitals``, ``n_dup_lines`` (lines with a word that
    equal an earlier line) and ``n_repeat_words``.  An empty text counts zero everywhere."""
    spaced = F.lit(WORD_PATTERN)
    lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(WORD_PATTERN))

    def counted(words: Column) -> Column:
        return F.struct(
            F.size(words).cast("long").alias("n_words"),
            F.length(F.array_join(words, "")).cast("long").alias("word_chars"),
            F.length(F.regexp_replace(text, r"[^#*$%&|<>]+", "")).cast("long").alias("n_symbols"),
            F.length(F.regexp_replace(text, r"\P{Lu}+", "")).cast("long").alias("n_capitals"),
            let(lines, lambda a: F.size(a) - F.size(F.array_distinct(a))).cast("long").alias("n_dup_lines"),
            _repeated_words(words).alias("n_repeat_words"),
        )

    return let(F.regexp_extract_all(text, spaced, F.lit(0)), counted)


def base_failed() -> Column:
    """Fixed minimum over the ``m`` struct: too short, or mostly repeated."""
    return (F.col("m.n_words") < MIN_WORDS) | (100 * F.col("m.n_repeat_words") > MAX_REPEAT_PERCENT * F.col("m.n_words"))


def _binomial_tail(k: Column, n: Column, p: float) -> Column:
    """P(X <= k) for X ~ Binomial(n, p), summed term by term from logarithms."""
    odds = F.lit(p / (1 - p))
    return F.aggregate(
        F.sequence(F.lit(0).cast("long"), k),
        F.struct((n * F.log(F.lit(1 - p))).alias("term"), F.lit(0.0).alias("total")),
        lambda a, i: F.struct((a["term"] + F.log(F.greatest((n - i) / (i + 1) * odds, F.lit(1e-300)))).alias("term"),
                              (a["total"] + F.exp(a["term"])).alias("total")),
        lambda a: a["total"],
    )


def cutoffs(measured: DataFrame, labels: DataFrame, rules: tuple[Rule, ...] = RULES,
            max_false_rejection: float = 0.02, error: float = 0.05) -> DataFrame:
    """Guaranteed cutoffs per stratum: ``(stratum, limits)`` with one limit per rule, null
    where no cutoff can be guaranteed.

    ``measured`` holds ``(doc_id, stratum, m)``; ``labels`` holds ``(doc_id, quality)`` with 1
    for good and 0 for bad, other labels being ignored.  With probability ``1 - error`` all
    limits together reject at most ``max_false_rejection`` of the good documents of every
    stratum; each rule gets an equal part of both.
    """
    risk = max_false_rejection / len(rules)
    marks = labels.filter(F.col("quality").isin(0, 1) & F.col("doc_id").isNotNull()).groupBy("doc_id").agg(F.min("quality").alias("quality"))
    held = measured.filter(~base_failed()).join(marks, "doc_id")
    good = F.col("quality") == 1
    hits = [F.struct(F.lit(j).alias("rule"), F.lit(c).alias("cutoff"),
                     F.count_if(good & (F.expr(r.value) > c)).alias("good_out"),
                     F.count_if(~good & (F.expr(r.value) > c)).alias("bad_out"))
            for j, r in enumerate(rules) for c in r.cutoffs]
    tried = held.groupBy("stratum").agg(F.count_if(good).alias("n_good"), F.array(*hits).alias("tried"))
    strata = tried.agg(F.count(F.lit(1)).alias("n_strata"))
    tests = tried.crossJoin(F.broadcast(strata)).select("stratum", "n_good", "n_strata", F.inline("tried"))
    # beyond the allowed share no bound can hold, so the sum over k terms is only taken below it
    possible = F.col("good_out") <= F.col("n_good") * risk
    passed = tests.filter(F.when(possible, _binomial_tail(F.col("good_out"), F.col("n_good"), risk) <= error / (len(rules) * F.col("n_strata"))))
    gain = F.struct((F.col("bad_out") - F.col("good_out")).alias("gain"), F.col("cutoff"))
    best = passed.filter("bad_out > good_out").groupBy("stratum").agg(
        F.array(*[F.max(F.when(F.col("rule") == j, gain))["cutoff"] for j in range(len(rules))]).alias("limits"))
    return best


def rejected_by(rules: tuple[Rule, ...] = RULES) -> Column:
    """Names of the rules whose ``limits`` a text exceeds."""
    return F.filter(F.array(*[F.when(F.expr(r.value) > F.get("limits", F.lit(j)), F.lit(r.name)) for j, r in enumerate(rules)]),
                    lambda name: name.isNotNull())


def judge(measured: DataFrame, limits: DataFrame, rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """``measured`` with ``base_failed``, ``broken_rules`` and ``kept``."""
    both = join_small(measured, cut_lineage(limits), "stratum", how="left")
    # a text without words fails the base and breaks no rule
    judged = both.withColumn("base_failed", base_failed()).withColumn(
        "broken_rules", F.when(F.col("base_failed"), F.array().cast("array<string>")).otherwise(rejected_by(rules)))
    return judged.withColumn("kept", ~F.col("base_failed") & (F.size("broken_rules") == 0))


def stratum(docs: DataFrame) -> Column:
    """Language of a document, or ``?`` where it has none."""
    return F.coalesce(F.col("lang").cast("string"), F.lit("?")) if "lang" in docs.columns else F.lit("?")


def judged_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document with its counts and verdict; a null text counts as empty and fails."""
    docs = read_table(spark, data_dir, "documents")
    measured = cut_lineage(docs.select("doc_id", stratum(docs).alias("stratum"), measures(text_or_empty()).alias("m")))
    judged = judge(measured, cutoffs(measured, read_table(spark, data_dir, "labels")))
    return judged.select("doc_id", "m.n_words", "m.word_chars", "m.n_symbols", "m.n_dup_lines", "m.n_repeat_words",
                         "base_failed", "kept", "broken_rules")


def keep_good_documents(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """The rows of ``docs`` that pass, with their columns unchanged.  Rows are stored with their
    measures first, so that each text is measured once."""
    path = scratch_path(docs.sparkSession, "measured-documents")
    docs.select(F.struct("*").alias("row"), F.col("doc_id"), stratum(docs).alias("stratum"), measures(text_or_empty()).alias("m")).write.parquet(path)
    rows = docs.sparkSession.read.parquet(path)
    return judge(rows, cutoffs(rows.drop("row"), labels)).filter("kept").select("row.*")

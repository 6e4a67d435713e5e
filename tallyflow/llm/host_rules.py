"""Quality rules for whole hosts: drop what comes from places that mostly fail.

Every document is measured against simple rules on its text. The share of a host's
documents that fail any rule is shrunk towards that of all hosts by a beta prior
fitted to the hosts themselves, so that a host with two bad pages isn't judged like
one with two thousand. A document stays if it passes all rules and its host does too.
Everything is DataFrame expressions; no text leaves the JVM.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from tallyflow.llm.scratch import stored

WORD = r"[^\x20\x09-\x0D]+"
SYMBOL = r"[#*$%&|<>]"
WINDOW_WORDS = 3
#: A document fails beyond these: symbols per character of words, repeated lines per word.
MOST_SYMBOLS, MOST_REPEATED_LINES = 0.1, 0.1
#: A host is dropped when its shrunk failure rate is above this.
MOST_FAILURES = 0.7


def _let(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with ``value`` computed once."""
    return F.element_at(F.transform(F.array(value), use), 1)


def repeated_words(words: Column) -> Column:
    """Words of an array that lie in a three-word window found at least twice in it.

    Windows are compared by 64-bit hashes. Texts without a repeated window, the usual
    case, need no sorting.
    """
    windows = F.transform(F.slice(words, 1, F.greatest(F.size(words) - (WINDOW_WORDS - 1), F.lit(0))),
                          lambda w, i: F.xxhash64(w, F.get(words, i + 1), F.get(words, i + 2)))

    def covered(hashes: Column) -> Column:
        placed = F.array_sort(F.transform(hashes, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))
        same = lambda a, b: F.coalesce(a["h"] == b["h"], F.lit(False))
        twice = lambda all_: F.filter(all_, lambda x, k: same(x, F.get(all_, k - 1)) | same(x, F.get(all_, k + 1)))
        starts = F.array_sort(F.transform(_let(placed, twice), lambda x: x["i"]))
        # A window adds its own words up to where the next one begins.
        return _let(starts, lambda s: F.aggregate(
            F.transform(s, lambda x, k: F.least(F.coalesce(F.get(s, k + 1) - x, F.lit(WINDOW_WORDS)), F.lit(WINDOW_WORDS))),
            F.lit(0), lambda a, b: a + b))

    return _let(windows, lambda h: F.when(F.size(F.array_distinct(h)) == F.size(h), 0).otherwise(covered(h)))


def measure(docs: DataFrame) -> DataFrame:
    """``docs`` (doc_id, source, text; null: no words) as doc_id, source and the counts of ``host_verdicts``."""
    text = F.coalesce("text", F.lit(""))
    words = docs.select("doc_id", "source", text.alias("_text"), F.regexp_extract_all(text, F.lit(WORD), F.lit(0)).alias("_words"))
    return words.select(
        "doc_id", "source", F.size("_words").cast("long").alias("n_words"),
        F.length(F.array_join("_words", "")).cast("long").alias("word_chars"),
        F.regexp_count("_text", F.lit(SYMBOL)).cast("long").alias("n_symbols"),
        _let(F.filter(F.split("_text", "\n"), lambda x: x.rlike(WORD)),
             lambda x: F.size(x) - F.size(F.array_distinct(x))).cast("long").alias("n_dup_lines"),
        _let(F.col("_words"), repeated_words).cast("long").alias("n_repeat_words"))


def beta_prior(hosts: DataFrame) -> tuple[float, float]:
    """Parameters of the beta distribution that the failure rates of ``hosts`` (n, failed) follow, by moments.

    The spread of the rates beyond what chance gives hosts of their sizes sets how much
    the prior weighs; hosts that differ no more than by chance give a heavy one.
    """
    total = hosts.agg(F.sum("failed").alias("f"), F.sum("n").alias("n"), F.count("n").alias("k")).first()
    if not total["n"] or total["f"] in (0, total["n"]):
        return (0.5, 0.5)
    mean = total["f"] / total["n"]
    spread = hosts.agg(F.sum(F.col("n") * F.pow(F.col("failed") / F.col("n") - mean, 2))).first()[0] / total["n"]
    chance = mean * (1 - mean)
    between = max(spread - chance * total["k"] / total["n"], chance * 1e-4)
    weight = max(chance / between - 1, 1.0)
    return mean * weight, (1 - mean) * weight


def host_verdicts(docs: DataFrame) -> DataFrame:
    """Which of ``docs`` (doc_id, source, text) stay, by their own text and by their host, the source.

    Returns doc_id, n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words,
    base_failed, kept and the host's shrunk ``host_failure_rate``. A null source is a
    host of its own; a null or empty text has no words and fails; repeated rows count
    each; other columns are ignored. An empty table gives no rows.
    """
    base = (F.col("n_words") < 50) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))
    rows = stored(measure(docs).withColumn("base_failed", base), "rules")
    failed = (F.col("base_failed") | (F.col("n_symbols") > MOST_SYMBOLS * F.col("word_chars"))
              | (F.col("n_dup_lines") > MOST_REPEATED_LINES * F.col("n_words")))
    hosts = rows.groupBy("source").agg(F.count(F.lit(1)).alias("n"), F.sum(failed.cast("long")).alias("failed"))
    hosts = stored(hosts, "hosts")
    a, b = beta_prior(hosts)
    rates = hosts.select(F.col("source").alias("_host"), ((F.col("failed") + a) / (F.col("n") + a + b)).alias("host_failure_rate"))
    return rows.join(rates, F.col("source").eqNullSafe(F.col("_host"))).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed",
        (~failed & (F.col("host_failure_rate") <= MOST_FAILURES)).alias("kept"), "host_failure_rate")


def document_host_rules(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Host-level quality rules over all documents."""
    return host_verdicts(spark.read.parquet(f"{tables_dir}/documents.parquet"))

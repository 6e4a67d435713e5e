"""Mix sources to target weights by weighted sampling without replacement.

A source whose target exceeds its size gives complete epochs first; the rest of its
target is a fraction of its documents. For it each document draws an exponential key,
scaled by its quality weight, and documents are taken in ascending order of their keys
until the words reach the budget. The order comes from the data alone, so reruns agree.

The prefix sums need no source's documents in one task: sizes are summed over ranges
of keys, the range where the budget ends is cut into ranges again, and only when few
documents are left there are they sorted row by row.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window, functions as F

from tallyflow.llm.scratch import aside, stored

WORD = r"[^\x20\x09-\x0D]+"
WEIGHTS = (1, 2, 3)
MOST_EPOCHS = 3
#: Ranges into which a span of keys is cut at a time.
KEY_RANGES = 4096
#: Documents of a source that one task puts in order.
SORTED_ROWS = 10_000
PLAN = "source string, source_size long, target double, epochs int, last_key double, last_hash long, closing long"


def quality_weight(text: Column) -> Column:
    """Share of letters, their marks and white space in a text, from 0.05 to 1: prose weighs more than symbols."""
    other = F.length(F.regexp_replace(text, r"[\p{L}\p{M}\s]+", ""))
    return F.greatest(F.lit(0.05), 1 - other / F.greatest(F.length(text), F.lit(1)))


def _keyed(docs: DataFrame, weight: Column | None = None) -> DataFrame:
    """``docs`` with ``_size`` (words), ``_hash`` and the exponential ``_key``; without a positive weight the key is huge."""
    text = F.coalesce("text", F.lit(""))
    uniform = (F.shiftrightunsigned("_hash", 11) + 0.5) / float(1 << 53)
    return (docs.withColumn("_size", F.regexp_count(text, F.lit(WORD)).cast("long"))
            .withColumn("_hash", F.xxhash64("doc_id", "text"))
            .withColumn("_key", -F.log(uniform) / F.greatest(F.lit(1e-9), weight if weight is not None else quality_weight(text))))


def targets(sizes: dict[str | None, int], weights: tuple[int, ...] = WEIGHTS,
            most_epochs: int = MOST_EPOCHS) -> dict[str | None, float]:
    """Words that each source gives: all words shared by weight, none above ``most_epochs`` times its size.

    Sources take the weights in turn, by code point, null last. What a source can't
    give is shared among the others by weight again, until none is above its limit.
    """
    order = sorted(sizes, key=lambda s: (s is None, s or ""))
    weight = {s: weights[i % len(weights)] for i, s in enumerate(order)}
    found: dict[str | None, float] = {}
    left = float(sum(sizes.values()))
    while open_ := [s for s in order if s not in found]:
        share = left / sum(weight[s] for s in open_)
        full = [s for s in open_ if share * weight[s] > most_epochs * sizes[s]]
        found |= {s: float(most_epochs * sizes[s]) for s in full} if full else {s: share * weight[s] for s in open_}
        left -= sum(found[s] for s in full)
    return found


def _of_source(keyed: DataFrame, rows: list[tuple], columns: str) -> DataFrame:
    """``keyed`` with further ``columns``, given by one row per source that starts with the source's name."""
    more = keyed.sparkSession.createDataFrame(rows, f"_source string, {columns}")
    return keyed.join(more, F.col("source").eqNullSafe(F.col("_source"))).drop("_source")


def last_within(keyed: DataFrame, budgets: dict[str | None, float]) -> dict[str | None, tuple[float, int, int]]:
    """Key and hash of the last document of each source within its budget of words, and the words up to there.

    A budget is less than the source's size. If even the first document exceeds it,
    the result lies before that document.
    """
    spans = {r["source"]: (r["low"], r["high"], 0, r["rows"]) for r in keyed.groupBy("source").agg(
        F.min("_key").alias("low"), F.max("_key").alias("high"), F.count("_key").alias("rows")).collect() if r["source"] in budgets}
    columns = "_low double, _high double, _before long, _budget double"
    while wide := [s for s, (low, high, _, rows) in spans.items() if rows > SORTED_ROWS and low < high]:
        inside = _of_source(keyed, [(s, *spans[s][:3], budgets[s]) for s in wide], columns).where("_key between _low and _high")
        place = F.floor((F.col("_key") - F.col("_low")) / (F.col("_high") - F.col("_low")) * KEY_RANGES)
        ranges = inside.groupBy("source", "_before", "_budget", place.alias("_range")).agg(
            F.sum("_size").alias("_n"), F.min("_key").alias("low"), F.max("_key").alias("high"), F.count("_key").alias("rows"))
        end = F.col("_before") + F.sum("_n").over(Window.partitionBy("source").orderBy("_range"))
        cut = ranges.withColumn("_end", end).where("_end > _budget").groupBy("source").agg(
            F.min_by(F.struct("low", "high", (F.col("_end") - F.col("_n")).alias("before"), "rows"), "_range").alias("cut"))
        spans |= {r["source"]: tuple(r["cut"]) for r in cut.collect()}
    inside = _of_source(keyed, [(s, *spans[s][:3], budgets[s]) for s in spans], columns).where("_key between _low and _high")
    # Repeated rows have one key and hash, and count as one here.
    different = inside.groupBy("source", "_before", "_budget", "_key", "_hash").agg(F.sum("_size").alias("_n"))
    end = F.col("_before") + F.sum("_n").over(Window.partitionBy("source").orderBy("_key", "_hash"))
    last = different.withColumn("_end", end).where("_end <= _budget").groupBy("source").agg(
        F.max(F.struct("_key", "_hash", "_end")).alias("last"))
    before_all = {s: (low, -(1 << 63), before) for s, (low, _, before, _) in spans.items()}
    return before_all | {r["source"]: tuple(r["last"]) for r in last.collect()}


def mixing_plan(keyed: DataFrame, weights: tuple[int, ...] = WEIGHTS, most_epochs: int = MOST_EPOCHS) -> DataFrame:
    """One row per source: its target, complete epochs, and the last key of its fractional selection.

    The driver handles this table: a source is a named collection with a weight of its
    own. ``closing`` is the hash of one more document, that which brings the source
    nearest to its target.
    """
    sizes = {r["source"]: r["n"] for r in keyed.groupBy("source").agg(F.sum("_size").alias("n")).collect()}
    goals = targets(sizes, weights, most_epochs)
    epochs = {s: int(goals[s] // n) if n else 0 for s, n in sizes.items()}
    budgets = {s: goals[s] - epochs[s] * n for s, n in sizes.items() if n}
    stops = last_within(keyed, budgets) if budgets else {}
    gaps = [(s, key, hash_, budgets[s] - words) for s, (key, hash_, words) in stops.items()]
    beyond = _of_source(keyed, gaps, "_last double, _last_hash long, _gap double").where(
        "struct(_key, _hash) > struct(_last, _last_hash) and abs(_size - _gap) < _gap")
    closing = {r["source"]: r["c"]["_hash"] for r in beyond.groupBy("source").agg(
        F.min(F.struct(F.abs(F.col("_size") - F.col("_gap")).alias("_off"), "_key", "_hash")).alias("c")).collect()}
    return keyed.sparkSession.createDataFrame(
        [(s, n, goals[s], epochs[s], *stops.get(s, (float("inf"), 0))[:2], closing.get(s)) for s, n in sizes.items()], PLAN)


def _copies(keyed: DataFrame, plan: DataFrame) -> DataFrame:
    """``keyed`` with ``_copies``, how often the mix takes a document, and its source's plan."""
    own = plan.withColumnRenamed("source", "_source")
    chosen = F.expr("struct(_key, _hash) <= struct(last_key, last_hash) or _hash <=> closing")
    return keyed.join(own, F.col("source").eqNullSafe(F.col("_source"))).withColumn(
        "_copies", F.col("epochs") + F.when(chosen & (F.col("epochs") < MOST_EPOCHS), 1).otherwise(0))


def mix_sources(docs: DataFrame, weight: Column | None = None) -> DataFrame:
    """What the mix takes of each document of ``docs`` (doc_id, source, text).

    Returns doc_id, size (words), source_size, target (its source's) and taken, the
    words taken with repeats. A null source is a source of its own; a null text has no
    words. Rows equal in doc_id and text are taken alike. An empty table gives no rows.
    """
    keyed = stored(_keyed(docs.select(F.col("doc_id").cast("long"), "source", "text"), weight).drop("text"), "sizes")
    return _copies(keyed, mixing_plan(keyed)).select(
        "doc_id", F.col("_size").alias("size"), "source_size", "target", (F.col("_size") * F.col("_copies")).alias("taken"))


def mixed_documents(docs: DataFrame, weight: Column | None = None) -> DataFrame:
    """``docs`` as the mix has them: each document as many times as it is taken.

    Documents without words add nothing to a mix measured in words and are left out;
    other rows, columns and nulls are treated as by ``mix_sources``.
    """
    docs, restore = aside(docs, ("doc_id", "source", "text"))
    keyed = _keyed(docs, weight)
    plan = mixing_plan(stored(keyed.select("source", "_size", "_hash", "_key"), "sizes"))
    taken = _copies(keyed, plan).where("_copies > 0 and _size > 0")
    return restore(taken.withColumn("_copy", F.explode(F.array_repeat(F.lit(0), F.col("_copies")))))


def document_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mix all documents by source."""
    return mix_sources(spark.read.parquet(f"{tables_dir}/documents.parquet"))

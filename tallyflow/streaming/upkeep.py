"""Upkeep of the ingest tables: merge old batches, repair damaged ones, keep totals, read all tables at once.

All jobs work on a ``VersionedStore``. Each ends with one commit, so a stop midway
leaves the tables as they were, and readers see the whole change or none of it.
"""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager
from functools import reduce

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, functions as F, types as T

from ..functions.codec import ratio
from ..operators.metrics import LOG_FORMS, log_rows, partial_logs
from ..schemas import CONTACT_SCHEMA, LOG_SCHEMAS, RAW_TABLE, YES
from ..sources.versions import Version, VersionedStore, batch_of

_RAW_BY_BATCH = T.StructType([*CONTACT_SCHEMA.fields, T.StructField("batch_id", T.LongType())])
TOTALS = "report_totals"
TOTALS_SCHEMA = T.StructType([
    *(T.StructField(n, T.StringType()) for n in ("log", "label", "series")),
    *(T.StructField(n, T.LongType()) for n in ("amount", "messages"))])
#: Note of the version whose batches the totals hold.
TOTALS_OF = "totals_of"


def _counts(name: str) -> list[str]:
    """The count columns of a log."""
    return [f.name for f in LOG_SCHEMAS[name].fields if isinstance(f.dataType, T.LongType) and f.name != "batch_id"]


def log_lines(log: DataFrame, name: str) -> DataFrame:
    """Rows of one log in the layout that all logs share: log, batch_id, label, series, amount, yes_count.

    ``series`` is the outcome in a log of two keys, else null; ``yes_count`` is null but in the rate log.
    """
    keys, counts = LOG_FORMS[name][0], _counts(name)
    return log.select(
        F.lit(name).alias("log"), "batch_id", F.col(keys[0]).alias("label"),
        (F.col(keys[1]) if len(keys) > 1 else F.lit(None).cast("string")).alias("series"), F.col(counts[0]).alias("amount"),
        (F.col(counts[1]) if len(counts) > 1 else F.lit(None).cast("bigint")).alias("yes_count"))


def _union(frames: list[DataFrame]) -> DataFrame:
    return reduce(DataFrame.unionByName, frames)


def stored_lines(version: Version) -> DataFrame:
    """All rows of the five logs."""
    return _union([log_lines(version.read(n, s), n) for n, s in LOG_SCHEMAS.items()])


def merge_old_batches(store: VersionedStore, raw_schema: T.StructType = CONTACT_SCHEMA) -> Version:
    """Merge all batches but the newest one, which may still be retried.

    In each log, older rows become one row per group without a batch id. The rows of the
    raw table stay as they are, in fewer and larger files; what an earlier merge wrote is
    not written again. All reports stay the same.
    """
    now = store.version()
    newest = now.last_batch(list(LOG_FORMS))
    for name, schema in LOG_SCHEMAS.items():
        old = [p for p in now.tables.get(name, []) if newest is None or batch_of(p) != newest]
        if old:
            sums = now.read(name, schema, old).groupBy(*LOG_FORMS[name][0]).agg(*(F.sum(c).alias(c) for c in _counts(name)))
            if "yes_rate" in schema.names:
                sums = sums.withColumn("yes_rate", ratio("yes_count", "total"))
            store.replace_parts(sums.withColumn("batch_id", F.lit(None).cast("bigint")), name, old)
    batches = [p for p in now.tables.get(RAW_TABLE, []) if batch_of(p) not in (None, newest)]
    if batches:
        rows = now.read(RAW_TABLE, raw_schema, batches)
        store.replace_parts(rows.withColumn("batch_id", F.lit(None).cast("bigint")), RAW_TABLE, batches)
    return store.commit()


@contextmanager
def _counted(raw: DataFrame) -> Iterator[DataFrame]:
    """The counts of every batch for all logs, worked out once while they are in use."""
    partials = partial_logs(raw, by=["batch_id"]).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        yield partials
    finally:
        partials.unpersist()


def store_batches(store: VersionedStore, rows: DataFrame) -> Version:
    """Store decoded rows with a ``batch_id`` in the raw table, and the counts of every batch in the logs."""
    new = store.replace_batch(rows.select(*CONTACT_SCHEMA.names, "batch_id"), RAW_TABLE)
    # Counted from the stored rows, which are decoded already.
    with _counted(store.pending().read(RAW_TABLE, _RAW_BY_BATCH, new)) as partials:
        for name in LOG_FORMS:
            store.replace_batch(log_rows(partials, name, F.col("batch_id")), name)
    return store.commit()


def damaged_batches(version: Version) -> list[int | None]:
    """Batches whose rows in some log differ from what the raw table gives: doubled, lost or changed.

    Each log has a fingerprint per batch, the sum of its rows' hashes. The stored rows count
    up and those worked out from the raw table count down, so only damaged batches keep a rest.
    """
    raw = version.read(RAW_TABLE, _RAW_BY_BATCH)
    row = F.xxhash64(*(x for n in ("label", "series", "amount", "yes_count") for x in (F.col(n), F.col(n).isNull())))
    with _counted(raw) as partials:
        wanted = _union([log_lines(log_rows(partials, n, F.col("batch_id")), n) for n in LOG_FORMS])
        both = stored_lines(version).withColumn("_sign", F.lit(1)).unionByName(wanted.withColumn("_sign", F.lit(-1)))
        rest = both.groupBy("batch_id", "log").agg(F.sum("_sign").alias("rows"), F.sum(row.cast("decimal(38,0)") * F.col("_sign")).alias("hashes"))
        # As many ids at most as the version names anyway.
        return [r[0] for r in rest.where("rows <> 0 or hashes <> 0").select("batch_id").distinct().collect()]


def repair_logs(store: VersionedStore) -> Version:
    """Write the damaged batches of the logs anew from the raw table; the rows of all others stay as they are."""
    now = store.version()
    damaged = set(damaged_batches(now))
    if not damaged:
        return now
    raw = now.read(RAW_TABLE, _RAW_BY_BATCH, [p for p in now.tables.get(RAW_TABLE, []) if batch_of(p) in damaged])
    with _counted(raw) as partials:
        for name in LOG_FORMS:
            store.replace_parts(log_rows(partials, name, F.col("batch_id")), name,
                                [p for p in now.tables.get(name, []) if batch_of(p) in damaged])
    return store.commit()


def lines_since(before: Version, after: Version) -> DataFrame:
    """All rows of the logs, ``rewritten`` where ``after`` reads them from a write that ``before`` didn't have."""
    found = []
    for name, schema in LOG_SCHEMAS.items():
        old = set(before.tables.get(name, []))
        for rewritten in (False, True):
            parts = [p for p in after.tables.get(name, []) if (p not in old) == rewritten]
            found.append(log_lines(after.read(name, schema, parts), name).withColumn("rewritten", F.lit(rewritten)))
    return _union(found)


def _figures(log: DataFrame, name: str, sign: int) -> DataFrame:
    """What rows of a log add to the totals (``sign`` 1) or had added to them (-1)."""
    keys, kind = LOG_FORMS[name]

    def figure(series: Column, amount: str, messages: str) -> Column:
        return F.struct(series.alias("series"), (F.col(amount) * sign).alias("amount"), (F.col(messages) * sign).alias("messages"))

    if kind == "rate":
        found = [figure(F.lit("total"), "total", "total"), figure(F.lit(YES), "yes_count", "total")]
    else:
        count = _counts(name)[0]
        found = [figure(F.col(keys[1]) if kind == "cross" else F.lit(YES), count, count)]
    return log.select(F.lit(name).alias("log"), F.col(keys[0]).alias("label"), F.explode(F.array(*found)).alias("_f")).select(
        "log", "label", "_f.*")


def refresh_totals(store: VersionedStore) -> Version:
    """Bring the stored totals of all groups up to the current version of the logs.

    Only batches that were added or taken away since the last refresh are read. A batch
    written again is both: its old rows, which stay readable, are subtracted. The totals
    are stored together with the version that they hold.
    """
    now = store.version()
    then = store.version(now.notes.get(TOTALS_OF, 0))
    changes = []
    for name, schema in LOG_SCHEMAS.items():
        new, old = set(now.tables.get(name, [])), set(then.tables.get(name, []))
        changes += [_figures(version.read(name, schema, sorted(parts)), name, sign)
                    for version, parts, sign in ((now, new - old, 1), (then, old - new, -1)) if parts]
    if not changes:
        return now
    sums = _union([now.read(TOTALS, TOTALS_SCHEMA), *changes]).groupBy("log", "label", "series").agg(
        F.sum("amount").alias("amount"), F.sum("messages").alias("messages"))
    # A group without messages is gone; a contact without a "yes" keeps its 0.
    store.overwrite(sums.where("messages <> 0"), TOTALS)
    return store.commit(**{TOTALS_OF: now.number})


def totals(version: Version) -> DataFrame:
    """The stored totals: log, label, series and amount."""
    return version.read(TOTALS, TOTALS_SCHEMA).drop("messages")


def table_sums(version: Version) -> DataFrame:
    """One row of sums over the six tables: their rows and "yes" counts agree if they show the same batches."""
    rows = version.read(RAW_TABLE, CONTACT_SCHEMA).agg(F.count(F.lit(1)).alias("raw_rows"))
    sums = {"yes_rate_by_contact": {"contact_total": F.col("total"), "contact_yes": F.col("yes_count")},
            "deposit_by_housing": {"housing_total": F.col("nb"), "housing_yes": F.when(F.col("deposit") == YES, F.col("nb"))},
            **{f"deposit_by_{k}": {f"{k}_yes": F.col("nb_depots")} for k in ("job", "marital", "education")}}
    found = [rows, *(version.read(n, LOG_SCHEMAS[n]).agg(*(F.sum(c).alias(a) for a, c in columns.items())) for n, columns in sums.items())]
    names = ["raw_rows", "contact_total", "housing_total", "contact_yes", "housing_yes", "job_yes", "marital_yes", "education_yes"]
    return reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), found).agg(
        *(F.coalesce(F.sum(n), F.lit(0)).cast("bigint").alias(n) for n in names))

"""Nearest neighbours by inner product with an inverted multi-index.

Both halves of the vectors are quantised on their own, so few centroids give many
cells: one for each pair. A query goes through the pairs in the order of their summed
products with it, taken from a heap, until the cells hold enough entries; those are
compared with the query exactly. All vectors are indexed; only the centroids are
fitted on a sample. How many entries a query needs depends on how clustered the vectors
are, so the sample also tells what share of them holds the true neighbours.

Entries lie on shelves: neighbouring cells together, a large cell on several. A query
goes once to each shelf that holds one of its cells, with the sum that its last cell
reached, and is compared there with the cells that reach it too.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window, functions as F

from tallyflow.llm.scratch import stored

#: Fewest and most centroids of a half; between them cells hold about four entries.
CENTROIDS = (8, 64)
#: Vectors on which the centroids are fitted, and those of them that serve as queries to measure recall.
SAMPLE, MEASURED = 20_000, 400
#: Share of the true neighbours that the visited cells are to hold.
RECALL = 0.95
#: Entries of a shelf and queries that one task compares, and the queries it multiplies at a time.
ENTRIES, QUERIES, AT_A_TIME = 4096, 16384, 256


def valid_vectors(vectors: DataFrame) -> DataFrame:
    """``vec_id``, ``embedding`` and a row number of the vectors that can be compared.

    Null and zero vectors and those with null or non-finite parts take no part.
    """
    parts = F.col("embedding")
    finite = F.forall(parts, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != float("inf")))
    whole = vectors.select(F.col("vec_id").cast("long"), "embedding").where(
        parts.isNotNull() & finite & F.exists(parts, lambda x: x != 0))
    return stored(whole.withColumn("row", F.monotonically_increasing_id()), "vectors")


def _matrix(column: pa.Array) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).astype(float).reshape(len(column), -1)


def _nearest(x: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    return ((centroids ** 2).sum(axis=1) - 2 * x @ centroids.T).argmin(axis=1)


def fit_centroids(x: np.ndarray, k: int, rounds: int = 12, seed: int = 3) -> np.ndarray:
    """``k`` centroids of ``x`` by Lloyd's algorithm (fewer, if ``x`` has fewer different rows)."""
    different = np.unique(x, axis=0)
    found = different[np.random.default_rng(seed).permutation(len(different))[:k]]
    for _ in range(rounds):
        near = _nearest(x, found)
        found = np.stack([x[near == i].mean(axis=0) if (near == i).any() else c for i, c in enumerate(found)])
    return found


def cells_in_order(first: np.ndarray, second: np.ndarray) -> Iterator[tuple[int, int]]:
    """Pairs of places in two lists, by descending sum of their values."""
    a, b = np.argsort(-first, kind="stable"), np.argsort(-second, kind="stable")
    heap, seen = [(-first[a[0]] - second[b[0]], 0, 0)], {(0, 0)}
    while heap:
        _, i, j = heapq.heappop(heap)
        yield int(a[i]), int(b[j])
        for p, q in ((i + 1, j), (i, j + 1)):
            if p < len(a) and q < len(b) and (p, q) not in seen:
                seen.add((p, q))
                heapq.heappush(heap, (-first[a[p]] - second[b[q]], p, q))


def needed_share(x: np.ndarray, books: list[np.ndarray], k: int, recall: float = RECALL) -> float:
    """Share of ``x`` in the first cells of a query that hold ``recall`` of its ``k`` nearest, over the first rows as queries."""
    half, asked = x.shape[1] // 2, x[:MEASURED]
    cells = _nearest(x[:, :half], books[0]) * len(books[1]) + _nearest(x[:, half:], books[1])
    sizes = np.bincount(cells, minlength=len(books[0]) * len(books[1]))
    held = []
    for i, q in enumerate(asked):
        products = x @ q
        products[i] = -np.inf
        nearest = np.argsort(-products, kind="stable")[:min(k, len(x) - 1)]
        order = np.argsort(-np.add.outer(books[0] @ q[:half], books[1] @ q[half:]).ravel(), kind="stable")
        visited = np.empty(len(order), np.int64)
        visited[order] = np.cumsum(sizes[order])
        held.append(visited[cells[nearest]] / len(x))
    shares = np.sort(np.concatenate(held))
    return float(shares[int(np.ceil(recall * len(shares))) - 1]) if len(shares) else 1.0


def shelves(sizes: dict[int, int], entries: int = ENTRIES) -> list[tuple[int, int, int]]:
    """``(cell, first shelf, number of shelves)``: small cells share one, a cell larger than a shelf has its own."""
    found, shelf, held = [], 0, 0
    for cell, n in sorted(sizes.items()):
        if held and held + n > entries:
            shelf, held = shelf + 1, 0
        own = -(-n // entries)
        found.append((cell, shelf, own))
        shelf, held = (shelf + own, 0) if own > 1 else (shelf, held + n)
    return found


def _best(queries: pa.Table, entries: pa.Table, books: list[np.ndarray], k: int) -> Iterator[pa.Table]:
    """The ``k`` nearest ``entries`` of each query in cells that reach its least sum, without the query's own row."""
    entries = entries.sort_by("cell")
    e, cells = _matrix(entries["embedding"].combine_chunks()), entries["cell"].to_numpy()
    names, rows, half = entries["vec_id"].to_numpy(), entries["row"].to_numpy(), e.shape[1] // 2
    first = np.flatnonzero(np.r_[True, cells[1:] != cells[:-1]])
    a, b = np.divmod(cells[first], len(books[1]))
    for low in range(0, queries.num_rows, AT_A_TIME):
        some = queries.slice(low, AT_A_TIME)
        q, own, ids = _matrix(some["embedding"].combine_chunks()), some["row"].to_numpy(), some["query_id"].to_numpy()
        sums = (q[:, :half] @ books[0].T)[:, a] + (q[:, half:] @ books[1].T)[:, b]
        visited = sums >= some["least"].to_numpy()[:, None]
        products = np.full((len(q), len(e)), -np.inf)
        for cell, (start, end) in enumerate(zip(first, np.r_[first[1:], len(e)])):
            at = np.flatnonzero(visited[:, cell])
            products[at, start:end] = q[at] @ e[start:end].T
        at, near, scores = [], [], []
        for i, row in enumerate(products):
            row[rows == own[i]] = -np.inf
            last = np.partition(row, -k)[-k] if len(row) > k else -np.inf
            # Products are summed anew, in one order for all, so that equal vectors tie.
            close = np.flatnonzero((row > -np.inf) & (row >= last - 1e-9 * max(1.0, abs(last)) if last > -np.inf else True))
            exact = (e[close] * q[i]).sum(axis=1)
            order = np.lexsort((names[close], -exact))[:k]
            at.append(np.full(len(order), i))
            near.append(names[close[order]])
            scores.append(exact[order])
        at = np.concatenate(at)
        yield pa.table({"query_row": own[at], "query_id": ids[at], "vec_id": np.concatenate(near), "score": np.concatenate(scores)})


def nearest_neighbours(vectors: DataFrame, query_every: int = 20, k: int = 20, share: float | None = None) -> DataFrame:
    """The ``k`` nearest of ``vectors`` (vec_id, embedding) for each one whose vec_id is divisible by ``query_every``.

    Returns query_id, rank (from 1), vec_id and score, the inner product in double
    precision; ties go to the smaller vec_id. A query's own row is no candidate; with
    fewer candidates than ``k`` all are returned. Rows that repeat a vec_id are vectors
    of their own. ``share`` is the part of all entries that a query is compared with:
    1.0 gives the exact neighbours, None the least part that finds 95% of them, measured
    on a sample. Vectors of different lengths can't be compared, so each length has an
    index of its own. Other columns are ignored; an empty table gives no rows.
    """
    rows = valid_vectors(vectors)
    lengths = sorted(r["n"] for r in rows.select(F.size("embedding").alias("n")).distinct().collect())
    found = [_search(rows.where(F.size("embedding") == n), query_every, k, share) for n in lengths]
    if not found:
        return rows.sparkSession.createDataFrame([], "query_id long, rank int, vec_id long, score double")
    return reduce(DataFrame.unionAll, found)


def _search(rows: DataFrame, query_every: int, k: int, share: float | None) -> DataFrame:
    """``nearest_neighbours`` among valid vectors of one length."""
    sample = rows.select("embedding", "row").orderBy(F.xxhash64("row"), "row").limit(SAMPLE).toPandas()
    x = np.stack(sample["embedding"]).astype(float)
    half = x.shape[1] // 2
    centroids = int(np.clip((rows.count() / 4) ** 0.5, *CENTROIDS))
    books = [fit_centroids(part, centroids) for part in (x[:, :half], x[:, half:])]
    share = needed_share(x, books, k) if share is None else share

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            v = _matrix(batch["embedding"])
            cell = _nearest(v[:, :half], books[0]) * len(books[1]) + _nearest(v[:, half:], books[1])
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(cell, pa.int32())], [*batch.schema.names, "cell"])

    vector = rows.schema["embedding"].dataType.simpleString()
    index = stored(rows.mapInArrow(place, f"vec_id long, embedding {vector}, row long, cell int"), "multi-index")
    sizes = {r["cell"]: r["count"] for r in index.groupBy("cell").count().collect()}
    wanted = max(k + 1, share * sum(sizes.values()))
    layout = shelves(sizes)
    queries = index.where(F.col("vec_id") % query_every == 0)
    groups = -(-queries.count() // QUERIES) or 1

    def visit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        places = {cell: range(shelf, shelf + own) for cell, shelf, own in layout}
        for batch in batches:
            v = _matrix(batch["embedding"])
            first, second = v[:, :half] @ books[0].T, v[:, half:] @ books[1].T
            least, found = np.empty(len(v)), []
            for i in range(len(v)):
                held, on = 0, set()
                for a, b in cells_in_order(first[i], second[i]):
                    cell = a * len(books[1]) + b
                    if cell in sizes:
                        on.update(places[cell])
                        held += sizes[cell]
                        least[i] = first[i, a] + second[i, b]
                    if held >= wanted:
                        break
                found.append(sorted(on))
            # Sums are worked out again at the shelf and may differ in their last digits.
            least -= 1e-9 * np.maximum(1.0, np.abs(least))
            yield pa.RecordBatch.from_pydict({"query_id": batch["vec_id"], "embedding": batch["embedding"], "row": batch["row"],
                                              "least": least, "shelves": pa.array(found, pa.list_(pa.int32()))})

    visits = queries.mapInArrow(visit, f"query_id long, embedding {vector}, row long, least double, shelves array<int>").select(
        "query_id", "embedding", "row", "least", F.explode("shelves").alias("shelf"),
        F.pmod(F.xxhash64("row"), F.lit(groups)).cast("int").alias("many"))
    # At most one row per cell, so this table has a fixed bound.
    cells = F.broadcast(rows.sparkSession.createDataFrame(layout, "cell int, first int, own int"))
    entries = index.join(cells, "cell").select(
        "vec_id", "embedding", "row", "cell", (F.col("first") + F.pmod(F.xxhash64("row"), "own")).cast("int").alias("shelf"),
        F.explode(F.sequence(F.lit(0), F.lit(groups - 1))).alias("many"))

    def compare(asked: pa.Table, held: pa.Table) -> pa.Table:
        none = pa.table({n: pa.array([], t) for n, t in (("query_row", pa.int64()), ("query_id", pa.int64()),
                                                         ("vec_id", pa.int64()), ("score", pa.float64()))})
        return pa.concat_tables([none, *(_best(asked, held, books, k) if asked.num_rows and held.num_rows else ())])

    found = visits.groupBy("shelf", "many").cogroup(entries.groupBy("shelf", "many")).applyInArrow(
        compare, "query_row long, query_id long, vec_id long, score double")
    best = Window.partitionBy("query_row").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k).select(
        "query_id", "rank", "vec_id", "score")


def embedding_neighbours(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Twenty nearest neighbours of every twentieth embedding."""
    return nearest_neighbours(spark.read.parquet(f"{tables_dir}/embeddings.parquet"))

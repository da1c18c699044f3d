"""Hard negatives: for pairs of alike vectors, the best-scoring ones of other labels that stay below them.

Scores are inner products of vectors rounded to integers. Every vector stores its angles to a few
reference directions. Two vectors' angles to one reference bound the angle between them from both sides,
and with their norms the score. Rows lie in windows of like direction; a window is scored only if its
bounds overlap what is asked for.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from confsearch.llm.tables import written

SCALE = 256
REFERENCES, WINDOW = 16, 256
#: Rows and searches that one task compares.
ROWS, SEARCHES = 16_384, 8_192
#: Longest integer vectors that take part: a score of two then fits 64 bits.
LONGEST = 2.0 ** 31
NONE = np.iinfo(np.int64).min
PREPARED = "vec_id long, label long, vector array<long>, norm double, angles array<double>"
FOUND = "search string, vec_id long, score long"


def rounded(vector: Column, scale: int = SCALE) -> Column:
    """Components times ``scale``, rounded down; null if any is null or not finite, or the vector too long."""
    scaled = F.transform(vector.cast("array<double>"), lambda x: F.floor(x * scale).cast("double"))
    length = F.sqrt(F.aggregate(scaled, F.lit(0.0), lambda total, x: total + x * x))
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return F.when(finite & (length < LONGEST), scaled.cast("array<long>"))


def _matrix(vectors: pd.Series, width: int = 0) -> np.ndarray:
    """A row per vector; shorter ones go on with zeros."""
    found = np.zeros((len(vectors), max(width, max(map(len, vectors), default=0))), np.int64)
    for row, vector in zip(found, vectors):
        row[:len(vector)] = vector
    return found


def _prepare(references: list[list[int]], batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Add norms and angles to the reference directions; a zero vector has any angle, so zero will do."""
    for batch in batches:
        x = _matrix(batch["vector"], max(map(len, references))).astype(float)
        to = _matrix(pd.Series(references), x.shape[1]).astype(float)
        norm = np.sqrt((x ** 2).sum(1))
        cosine = x @ to.T / np.maximum(norm, 1)[:, None] / np.sqrt((to ** 2).sum(1))
        yield batch.assign(norm=norm, angles=list(np.arccos(np.clip(cosine, -1, 1))))


def score_bounds(angles: np.ndarray, norms: np.ndarray, low: np.ndarray, high: np.ndarray, least: float, most: float) -> tuple[np.ndarray, np.ndarray]:
    """Smallest and largest score that vectors can have with a window's.

    ``angles`` (a row per vector) and the window's range ``low`` to ``high`` are to the same references,
    ``least`` and ``most`` its norms. Both bounds are widened by more than rounding can amount to."""
    nearest = np.maximum(np.maximum(low - angles, angles - high), 0).max(axis=1)
    farthest = np.minimum(angles + high, 2 * np.pi - angles - low).min(axis=1).clip(0, np.pi)
    below, above = np.cos(farthest), np.cos(nearest)
    slack = 1 + 1e-6 * norms * most
    return (norms * below * np.where(below < 0, most, least) - slack, norms * above * np.where(above < 0, least, most) + slack)


def _products(a: np.ndarray, b: np.ndarray, largest: float) -> np.ndarray:
    """Exact inner products: in floating point where all sums are whole numbers below 2^53."""
    return (a.astype(float) @ b.T.astype(float)).astype(np.int64) if largest < 2.0 ** 52 else a @ b.T


def _search(k: int, same: bool, share: tuple[int, int], asked: pd.DataFrame, rows: pd.DataFrame) -> pd.DataFrame:
    """The ``k`` best rows of each search, whose label is the ``same`` or another.

    With a ``ceiling`` their scores lie between the ``share`` of it and itself."""
    if asked.empty or rows.empty:
        return pd.DataFrame({"search": [], "vec_id": [], "score": []})
    angles = np.stack(rows["angles"])
    rows = rows.iloc[np.lexsort((angles.min(axis=1), angles.argmin(axis=1)))]
    angles, norms, labels, ids = np.stack(rows["angles"]), rows["norm"].to_numpy(), rows["label"].to_numpy(), rows["vec_id"].to_numpy()
    own, own_norms, own_angles = _matrix(asked["vector"]), asked["norm"].to_numpy(), np.stack(asked["angles"])
    x = _matrix(rows["vector"], own.shape[1])
    own = np.pad(own, ((0, 0), (0, x.shape[1] - own.shape[1])))
    if asked["ceiling"].isna().all():
        floor, ceiling = np.full(len(asked), NONE + 1), np.full(len(asked), np.iinfo(np.int64).max)
    else:
        ceiling = asked["ceiling"].to_numpy(np.int64)
        floor = np.array([-(-c * share[0] // share[1]) for c in ceiling.tolist()], np.int64)
    best, best_ids = np.full((len(asked), k), NONE), np.full((len(asked), k), np.iinfo(np.int64).max)
    for start in range(0, len(rows), WINDOW):
        at = slice(start, start + WINDOW)
        low, high = score_bounds(own_angles, own_norms, angles[at].min(0), angles[at].max(0), norms[at].min(), norms[at].max())
        open_ = np.flatnonzero((high >= np.maximum(floor, best[:, -1])) & (low <= ceiling))
        if not len(open_):
            continue
        scores = _products(own[open_], x[at], own_norms[open_].max() * norms[at].max())
        fits = (labels[at] == asked["label"].to_numpy()[open_, None]) == same
        fits &= (ids[at] != asked["vec_id"].to_numpy()[open_, None]) & (scores >= np.maximum(floor, best[:, -1])[open_, None]) & (scores <= ceiling[open_, None])
        some = np.flatnonzero(fits.any(axis=1))
        if len(some):
            to = open_[some]
            scores = np.concatenate([best[to], np.where(fits[some], scores[some], NONE)], axis=1)
            among = np.concatenate([best_ids[to], np.broadcast_to(ids[at], (len(some), len(ids[at])))], axis=1)
            first = np.lexsort((among, ~scores), axis=1)[:, :k]  # ~ turns the order round and can't overflow
            best[to], best_ids[to] = np.take_along_axis(scores, first, 1), np.take_along_axis(among, first, 1)
    row, col = np.nonzero(best > NONE)
    return pd.DataFrame({"search": asked["search"].to_numpy()[row], "vec_id": best_ids[row, col], "score": best[row, col]})


def _best_rows(searches: DataFrame, rows: DataFrame, k: int, same: bool, share: tuple[int, int] = (0, 1)) -> DataFrame:
    """``search``, ``vec_id``, ``score`` and ``place`` (from 1) of the best ``rows`` for each of ``searches``.

    Blocks of searches meet blocks of rows, so a task's data are bounded; each gives at most ``k`` rows a search."""
    blocks = lambda df, size: max(1, -(-df.count() // size))
    n_rows, n_searches = blocks(rows, ROWS), blocks(searches, SEARCHES)
    block = lambda key, count: F.pmod(F.xxhash64(key), F.lit(count))
    copies = lambda count: F.explode(F.sequence(F.lit(0).cast("long"), F.lit(count - 1).cast("long")))
    left = searches.select("*", block("search", n_searches).alias("i"), copies(n_rows).alias("j"))
    right = rows.select(*(F.col(c).alias(c) for c in rows.columns), copies(n_searches).alias("i"), block("vec_id", n_rows).alias("j"))
    search = partial(_search, k, same, share)
    found = left.groupBy("i", "j").cogroup(right.groupBy("i", "j")).applyInPandas(lambda a, b: search(a, b), FOUND)
    place = F.row_number().over(Window.partitionBy("search").orderBy(F.desc("score"), "vec_id"))
    return found.withColumn("place", place).where(F.col("place") <= k)


def hard_negatives(vectors: DataFrame, anchors: Column, positives: int = 5, negatives: int = 5, share: tuple[int, int] = (4, 5),
                   scale: int = SCALE) -> DataFrame:
    """Mine ``vectors`` (vec_id, embedding, label) for the rows that the condition ``anchors`` selects.

    An anchor's positives are the best-scoring other rows of its label. For each, the negatives are the
    best rows of other labels that score at most as much and at least the fraction ``share`` of it. Ties
    go to the smaller vec_id. Returns ``anchor_id``, ``positive_id``, ``rank`` from 1, ``negative_id``,
    ``positive_score`` and ``negative_score``.

    Rows take no part if the id, the label or any component is null, a component isn't finite, or the
    scaled vector is longer than 2^31. Of a repeated vec_id the smallest row counts. Shorter vectors count
    as if zeros followed."""
    spark = vectors.sparkSession
    clean = vectors.select(F.col("vec_id").cast("long").alias("vec_id"), F.col("label").cast("long").alias("label"), rounded(F.col("embedding"), scale).alias("vector"),
                           F.coalesce(anchors, F.lit(False)).alias("anchor")).where("vec_id is not null and label is not null and vector is not null")
    clean = clean.groupBy("vec_id").agg(F.min(F.struct("label", "vector", "anchor")).alias("row")).select("vec_id", "row.*")
    rows = written(clean, "rounded")
    references = [r["vector"] for r in rows.where(F.exists("vector", lambda x: x != 0)).orderBy(F.xxhash64("vec_id"), "vec_id").limit(REFERENCES).collect()]
    angles = partial(_prepare, references or [[1]])
    rows = written(rows.mapInPandas(lambda batches: angles(batches), f"{PREPARED}, anchor boolean"), "angles")
    asked = rows.where("anchor").select(F.col("vec_id").cast("string").alias("search"), "vec_id", "label", "vector", "norm", "angles")
    rows = rows.drop("anchor")
    pairs = _best_rows(asked.withColumn("ceiling", F.lit(None).cast("long")), rows, positives, True)
    pairs = written(pairs.select(F.concat_ws(":", "search", "vec_id").alias("search"), F.col("search").cast("long").alias("anchor_id"),
                                 F.col("vec_id").alias("positive_id"), F.col("score").alias("ceiling")), "positives")
    searches = asked.drop("search").join(pairs, F.col("vec_id") == F.col("anchor_id")).select("search", "vec_id", "label", "vector", "norm", "angles", "ceiling")
    found = _best_rows(searches, rows, negatives, False, share)
    found = found.select(F.col("search").alias("_search"), F.col("vec_id").alias("negative_id"), F.col("score").alias("negative_score"), F.col("place").alias("rank"))
    return pairs.join(found, F.col("search") == F.col("_search")).select(
        "anchor_id", "positive_id", F.col("rank").cast("int").alias("rank"), "negative_id", F.col("ceiling").alias("positive_score"), "negative_score")

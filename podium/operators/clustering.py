"""Weighted k-means to an exact fixed point.

Repeated points are first collapsed into (point, weight) rows with one
aggregation; point sets such as (height, weight) pairs stay small however
many rows share them. Spark ML's k-means (k-means|| seeding) finds the
clusters on the weighted points; Lloyd steps then run until the assignment
no longer changes, so every centre is exactly the mean of the points nearest
to it. The k centres are the only data that reach the driver.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def weighted_points(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Distinct points over the columns (all present) with their multiplicity."""
    present = df
    for c in columns:
        present = present.where(F.col(c).isNotNull())
    return present.groupBy(*[F.col(c).cast("double").alias(c) for c in columns]).agg(
        F.count(F.lit(1)).cast("double").alias("multiplicity")
    )


def nearest_centre(columns: Sequence[str], centres: Sequence[Sequence[float]]) -> Column:
    """Index of the nearest centre by Euclidean distance; ties go to the lower index.

    Squared distances to every centre are computed once into an array; the
    first position holding the minimum is the answer.
    """
    dists = []
    for centre in centres:
        terms = [(F.col(c) - F.lit(float(v))) * (F.col(c) - F.lit(float(v))) for c, v in zip(columns, centre)]
        total = terms[0]
        for t in terms[1:]:
            total = total + t
        dists.append(total)
    arr = F.array(*dists)
    return (F.array_position(arr, F.array_min(arr)) - 1).cast("int")


def _partial_sums(columns: Sequence[str], centres: list[list[float]]):
    """Per-partition function: nearest centre of each point, then per-cluster
    weight and weighted coordinate sums (at most k rows per partition)."""
    import numpy as np
    import pandas as pd

    cx = np.asarray(centres, dtype="float64")
    names = ["weight"] + [f"sum_{j}" for j in range(len(columns))]

    def run(batches):
        totals = np.zeros((len(centres), 1 + len(columns)))
        for pdf in batches:
            if pdf.empty:
                continue
            xy = pdf[list(columns)].to_numpy(dtype="float64")
            w = pdf["multiplicity"].to_numpy(dtype="float64")
            # Same arithmetic as nearest_centre: sum of squared differences,
            # first minimum wins.
            d = ((xy[:, None, :] - cx[None, :, :]) * (xy[:, None, :] - cx[None, :, :])).sum(axis=2)
            nearest = d.argmin(axis=1)
            np.add.at(totals[:, 0], nearest, w)
            for j in range(len(columns)):
                np.add.at(totals[:, 1 + j], nearest, w * xy[:, j])
        out = pd.DataFrame(totals, columns=names)
        out.insert(0, "cluster", np.arange(len(centres), dtype="int32"))
        yield out[out["weight"] > 0]

    schema = "cluster int, " + ", ".join(f"{n} double" for n in names)
    return run, schema


def _lloyd_step(points: DataFrame, columns: Sequence[str], centres: list[list[float]]):
    """Assign points to their nearest centre; return the new centres and member counts.

    Each partition assigns its points with numpy and emits one row of sums
    per cluster; the only shuffle carries at most k rows per partition.
    """
    run, schema = _partial_sums(columns, centres)
    sums = points.select(*columns, "multiplicity").mapInPandas(run, schema)
    rows = {
        r["cluster"]: r
        for r in sums.groupBy("cluster")
        .agg(F.sum("weight").alias("weight"), *[F.sum(f"sum_{j}").alias(f"sum_{j}") for j in range(len(columns))])
        .collect()
    }
    new, members = [], []
    for i, old in enumerate(centres):
        r = rows.get(i)
        if r is not None and r["weight"]:
            new.append([r[f"sum_{j}"] / r["weight"] for j in range(len(columns))])
            members.append(int(r["weight"]))
        else:
            new.append(list(old))
            members.append(0)
    return new, members


def _close(a: list[list[float]], b: list[list[float]], rel: float) -> bool:
    return all(abs(x - y) <= rel * max(1.0, abs(x), abs(y)) for ca, cb in zip(a, b) for x, y in zip(ca, cb))


def kmeans(
    df: DataFrame,
    columns: Sequence[str],
    k: int,
    seed: int = 7,
    max_iter: int = 200,
    tolerance: float = 1e-12,
) -> tuple[list[list[float]], list[int]]:
    """Centres (ordered by their coordinates) and member counts of a k-means fixed point.

    Rows with a NULL in any column are left out; repeated rows count with
    their multiplicity. Raises if no fixed point is reached in max_iter steps.
    """
    from pyspark.ml.clustering import KMeans
    from pyspark.ml.feature import VectorAssembler

    # Checkpointing cuts the lineage back to the input; the persisted copy keeps
    # the Lloyd steps in memory (recomputed from the checkpoint if an executor
    # is lost).
    points = weighted_points(df, columns).checkpoint(eager=True).persist()
    distinct = points.limit(k).count()
    if distinct == 0:
        points.unpersist()
        return [], []
    features = VectorAssembler(inputCols=list(columns), outputCol="features").transform(points)
    model = KMeans(k=min(k, distinct), seed=seed, weightCol="multiplicity", maxIter=50, tol=1e-6).fit(features)
    centres = sorted([float(v) for v in c] for c in model.clusterCenters())
    target = min(k, points.limit(k).count())
    members: list[int] = []
    try:
        for _ in range(max_iter):
            while len(centres) < target:
                centres.append(_farthest_point(points, columns, centres))
            new, members = _lloyd_step(points, columns, centres)
            empty = [i for i, m in enumerate(members) if m == 0]
            if empty:
                # Re-seed an empty cluster at the point farthest from its centre.
                new = [c for i, c in enumerate(new) if i not in empty]
                centres = new
                continue
            if _close(new, centres, tolerance):
                centres = new
                break
            centres = new
        else:
            raise RuntimeError(f"k-means didn't settle within {max_iter} steps; allow more")
    finally:
        points.unpersist()
    return centres, members


def _farthest_point(points: DataFrame, columns: Sequence[str], centres: list[list[float]]) -> list[float]:
    """The point whose distance to its nearest centre is largest (first such point in order)."""
    if not centres:
        row = points.orderBy(*columns).first()
        return [float(row[c]) for c in columns]
    dists = [
        sum(((F.col(c) - F.lit(float(v))) * (F.col(c) - F.lit(float(v))) for c, v in zip(columns, centre)), F.lit(0.0))
        for centre in centres
    ]
    nearest = F.array_min(F.array(*dists))
    row = points.orderBy(nearest.desc(), *columns).first()
    return [float(row[c]) for c in columns]


def kmeans_table(df: DataFrame, columns: Sequence[str], k: int, seed: int = 7) -> DataFrame:
    """kmeans as a DataFrame: (cluster, <columns>..., members)."""
    centres, members = kmeans(df, columns, k, seed)
    spark = df.sparkSession
    schema = "cluster int, " + ", ".join(f"{c.lower()} double" for c in columns) + ", members bigint"
    rows = [(i, *centre, m) for i, (centre, m) in enumerate(zip(centres, members))]
    return spark.createDataFrame(rows, schema)

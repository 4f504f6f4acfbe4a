"""K-means clustering of transactions into segments, such as payments, sweeps and payouts."""

from __future__ import annotations

import logging

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    broadcast,
    col,
    count,
    lit,
    log1p,
    sqrt,
    stddev_pop,
    struct,
)

from ledgermart.schemas import TRANSACTION_KEY
from ledgermart.sources.scratch import materialize

log = logging.getLogger(__name__)

SEGMENT_COUNT = 4
FEATURES = ("input_count", "output_count", "size_bytes", "output_total_usd")

_ROWS_PER_TASK = 2_000_000
_MIN_TASKS = 8
_MAX_ITERATIONS = 100
# Round means to this many digits to mask floating-point differences caused by the merge order of partial sums.
_ROUNDING_DIGITS = 12


def segment_transactions(
    transactions: DataFrame, num_segments: int = SEGMENT_COUNT, seed: int = 0
) -> DataFrame:
    """Return each current transaction's ``segment`` and its ``distance`` from that segment's centroid.

    The features are the log-transformed, standardized counts, size and value. Transactions with a null
    or negative feature are excluded.
    """
    valid = transactions.where(" AND ".join(f"{name} >= 0" for name in FEATURES))
    log_features = materialize(
        valid.select(*TRANSACTION_KEY, *(log1p(name).alias(name) for name in FEATURES))
    )
    stat_exprs = (
        struct(
            F.round(avg(name), _ROUNDING_DIGITS),
            F.round(stddev_pop(name), _ROUNDING_DIGITS),
        )
        for name in FEATURES
    )
    row_count, *stats = log_features.agg(count("*"), *stat_exprs).first()
    z_scores = {
        name: (col(name) - mean) / stddev
        for name, (mean, stddev) in zip(FEATURES, stats)
        if stddev
    }
    if not z_scores:
        return log_features.select(
            *TRANSACTION_KEY, lit(0).alias("segment"), lit(0.0).alias("distance")
        )
    points = log_features.withColumns(
        {name: z_scores.get(name, lit(0.0)) for name in FEATURES}
    )

    feature_vector = array_to_vector(array(*FEATURES))
    # Initialization samples rows by position in a partition. A fixed order makes it deterministic across runs and clusters.
    distinct_points = (
        points.groupBy(*FEATURES)
        .agg(count("*").alias("copies"))
        .repartition(_MIN_TASKS + row_count // _ROWS_PER_TASK, *FEATURES)
        .sortWithinPartitions(*FEATURES)
        .select(feature_vector.alias("features"), "copies")
    )
    kmeans = KMeans(
        k=num_segments,
        seed=seed,
        initSteps=num_segments,
        maxIter=_MAX_ITERATIONS,
        tol=1e-3,
        weightCol="copies",
    )
    model = kmeans.setPredictionCol("segment").fit(distinct_points)
    if model.summary.numIter >= _MAX_ITERATIONS:
        log.warning(
            "the segments were still moving after %d rounds and are taken as they stand",
            _MAX_ITERATIONS,
        )
    predictions = model.transform(points.withColumn("features", feature_vector))

    means = (
        F.round(avg(name), _ROUNDING_DIGITS).alias(f"centre_{name}")
        for name in FEATURES
    )
    centroids = predictions.groupBy("segment").agg(*means)
    squared_distance = sum(
        (col(name) - col(f"centre_{name}")) ** 2 for name in FEATURES
    )
    # The centroids are safe to broadcast: there is one row per segment.
    return predictions.join(broadcast(centroids), "segment").select(
        *TRANSACTION_KEY, "segment", sqrt(squared_distance).alias("distance")
    )

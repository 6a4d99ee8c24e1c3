"""Buyer segmentation by recency, frequency and monetary value (RFM)."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillroll.workspace import cached

RFM_COLUMNS = ("recency_days", "order_count", "net_spend")


def buyer_segments(rfm: DataFrame, num_segments: int = 5, seed: int = 0) -> DataFrame:
    """Add ``segment`` by k-means on standardised log RFM features, numbered by ascending spend.

    Centroids are fitted on all distinct feature vectors, weighted by buyer count. There are fewer
    than ``num_segments`` segments only if there are fewer distinct vectors.
    """
    features = _standardise_features(rfm)
    points = rfm.groupBy(F.array(*features).alias("point")).agg(
        F.count("*").alias("buyers")
    )
    with cached(
        points.select(array_to_vector("point").alias("features"), "buyers")
    ) as training:
        k = min(num_segments, training.count())
        if k < 2:
            return rfm.withColumn("segment", F.lit(0))
        kmeans = KMeans(k=k, weightCol="buyers", seed=seed, initSteps=k, maxIter=100)
        model = kmeans.fit(training)
    centroids = sorted(
        (centroid.tolist() for centroid in model.clusterCenters()), key=lambda c: c[-1]
    )
    distances = F.array(
        *(
            sum((x - c) ** 2 for x, c in zip(features, centroid))
            for centroid in centroids
        )
    )
    nearest = F.array_position(distances, F.array_min(distances)) - 1
    return rfm.withColumn("segment", nearest.cast("int"))


def _standardise_features(rfm: DataFrame) -> list[Column]:
    """Return z-scores of the log-transformed RFM columns. Negative spend is clipped to zero."""
    log_features = [F.log1p(F.greatest(name, F.lit(0))) for name in RFM_COLUMNS]
    stats = rfm.agg(*(F.array(F.avg(x), F.stddev_pop(x)) for x in log_features)).first()
    return [
        (x - mean) / stddev if stddev else F.lit(0.0)
        for x, (mean, stddev) in zip(log_features, stats)
    ]

"""K-means clustering of disks by temperature, age and wear."""

from pyspark.ml import Pipeline
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import StandardScaler, VectorAssembler
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, greatest, lit, log1p

from platterwatch.operators.common import filter_not_null
from platterwatch.schemas import HOURS, REALLOCATED, TEMPERATURE
from platterwatch.sources.scratch import materialize

_FEATURE_COLUMNS = ["mean_s194", "max_hours", "wear"]


def build_disk_features(readings: DataFrame) -> DataFrame:
    """Compute each disk's mean temperature, maximum age and ``wear`` (log1p of its peak reallocated sector count)."""
    return (
        filter_not_null(readings, "serial_number", TEMPERATURE, HOURS)
        .filter(col(REALLOCATED) >= 0)
        .groupBy("serial_number")
        .agg(avg(TEMPERATURE), F.max(HOURS), log1p(F.max(REALLOCATED)))
        .toDF("serial_number", *_FEATURE_COLUMNS)
    )


def cluster_disks(
    readings: DataFrame, num_clusters: int = 6, seed: int = 1
) -> DataFrame:
    """Run k-means on the standardised features and return each disk's features and ``cluster_id``."""
    disk_features = materialize(build_disk_features(readings), "disk-traits")
    # K-means needs at least two distinct points.
    if not disk_features.agg(
        greatest(*(F.min(feature) < F.max(feature) for feature in _FEATURE_COLUMNS))
    ).first()[0]:
        return disk_features.withColumn("cluster_id", lit(0))
    stages = [
        VectorAssembler(inputCols=_FEATURE_COLUMNS, outputCol="traits"),
        StandardScaler(inputCol="traits", outputCol="features", withMean=True),
        KMeans(
            k=num_clusters, seed=seed, maxIter=60, tol=0.005, predictionCol="cluster_id"
        ),
    ]
    return (
        Pipeline(stages=stages)
        .fit(disk_features)
        .transform(disk_features)
        .select(*disk_features.columns, "cluster_id")
    )

"""Cluster locations by item distribution so that similar locations can be compared."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, desc, lit, when, zeroifnull

from tallymark.operators.relational import COUNT, count_by, sum_by
from tallymark.plans.network import valid_detections
from tallymark.runtime.scratch import materialize
from tallymark.sources.tables import ITEM, LOCATION_ID

_MAX_ITERATIONS = 50

# About half of all initialisations merge two location types into one cluster, so keep the best of several runs.
_NUM_INITIALISATIONS = 4


def location_mix_clusters(
    spark: SparkSession,
    data_dir: str,
    clusters: int = 6,
    items: int = 30,
    seed: int = 0,
) -> DataFrame:
    """Assign each location to one of ``clusters`` clusters by its shares of the ``items`` most frequent items."""
    labelled_df = valid_detections(spark, data_dir).dropna(subset=[ITEM])
    return cluster_by_item_mix(
        materialize(count_by(labelled_df, [LOCATION_ID, ITEM])), clusters, items, seed
    )


def cluster_by_item_mix(
    counts_df: DataFrame, clusters: int, items: int, seed: int
) -> DataFrame:
    """Run k-means on the item shares of each non-null location id, given counts per location id and item."""
    top_items_df = sum_by(counts_df, [ITEM]).orderBy(desc(COUNT), ITEM).limit(items)
    item_names = [row[ITEM] for row in top_items_df.collect()]
    shares = (
        zeroifnull(F.sum(when(col(ITEM) == name, col(COUNT)))) / F.sum(COUNT)
        for name in item_names
    )
    features_df = materialize(
        counts_df.filter(col(LOCATION_ID).isNotNull() & col(ITEM).isin(item_names))
        .groupBy(LOCATION_ID)
        .agg(
            F.sum(COUNT).alias("detection_count"),
            array(*shares).cast("array<double>").alias("mix"),
        )
    ).withColumn("mix", array_to_vector(col("mix")))
    if features_df.isEmpty():
        return features_df.drop("mix").withColumn("cluster", lit(0))
    kmeans = KMeans(
        featuresCol="mix", predictionCol="cluster", k=clusters, maxIter=_MAX_ITERATIONS
    )
    models = (
        kmeans.setSeed(seed + run).fit(features_df)
        for run in range(_NUM_INITIALISATIONS)
    )
    return (
        min(models, key=lambda model: model.summary.trainingCost)
        .transform(features_df)
        .drop("mix")
    )

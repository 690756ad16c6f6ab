"""Customer segmentation by recency, frequency and monetary value (RFM)."""

from datetime import date

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bookwright.functions.keys import COMPANY
from bookwright.functions.money import converted, total
from bookwright.operators.staging import StagedTables

_FEATURE_EXPRS = (
    "log1p(recency_days)",
    "log1p(document_count)",
    "log1p(greatest(revenue, 0))",
)


def customer_profiles(staged: StagedTables, as_of: date) -> DataFrame:
    """Compute each customer's recency, frequency and revenue from sales before ``as_of``."""
    return (
        staged.documents("invoice", "sales_receipt")
        .filter("customer_id IS NOT NULL AND total_amount > 0")
        .filter(F.col("transaction_date") < as_of)
        .withColumn("worth", converted("total_amount"))
        .groupBy(COMPANY, "customer_id")
        .agg(
            F.datediff(F.lit(as_of), F.max("transaction_date")).alias("recency_days"),
            F.expr("count(*) AS document_count"),
            total("worth").alias("revenue"),
        )
    )


def assign_segments(
    profiles: DataFrame, num_segments: int = 5, seed: int = 1
) -> DataFrame:
    """Add ``segment`` to ``customer_profiles`` using k-means on log-transformed, standardised features.

    Segments are numbered from 0 in ascending order of revenue. The input is scanned several times.
    """
    stat_exprs = (f"array(avg({expr}), stddev_pop({expr}))" for expr in _FEATURE_EXPRS)
    feature_stats = profiles.selectExpr(*stat_exprs).first()
    if not any(stddev for _, stddev in feature_stats):
        return profiles.selectExpr("*", "0 AS segment")
    scaled_features = [
        (F.expr(expr) - mean) / stddev if stddev else F.lit(0.0)
        for expr, (mean, stddev) in zip(_FEATURE_EXPRS, feature_stats, strict=True)
    ]
    with_features = profiles.withColumn(
        "features", array_to_vector(F.array(*scaled_features))
    )
    model = KMeans(k=num_segments, seed=seed, maxIter=100, tol=5e-3).fit(with_features)
    revenues = [center[-1] for center in model.clusterCenters()]
    clusters_by_revenue = sorted(range(len(revenues)), key=revenues.__getitem__)
    segment_ids = F.array(
        *(F.lit(clusters_by_revenue.index(cluster)) for cluster in range(len(revenues)))
    )
    return model.transform(with_features).select(
        *profiles.columns, F.get(segment_ids, "prediction").alias("segment")
    )

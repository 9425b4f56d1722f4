"""Playing styles: per-minute player profiles, similarity search and clustering."""

from collections.abc import Sequence

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hooplake.functions.numbers import ratio_of_sums
from hooplake.operators.neighbors import nearest_neighbors
from hooplake.plans.boxscore import clean_boxscore
from hooplake.scratch import materialize_with_metrics

# Points, three-point and free-throw attempts, rebounds, assists and blocks.
STYLE_STATS = ("PTS", "FG3A", "FTA", "TRB", "AST", "BLK")
MIN_LINES = 10

Point = Sequence[float]


def style_profiles(boxscore: DataFrame) -> DataFrame:
    """Build a `profile` of z-scored per-minute rates for each player with at least `MIN_LINES` complete stat lines."""
    # Aggregate conditionally instead of filtering first, so each stat is parsed only once.
    is_complete = (F.col("minutes_played") > 0) & F.isnotnull(
        sum(F.col(stat).cast("bigint") for stat in STYLE_STATS)
    )
    minutes = F.when(is_complete, F.col("minutes_played"))
    rates = (
        clean_boxscore(boxscore.where("playerName != ''"), STYLE_STATS)
        .groupBy("player")
        .agg(
            F.count(minutes).alias("line_count"),
            *(
                ratio_of_sums(F.when(is_complete, F.col(stat)), minutes).alias(stat)
                for stat in STYLE_STATS
            ),
        )
        .where(F.col("line_count") >= MIN_LINES)
    )
    rates, moments = materialize_with_metrics(
        rates,
        **{stat: F.array(F.avg(stat), F.stddev_pop(stat)) for stat in STYLE_STATS},
    )

    def standardize(stat: str) -> Column:
        mean, stddev = moments[stat]
        # Allow for floating-point error: equal rates can differ depending on the order minutes were summed in.
        is_constant = mean is None or stddev <= 1e-12 * abs(mean)
        return F.lit(0.0) if is_constant else (F.col(stat) - mean) / stddev

    return rates.select(
        "player", "line_count", F.array(*map(standardize, STYLE_STATS)).alias("profile")
    )


def find_similar_players(boxscore: DataFrame, k: int = 5) -> DataFrame:
    """Find each player's `k` nearest neighbors by style profile."""
    return nearest_neighbors(style_profiles(boxscore), "player", "profile", k)


def _distances_to_centers(centers: Sequence[Point]) -> Column:
    """Return an array of Euclidean distances from `profile` to each cluster center."""

    def build_distance_sql(center: Point) -> str:
        return f"sqrt({' + '.join(f'pow(profile[{axis}] - {value!r}D, 2)' for axis, value in enumerate(center))})"

    return F.array(*(F.expr(build_distance_sql(center)) for center in centers))


def _assign_clusters(profiles: DataFrame, centers: Sequence[Point]) -> DataFrame:
    min_distance = F.array_min("distances")
    return profiles.withColumn("distances", _distances_to_centers(centers)).withColumns(
        {
            "style": (F.array_position("distances", min_distance) - 1).cast("int"),
            "distance": min_distance,
        }
    )


def cluster_player_styles(
    boxscore: DataFrame, num_clusters: int = 5, seed: int = 1
) -> DataFrame:
    """Cluster profiles with k-means and return each player's cluster (`style`) and distance to its centroid."""
    profiles = style_profiles(boxscore)
    origin = [0.0] * len(STYLE_STATS)
    if profiles.isEmpty():
        return _assign_clusters(profiles, [origin]).select(
            "player", "line_count", "style", "distance"
        )
    vectors = profiles.select(array_to_vector("profile").alias("features"))
    # The default block solver fails when there are fewer distinct points than clusters.
    model = KMeans(
        k=num_clusters, solver="row", initSteps=3, maxIter=200, tol=0.005, seed=seed
    ).fit(vectors)
    centers = [center.tolist() for center in model.clusterCenters()]

    while True:
        assignments = _assign_clusters(profiles, centers)
        clusters = assignments.groupBy("style").agg(
            F.array(
                *(F.avg(F.col("profile")[axis]) for axis in range(len(STYLE_STATS)))
            ).alias("mean"),
            F.max(F.struct("distance", "profile")).alias("farthest"),
        )
        clusters = sorted(clusters.collect())
        outlier = max(cluster.farthest for cluster in clusters)
        if len(clusters) == num_clusters or outlier.distance < 1e-9:
            break
        # With many duplicate profiles, k-means can leave a cluster empty. Reseed it with the farthest point.
        centers = [centers[cluster.style] for cluster in clusters] + [outlier.profile]

    centroids = {cluster.style: cluster.mean for cluster in clusters}
    distance = _distances_to_centers(
        [centroids.get(style, origin) for style in range(num_clusters)]
    )[F.col("style")]
    return assignments.select(
        "player", "line_count", "style", distance.alias("distance")
    )

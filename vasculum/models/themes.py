"""Cluster trips into themes based on their habitat descriptions."""

from itertools import combinations

import numpy as np
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import IDF, ElementwiseProduct, HashingTF, Normalizer
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, explode, expr, lit, sqrt

from vasculum.columns import TRIP_ID
from vasculum.functions.text import tokens
from vasculum.operators.cleaning import filter_clustered_rows
from vasculum.scaling.joins import join_hot
from vasculum.scaling.ordered import top_n_per_group
from vasculum.sources.scratch import materialize

# Stop words carry no habitat information, so they are ranked last when labelling a theme.
STOP_WORDS = (
    "a",
    "and",
    "at",
    "by",
    "for",
    "from",
    "in",
    "mostly",
    "near",
    "of",
    "on",
    "the",
    "under",
    "with",
)

_HASH_BUCKETS = 1 << 14
_WORDS_PER_THEME = 6
# K-means converges when no centroid moves further than this. The input vectors have unit length.
_TOLERANCE = 0.02
# K-means often merges two themes while splitting a third. Over-clustering and then merging
# the most similar clusters avoids this without a second pass over the trips.
_CLUSTERS_PER_THEME = 3


def cluster_habitat_themes(
    specimens: DataFrame, trips: DataFrame, max_themes: int = 8, seed: int = 1
) -> DataFrame:
    """Cluster trips with habitat text into at most ``max_themes`` themes, labelled by their top-weighted words.

    The words from each trip's summary and specimens form an L2-normalized TF-IDF vector, and k-means clusters the
    hashed vectors. Themes are numbered by descending size. Theme labels and ``closeness``, the cosine similarity
    between a trip and its theme, are then computed from the unhashed words.
    """
    descriptions = filter_clustered_rows(
        specimens.select(TRIP_ID, "habitat").union(trips.select(TRIP_ID, "habitat"))
    )
    # Log-scale term frequencies to keep the token list short even for large trips.
    term_counts = materialize(
        descriptions.select(TRIP_ID, explode(tokens("habitat")).alias("word"))
        .groupBy(TRIP_ID, "word")
        .agg(expr("int(log2(count(*))) + 1 AS count"))
    )
    if term_counts.isEmpty():
        return term_counts.selectExpr(
            TRIP_ID, "0L AS theme_id", "'' AS theme_words", "0D AS closeness"
        )

    vectors = materialize(_build_hashed_vectors(term_counts))
    return _describe_themes(
        materialize(
            _compute_normalized_weights(term_counts, vectors.count()).join(
                _assign_themes(vectors, max_themes, seed), TRIP_ID
            )
        )
    )


def _assign_themes(vectors: DataFrame, max_themes: int, seed: int) -> DataFrame:
    """Cluster the vectors and return each trip's ``theme_id``."""
    # Spark's k-means fails if it finds fewer than k distinct initial centroids, so count them first.
    kmeans = KMeans(
        k=max_themes * _CLUSTERS_PER_THEME, seed=seed, maxIter=0, tol=_TOLERANCE
    )
    while (num_centroids := len(kmeans.fit(vectors).clusterCenters())) < kmeans.getK():
        if num_centroids == 1:
            return vectors.selectExpr(TRIP_ID, "1L AS theme_id")
        kmeans.setK(num_centroids)
    model = kmeans.setMaxIter(2**31 - 1).fit(vectors)
    cluster_to_theme = _merge_clusters(
        np.array(model.clusterCenters()), model.summary.clusterSizes, max_themes
    )
    return model.transform(vectors).select(
        TRIP_ID,
        lit(cluster_to_theme)[col("prediction")].cast("bigint").alias("theme_id"),
    )


def _build_hashed_vectors(term_counts: DataFrame) -> DataFrame:
    documents = term_counts.groupBy(TRIP_ID).agg(
        expr("flatten(collect_list(array_repeat(word, count))) AS words")
    )
    hashed = HashingTF(
        numFeatures=_HASH_BUCKETS, inputCol="words", outputCol="counts"
    ).transform(documents)
    # Smooth the IDF by adding one inside the logarithm, so a word present in every trip keeps a nonzero weight.
    smoothed_idf = np.logaddexp(
        0, IDF(inputCol="counts", outputCol="unused").fit(hashed).idf.toArray()
    )
    tfidf = ElementwiseProduct(
        scalingVec=smoothed_idf, inputCol="counts", outputCol="weighted"
    ).transform(hashed)
    return (
        Normalizer(inputCol="weighted", outputCol="features")
        .transform(tfidf)
        .select(TRIP_ID, "features")
    )


def _compute_normalized_weights(term_counts: DataFrame, num_trips: int) -> DataFrame:
    smoothed_idf = term_counts.groupBy("word").agg(
        expr(f"ln(1 + {num_trips + 1} / (count(*) + 1)) AS rarity")
    )
    tfidf = expr("count * rarity")
    l2_norm = sqrt(F.sum(tfidf * tfidf).over(Window.partitionBy(TRIP_ID)))
    return join_hot(term_counts, smoothed_idf, "word").select(
        TRIP_ID, "word", (tfidf / l2_norm).alias("weight")
    )


def _describe_themes(weights: DataFrame) -> DataFrame:
    """Compute each trip's theme label and cosine similarity from its ``theme_id`` and word weights."""
    theme_weights = materialize(
        weights.groupBy("theme_id", "word").agg(F.sum("weight").alias("total"))
    )
    with_sort_keys = theme_weights.withColumns(
        {"is_filler": col("word").isin(*STOP_WORDS), "lightness": -col("total")}
    )
    labels = (
        top_n_per_group(
            with_sort_keys,
            ["theme_id"],
            ["is_filler", "lightness", "word"],
            _WORDS_PER_THEME,
        )
        .groupBy("theme_id")
        .agg(
            expr(
                "array_join(sort_array(collect_list(struct(position, word))).word, ', ') AS theme_words"
            )
        )
    )
    theme_lookup = labels.join(
        theme_weights.groupBy("theme_id").agg(
            expr("sqrt(sum(total * total)) AS length")
        ),
        "theme_id",
    )
    return (
        join_hot(weights, theme_weights, ["theme_id", "word"])
        .groupBy(TRIP_ID, "theme_id")
        .agg(expr("sum(weight * total) AS product"))
        .join(broadcast(theme_lookup), "theme_id")
        .selectExpr(
            TRIP_ID,
            "theme_id",
            "theme_words",
            "least(product / length, 1D) AS closeness",
        )
    )


def _merge_clusters(
    centroids: np.ndarray, cluster_sizes: list[int], max_themes: int
) -> list[int]:
    """Merge clusters by Ward linkage until at most ``max_themes`` remain, and return each cluster's theme id."""
    gram_matrix = centroids @ centroids.T

    def compute_merge_cost(pair: tuple[int, int]) -> float:
        left, right = (groups[index] for index in pair)
        weight_diff = left / left.sum() - right / right.sum()
        return (
            weight_diff @ gram_matrix @ weight_diff / (1 / left.sum() + 1 / right.sum())
        )

    # Each group is a vector holding the sizes of its member clusters and zeros elsewhere.
    groups = [group for group in np.diag(cluster_sizes) if group.any()]
    while len(groups) > max_themes:
        target_index, source_index = min(
            combinations(range(len(groups)), 2), key=compute_merge_cost
        )
        groups[target_index] = groups[target_index] + groups.pop(source_index)
    groups.sort(key=lambda group: -group.sum())
    return (np.argmax(groups, axis=0) + 1).tolist()

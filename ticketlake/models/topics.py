"""Unsupervised topic clustering of ticket titles, independent of the subject catalogue."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import IDF, ElementwiseProduct, HashingTF, StopWordsRemover
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ticketlake.functions.columns import sql_string
from ticketlake.functions.text import words
from ticketlake.operators.joins import lookup_join
from ticketlake.schemas import TICKET_KEY
from ticketlake.scratch import materialize, materialize_with_metrics

_WORDS_PER_TOPIC = 5
# Added to the IDF so that a word present in every title keeps some weight and no title becomes the zero vector.
_MIN_WEIGHT = 0.01


def assign_title_topics(
    bronze: DataFrame,
    topics: int = 64,
    n_features: int = 1 << 12,
    tolerance: float = 1e-4,
    max_iterations: int = 300,
    seed: int = 7,
) -> DataFrame:
    """Assign each ticket a topic, with the topic's top words, using spherical k-means on title words.

    Every word that occurs in at least two titles is IDF-weighted and hashed into ``n_features`` dimensions.
    Training converges when no centroid moves more than ``tolerance``; ``max_iterations`` only guards against
    cycling. ``main_subject_share`` is the fraction of a topic's tickets in its most common subject. A low
    share indicates an issue that spans several subjects. Titles without a shared word get a null topic.
    """
    titles, metrics = materialize_with_metrics(
        _extract_shared_tokens(bronze), "count(*) AS titles"
    )
    if metrics["titles"]:
        kmeans = KMeans(
            k=topics,
            distanceMeasure="cosine",
            tol=tolerance,
            maxIter=max_iterations,
            seed=seed,
        )
        clustered = materialize(_cluster_titles(titles, n_features, kmeans))
    else:
        clustered = titles.withColumn("topic", F.lit(0))

    subject_counts = clustered.groupBy("topic", "assunto_id").count().groupBy("topic")
    topic_stats = subject_counts.agg(
        F.expr("sum(count) AS topic_tickets"),
        F.expr("max(count) / sum(count) main_subject_share"),
    )
    # Safe to broadcast: one row per topic.
    topic_summary = F.broadcast(
        _get_top_topic_words(clustered, metrics["titles"]).join(topic_stats, "topic")
    )
    tickets = (
        bronze.select(TICKET_KEY)
        .join(clustered, TICKET_KEY, "left")
        .join(topic_summary, "topic", "left")
    )
    return tickets.select(
        TICKET_KEY, "topic", "topic_words", "topic_tickets", "main_subject_share"
    )


def _extract_shared_tokens(bronze: DataFrame) -> DataFrame:
    """Return the tickets whose title shares a word with another title, with the shared words as ``tokens``."""
    stop_words = words(
        sql_string(" ".join(StopWordsRemover.loadDefaultStopWords("portuguese")))
    )
    tokens = f"array_except(filter({words('titulo')}, word -> word RLIKE '[a-z]{{3}}'), {stop_words})"
    title_words = materialize(
        bronze.selectExpr(TICKET_KEY, "assunto_id", f"explode({tokens}) AS word")
    )
    shared_words = lookup_join(
        title_words,
        title_words.groupBy("word").count().filter("count > 1"),
        ["word"],
        [TICKET_KEY],
        "left_semi",
    )
    return shared_words.groupBy(TICKET_KEY, "assunto_id").agg(
        F.collect_list("word").alias("tokens")
    )


def _cluster_titles(titles: DataFrame, n_features: int, kmeans: KMeans) -> DataFrame:
    term_counts = HashingTF(
        inputCol="tokens", outputCol="counts", numFeatures=n_features, binary=True
    ).transform(titles)
    weights = IDF(inputCol="counts").fit(term_counts).idf + _MIN_WEIGHT
    vectors = ElementwiseProduct(
        scalingVec=weights, inputCol="counts", outputCol="features"
    ).transform(term_counts)
    return (
        kmeans.fit(vectors)
        .transform(vectors)
        .selectExpr(*titles.columns, "prediction AS topic")
    )


def _get_top_topic_words(clustered: DataFrame, n_titles: int) -> DataFrame:
    """Return each topic's top words by TF-IDF weight."""
    word_counts = (
        clustered.select("topic", F.explode("tokens").alias("word"))
        .groupBy("topic", "word")
        .count()
    )
    idf = (
        F.log((n_titles + 1) / (F.sum("count").over(Window.partitionBy("word")) + 1))
        + _MIN_WEIGHT
    )
    rank_window = Window.partitionBy("topic").orderBy(F.desc("weight"), "word")
    return (
        word_counts.withColumn("weight", F.col("count") * idf)
        .withColumn("place", F.row_number().over(rank_window))
        .filter(f"place <= {_WORDS_PER_TOPIC}")
        .groupBy("topic")
        .agg(F.expr("sort_array(collect_list(struct(place, weight, word))) AS top"))
        .selectExpr(
            "topic",
            "array_join(filter(top, one -> 5 * one.weight >= top[0].weight).word, ' ') topic_words",
        )
    )

"""Learned representations of the text corpus."""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import IDF, Normalizer
from pyspark.ml.linalg import SparseVector, VectorUDT
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from keyedjobs.storage import store


def neighbour_counts(token_rows: DataFrame, window: int) -> DataFrame:
    """(word, near, n): how often two words stand at most ``window`` places apart in a line, for both orders."""
    length = F.size("tokens") - F.col("apart")
    pairs = (
        token_rows.select("tokens", F.explode(F.sequence(F.lit(1), F.lit(window))).alias("apart")).where(length > 0)
        .select(F.explode(F.arrays_zip(F.slice("tokens", F.lit(1), length).alias("a"), F.slice("tokens", F.col("apart") + 1, length).alias("b"))).alias("p"))
        .groupBy(F.col("p.a").alias("word"), F.col("p.b").alias("near")).agg(F.count(F.lit(1)).alias("n"))
    )
    pairs = store(pairs, "word-neighbours")
    return pairs.unionByName(pairs.select(F.col("near").alias("word"), F.col("word").alias("near"), "n"))


def word_vectors(token_rows: DataFrame, counts: DataFrame, vector_size: int = 32, min_count: int = 5, window: int = 5, seed: int = 42) -> DataFrame:
    """(word, n, vector) for every word occurring at least ``min_count`` times: words used alike point the same way.

    ``token_rows`` has one ``tokens`` array per line, so neighbourhoods never
    span lines, and ``counts`` each word with its occurrences, n. A word is
    described by all its neighbours, each weighted by how much more often the
    two meet than chance explains (positive pointwise mutual information). A
    random projection shortens this to ``vector_size`` numbers: every neighbour's
    weight is added or subtracted by the bits of its hash. So neither the
    vocabulary nor the vectors are ever in one place. Vectors have length 1; that
    of a word without telling neighbours is zero.
    """
    near = neighbour_counts(token_rows, window)
    margins = store(near.groupBy("word").agg(F.sum("n").alias("n_pairs")), "neighbour-margins")
    total = margins.agg(F.sum("n_pairs")).first()[0] or 0
    frequent = store(counts.where(F.col("n") >= min_count).select("word", F.col("n").alias("n_word")).join(margins, "word", "left"), "frequent-words")
    beyond_chance = F.log(F.col("n") * F.lit(float(total)) / (F.col("n_pairs").cast("double") * F.col("n_near")))
    weighted = (
        near.join(frequent.select("word", "n_pairs"), "word")
        .join(margins.select(F.col("word").alias("near"), F.col("n_pairs").alias("n_near")), "near")
        .select("word", "near", beyond_chance.alias("weight")).where(F.col("weight") > 0)
    )
    hashes = [F.xxhash64("near", F.lit(seed + k)).alias(f"h{k}") for k in range(-(-vector_size // 64))]
    add = lambda k: F.shiftright(f"h{k // 64}", k % 64).bitwiseAND(F.lit(1)) == 1
    sums = weighted.select("word", "weight", *hashes).groupBy("word").agg(
        *(F.sum(F.when(add(k), F.col("weight")).otherwise(-F.col("weight"))).alias(f"v{k}") for k in range(vector_size))
    )
    vector = F.array(*(F.coalesce(f"v{k}", F.lit(0.0)) for k in range(vector_size)))
    norm = F.sqrt(F.aggregate("vector", F.lit(0.0), lambda total, x: total + x * x))
    return (
        frequent.join(sums, "word", "left").select("word", F.col("n_word").alias("n"), vector.alias("vector")).withColumn("norm", norm)
        .select("word", "n", F.when(F.col("norm") > 0, F.transform("vector", lambda x: x / F.col("norm"))).otherwise(F.col("vector")).alias("vector"))
    )


@F.udf(VectorUDT())
def _sparse(size, idx, val):
    pairs = sorted(zip(idx, val))
    return SparseVector(size, [i for i, _ in pairs], [float(v) for _, v in pairs])


def file_topics(
    file_word_counts: DataFrame,
    n_topics: int = 8,
    n_features: int = 1 << 18,
    seed: int = 42,
) -> DataFrame:
    """Cluster files into topics by TF-IDF of their word counts: (file_id, topic).

    Every word counts: words are hashed into ``n_features`` features, so a
    file's vector never has more entries than that, however large the file.
    Vectors are TF-IDF weighted and L2-normalised before k-means; with fewer
    files than ``n_topics`` there are as many topics as files.
    """
    feature = F.pmod(F.xxhash64("word"), F.lit(n_features)).cast("int")
    entries = file_word_counts.groupBy("file_id", feature.alias("idx")).agg(F.sum("n").alias("n"))
    vectors = entries.groupBy("file_id").agg(
        _sparse(F.lit(n_features), F.collect_list("idx"), F.collect_list("n")).alias("tf")
    )
    # k-means needs at least as many files as topics.
    k = max(1, min(n_topics, vectors.count()))
    pipeline = Pipeline(stages=[
        IDF(inputCol="tf", outputCol="tfidf"),
        Normalizer(inputCol="tfidf", outputCol="features"),
        KMeans(k=k, seed=seed, featuresCol="features", predictionCol="topic"),
    ])
    model = pipeline.fit(vectors)
    return model.transform(vectors).select("file_id", F.col("topic").cast("int"))

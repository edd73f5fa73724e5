"""Open-ended analyses: citation depth, link prediction, word vectors, file topics."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from keyedjobs.functions.text import tokens
from keyedjobs.operators import graph as G
from keyedjobs.operators import models as M
from keyedjobs.plans.citation_queries import graph
from keyedjobs.plans.text_queries import text_lines, word_count_by_file, word_counts


def citation_depth(spark: SparkSession, base_dir: str) -> DataFrame:
    """(patent, depth): longest citation chain down to patents citing nothing (null on cycles)."""
    return G.citation_depth(spark, graph(spark, base_dir))


def citation_link_prediction(spark: SparkSession, base_dir: str) -> DataFrame:
    """(citing, cited, n_paths, score): unseen pairs two steps apart, scored by a learned model."""
    # The graph feeds features, training pairs and candidates: write it once.
    return G.link_candidates(G.materialize(graph(spark, base_dir)))


def word_embeddings(spark: SparkSession, base_dir: str) -> DataFrame:
    """(word, n, vector): words seen at least five times, described by their neighbours."""
    rows = text_lines(spark, base_dir).select(tokens("line").alias("tokens")).where(F.size("tokens") > 0)
    return M.word_vectors(rows, word_counts(spark, base_dir))


def file_topic_clusters(spark: SparkSession, base_dir: str) -> DataFrame:
    """(file_id, topic): live text files clustered by the TF-IDF of their words."""
    return M.file_topics(word_count_by_file(spark, base_dir))

"""Queries over the patent citation lines.

Text queries use the edges as written (citing and cited as text, one row per
edge line, rows stored twice under one line_id counted once). Graph queries
use G, the distinct numeric (citing, cited) pairs of valid edge lines.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from keyedjobs.operators import graph as G
from keyedjobs.operators.communities import communities
from keyedjobs.operators.cores import cores
from keyedjobs.operators.disruption import disruption
from keyedjobs.operators.words import ranked
from keyedjobs.plans.account_queries import citation_edge_ingest
from keyedjobs.sources.landing import HEADERS, Landing

TOP_CITED_K = 100
CO_CITATION_MIN_COMMON = 2
COUPLING_MIN_SHARED = 3
# Patents cite few others, so those with more citing patents than this are cheaper to compare by the references they share.
COUPLING_HEAVY_DEGREE = 32
QUANTILE_LEVELS = (0.5, 0.9, 0.99, 0.999)
QUANTILE_ACCURACY = 10_000
# DataSketches HLL with 2^14 buckets: about 0.8% relative standard error on large
# sets, while small sets are kept as exact hash lists.
DISTINCT_CITERS_LG_K = 14


def edges(spark: SparkSession, base_dir: str) -> DataFrame:
    """Text edges of the live citation lines: (line_id, citing, cited)."""
    return G.text_edges(Landing(spark, base_dir).live_lines("citations"), HEADERS["citations"])


def graph(spark: SparkSession, base_dir: str, drop_self: bool = True) -> DataFrame:
    """G: distinct numeric (citing, cited) pairs of valid edge lines."""
    return G.distinct_graph(citation_edge_ingest(spark, base_dir), drop_self)


def reverse_citations_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """(cited, citing_ids): every citing text of each cited text, byte-ordered, repeats kept."""
    return G.adjacency(edges(spark, base_dir), "cited", "citing", "citing_ids")


def forward_citations(spark: SparkSession, base_dir: str) -> DataFrame:
    """(citing, cited_ids): every cited text of each citing text, byte-ordered, repeats kept."""
    return G.adjacency(edges(spark, base_dir), "citing", "cited", "cited_ids")


def in_degree(spark: SparkSession, base_dir: str) -> DataFrame:
    return G.degrees(edges(spark, base_dir), "cited", "citing", "n_edges", "n_citers")


def out_degree(spark: SparkSession, base_dir: str) -> DataFrame:
    return G.degrees(edges(spark, base_dir), "citing", "cited", "n_edges", "n_cited")


def in_degree_histogram(spark: SparkSession, base_dir: str) -> DataFrame:
    """(n_edges, n_patents): how many cited texts have each in-degree."""
    return in_degree(spark, base_dir).groupBy("n_edges").agg(F.count(F.lit(1)).alias("n_patents"))


def repeated_edges(spark: SparkSession, base_dir: str) -> DataFrame:
    """(citing, cited, n): text edges written on two or more lines."""
    return (
        edges(spark, base_dir).groupBy("citing", "cited")
        .agg(F.count(F.lit(1)).alias("n"))
        .where(F.col("n") >= 2)
    )


def self_citations(spark: SparkSession, base_dir: str) -> DataFrame:
    """(patent, n): texts citing themselves, with the number of such edge lines."""
    e = edges(spark, base_dir)
    return (
        e.where(F.col("citing") == F.col("cited"))
        .groupBy(F.col("citing").alias("patent"))
        .agg(F.count(F.lit(1)).alias("n"))
    )


def distinct_reverse_citations(spark: SparkSession, base_dir: str) -> DataFrame:
    """(cited, citing_ids, n_citers): the distinct numeric citers of each patent, ascending."""
    g = graph(spark, base_dir, drop_self=False)
    return g.groupBy("cited").agg(
        F.sort_array(F.collect_list("citing")).alias("citing_ids"),
        F.count(F.lit(1)).alias("n_citers"),
    )


def top_cited(spark: SparkSession, base_dir: str) -> DataFrame:
    """The k patents with the most distinct citers."""
    counts = graph(spark, base_dir, drop_self=False).groupBy("cited").agg(
        F.count(F.lit(1)).alias("n_citers")
    )
    top = ranked(counts, [F.col("n_citers").desc(), F.col("cited")], TOP_CITED_K)
    return top.select(F.col("rank").cast("int"), "cited", "n_citers")


def reciprocal_citations(spark: SparkSession, base_dir: str) -> DataFrame:
    """(patent_a, patent_b), a < b, for distinct patents citing each other."""
    g = graph(spark, base_dir, drop_self=True)
    forward = g.where(F.col("citing") < F.col("cited")).select(
        F.col("citing").alias("patent_a"), F.col("cited").alias("patent_b")
    )
    backward = g.where(F.col("citing") > F.col("cited")).select(
        F.col("cited").alias("patent_a"), F.col("citing").alias("patent_b")
    )
    return forward.join(backward, ["patent_a", "patent_b"], "left_semi")


def co_citation_pairs(spark: SparkSession, base_dir: str) -> DataFrame:
    """(cited_a, cited_b, n_common): patents cited together by at least two citing patents."""
    pairs = G.shared_neighbour_pairs(graph(spark, base_dir), "citing", "cited", CO_CITATION_MIN_COMMON)
    return pairs.select(F.col("a").alias("cited_a"), F.col("b").alias("cited_b"), "n_common")


def bibliographic_coupling(spark: SparkSession, base_dir: str) -> DataFrame:
    """(citing_a, citing_b, n_shared): citing patents sharing at least three references."""
    pairs = G.shared_neighbour_pairs(graph(spark, base_dir), "cited", "citing", COUPLING_MIN_SHARED, COUPLING_HEAVY_DEGREE)
    return pairs.select(F.col("a").alias("citing_a"), F.col("b").alias("citing_b"), F.col("n_common").alias("n_shared"))


def second_generation_citations(spark: SparkSession, base_dir: str) -> DataFrame:
    return G.second_generation(graph(spark, base_dir))


def citation_reach_3_hops(spark: SparkSession, base_dir: str) -> DataFrame:
    return G.reach_within(graph(spark, base_dir), 3)


def citation_pagerank(spark: SparkSession, base_dir: str) -> DataFrame:
    return G.pagerank(spark, graph(spark, base_dir))


def citation_components(spark: SparkSession, base_dir: str) -> DataFrame:
    return G.connected_components(spark, graph(spark, base_dir))


def approx_in_degree_quantiles(spark: SparkSession, base_dir: str) -> DataFrame:
    """Quantiles of in-degree (edge lines per cited text), rank error below 1/10,000."""
    levels = F.array(*[F.lit(q) for q in QUANTILE_LEVELS])
    est = in_degree(spark, base_dir).agg(
        F.percentile_approx("n_edges", levels, QUANTILE_ACCURACY).alias("v")
    )
    return est.select(
        F.posexplode("v").alias("i", "n_edges")
    ).select(levels[F.col("i")].alias("q"), F.col("n_edges").cast("bigint"))


def approx_distinct_citers(spark: SparkSession, base_dir: str) -> DataFrame:
    """Estimate of each cited patent's distinct citers from a mergeable HLL sketch.

    Partial sketches are built per task and merged after the shuffle, so the
    hot patent costs one sketch per task. Small citer sets are counted exactly.
    """
    valid = citation_edge_ingest(spark, base_dir)
    sketch = F.hll_sketch_agg("citing", DISTINCT_CITERS_LG_K)
    return valid.groupBy("cited").agg(
        F.hll_sketch_estimate(sketch).cast("double").alias("n_citers_estimate")
    )


def citation_lag(spark: SparkSession, base_dir: str) -> DataFrame:
    """(citing, n_cited, min_gap, max_gap, median_gap) over distinct numeric citations, self-citations dropped."""
    return G.citation_lag(graph(spark, base_dir))


def citation_disruption(spark: SparkSession, base_dir: str) -> DataFrame:
    """Whether the patents citing a patent also cite its references."""
    return disruption(graph(spark, base_dir))


def citation_communities(spark: SparkSession, base_dir: str) -> DataFrame:
    """Groups of patents that cite each other more than the rest, a map of technology fields."""
    return communities(graph(spark, base_dir))


def citation_cores(spark: SparkSession, base_dir: str) -> DataFrame:
    """How deep each patent lies in the densely linked core of the graph."""
    return cores(graph(spark, base_dir))

"""Citation graph operators.

Two views of the citation lines are used:

* text edges (``citing``, ``cited`` as written, one row per edge line), for the
  adjacency lists and degree counts that must reproduce the lines exactly;
* the numeric graph G: distinct (citing, cited) pairs of valid numeric edges,
  for graph algorithms.

Hubs are expected: one patent may be cited by a large share of all lines. No
operator here builds all pairs of a hub's neighbours; aggregations are
partial before every shuffle, and iterative algorithms cut their lineage with
reliable checkpoints in the session's checkpoint folder.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from keyedjobs.functions.text import comma_fields
from keyedjobs.operators.running import running_totals
from keyedjobs.session import checkpoint_root, fresh_folder
from keyedjobs.storage import store

# Edges of light groups whose members a task pairs at a time, which bounds its memory.
EDGES_PER_TASK = 200_000


def text_edges(lines: DataFrame, header: str = '"CITING","CITED"', keep: tuple[str, ...] = ("line_id",)) -> DataFrame:
    """(citing, cited) after the columns ``keep`` from lines with at least two comma fields, header excluded."""
    f = comma_fields("line")
    return (
        lines.where(F.col("line") != header)
        .select(*keep, f.alias("f"))
        .where(F.size("f") >= 2)
        .select(*keep, F.get("f", 0).alias("citing"), F.get("f", 1).alias("cited"))
    )


def reverse_edges(df: DataFrame, src: str = "citing", dst: str = "cited") -> DataFrame:
    """(cited, citing): the edge list transposed, duplicates and self-loops kept."""
    return df.select(F.col(dst).alias("cited"), F.col(src).alias("citing"))


def reverse_citations(df: DataFrame, src: str = "citing", dst: str = "cited") -> DataFrame:
    """(cited, citing_ids): the inbound adjacency list of every cited node, a bag in byte order.

    Edges with a null end are dropped; nodes nobody cites get no row.
    """
    edges = reverse_edges(df, src, dst).where(F.col("cited").isNotNull() & F.col("citing").isNotNull())
    return adjacency(edges, "cited", "citing", "citing_ids")


def distinct_graph(edges: DataFrame, drop_self: bool = True) -> DataFrame:
    """G: distinct (citing, cited) pairs, self-citations dropped unless asked to keep them."""
    g = edges.select("citing", "cited")
    if drop_self:
        g = g.where(F.col("citing") != F.col("cited"))
    return g.distinct()


def adjacency(edges: DataFrame, key: str, value: str, out: str) -> DataFrame:
    """(key, out): every ``value`` of each ``key`` as a byte-ordered list, repeats kept."""
    return edges.groupBy(key).agg(F.sort_array(F.collect_list(value)).alias(out))


def degrees(edges: DataFrame, key: str, other: str, n_edges: str, n_distinct: str) -> DataFrame:
    """(key, n_edges, n_distinct): edge lines per key and distinct neighbours among them.

    The distinct count is computed as a count over pre-deduplicated pairs, so
    a hub costs one partially aggregated row per task.
    """
    pairs = edges.groupBy(key, other).agg(F.count(F.lit(1)).alias("_n"))
    return pairs.groupBy(key).agg(
        F.sum("_n").alias(n_edges), F.count(F.lit(1)).alias(n_distinct)
    )


# ------------------------------------------------------------ shared neighbours


def shared_neighbour_pairs(
    edges: DataFrame,
    group: str,
    member: str,
    min_common: int,
    heavy_degree: int = 1000,
) -> DataFrame:
    """Pairs of members (a < b) sharing at least ``min_common`` groups: (a, b, n_common).

    ``edges`` holds distinct (group, member) rows. Groups with more than
    ``heavy_degree`` members are *heavy*. Pairs are found two ways:

    * light groups emit their member pairs, at most ``heavy_degree`` / 2 for
      each of their edges, so a hub never does;
    * each member emits every ``min_common``-subset of its heavy groups, and only
      members agreeing on a whole subset are paired, all of which qualify.

    Every member brings along the list of its heavy groups, so a pair knows how
    many of them it shares as soon as it is found, and adds its light groups up.

    The lists must be short. Where members have few groups each, a small
    ``heavy_degree`` saves most pairs that share too little.
    """
    e = materialize(edges.select(F.col(group).alias("g"), F.col(member).alias("m")))
    # Once stored, the sizes are joined by a shuffle of their own, in which Spark can split a hub.
    size = store(e.groupBy("g").agg(F.count(F.lit(1)).alias("deg")), "group-sizes")
    sized = e.join(size, "g")
    light = sized.where(F.col("deg") <= heavy_degree).select("g", "m")
    n_light = size.where(F.col("deg") <= heavy_degree).agg(F.sum("deg")).first()[0] or 0
    dealt = lambda rows: rows.repartition(n_light // EDGES_PER_TASK + 1, "g")
    heavy = sized.where(F.col("deg") > heavy_degree).select("g", "m")
    # Small next to the edges, and used several times, so computed once.
    heavy_sets = store(heavy.groupBy("m").agg(F.sort_array(F.collect_list("g")).alias("hs")), "heavy-groups")
    if heavy_sets.isEmpty():
        light = dealt(light)
        la, lb = light.select("g", F.col("m").alias("a")), light.select("g", F.col("m").alias("b"))
        shared = la.join(lb, "g").where(F.col("a") < F.col("b")).groupBy("a", "b").agg(F.count(F.lit(1)).alias("n_common"))
        return shared.where(F.col("n_common") >= min_common)

    def pairs(rows: DataFrame, key: str, n_light: int) -> DataFrame:
        side = lambda name: rows.select(key, F.col("m").alias(name), F.col("hs").alias(f"hs_{name}"))
        both = F.col("hs_a").isNotNull() & F.col("hs_b").isNotNull()
        n_heavy = F.when(both, F.size(F.array_intersect("hs_a", "hs_b"))).otherwise(0)
        return side("a").join(side("b"), key).where(F.col("a") < F.col("b")).select(
            "a", "b", F.lit(n_light).alias("n_light"), n_heavy.alias("n_heavy")
        )

    subsets = heavy_sets.where(F.size("hs") >= min_common).select("m", "hs", F.slice("hs", 1, 0).alias("subset"), F.col("hs").alias("rest"))
    for _ in range(min_common):
        subsets = subsets.select("m", "hs", "subset", "rest", F.posexplode("rest").alias("i", "g")).select(
            "m", "hs", F.concat("subset", F.array("g")).alias("subset"), F.slice("rest", F.col("i") + 2, F.size("rest")).alias("rest")
        )
    found = pairs(dealt(light.join(heavy_sets, "m", "left")), "g", 1).unionByName(pairs(subsets, "subset", 0))
    n_common = (F.sum("n_light") + F.max("n_heavy")).cast("bigint").alias("n_common")
    return found.groupBy("a", "b").agg(n_common).where(F.col("n_common") >= min_common)


# ------------------------------------------------------------------ multi-hop


def second_generation(g: DataFrame) -> DataFrame:
    """Per cited patent x: direct citers, citers at one remove, and those not also direct."""
    g = materialize(g)
    first = g.select(F.col("citing").alias("z"), F.col("cited").alias("y"))
    second = g.select(F.col("citing").alias("y"), F.col("cited").alias("x"))
    two_step = first.join(second, "y").where(F.col("z") != F.col("x")).select("z", "x").distinct()
    direct = g.select(F.col("citing").alias("z"), F.col("cited").alias("x"))
    only = two_step.join(direct, ["z", "x"], "left_anti")
    n_direct = direct.groupBy("x").agg(F.count(F.lit(1)).alias("n_direct"))
    n_second = two_step.groupBy("x").agg(F.count(F.lit(1)).alias("n_second"))
    n_only = only.groupBy("x").agg(F.count(F.lit(1)).alias("n_second_only"))
    return (
        n_direct.join(n_second, "x", "left").join(n_only, "x", "left")
        .select(
            F.col("x").alias("patent"),
            "n_direct",
            F.coalesce("n_second", F.lit(0)).cast("bigint").alias("n_second"),
            F.coalesce("n_second_only", F.lit(0)).cast("bigint").alias("n_second_only"),
        )
    )


def reach_within(g: DataFrame, max_hops: int = 3) -> DataFrame:
    """Per patent x with a citer: patents reaching x by 1..k arcs, for k = 1..max_hops.

    Walks are extended one arc at a time from the distinct set of pairs found
    at the previous length, and every pair keeps its shortest distance.
    """
    g = materialize(g)
    arcs = g.select(F.col("citing").alias("z"), F.col("cited").alias("y"))
    frontier = g.select(F.col("citing").alias("src"), F.col("cited").alias("dst"))
    tagged = [frontier.withColumn("d", F.lit(1))]
    for hops in range(2, max_hops + 1):
        frontier = (
            arcs.join(frontier.withColumnRenamed("src", "y"), "y")
            .select(F.col("z").alias("src"), "dst")
            .distinct()
        )
        tagged.append(frontier.withColumn("d", F.lit(hops)))
    all_pairs = tagged[0]
    for t in tagged[1:]:
        all_pairs = all_pairs.unionByName(t)
    shortest = (
        all_pairs.where(F.col("src") != F.col("dst"))
        .groupBy("src", "dst").agg(F.min("d").alias("d"))
    )
    return shortest.groupBy(F.col("dst").alias("patent")).agg(
        *[F.count_if(F.col("d") <= k).alias(f"n_within_{k}") for k in range(1, max_hops + 1)]
    )


# ------------------------------------------------------------------ iterative


def materialize(df: DataFrame) -> DataFrame:
    """Cut lineage with a reliable checkpoint (the session's checkpoint folder).

    Used for inputs read several times in one plan (a self-join reads its
    input twice) and for the state of iterative algorithms.
    """
    checkpoint_root(df.sparkSession)
    return df.checkpoint(eager=True)


def pagerank(
    spark: SparkSession,
    g: DataFrame,
    damping: float = 0.85,
    tolerance: float = 1e-7,
) -> DataFrame:
    """Stationary PageRank of G (arcs citing -> cited), dangling rank spread uniformly.

    By linearity the scores are c * x, where x solves x = 1 + d * A x (A moves
    each node's value along its arcs, split evenly) and c = 1 / sum(x). The
    uniform and dangling terms both fold into c, so the iteration needs no
    global sum per step. Iteration stops when the largest relative change is
    below ``tolerance``.

    Each iteration joins values to the list of what a patent cites, which is as
    short as its references, sums inflow per target (partially, before the
    shuffle) and measures the change in the same pass; lists and every iterate
    are written once.
    """
    lists = store(g.groupBy(F.col("citing").alias("id")).agg(F.collect_list("cited").alias("cited")), "cited-lists")
    nodes = lists.select("id").unionByName(lists.select(F.explode("cited").alias("id"))).distinct()
    x = store(nodes.withColumn("x", F.lit(1.0)), "pagerank")
    while True:
        flow = (
            lists.join(x, "id")
            .select(F.explode("cited").alias("id"), (F.lit(damping) / F.size("cited") * F.col("x")).alias("inflow"))
            .groupBy("id").agg(F.sum("inflow").alias("inflow"))
        )
        nxt = store(
            x.join(flow, "id", "left")
            .select("id", (F.lit(1.0) + F.coalesce("inflow", F.lit(0.0))).alias("new"), "x")
            .select("id", F.col("new").alias("x"), (F.abs(F.col("new") - F.col("x")) / F.col("new")).alias("change")),
            "pagerank",
        )
        change = nxt.select(F.max("change")).first()[0]
        x = nxt.drop("change")
        if change is None or change < tolerance:
            break
    total = x.select(F.sum("x")).scalar()
    return x.select(F.col("id").alias("patent"), (F.col("x") / total).alias("rank"))


def component_labels(edges: DataFrame) -> DataFrame:
    """(id, component): every node of the undirected edges (u, v), with the smallest node it is connected to.

    Each round merges every node into the neighbour that comes first in a
    random order, and carries on with the edges between merged nodes. That
    removes a share of the nodes each time, also on long chains, so the
    number of rounds grows with the logarithm of the number of nodes.
    """

    def ordered(u: Column, v: Column) -> tuple[Column, Column]:
        return F.least(u, v).alias("u"), F.greatest(u, v).alias("v")

    rank = lambda c: F.struct(F.xxhash64(c).alias("order"), F.col(c).alias("id"))
    edges = store(edges.select(*ordered(F.col("u"), F.col("v"))).distinct(), "component-edges")
    merges = []
    while not edges.isEmpty():
        both = edges.select("u", "v").unionByName(edges.select(F.col("v").alias("u"), F.col("u").alias("v")))
        merged = store(
            both.groupBy("u").agg(F.min(rank("v")).alias("first"))
            .select(F.col("u").alias("id"), F.least(rank("u"), F.col("first"))["id"].alias("into")),
            "component-merges",
        )
        merges.append(merged)
        ends = edges.join(merged.select(F.col("id").alias("u"), F.col("into").alias("a")), "u").join(
            merged.select(F.col("id").alias("v"), F.col("into").alias("b")), "v"
        )
        edges = store(ends.where("a <> b").select(*ordered(F.col("a"), F.col("b"))).distinct(), "component-edges")
    if not merges:
        return edges.select(F.col("u").alias("id"), F.col("v").alias("component"))
    roots = merges.pop().select("id", F.col("into").alias("root"))
    while merges:
        later = roots.select(F.col("id").alias("into"), F.col("root").alias("later"))
        roots = merges.pop().join(later, "into", "left").select("id", F.coalesce("later", "into").alias("root"))
    roots = store(roots, "component-roots")
    smallest = store(roots.groupBy("root").agg(F.min("id").alias("component")), "component-smallest")
    return roots.join(smallest, "root").select("id", "component")


def connected_components(spark: SparkSession, g: DataFrame) -> DataFrame:
    """Weakly connected components: (patent, component = smallest id, component_size)."""
    labels = store(component_labels(g.select(F.col("citing").alias("u"), F.col("cited").alias("v"))), "components")
    sizes = store(labels.groupBy("component").agg(F.count(F.lit(1)).alias("component_size")), "component-sizes")
    return labels.join(sizes, "component").select(F.col("id").alias("patent"), "component", "component_size")


def citation_depth(spark: SparkSession, g: DataFrame) -> DataFrame:
    """Longest chain of citations from each patent down to patents citing nothing.

    Patents citing nothing have depth 0; otherwise depth is one more than the
    deepest patent cited. Depths are settled from the leaves up, one level per
    round: a patent settles once every patent it cites has settled. Patents from
    which a citation cycle can be reached never settle; their depth is null.

    A round writes only what changed: for each patent citing the newest level, how
    many of its citations that settles. Patents waiting for others, of which a
    cycle may leave many until the end, cost nothing more. Citations of settled
    patents are dropped whenever they make up half of those stored.
    """
    folder = fresh_folder(spark, "citation-depth")

    def keep(df: DataFrame, name: str) -> DataFrame:
        df.write.parquet(f"{folder}/{name}")
        return spark.read.schema(df.schema).parquet(f"{folder}/{name}")

    def all_rounds(kept: DataFrame, name: str) -> DataFrame:
        return spark.read.schema(kept.schema).parquet(f"{folder}/{name}/*")

    arcs = store(g.select("citing", "cited"), "depth-citations")
    citing = keep(arcs.groupBy(F.col("citing").alias("patent")).agg(F.count(F.lit(1)).alias("open"), F.lit(-1).alias("deepest")), "changes/0")
    leaves = keep(arcs.select(F.col("cited").alias("patent")).distinct().join(citing, "patent", "left_anti").withColumn("depth", F.lit(0)), "levels/0")
    n_stored = n_open = arcs.count()
    level, turn = leaves, 0
    while not level.isEmpty():
        turn += 1
        hits = keep(
            arcs.join(level.withColumnRenamed("patent", "cited"), "cited").groupBy(F.col("citing").alias("patent"))
            .agg((-F.count(F.lit(1))).alias("open"), F.max("depth").alias("deepest")),
            f"changes/{turn}",
        )
        n_open += hits.agg(F.sum("open")).first()[0] or 0
        if n_open <= n_stored / 2:
            settled = all_rounds(leaves, "levels").select(F.col("patent").alias("cited"))
            arcs, n_stored = store(arcs.join(settled, "cited", "left_anti"), "depth-citations"), n_open
        reached = all_rounds(citing, "changes").join(hits.select("patent"), "patent", "left_semi")
        so_far = reached.groupBy("patent").agg(F.sum("open").alias("open"), F.max("deepest").alias("deepest"))
        level = keep(so_far.where("open = 0").select("patent", (F.col("deepest") + 1).alias("depth")), f"levels/{turn}")
    patents = citing.select("patent").unionByName(leaves.select("patent"))
    return patents.join(all_rounds(leaves, "levels"), "patent", "left").select("patent", F.col("depth").cast("bigint"))


def popularity(g: DataFrame) -> DataFrame:
    """(cited, popularity): ln(1 + distinct citers), the preferential-attachment prior."""
    return g.groupBy("cited").agg(F.log1p(F.count(F.lit(1))).alias("popularity"))


LINK_FEATURES = ["adamic_adar", "n_paths", "popularity", "cited_cites", "recency"]


def two_step_paths(g: DataFrame) -> DataFrame:
    """(citing, cited, n_paths, adamic_adar) for pairs joined by a path citing -> via -> cited.

    Adamic-Adar sums 1 / ln(1 + degree(via)) over the intermediates, so paths
    through hubs count little. A hub with in-degree d and out-degree e yields
    d * e paths, the size of the two-step relation itself.
    """
    deg = (
        g.select(F.col("citing").alias("via")).unionByName(g.select(F.col("cited").alias("via")))
        .groupBy("via").agg(F.count(F.lit(1)).alias("deg"))
    )
    first = g.select(F.col("citing").alias("src"), F.col("cited").alias("via"))
    second = g.select(F.col("citing").alias("via"), F.col("cited").alias("dst"))
    paths = first.join(second, "via").where(F.col("src") != F.col("dst")).join(deg, "via")
    return paths.groupBy(F.col("src").alias("citing"), F.col("dst").alias("cited")).agg(
        F.count(F.lit(1)).cast("double").alias("n_paths"), F.sum(1.0 / F.log1p("deg")).alias("adamic_adar")
    )


def link_features(g: DataFrame, pairs: DataFrame, paths: DataFrame | None = None) -> DataFrame:
    """Features of (citing, cited) pairs measured on graph ``g``.

    adamic_adar and n_paths come from two-step paths; popularity is
    ln(1 + citers of cited); cited_cites is 1 when the cited patent cites
    others itself (a recent patent); recency is 1 / ln(2 + citing - cited)
    when the cited number is smaller (patent numbers grow over time), else 0.
    """
    paths = two_step_paths(g) if paths is None else paths
    citers = g.select(F.col("citing").alias("cited")).distinct().withColumn("cited_cites", F.lit(1.0))
    gap = F.col("citing") - F.col("cited")
    return (
        pairs.join(paths, ["citing", "cited"], "left")
        .join(popularity(g), "cited", "left")
        .join(citers, "cited", "left")
        .fillna(0.0, subset=LINK_FEATURES[:4])
        .withColumn("recency", F.when(gap > 0, 1.0 / F.log1p(gap + 1)).otherwise(0.0))
    )


def _split(g: DataFrame, share: float, seed: int) -> tuple[DataFrame, DataFrame]:
    hidden = F.pmod(F.xxhash64("citing", "cited", F.lit(seed)), F.lit(10_000)) < int(share * 10_000)
    return g.where(~hidden), g.where(hidden).select("citing", "cited")


def _random_pairs(g: DataFrame, seed: int) -> DataFrame:
    """About one random (citing patent, patent) pair per citing patent that is not an arc.

    Pairs are made by matching two random orderings by rank, never by a cross product.
    """
    nodes = g.select(F.col("citing").alias("n")).unionByName(g.select(F.col("cited").alias("n"))).distinct()
    citers = g.select(F.col("citing").alias("n")).distinct()
    shuffled = lambda patents, name, seed: running_totals(
        patents.select(F.col("n").alias(name), F.xxhash64("n", F.lit(seed)).alias("place")), [], ["place"], {"r": F.lit(1)}
    )
    ra, rb = shuffled(citers, "citing", seed).drop("place"), shuffled(nodes, "cited", seed + 1).drop("place")
    return (
        ra.join(rb, "r").where(F.col("citing") != F.col("cited"))
        .join(g.select("citing", "cited"), ["citing", "cited"], "left_anti")
        .select("citing", "cited")
    )


def _labelled(g: DataFrame, share: float, seed: int) -> tuple[DataFrame, DataFrame]:
    """Features on the visible graph for hidden arcs (label 1) and random non-arcs (label 0)."""
    visible, hidden = _split(g, share, seed)
    pairs = hidden.withColumn("label", F.lit(1.0)).unionByName(_random_pairs(g, seed).withColumn("label", F.lit(0.0)))
    return visible, link_features(visible, pairs)


def fit_link_model(g: DataFrame, share: float = 0.1, seed: int = 7) -> PipelineModel:
    """Logistic regression from pair features to the chance of a citation.

    Trained on ``g`` itself: a hash-chosen share of arcs is hidden, features
    are measured on the rest, and hidden arcs are told apart from random pairs.
    """
    checkpoint_root(g.sparkSession)
    _, data = _labelled(g, share, seed)
    # The optimiser passes over the data many times; materialise it once.
    data = materialize(data)
    pipeline = Pipeline(stages=[
        VectorAssembler(inputCols=LINK_FEATURES, outputCol="features"),
        LogisticRegression(featuresCol="features", labelCol="label", maxIter=50),
    ])
    return pipeline.fit(data)


def _score(model: PipelineModel, featured: DataFrame) -> DataFrame:
    return model.transform(featured).withColumn("score", vector_to_array("probability")[1])


def link_candidates(g: DataFrame, model: PipelineModel | None = None) -> DataFrame:
    """(citing, cited, n_paths, score) for unseen pairs two steps apart, scored by the model."""
    model = fit_link_model(g) if model is None else model
    paths = two_step_paths(g)
    unseen = paths.join(g.select("citing", "cited"), ["citing", "cited"], "left_anti").select("citing", "cited")
    scored = _score(model, link_features(g, unseen, paths))
    return scored.select("citing", "cited", F.col("n_paths").cast("bigint"), "score")


def link_prediction_auc(g: DataFrame, share: float = 0.1, seed: int = 11) -> float:
    """Held-out area under the ROC curve: a model fit on part of ``g`` scoring arcs it never saw."""
    visible, test = _labelled(g, share, seed)
    model = fit_link_model(visible, share, seed + 1)
    return BinaryClassificationEvaluator(rawPredictionCol="score", labelCol="label").evaluate(_score(model, test))


def citation_lag(g: DataFrame) -> DataFrame:
    """Per citing patent: how far back in the numbering its citations reach.

    Patent numbers grow over time, so citing minus cited approximates the age
    of what is cited. Returns citing, n_cited, min_gap, max_gap and an
    approximate median gap (bounded memory per patent); cites of later
    patents give negative gaps.
    """
    gap = (F.col("citing") - F.col("cited")).alias("gap")
    return g.select("citing", gap).groupBy("citing").agg(
        F.count(F.lit(1)).alias("n_cited"),
        F.min("gap").alias("min_gap"),
        F.max("gap").alias("max_gap"),
        F.percentile_approx("gap", 0.5, 10_000).alias("median_gap"),
    )

"""Find the openings that conversations share, and what storing each of them once would save.

Conversations that begin with the same turns share a path from the root of a
trie. The trie is walked around as an Euler tour: every node has an arc that
enters it and one that leaves it, and the tour links them into one list. The
list is ranked by contracting stretches inside blocks of arcs and doubling
jumps between these. Totals along the tour then give the totals of every
subtree, however deep or broad it is.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from keyedjobs.operators.running import running_totals
from keyedjobs.storage import store

BLOCK_BITS = 19  # arcs that one task contracts together, as a power of two
KEY = ["depth", "x", "y"]  # a node: the number of turns and two digests of them
DIGITS = "decimal(38,0)"


def contract(table: pa.Table) -> pa.Table:
    """Where the list leads inside a block: the last arc before it leaves, the steps up to there, and the arc after."""
    arc, to = (pc.fill_null(table.column(name), -1).to_numpy() for name in ("arc", "to"))
    order = np.argsort(arc)
    arc, to = arc[order], to[order]
    place = np.minimum(np.searchsorted(arc, to), arc.size - 1)
    inside = arc[place] == to
    jump, steps = np.where(inside, place, np.arange(arc.size)), inside.astype(np.int64)
    while steps[jump].any():
        jump, steps = jump[jump], steps + steps[jump]
    out = to[jump]
    return pa.table({"arc": arc, "tail": arc[jump], "ahead": steps, "out": pa.array(out, mask=out < 0)})


def steps_to_end(arcs: DataFrame) -> DataFrame:
    """(arc, left) for a linked list of (arc, to): how many arcs follow each one. The last one has no ``to``.

    Arcs whose numbers agree but for the lowest bits form a block. The fewer
    links lead out of blocks, the fewer arcs are left after the first step.
    """
    stretches = store(
        arcs.groupBy(F.shiftright("arc", BLOCK_BITS)).applyInArrow(contract, "arc bigint, tail bigint, ahead bigint, out bigint"),
        "tour-stretches",
    )
    after = stretches.select(F.col("arc").alias("out"), F.col("tail").alias("to"), F.col("ahead").alias("more"))
    tails = stretches.where("arc = tail")
    ended = tails.where("out is null").select("tail", F.lit(0).cast("bigint").alias("steps"))
    going = store(tails.join(after, "out").select("tail", "to", (F.col("more") + 1).alias("steps")), "tour-jumps")
    ended = store(ended, "tour-ends")
    while not going.isEmpty():
        # Jumps that reach an end are done; all others double.
        reached = ended.select(F.col("tail").alias("to"), F.col("steps").alias("more"))
        further = going.select(F.col("tail").alias("to"), F.col("to").alias("next"), F.col("steps").alias("more"))
        ended = store(ended.unionByName(going.join(reached, "to").select("tail", (F.col("steps") + F.col("more")).alias("steps"))), "tour-ends")
        going = store(going.join(further, "to").select("tail", F.col("next").alias("to"), (F.col("steps") + F.col("more")).alias("steps")), "tour-jumps")
    return stretches.join(ended, "tail").select("arc", (F.col("ahead") + F.col("steps")).alias("left"))


def list_digests(ends: DataFrame) -> DataFrame:
    """(*KEY, digest): the SHA-256 of every node's ``id`` values in ascending order, joined by commas.

    The lists are written in pieces by many tasks. One task then runs the
    digest over a node's pieces, of which it holds one batch at a time.
    """

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keys = np.stack([batch.column(name).to_numpy() for name in KEY])
            starts = np.flatnonzero(np.concatenate([[True], (keys[:, 1:] != keys[:, :-1]).any(axis=0)]))
            ids = batch.column("id").cast(pa.string()).to_pylist()
            pieces = [",".join(ids[a:b]) for a, b in zip(starts, [*starts[1:], batch.num_rows])]
            rows = batch.take(pa.array(starts))
            yield pa.RecordBatch.from_arrays([*rows.columns, pa.array(pieces)], [*rows.schema.names, "piece"])

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        node, running = None, None
        for batch in batches:
            done = []
            for *key, piece in zip(*(batch.column(name).to_pylist() for name in [*KEY, "piece"])):
                if key == node:
                    running.update(b"," + piece.encode())
                    continue
                if node:
                    done.append((*node, running.hexdigest()))
                node, running = key, hashlib.sha256(piece.encode())
            yield rows_of(done)
        if node:
            yield rows_of([(*node, running.hexdigest())])

    def rows_of(rows: list[tuple]) -> pa.RecordBatch:
        return pa.RecordBatch.from_pylist([dict(zip([*KEY, "digest"], row)) for row in rows], schema)

    schema = pa.schema([("depth", pa.int64()), ("x", pa.int64()), ("y", pa.int64()), ("digest", pa.string())])
    key = "depth bigint, x bigint, y bigint"
    pieces = (
        ends.select(*KEY, "id").repartitionByRange(*KEY, "id").sortWithinPartitions(*KEY, "id")
        .mapInArrow(write, f"{key}, id {ends.schema['id'].dataType.simpleString()}, piece string")
    )
    return pieces.repartition(*KEY).sortWithinPartitions(*KEY, "id").mapInArrow(digest, f"{key}, digest string")


def turn_paths(turns: DataFrame) -> DataFrame:
    """Every turn with the node that it leads to, and the one (px, py) that it comes from.

    A node's digests are sums of what each turn adds at its place, so that they
    can be worked out for conversations of any length.
    """
    placed = running_totals(turns, ["id"], ["turn", "a", "b"], {"depth": F.lit(1).cast("bigint")})
    added = placed.withColumns({name: F.xxhash64("depth", of).cast(DIGITS) for name, of in (("from_x", "a"), ("from_y", "b"))})
    summed = running_totals(added, ["id"], ["depth"], {"to_x": F.col("from_x"), "to_y": F.col("from_y")})

    def digest(total: Column) -> Column:
        return F.pmod(total.cast(DIGITS), F.lit(str(1 << 63)).cast(DIGITS)).cast("bigint")

    to_x, to_y = F.col("to_x"), F.col("to_y")
    return summed.select(
        "id", "n_words", "depth", digest(to_x).alias("x"), digest(to_y).alias("y"),
        digest(to_x - F.col("from_x")).alias("px"), digest(to_y - F.col("from_y")).alias("py"),
    )


def shared_openings(
    turns: DataFrame, conversations: DataFrame, id_column: str = "conv_id", turn_column: str = "turn",
    role_column: str = "role", text_column: str = "text",
) -> DataFrame:
    """One row per different opening, that is, sequence of first turns of any conversation, the empty one included.

    ``conversations`` has the ids of all conversations, those without turns
    too. Turns are ordered by number, a null one first; of turns with the same
    number equal ones come in the same order everywhere. A null role or text
    is empty. Rows with a null id are left out, and repeated ids count once.

    Returns conv_id, the smallest id of a conversation that begins with the
    opening; depth, its turns; parent_conv_id, the conv_id of the opening
    without its last turn; n_convs; n_children, the openings with one turn
    more; n_leaves, the openings that nothing follows among those that begin
    with it; saved_tokens, the words that these would save if every turn were
    kept once; and ends_sha256, a digest of the ids of conversations that end
    there. No conversations give no rows.
    """
    text = F.coalesce(F.col(text_column), F.lit(""))
    content = F.coalesce(F.col(role_column), F.lit("")), text
    paths = store(
        turn_paths(turns.where(F.col(id_column).isNotNull()).select(
            F.col(id_column).alias("id"), F.col(turn_column).alias("turn"), F.xxhash64(*content).alias("a"),
            F.xxhash64(F.lit(1), *content).alias("b"), F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")).alias("n_words"),
        )),
        "opening-paths",
    )
    ids = conversations.select(F.col(id_column).alias("id")).where("id is not null").distinct()
    zero, one = F.lit(0).cast("bigint"), F.lit(1)
    found = paths.groupBy(*KEY).agg(
        F.min("id").alias("conv"), F.count(one).alias("n_convs"), F.max("n_words").alias("n_words"), F.min("px").alias("px"), F.min("py").alias("py")
    )
    root = ids.agg(F.min("id").alias("conv"), F.count(one).alias("n_convs")).where("n_convs > 0").select(
        *(zero.alias(name) for name in KEY), "conv", "n_convs", F.lit(0).alias("n_words"), zero.alias("px"), zero.alias("py")
    )
    # Numbered so that the openings of a conversation stand together; even numbers enter a node, the next odd one leaves it.
    nodes = store(
        found.unionByName(root).orderBy("conv", "depth").withColumn("node", 2 * F.monotonically_increasing_id()), "opening-nodes"
    )
    parents = nodes.select(F.col("node").alias("parent"), F.col("conv").alias("parent_conv"), (F.col("depth") + 1).alias("depth"), F.col("x").alias("px"), F.col("y").alias("py"))
    children = store(nodes.where("depth > 0").join(parents, ["depth", "px", "py"]).select("node", "parent", "parent_conv"), "opening-children")
    siblings = store(running_totals(children, ["parent"], ["node"], {"place": one}), "opening-siblings")
    following = siblings.select("parent", (F.col("place") - 1).alias("place"), F.col("node").alias("sibling"))
    below = siblings.groupBy(F.col("parent").alias("node")).agg(F.min("node").alias("child"), F.count(one).alias("n_children"))
    family = store(
        nodes.join(below, "node", "left").join(siblings.join(following, ["parent", "place"], "left").drop("place"), "node", "left"), "opening-family"
    )
    leave = F.col("node") + 1
    arcs = family.select(F.inline(F.array(
        F.struct(F.col("node").alias("arc"), F.coalesce("child", leave).alias("to")),
        F.struct(leave.alias("arc"), F.coalesce("sibling", F.col("parent") + 1).alias("to")),
    )))
    ranks = steps_to_end(arcs)
    added = family.select(
        F.col("node").alias("arc"), F.col("child").isNull().cast("bigint").alias("leaf"), ((F.col("n_convs") - 1) * F.col("n_words")).alias("saving")
    )
    # Counted from the end of the tour, so a subtree has what is left on entering it, less what is left on leaving it.
    tour = running_totals(ranks.join(added, "arc", "left"), [], ["left"], {"leaves": F.coalesce("leaf", zero), "savings": F.coalesce("saving", zero)})
    sign = F.when(F.col("arc") % 2 == 0, 1).otherwise(-1)
    subtrees = tour.groupBy((F.col("arc") - F.col("arc") % 2).alias("node")).agg(
        F.sum(sign * F.col("leaves")).alias("n_leaves"), F.sum(sign * F.col("savings")).alias("saved_tokens")
    )
    last = paths.groupBy("id").agg(F.max(F.struct(*KEY)).alias("last"))
    ends = store(ids.join(last, "id", "left").select("id", *(F.coalesce(F.col("last")[name], zero).alias(name) for name in KEY)), "opening-ends")
    return (
        family.join(subtrees, "node").join(list_digests(ends), KEY, "left")
        .select(
            F.col("conv").alias(id_column), "depth", F.col("parent_conv").alias(f"parent_{id_column}"), "n_convs",
            F.coalesce("n_children", zero).alias("n_children"), "n_leaves", "saved_tokens",
            F.coalesce("digest", F.sha2(F.lit(""), 256)).alias("ends_sha256"),
        )
    )

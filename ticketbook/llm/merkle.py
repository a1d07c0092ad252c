"""A Merkle manifest of a table: one hash that stands for all rows, and short proofs for each of them.

Every group of rows (a source, say) is a tree; the roots of all groups are the leaves of one more.
Trees are kept as logs.  A node is written as soon as all leaves below it are, so subtrees lie in one piece and
a node's place follows from the number of leaves alone.  Builders take aligned runs of leaves and need
nothing from each other; proofs look up siblings by their places.
"""

from __future__ import annotations

import hashlib
from functools import reduce

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ticketbook.llm.storage import column_type
from ticketbook.operators.numbering import broadcast_if_small, number_rows
from ticketbook.operators.stored import stored

#: Nodes below each inner node; the last node of a level may have fewer.
FANOUT = 16
#: A builder adds so many levels above its run of nodes.
BUILT_LEVELS = 2
RUN = FANOUT**BUILT_LEVELS
#: The tree over the roots of all others; those are numbered from 0.
TOP_TREE = -1

SEGMENTS = "tree bigint, leaves bigint, level int, run bigint, positions array<bigint>, nodes array<string>"
STEPS = "array<struct<before: string, after: string>>"


def digest(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def height(leaves: int) -> int:
    """Levels above the leaves until one node remains."""
    levels = 0
    while leaves > 1:
        leaves, levels = -(-leaves // FANOUT), levels + 1
    return levels


def width(level: int, leaves: int) -> int:
    return -(-leaves // FANOUT**level)


def log_positions(level: int, index: np.ndarray, leaves: int) -> np.ndarray:
    """Where nodes of a level stand in their tree's log, from 0.

    Before a node come all nodes whose last leaf is not after its own, but for those above it.
    """
    end = np.minimum((np.asarray(index, np.int64) + 1) * FANOUT**level, leaves)
    before = [-(-end // FANOUT**k) if k <= level else (end - 1) // FANOUT**k for k in range(height(leaves) + 1)]
    return np.sum(before, axis=0) - 1


def row_digest(columns: list[Column]) -> Column:
    """SHA-256 of a row: each value as its UTF-8 length, a colon and its text; ``-`` for null."""
    texts = [c.cast("string") for c in columns]
    return F.sha2(F.concat(*[F.when(x.isNull(), "-").otherwise(F.concat(F.octet_length(x).cast("string"), F.lit(":"), x)) for x in texts]), 256)


def built_run(frame: pd.DataFrame) -> pd.DataFrame:
    """The log of one aligned run of nodes and the levels above it, in the order in which nodes are finished."""
    frame = frame.sort_values("index", ignore_index=True)
    tree, leaves, level = (int(frame[name][0]) for name in ("tree", "leaves", "level"))
    first, nodes = int(frame["index"][0]), frame["node"].tolist()
    run, top = first // RUN, height(leaves)
    # The nodes that the run starts from are in the log already, unless they are leaves.
    positions, log = ([log_positions(0, frame["index"].to_numpy(), leaves)], nodes[:]) if level == 0 else ([], [])
    for above in range(level + 1, min(level + BUILT_LEVELS, top) + 1):
        nodes = [digest("".join(nodes[k : k + FANOUT])) for k in range(0, len(nodes), FANOUT)]
        first //= FANOUT
        positions.append(log_positions(above, np.arange(first, first + len(nodes)), leaves))
        log += nodes
    places = np.concatenate(positions)
    order = np.argsort(places)
    return pd.DataFrame({"tree": [tree], "leaves": [leaves], "level": [level], "run": [run], "positions": [places[order]], "nodes": [[log[k] for k in order]]})


def tree_log(leaves: DataFrame) -> DataFrame:
    """The logs of trees, in segments: ``tree``, ``leaves``, ``level``, ``run``, ``positions``, ``nodes``.

    ``leaves`` has ``tree``, ``leaves`` (their number in the tree), ``index`` (from 0, without gaps) and ``node``.  Each
    pass adds two levels to every tree that needs them, so a task holds 256 nodes of a tree at a time.
    """
    largest = leaves.agg(F.max("leaves")).first()[0] or 0
    nodes, level, segments = leaves.withColumn("level", F.lit(0)), 0, []
    while True:
        made = stored(nodes.select("tree", "leaves", "level", "index", "node").groupBy("tree", F.floor(F.col("index") / RUN)).applyInPandas(built_run, SEGMENTS))
        segments.append(made)
        level += BUILT_LEVELS
        if width(level, largest) <= 1:
            return reduce(DataFrame.unionAll, segments)
        # The last node of a segment is the root of its run.
        nodes = made.where(F.col("leaves") > FANOUT**level).select("tree", "leaves", F.lit(level).alias("level"), F.col("run").alias("index"), F.element_at("nodes", -1).alias("node"))


def roots(log: DataFrame) -> DataFrame:
    """``tree`` and ``root``: the last node of each log."""
    last = F.struct(F.element_at("positions", -1).alias("position"), F.element_at("nodes", -1).alias("node"))
    return log.groupBy("tree").agg(F.max(last)["node"].alias("root"))


def proofs(log: DataFrame, nodes: DataFrame) -> DataFrame:
    """``nodes`` (``tree``, ``leaves``, ``level``, ``index``) with ``steps``: per level up to the root, the siblings before and after the path.

    Siblings are looked up by their places in the log: at most 15 a level.
    """
    keys = ["tree", "leaves", "level", "index"]

    @F.pandas_udf("array<bigint>")
    def sibling_positions(leaves: pd.Series, levels: pd.Series, index: pd.Series) -> pd.Series:
        found = []
        for count, level, own in zip(leaves.tolist(), levels.tolist(), index.tolist(), strict=True):
            places = [np.zeros(0, np.int64)]
            for step in range(level, height(count)):
                run = np.arange(own - own % FANOUT, min(own - own % FANOUT + FANOUT, width(step, count)))
                places.append(log_positions(step, run[run != own], count))
                own //= FANOUT
            found.append(np.concatenate(places))
        return pd.Series(found)

    @F.pandas_udf(STEPS)
    def steps(leaves: pd.Series, levels: pd.Series, index: pd.Series, siblings: pd.Series) -> pd.Series:
        found = []
        for count, level, own, nodes in zip(leaves.tolist(), levels.tolist(), index.tolist(), siblings, strict=True):
            texts, rows = [x["node"] for x in nodes], []
            for step in range(level, height(count)):
                before = own % FANOUT
                size = min(FANOUT, width(step, count) - own + before) - 1
                rows.append({"before": "".join(texts[:before]), "after": "".join(texts[before:size])})
                texts, own = texts[size:], own // FANOUT
            found.append(rows)
        return pd.Series(found)

    wanted = nodes.select(*keys, F.posexplode(sibling_positions("leaves", "level", "index")).alias("place", "position"))
    entries = log.select("tree", F.inline(F.arrays_zip("positions", "nodes"))).toDF("tree", "position", "node")
    siblings = wanted.join(entries, ["tree", "position"]).groupBy(*keys).agg(F.array_sort(F.collect_list(F.struct("place", "node"))).alias("siblings"))
    known = nodes.join(siblings, keys, "left").withColumn("siblings", F.coalesce("siblings", F.array().cast("array<struct<place: int, node: string>>")))
    return known.withColumn("steps", steps(*keys[1:], "siblings")).drop("siblings")


def row_manifest(rows: DataFrame, group: Column, order: Column, leaf: Column, now: Column, id_column: str = "doc_id") -> DataFrame:
    """Prove every row: id, ``leaf``, ``subroot``, ``root``, ``proof_sha256``, ``folded_root``, ``verified``.

    ``leaf`` is a row's digest when the manifest is made, ``now`` its digest when it is checked.  Rows of a
    ``group`` are its tree's leaves by ``order``; rows alike in it, such as repeated ones, go by their digest.
    Groups go by name, a null one first.  ``proof_sha256`` covers the row's siblings from its leaf to the root;
    ``folded_root`` is what ``now`` and these siblings give, and ``verified`` tells whether that is the root.
    An empty table has no rows to prove.
    """
    kind = column_type(rows, id_column)
    digests = rows.select(F.col(id_column).alias("id"), group.alias("name"), order.alias("place"), leaf.alias("leaf"), now.alias("now"))
    numbered = number_rows(digests, [F.col("name").asc_nulls_first(), F.col("place").asc_nulls_first(), F.col("leaf"), F.col("now")], "number")
    groups = numbered.groupBy("name").agg(F.min("number").alias("first"), F.count("*").alias("leaves"))
    groups = stored(number_rows(groups, [F.col("first")], "tree").withColumn("tree", F.col("tree") - 1)).alias("g")
    leaves = stored(
        numbered.alias("d").join(broadcast_if_small(groups), F.col("d.name").eqNullSafe(F.col("g.name")))
        .select("id", "leaf", "now", "tree", "leaves", (F.col("number") - F.col("first")).alias("index"))
    )
    log = tree_log(leaves.select("tree", "leaves", "index", F.col("leaf").alias("node")))
    subroots = stored(roots(log).join(groups.select("tree", "leaves"), "tree"))
    count = subroots.count()
    top = subroots.select(F.lit(TOP_TREE).cast("bigint").alias("tree"), F.lit(count).cast("bigint").alias("leaves"), F.col("tree").alias("index"), F.col("root").alias("node"))
    top_log = tree_log(top)
    tops = proofs(top_log, top.withColumn("level", F.lit(0))).join(roots(top_log), "tree")
    tops = tops.select(F.col("index").alias("tree"), F.col("node").alias("subroot"), "root", F.col("steps").alias("last_steps"))

    # Runs of leaves, each with the way from its root to the root of all.
    runs = log.where("level = 0")
    upper = log.select("tree", *[F.when(F.col("level") == 0, F.slice(c, -1, 1)).otherwise(F.col(c)).alias(c) for c in ("positions", "nodes")])
    ways = proofs(upper, runs.select("tree", "leaves", F.lit(BUILT_LEVELS).alias("level"), F.col("run").alias("index")))
    runs = runs.join(ways.select("tree", F.col("index").alias("run"), "steps"), ["tree", "run"]).join(tops, "tree").select(
        "tree", "leaves", "run", "positions", "nodes", "subroot", "root", F.concat("steps", "last_steps").alias("steps"))

    def prove(rows: pd.DataFrame, segments: pd.DataFrame) -> pd.DataFrame:
        segment = segments.iloc[0]
        leaves, run, nodes = int(segment["leaves"]), int(segment["run"]), segment["nodes"]
        levels = []
        for level in range(min(BUILT_LEVELS, height(leaves))):
            first = run * RUN // FANOUT**level
            index = np.arange(first, min(first + RUN // FANOUT**level, width(level, leaves)))
            levels.append([nodes[k] for k in log_positions(level, index, leaves) - segment["positions"][0]])
        above = [(step["before"], step["after"]) for step in segment["steps"]]
        proofs_made, folded = [], []
        for index, now in zip(rows["index"].tolist(), rows["now"].tolist(), strict=True):
            own, steps = index - run * RUN, []
            for level in levels:
                start = own - own % FANOUT
                steps.append(("".join(level[start:own]), "".join(level[own + 1 : start + FANOUT])))
                own //= FANOUT
            steps += above
            proofs_made.append(digest("".join(before + after for before, after in steps)))
            for before, after in steps:
                now = digest(before + now + after)
            folded.append(now)
        made = pd.DataFrame({"id": rows["id"], "leaf": rows["leaf"], "subroot": segment["subroot"], "root": segment["root"], "proof_sha256": proofs_made, "folded_root": folded})
        return made.assign(verified=made["folded_root"] == made["root"])

    run = F.floor(F.col("index") / RUN).alias("run")
    columns = f"id {kind}, leaf string, subroot string, root string, proof_sha256 string, folded_root string, verified boolean"
    proved = leaves.groupBy("tree", run).cogroup(runs.groupBy("tree", F.col("run"))).applyInPandas(prove, columns)
    return proved.withColumnRenamed("id", id_column)

"""An exact Jaccard set similarity self-join, distributed over tasks that each run a T-occurrence search.

**Blocking.** Elements are ordered by ascending frequency. Two similar sets must share a prefix element: one whose
suffix, in both sets, covers the required overlap. An element's blocking key (``home``) is the lowest id of any set
containing it, and each set is assigned to the blocks of its prefix elements. Similar sets therefore always share a
block, near-duplicates share one block rather than one per element, and frequent phrases generate no candidates.
A pair that shares several blocks is counted only in the first.

**Tiling.** Large blocks are split into chunks of bounded size, and each pair of chunks forms a *tile* processed by one
task. Two kinds of groups need no internal comparisons, which keeps the cost linear for typical large blocks:

- a *star*: sets so similar to one hub that links between them are guaranteed or, for clustering, redundant;
- the *fringe*: sets with so many rarer elements that they can only match a smaller set with fewer of them.

Each tile emits one row per member rather than one per pair.
"""

from collections import defaultdict
from fractions import Fraction

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from flightmart.llm.divide_skip import InvertedIndex
from flightmart.llm.tables import store
from flightmart.operators.joins import find_hot_keys, lookup_join
from flightmart.sources.scratch import release

# Target chunk size in elements, including a fixed overhead per set.
ELEMENTS_PER_CHUNK = 400_000
ELEMENTS_PER_SET = 128

# A member's group (the ``circle`` column) is its star's hub id or one of these sentinels.
FRINGE, MIXED = -1, -2
INDEXED, BOTH, ASKING = range(3)


def link_sets(
    sets: DataFrame,
    threshold: Fraction,
    count_links: bool,
    elements_per_chunk: int = ELEMENTS_PER_CHUNK,
) -> DataFrame:
    """Return rows of ``node``, a ``root`` in the same connected component, and a partial ``links`` count.

    ``sets`` is a materialized DataFrame of ``node`` (unique, non-negative), ``elements`` (distinct), their ``size``
    and a ``weight``. The output has the same connected components as the similarity graph. If ``count_links`` is
    true, a node's ``links`` sum to the total weight of all sets similar to it.
    """
    blocked = _assign_blocks(sets, threshold)
    # By the triangle inequality, sets within half the maximum Jaccard distance of a hub are pairwise similar.
    stars = store(
        _find_stars(
            sets,
            blocked,
            (1 + threshold) / 2 if count_links else threshold,
            elements_per_chunk,
        )
    )
    tiled = _assign_tiles(
        blocked.join(stars.select("node", "star"), "node", "left"),
        threshold,
        elements_per_chunk,
    )

    def search(tile: pa.Table) -> pa.Table:
        return _search_tile(
            tile.sort_by([("role", "ascending"), ("size", "ascending")]), threshold
        )

    tile_links = (
        tiled.join(sets.select("node", "elements", "weight"), "node")
        .groupBy("home", "tile")
        .applyInArrow(search, "node long, root long, links long")
    )
    star_weights = stars.groupBy("star").agg(F.sum("weight").alias("star_weight"))
    star_members = lookup_join(stars, star_weights, "star", spread_by=["node"])
    links = store(
        tile_links.union(
            star_members.select("node", "star", F.col("star_weight") - F.col("weight"))
        )
    )
    release(blocked, stars)
    return links


def meets_ratio(count: Column, min_ratio: Fraction, total: Column) -> Column:
    """Check ``count >= min_ratio * total`` using integer arithmetic to avoid rounding errors."""
    return count * min_ratio.denominator >= total * min_ratio.numerator


def _total_load() -> Column:
    return F.sum(F.col("size") + ELEMENTS_PER_SET).alias("load")


def _assign_blocks(sets: DataFrame, threshold: Fraction) -> DataFrame:
    """Return each candidate set's blocking keys (``homes``) and the most common key among its elements (``hub``).

    Each key includes a suffix length (``tail``): the number of elements from the first one with that key onward.
    """
    postings = sets.select("node", "size", F.explode("elements").alias("element"))
    shared_elements = store(
        postings.groupBy("element")
        .agg(F.count("*").alias("holders"), F.min("node").alias("home"))
        .filter("holders > 1")
    )
    hot_keys = find_hot_keys(shared_elements, ["element"], counted="holders")
    frequency_window = Window.partitionBy("node").orderBy(
        F.desc("holders"), F.desc("home")
    )
    prefix_block = F.when(
        meets_ratio(F.col("tail"), threshold, F.col("size")), F.struct("home", "tail")
    )
    blocked = store(
        lookup_join(
            postings,
            shared_elements,
            "element",
            "inner",
            spread_by=["node"],
            hot=hot_keys,
        )
        .groupBy("node", "size", "holders", "home")
        .count()
        .withColumn("tail", F.sum("count").over(frequency_window))
        .groupBy("node", "size", "home")
        .agg(F.max("tail").alias("tail"), F.sum("count").alias("count"))
        .groupBy("node", "size")
        .agg(
            F.collect_list(prefix_block).alias("homes"),
            F.max(F.struct("count", "home"))["home"].alias("hub"),
        )
        .filter(F.size("homes") > 0)
    )
    release(shared_elements)
    return blocked


def _find_stars(
    sets: DataFrame,
    blocked: DataFrame,
    min_similarity: Fraction,
    elements_per_chunk: int,
) -> DataFrame:
    """Return ``node``, ``weight`` and ``star`` for sets similar enough to a hub whose load exceeds one chunk."""
    hub_stats = blocked.groupBy("hub").agg(
        _total_load(), F.count("*").alias("followers")
    )
    large = hub_stats.filter(F.col("load") > elements_per_chunk)
    hot_keys = find_hot_keys(large, ["hub"], counted="followers")
    hubs = large.select("hub").join(
        sets.select(F.col("node").alias("hub"), F.col("elements").alias("centre")),
        "hub",
    )
    members = lookup_join(
        blocked.select("node", "hub"),
        large,
        "hub",
        "left_semi",
        spread_by=["node"],
        hot=hot_keys,
    )
    candidates = lookup_join(
        members.join(sets, "node"),
        hubs,
        "hub",
        "inner",
        spread_by=["node"],
        hot=hot_keys,
    )
    overlap = F.size(F.array_intersect("elements", "centre")).cast("long")
    is_similar = meets_ratio(
        overlap, min_similarity / (1 + min_similarity), F.col("size") + F.size("centre")
    )
    return candidates.filter(is_similar).select(
        "node", "weight", F.col("hub").alias("star")
    )


def _assign_tiles(
    blocked: DataFrame, threshold: Fraction, elements_per_chunk: int
) -> DataFrame:
    """Return one row per set and tile assignment, with the set's ``role`` in that tile."""
    # The smaller set of a similar pair shares at least 2t / (1 + t) of its elements.
    may_be_smaller = meets_ratio(
        F.col("tail"), 2 * threshold / (1 + threshold), F.col("size")
    )
    default_group = F.when(may_be_smaller, MIXED).otherwise(FRINGE)
    members = blocked.select("*", F.inline("homes")).withColumn(
        "circle", F.coalesce("star", default_group)
    )
    blocks = _plan_chunks(members, elements_per_chunk)

    group = F.when(
        F.map_contains_key("chunks", F.col("circle")), F.col("circle")
    ).otherwise(MIXED)
    chunk = F.array(
        "circle", F.pmod(F.xxhash64("node"), F.col("chunks")[F.col("circle")])
    )
    other_chunk = F.array("other_circle", "other_number")
    prev_blocks = F.filter("homes", lambda entry: entry["home"] < F.col("home"))
    hot_keys = find_hot_keys(blocks, ["home"], counted="members")
    return (
        lookup_join(
            members.withColumn("homes", prev_blocks),
            blocks,
            "home",
            "inner",
            spread_by=["node"],
            hot=hot_keys,
        )
        .withColumn("circle", group)
        .select("*", F.explode("chunks").alias("other_circle", "other_count"))
        .filter((F.col("other_circle") != F.col("circle")) | (F.col("circle") == MIXED))
        .withColumn(
            "other_number", F.explode(F.sequence(F.lit(0), F.col("other_count") - 1))
        )
        .select(
            "home",
            F.concat(F.least(chunk, other_chunk), F.greatest(chunk, other_chunk)).alias(
                "tile"
            ),
            F.when(chunk < other_chunk, INDEXED)
            .when(chunk > other_chunk, ASKING)
            .otherwise(BOTH)
            .alias("role"),
            "node",
            "size",
            "tail",
            F.col("homes").alias("earlier_homes"),
            F.coalesce("star", -1 - F.col("node")).alias("star"),
        )
    )


def _plan_chunks(members: DataFrame, elements_per_chunk: int) -> DataFrame:
    """Count the ``chunks`` per group for each block that may contain a match. Small groups merge into ``MIXED``."""
    counts = [
        F.count("*").alias("members"),
        F.count_if(F.col("circle") != FRINGE).alias("inner"),
    ]
    sums = [F.sum(name).alias(name) for name in ("members", "inner")]
    group = (
        F.when(F.col("load") > elements_per_chunk, F.col("circle"))
        .otherwise(MIXED)
        .alias("circle")
    )
    return (
        members.groupBy("home", "circle")
        .agg(_total_load(), *counts)
        .repartition("home")
        .groupBy("home", group)
        .agg(F.ceil(F.sum("load") / elements_per_chunk).alias("count"), *sums)
        .groupBy("home")
        .agg(
            F.map_from_entries(F.collect_list(F.struct("circle", "count"))).alias(
                "chunks"
            ),
            *sums,
        )
        .filter("members > 1 AND inner > 0")
    )


def _search_tile(tile: pa.Table, threshold: Fraction) -> pa.Table:
    """Match each query member against the indexed members before it. ``tile`` must be sorted by role and size."""
    node, size, tail, star, weight, role = (
        tile[name].to_numpy()
        for name in ("node", "size", "tail", "star", "weight", "role")
    )
    index = InvertedIndex(pc.list_flatten(tile["elements"]).to_numpy(), size)
    prev_blocks = _EarlierBlockIndex(tile["earlier_homes"].to_pylist())
    overlap_ratio = threshold / (1 + threshold)
    num_indexed = np.count_nonzero(role == INDEXED)
    root = node.copy()
    links = np.zeros(len(node), np.int64)
    for query in range(num_indexed, len(node)):
        sizes = size[: query if role[query] == BOTH else num_indexed] + size[query]
        min_overlap = -(-sizes * overlap_ratio.numerator // overlap_ratio.denominator)
        is_eligible = (np.minimum(tail[: len(sizes)], tail[query]) >= min_overlap) & (
            star[: len(sizes)] != star[query]
        )
        candidates = np.flatnonzero(
            is_eligible & (prev_blocks.common_tails(query)[: len(sizes)] < min_overlap)
        )
        matches = index.within(query, candidates, (sizes - 2 * min_overlap)[candidates])
        if len(matches):
            links[query] += weight[matches].sum()
            links[matches] += weight[query]
            roots = np.append(root[matches], root[query])
            root[np.isin(root, roots[roots > roots.min()])] = roots.min()
    return pa.table({"node": node, "root": root, "links": links}).filter(links > 0)


class _EarlierBlockIndex:
    """An index of the earlier blocks that tile members share, used to avoid counting a pair twice."""

    def __init__(self, blocks_by_member: list[list[dict]]):
        self._homes = blocks_by_member
        members_by_block = defaultdict(list)
        for member, entries in enumerate(blocks_by_member):
            for entry in entries:
                members_by_block[entry["home"]].append((member, entry["tail"]))
        self._seated = {
            block_key: np.array(entries).T
            for block_key, entries in members_by_block.items()
        }

    def common_tails(self, query: int) -> np.ndarray:
        """Return, for each member, the largest overlap with the query already covered by an earlier block."""
        max_overlap = np.zeros(len(self._homes), np.int64)
        for entry in self._homes[query]:
            members, tails = self._seated[entry["home"]]
            max_overlap[members] = np.maximum(
                max_overlap[members], np.minimum(tails, entry["tail"])
            )
        return max_overlap

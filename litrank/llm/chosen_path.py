"""Set similarity join using the Chosen Path algorithm (Christiani, Pagh and Sivertsen, 2018).

Every set starts at the root of each of several random trees. A node samples 1 / similarity sketch
positions on average and routes each set to the children keyed by its tokens at those positions. Two sets at
the threshold therefore share one child per shared node on average, while dissimilar sets quickly diverge.

The goal is to find connected components (groups), not every edge. Sets already known to be connected are
not compared again, and a node counts as small once few of its members are outside its largest group. A node
of near-duplicates is therefore processed in linear time.

Schemas: `sets` is (doc, n_shingles, sketch), `shingles` is (doc, shingles), `members` is (node, doc),
`groups` is (doc, group), and pairs are (high, low).
"""

import math
import sys
from bisect import bisect_left
from collections.abc import Callable, Generator, Iterator
from dataclasses import dataclass
from fractions import Fraction
from functools import partial, reduce
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_intersect,
    array_union,
    bit_xor,
    ceil,
    coalesce,
    col,
    collect_list,
    explode,
    greatest,
    least,
    lit,
    min_by,
    pmod,
    sequence,
    struct,
    substring,
    transform,
    when,
    xxhash64,
)

from litrank.llm.batches import chunk_by_size
from litrank.llm.minhash import N_TOKENS, mix64
from litrank.operators.joins import union_all
from litrank.sources.scratch import materialize

# Number of tree levels a set descends between shuffles.
LEVELS_PER_PASS = 3

# The initial tree count assumes pairs reach a small node by this depth; nearly all do so in the first pass.
PLANNED_DEPTH = 9

# Maximum depth. Nodes that are still large here are compared block by block, regardless of size.
LAST_DEPTH = 30

# Standard deviations by which a pair's estimated similarity may fall below the threshold and remain a candidate.
SKETCH_MARGIN = 4.0

# Approximate maximum number of shingles per block of a node, so blocks of long texts have fewer members.
BLOCK_SHINGLES = 1 << 20

# A cell is dense if it has more than this many candidate pairs per member involved in a pair.
MAX_PAIRS_PER_CANDIDATE = 4

_RESULT_BATCH_ROWS = 10_000
_CANDIDATE_SCHEMA = "cell long, doc long, group long, asks boolean, partner long"


@dataclass(frozen=True)
class Forest:
    """A forest sized to find a pair of sets with Jaccard index `similarity` with probability `recall`.

    `node_limit` is the maximum size of a node that is compared exhaustively; it bounds task memory.
    """

    similarity: float = 0.75
    recall: float = 0.999
    node_limit: int = 1024

    def __post_init__(self):
        if not (
            0 < self.similarity <= 1 and 0 < self.recall < 1 and self.node_limit > 0
        ):
            raise ValueError(
                "similarity must lie in (0, 1], recall in (0, 1), and node_limit must be positive"
            )

    @property
    def branch_chances(self) -> list[float]:
        """The probability that a node samples a first sketch position, a second, and so on."""
        return [
            min(1.0, 1 / self.similarity - branch)
            for branch in range(math.ceil(1 / self.similarity))
        ]

    @property
    def n_trees(self) -> int:
        return self.trees_for(PLANNED_DEPTH)

    def trees_for(self, depth: int) -> int:
        """Return the number of trees needed for a pair at the threshold to collide at `depth` with probability `recall`.

        All trees use the same sketches, so the probability is averaged over the plausible token match rates.
        """
        match_rates = np.arange(N_TOKENS + 1) / N_TOKENS
        weights = reduce(
            np.convolve, [[1 - self.similarity, self.similarity]] * N_TOKENS
        )
        weights *= (match_rates > 0) & (
            match_rates >= self.similarity - SKETCH_MARGIN * self.estimate_error
        )
        miss_prob = 0.0
        for _ in range(depth):
            miss_prob = math.prod(
                1 - prob * match_rates * (1 - miss_prob) for prob in self.branch_chances
            )
        return bisect_left(
            range(sys.maxsize),
            self.recall,
            key=lambda n: 1 - np.average(miss_prob**n, weights=weights),
        )

    @property
    def estimate_error(self) -> float:
        """The standard deviation of the sketch-based similarity estimate at the threshold."""
        return math.sqrt(self.similarity * (1 - self.similarity) / N_TOKENS)

    def is_similar(
        self, n_shared: np.ndarray | Column, total_size: np.ndarray | Column
    ) -> np.ndarray | Column:
        """Check the Jaccard threshold in integer arithmetic, given two sets' intersection size and summed sizes."""
        numerator, denominator = (
            Fraction(self.similarity).limit_denominator().as_integer_ratio()
        )
        return n_shared * (numerator + denominator) >= total_size * numerator


def shared_nodes(sets: DataFrame, forest: Forest, trees: range) -> DataFrame:
    """Return (node, doc, size) for nodes that contain multiple sets after the first pass over `trees`.

    Small nodes with identical members are deduplicated.
    """
    members = materialize(
        _descend(
            sets.withColumn("nodes", sequence(lit(trees[0]), lit(trees[-1]))), forest
        )
    )
    nodes = members.groupBy("node").agg(
        F.count("*").alias("size"), bit_xor(xxhash64("doc")).alias("content")
    )
    dedup_key = when(col("size") <= forest.node_limit, col("content")).otherwise(
        col("node")
    )
    unique_nodes = (
        nodes.filter(col("size") > 1)
        .groupBy("size", dedup_key)
        .agg(F.min("node").alias("node"))
    )
    return members.join(materialize(unique_nodes.select("node", "size")), "node")


def find_best_links(
    members: DataFrame, sets: DataFrame, shingles: DataFrame, forest: Forest
) -> DataFrame:
    """Return up to two verified pairs per set: its closest match and its lowest-id confident match.

    These connect most groups. `members` is the output of `shared_nodes`. Large nodes are split into random blocks.
    """
    cell = xxhash64("node", _assign_block(ceil(col("size") / forest.node_limit))).alias(
        "cell"
    )
    singletons = _with_tokens(
        members.select(cell, "doc", col("doc").alias("group"), lit(True).alias("asks")),
        sets,
    )
    pairs = _map_cells(
        singletons,
        partial(_select_best_matches, forest),
        "doc long, partner long, estimate double",
    )
    closest = min_by("partner", struct(-col("estimate"), "partner"))
    first_confident = F.min(
        when(_is_confident_match(col("estimate"), forest), col("partner"))
    )
    best_matches = pairs.groupBy("doc").agg(
        array_compact(array(closest, first_confident)).alias("partners")
    )
    return _confirm(
        best_matches.select("doc", explode("partners").alias("partner")),
        shingles,
        forest,
    )


def find_cross_group_links(
    members: DataFrame,
    sets: DataFrame,
    shingles: DataFrame,
    groups: DataFrame,
    forest: Forest,
) -> DataFrame:
    """Return verified pairs that connect all groups whose similar sets share a small node.

    Candidate pairs come from the sketches. In sparse cells, each pair is verified once across all trees.
    A dense cell instead loads each full shingle set once and emits fewer edges than it has members.
    """
    cells = _with_tokens(
        union_all(_iter_leaf_cells(members, sets, groups, forest)), sets
    )
    candidates = materialize(
        _map_cells(cells, partial(_emit_candidates, forest), _CANDIDATE_SCHEMA)
    )
    dense = materialize(candidates.filter(col("partner").isNull()).drop("partner"))
    dense_edges = _map_cells(
        dense.join(shingles, "doc"),
        partial(_link_groups_exact, forest),
        "high long, low long",
    )
    return _confirm(candidates.dropna(subset="partner"), shingles, forest).unionByName(
        dense_edges
    )


def _confirm(pairs: DataFrame, shingles: DataFrame, forest: Forest) -> DataFrame:
    """Deduplicate (doc, partner) pairs and keep those whose exact Jaccard similarity meets the threshold."""
    endpoints = greatest("doc", "partner").alias("high"), least("doc", "partner").alias(
        "low"
    )
    with_high = materialize(pairs.select(*endpoints).distinct()).join(
        shingles.toDF("high", "ours"), "high"
    )
    joined = with_high.join(shingles.toDF("low", "theirs"), "low")
    n_shared = F.size(array_intersect("ours", "theirs")).cast("long")
    return joined.filter(
        forest.is_similar(n_shared, F.size("ours").cast("long") + F.size("theirs"))
    ).select("high", "low")


def _iter_leaf_cells(
    members: DataFrame, sets: DataFrame, groups: DataFrame, forest: Forest
) -> Iterator[DataFrame]:
    """Yield the cells of all small nodes. Deeper trees miss more pairs, so trees are added for the depth reached."""
    n_trees = forest.n_trees
    while True:
        depth = yield from _grow_trees(members, sets, groups, forest)
        extra_trees = range(n_trees, forest.trees_for(depth))
        if not extra_trees:
            return
        members = shared_nodes(sets, forest, extra_trees)
        n_trees = extra_trees.stop


def _grow_trees(
    members: DataFrame, sets: DataFrame, groups: DataFrame, forest: Forest
) -> Generator[DataFrame, None, int]:
    """On each pass, yield the cells of small nodes and split the large nodes further. Return the final depth."""
    for depth in count(LEVELS_PER_PASS, LEVELS_PER_PASS):
        multi_group = _filter_multi_group_nodes(members, sets, groups)
        is_small = (col("n_outsiders") <= forest.node_limit) | lit(depth >= LAST_DEPTH)
        yield _partition_into_cells(multi_group.filter(is_small), forest)
        large = multi_group.filter(~is_small)
        if large.isEmpty():
            return depth
        members = _descend(
            large.groupBy("doc")
            .agg(collect_list("node").alias("nodes"))
            .join(sets, "doc"),
            forest,
        )


def _descend(sets: DataFrame, forest: Forest) -> DataFrame:
    """Return (node, doc) for the nodes that each set reaches from its current `nodes` in one pass."""
    branch_probs = forest.branch_chances

    def descend_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sketch_bytes = _as_matrix(batch["sketch"], 2 * N_TOKENS).astype(np.uint16)
            tokens = sketch_bytes[:, :N_TOKENS] | sketch_bytes[:, N_TOKENS:] << 8
            rows = batch["nodes"].value_parent_indices().to_numpy()
            nodes = batch["nodes"].flatten().to_numpy().astype(np.uint64)
            for _ in range(LEVELS_PER_PASS):
                rows, nodes = _expand_child_nodes(rows, nodes, tokens, branch_probs)
            yield pa.record_batch(
                {"node": nodes.view(np.int64), "doc": batch["doc"].take(rows)}
            )

    return sets.select("doc", "sketch", "nodes").mapInArrow(
        descend_batches, "node long, doc long"
    )


def _expand_child_nodes(
    rows: np.ndarray, nodes: np.ndarray, tokens: np.ndarray, branch_probs: list[float]
) -> tuple:
    """Descend one level. Sampling is based on hashes of the node id, so it is deterministic across tasks."""
    child_rows, child_nodes, hashes = [], [], nodes
    for prob in branch_probs:
        hashes = mix64(hashes)
        is_sampled = hashes >> 32 < prob * 2**32
        sampled_rows = rows[is_sampled]
        sampled_hashes = hashes[is_sampled]
        child_rows.append(sampled_rows)
        child_nodes.append(
            mix64(~sampled_hashes) + tokens[sampled_rows, sampled_hashes % N_TOKENS]
        )
    return np.concatenate(child_rows), np.concatenate(child_nodes)


def _filter_multi_group_nodes(
    members: DataFrame, sets: DataFrame, groups: DataFrame
) -> DataFrame:
    """Keep the members of multi-group nodes, adding `group` and node sizes with and without the largest group."""
    doc_groups = sets.join(groups, "doc", "left").select(
        "doc", coalesce("group", "doc").alias("group"), "n_shingles"
    )
    labelled = materialize(members.select("node", "doc").join(doc_groups, "doc"))
    per_group = labelled.groupBy("node", "group").agg(
        F.count("*").alias("size"), F.sum("n_shingles").alias("weight")
    )
    largest = F.max(struct("size", "group", "weight"))
    node_stats = per_group.groupBy("node").agg(
        largest["group"].alias("main_group"),
        F.sum("size").alias("n_members"),
        F.sum("weight").alias("member_shingles"),
        (F.sum("size") - largest["size"]).alias("n_outsiders"),
        (F.sum("weight") - largest["weight"]).alias("outsider_shingles"),
    )
    return labelled.join(materialize(node_stats.filter(col("n_outsiders") > 0)), "node")


def _assign_block(n_blocks: Column) -> Column:
    return pmod(xxhash64("node", "doc"), n_blocks)


def _partition_into_cells(multi_group: DataFrame, forest: Forest) -> DataFrame:
    """Partition each node into a grid of cells and return (cell, doc, group, asks).

    Each block of members outside the largest group (the probe side, flagged by `asks`) is paired with each
    block of all the node's members.
    """
    n_rows, n_columns = (
        ceil(
            greatest(
                col(size) / forest.node_limit,
                least(col(weight) / BLOCK_SHINGLES, col(size)),
            )
        )
        for size, weight in (
            ("n_outsiders", "outsider_shingles"),
            ("n_members", "member_shingles"),
        )
    )
    row_block = _assign_block(n_rows)
    column_block = _assign_block(n_columns)
    build_cells = transform(
        sequence(lit(0), n_rows - 1), lambda row: array(row, column_block)
    )
    probe_cells = transform(
        sequence(lit(0), n_columns - 1), lambda column: array(row_block, column)
    )
    is_outside_main_group = col("group") != col("main_group")
    cell_coords = when(
        is_outside_main_group, array_union(build_cells, probe_cells)
    ).otherwise(build_cells)
    replicated = multi_group.withColumn("at", explode(cell_coords))
    is_probe = is_outside_main_group & (col("at")[0] == row_block)
    return replicated.select(
        xxhash64("node", "at").alias("cell"), "doc", "group", is_probe.alias("asks")
    )


def _with_tokens(members: DataFrame, sets: DataFrame) -> DataFrame:
    """Add `n_shingles` and the low byte of each sketch token, which is enough to estimate similarity."""
    return members.join(
        sets.select(
            "doc", "n_shingles", substring("sketch", 1, N_TOKENS).alias("tokens")
        ),
        "doc",
    )


def _map_cells(
    members: DataFrame,
    function: Callable[[pa.RecordBatch], pa.RecordBatch],
    schema: str,
) -> DataFrame:
    """Apply a function to the members of each `cell`. Most cells are tiny, so many share one Arrow batch."""

    def process_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        results = (
            function(pa.RecordBatch.from_struct_array(cell.values))
            for batch in batches
            for cell in batch[0]
        )
        return map(
            pa.concat_batches, chunk_by_size(filter(len, results), _RESULT_BATCH_ROWS)
        )

    cells = members.groupBy("cell").agg(
        collect_list(struct(*members.columns)).alias("members")
    )
    return cells.select("members").mapInArrow(process_batches, schema)


def _iter_candidate_matches(
    forest: Forest, cell: pa.RecordBatch
) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Yield (row, candidate rows, estimated similarities) for each probe row that has candidates."""
    min_estimate = forest.similarity - SKETCH_MARGIN * forest.estimate_error
    tokens = _as_matrix(cell["tokens"], N_TOKENS)
    sizes = cell["n_shingles"].to_numpy()
    group = cell["group"].to_numpy()
    for row in np.flatnonzero(cell["asks"]):
        estimates = (
            np.bitwise_count((tokens == tokens[row]).view(np.uint64)).sum(axis=1)
            / N_TOKENS
        )
        passes_size_filter = np.minimum(
            sizes, sizes[row]
        ) + 1 > forest.similarity * np.maximum(sizes, sizes[row])
        candidates = np.flatnonzero(
            (estimates >= min_estimate) & passes_size_filter & (group != group[row])
        )
        if len(candidates):
            yield row, candidates, estimates[candidates]


def _select_best_matches(forest: Forest, cell: pa.RecordBatch) -> pa.RecordBatch:
    docs, matches = cell["doc"].to_numpy(), []
    for row, candidates, estimates in _iter_candidate_matches(forest, cell):
        for best in {
            np.lexsort((docs[candidates], key))[0]
            for key in (-estimates, ~_is_confident_match(estimates, forest))
        }:
            matches.append(
                {
                    "doc": docs[row],
                    "partner": docs[candidates[best]],
                    "estimate": estimates[best],
                }
            )
    return pa.RecordBatch.from_pylist(matches)


def _emit_candidates(forest: Forest, cell: pa.RecordBatch) -> pa.RecordBatch:
    """Return a cell's candidate pairs or, for a dense cell, the members of those pairs with a null partner."""
    is_candidate = np.zeros((len(cell), len(cell)), bool)
    for row, candidates, _ in _iter_candidate_matches(forest, cell):
        is_candidate[row, candidates] = True
    rows = np.flatnonzero(is_candidate.any(axis=0) | is_candidate.any(axis=1))
    partners = pa.nulls(len(rows), pa.int64())
    if is_candidate.sum() <= MAX_PAIRS_PER_CANDIDATE * len(rows):
        rows, candidates = is_candidate.nonzero()
        partners = cell["doc"].take(candidates)
    return (
        cell.select(["cell", "doc", "group", "asks"])
        .take(rows)
        .append_column("partner", partners)
    )


def _link_groups_exact(forest: Forest, cell: pa.RecordBatch) -> pa.RecordBatch:
    """Compare each probe row's full shingle set with all others, keeping only edges that merge two groups."""
    docs = cell["doc"].to_numpy()
    group = cell["group"].to_numpy().copy()
    sizes = cell["shingles"].value_lengths().to_numpy().astype(np.int64)
    offsets = sizes.cumsum() - sizes
    unique_shingles, codes = np.unique(cell["shingles"].flatten(), return_inverse=True)
    edges = []
    for row in np.flatnonzero(cell["asks"]):
        in_probe_set = np.zeros(len(unique_shingles), bool)
        in_probe_set[codes[offsets[row] : offsets[row] + sizes[row]]] = True
        n_shared = np.add.reduceat(in_probe_set.take(codes), offsets, dtype=np.int64)
        similar = np.flatnonzero(
            forest.is_similar(n_shared, sizes + sizes[row]) & (group != group[row])
        )
        merged_groups, first_idx = np.unique(group[similar], return_index=True)
        edges += (
            {"high": max(docs[row], other), "low": min(docs[row], other)}
            for other in docs[similar[first_idx]]
        )
        group[np.isin(group, merged_groups)] = group[row]
    return pa.RecordBatch.from_pylist(edges)


def _is_confident_match(
    estimate: np.ndarray | Column, forest: Forest
) -> np.ndarray | Column:
    return estimate >= forest.similarity + forest.estimate_error


def _as_matrix(values: pa.Array, width: int) -> np.ndarray:
    return np.frombuffer(b"".join(values.to_pylist()), np.uint8).reshape(-1, width)

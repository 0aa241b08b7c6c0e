"""Link near-duplicate embeddings by cosine similarity and group them into connected components.

Dense clusters of near-duplicates are first collapsed into cliques. Cliques and singletons are then
hashed into multiprobe cross-polytope LSH buckets. Each is represented by an int8-quantized centre
and a radius covering both its members and the quantization error. The triangle inequality accepts
or rejects nearly every candidate pair within a bucket. The remaining ambiguous pairs are verified
against the members' original embeddings in double precision.

A pair of singletons is counted only in the first bucket where they collide. Buckets can therefore
emit link counts and spanning forests without materializing every link of a large group. A clique
is added to all its members' buckets, so it collides with anything that any member would. Pairs
involving a clique are materialized and deduplicated before counting.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce
from math import acos

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_size,
    ceil,
    col,
    collect_list,
    exists,
    explode,
    forall,
    ifnull,
    inline,
    lit,
    pmod,
    struct,
    when,
    xxhash64,
    zeroifnull,
)

from accesslake.llm.arrays import binary_column, flat_bytes, slice_by_size
from accesslake.llm.cliques import (
    ANGLE_MARGIN,
    cosines_to_angles,
    find_cliques,
    to_matrix,
)
from accesslake.llm.components import connected_components, build_star_edges
from accesslake.llm.cross_polytope import CrossPolytopes, normalize_rows
from accesslake.llm.sizing import checkpoint_and_coalesce
from accesslake.llm.tiles import partition_tiles, read_tiles
from accesslake.operators.joins import lookup_join, salted_join
from accesslake.sources.shipping import distribute_package
from accesslake.sources.storage import checkpoint_dataframe

_MIN_TASK_VECTORS = 2000
_TILE_SIDE = 512
_BLOCK_MEMBERS = 256
_VALUES_PER_STEP = 1 << 20

# Link result kinds, in order: add `second` links to every member of node `first`; add `second`
# links to vector `first`; an edge between two nodes; an ambiguous node pair whose members must be
# compared; a node pair whose members are all certain to link.
_NODE_LINKS, _VECTOR_LINKS, _EDGE, _DOUBT, _ALL_LINK = range(5)
_ENTRIES_SCHEMA = (
    "bucket long, is_probe boolean, node long, size long, radius double, code binary"
)
_LINK_RESULTS_SCHEMA = "kind long, first long, second long"


def group_embeddings(
    embeddings: DataFrame,
    min_cosine: float = 0.9,
    recall: float = 0.999,
    probes: int = 4,
    seed: int = 42,
) -> DataFrame:
    """Group near-duplicate embeddings, returning `n_links`, `component_id` and `kept` per vec_id.

    `component_id` is the minimum vec_id in the component, and `kept` is true for that vector.

    Pairs below `min_cosine` are never linked. A pair exactly at the threshold is found with
    probability `recall`, and closer pairs with higher probability. The number of buckets and hash
    tables scales with the input size.

    Vectors that are null, empty or zero, or contain null or non-finite values, are never linked.
    Vectors of different lengths are not compared. Rows with a null ID are dropped. Rows sharing
    an ID are deduplicated by keeping the maximum valid vector. Other columns are ignored.
    """
    if not (0 < min_cosine <= 1 and 0 < recall < 1 and probes >= 1):
        raise ValueError(
            "the cosine must be in (0, 1], the recall in (0, 1), and probes positive"
        )
    distribute_package(embeddings.sparkSession)
    is_finite = forall("embedding", lambda x: F.abs(x) < float("inf"))
    valid_embedding = when(
        is_finite & exists("embedding", lambda x: x != 0), col("embedding")
    )
    vectors = checkpoint_and_coalesce(
        embeddings.filter(col("vec_id").isNotNull())
        .groupBy(col("vec_id").cast("long").alias("vec_id"))
        .agg(F.max(valid_embedding).alias("embedding")),
        _MIN_TASK_VECTORS,
    )
    length = zeroifnull(array_size("embedding"))
    angle = acos(min_cosine)
    counts = dict(
        vectors.filter(length > 0).groupBy(length).count().filter("count > 1").collect()
    )
    group_dfs = [
        vectors.filter(~length.isin(list(counts))).select(
            "vec_id",
            lit(0).cast("long").alias("n_links"),
            col("vec_id").alias("component_id"),
        )
    ]
    for dimensions, num_vectors in counts.items():
        hashes = CrossPolytopes.tuned(
            dimensions, num_vectors, angle, recall, probes, seed
        )
        group_dfs.append(
            _group_vectors(
                vectors.filter(length == dimensions), _Search(hashes, min_cosine)
            )
        )
    groups = reduce(DataFrame.unionByName, group_dfs)
    return groups.withColumn("kept", col("vec_id") == col("component_id"))


def _group_vectors(vectors: DataFrame, search: "_Search") -> DataFrame:
    members, nodes = find_cliques(vectors, search.hashes, search.angle)
    entries = _build_bucket_entries(members, nodes, search)
    bucket_results = checkpoint_and_coalesce(
        partition_tiles(entries, _TILE_SIDE).mapInArrow(
            search.compare, _LINK_RESULTS_SCHEMA
        )
    )
    candidates = bucket_results.filter(col("kind").isin(_DOUBT, _ALL_LINK))
    pairs = checkpoint_and_coalesce(
        candidates.groupBy("first", "second").agg(F.min("kind").alias("kind"))
    )
    ambiguous_pairs, certain_pairs = (
        pairs.filter(col("kind") == kind).drop("kind") for kind in (_DOUBT, _ALL_LINK)
    )
    member_results = _build_block_pairs(ambiguous_pairs, members).mapInArrow(
        search.compare_members, _LINK_RESULTS_SCHEMA
    )
    results = bucket_results.union(
        checkpoint_and_coalesce(
            member_results.union(_build_certain_link_results(certain_pairs, nodes))
        )
    )

    def count_links(kind: int, key: str) -> DataFrame:
        grouped = results.filter(col("kind") == kind).groupBy(col("first").alias(key))
        return grouped.agg(F.sum("second").alias(f"{key}_links"))

    edges = results.filter(col("kind") == _EDGE).drop("kind").toDF("node", "parent")
    linked_nodes = count_links(_NODE_LINKS, "node").join(
        connected_components(edges), "node", "full"
    )
    n_links = col("size") - 1 + zeroifnull("node_links") + zeroifnull("vec_id_links")
    return (
        salted_join(members.drop("embedding"), linked_nodes, ["node"], "left")
        .join(count_links(_VECTOR_LINKS, "vec_id").hint("merge"), "vec_id", "left")
        .select(
            "vec_id",
            n_links.alias("n_links"),
            ifnull("root", "node").alias("component_id"),
        )
    )


def _build_bucket_entries(
    members: DataFrame, nodes: DataFrame, search: "_Search"
) -> DataFrame:
    """Build one entry per node for each bucket its vectors hash to, and one for each they probe."""
    is_clique = col("size") > 1
    clique_members = lookup_join(
        members.filter(is_clique), nodes.filter(is_clique), ["node", "size"]
    )
    clique_entries = clique_members.mapInArrow(search.enter_cliques, _ENTRIES_SCHEMA)
    clique_entries = checkpoint_and_coalesce(
        clique_entries.dropDuplicates(["bucket", "is_probe", "node"])
    )
    singletons = nodes.filter(~is_clique).withColumn("embedding", col("centre"))
    return singletons.mapInArrow(search.enter, _ENTRIES_SCHEMA).union(clique_entries)


def _build_certain_link_results(pairs: DataFrame, nodes: DataFrame) -> DataFrame:
    """Emit an edge and both link counts for each node pair whose members all link."""
    sizes = nodes.filter(col("size") > 1).select("node", "size")
    for side in ("first", "second"):
        pairs = lookup_join(pairs, sizes.toDF(side, f"{side}_size"), [side], "left")

    def build_result(kind: int, first: str, second: str) -> Column:
        return struct(lit(kind), first, second).cast(f"struct<{_LINK_RESULTS_SCHEMA}>")

    results = array(
        build_result(_EDGE, "first", "second"),
        build_result(_NODE_LINKS, "first", "second_size"),
        build_result(_NODE_LINKS, "second", "first_size"),
    )
    return pairs.fillna(1, ["first_size", "second_size"]).select(inline(results))


def _build_block_pairs(ambiguous_pairs: DataFrame, members: DataFrame) -> DataFrame:
    """Return the Cartesian product of the two nodes' member blocks for each ambiguous pair."""
    ambiguous_nodes = ambiguous_pairs.select(
        explode(array("first", "second")).alias("node")
    ).distinct()
    block = pmod(xxhash64("vec_id"), ceil(col("size") / _BLOCK_MEMBERS))
    blocks = checkpoint_dataframe(
        salted_join(members, ambiguous_nodes, ["node"])
        .groupBy("node", block.alias("block"))
        .agg(collect_list(struct("vec_id", "embedding")).alias("members"))
    )
    first, second = (
        blocks.toDF(side, f"{side}_block", f"{side}_members")
        for side in ambiguous_pairs.columns
    )
    return salted_join(
        salted_join(ambiguous_pairs, first, ["first"]), second, ["second"]
    )


def _build_link_results(kind: int, first: np.ndarray, second: np.ndarray) -> np.ndarray:
    return np.array([np.full(len(first), kind), first, second], np.int64)


def _link_results_to_batch(results: list[np.ndarray]) -> pa.RecordBatch:
    columns = np.hstack([np.empty((3, 0), np.int64), *results])
    return pa.record_batch(list(columns), ["kind", "first", "second"])


def _quantize(points: np.ndarray) -> np.ndarray:
    return np.rint(127 * points / np.abs(points).max(axis=1, keepdims=True))


@dataclass(frozen=True)
class _Search:
    """Similarity search steps that run on executors."""

    hashes: CrossPolytopes
    min_cosine: float

    @property
    def angle(self) -> float:
        return acos(self.min_cosine)

    def enter(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Emit each node's primary bucket entry and nearest-bucket probes for every hash table."""
        dimensions = self.hashes.dimensions
        for batch in batches:
            row_sizes = np.full(len(batch), dimensions * self.hashes.tables)
            for nodes in map(
                batch.__getitem__, slice_by_size(row_sizes, _VALUES_PER_STEP)
            ):
                centres = normalize_rows(to_matrix(nodes["centre"], dimensions))
                codes = _quantize(centres)
                quantization_error = cosines_to_angles(
                    (centres * normalize_rows(codes)).sum(axis=1)
                )
                offsets = np.arange(len(nodes) + 1) * dimensions
                packed_codes = binary_column(codes.astype(np.int8), offsets)
                points = normalize_rows(to_matrix(nodes["embedding"], dimensions))
                buckets = self.hashes.buckets(_quantize(points))
                buckets = np.concatenate([buckets[..., :1], buckets], axis=-1)
                rows, _, probe_indices = np.indices(buckets.shape).reshape(3, -1)
                yield pa.record_batch(
                    {
                        "bucket": buckets.ravel(),
                        "is_probe": probe_indices > 0,
                        "node": nodes["node"].take(rows),
                        "size": nodes["size"].take(rows),
                        "radius": (
                            nodes["radius"].to_numpy()
                            + quantization_error
                            + ANGLE_MARGIN
                        )[rows],
                        "code": packed_codes.cast(pa.binary()).take(rows),
                    }
                )

    def enter_cliques(
        self, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        """Run `enter` and deduplicate each batch, since clique members share most buckets."""
        for entries in map(pa.table, self.enter(batches)):
            distinct = entries.group_by(
                entries.column_names, use_threads=False
            ).aggregate([])
            yield from distinct.to_batches()

    def compare(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Classify each tile's node pairs as certain links, ambiguous pairs or non-matches."""
        for batch, tiles in read_tiles(batches):
            buckets, nodes, sizes, radii = (
                batch[name].to_numpy() for name in ("bucket", "node", "size", "radius")
            )
            codes = (
                flat_bytes(batch["code"])[0]
                .view(np.int8)
                .reshape(-1, self.hashes.dimensions)
            )
            results = []
            for members, probes in tiles:
                cosines = (
                    normalize_rows(codes[members]) @ normalize_rows(codes[probes]).T
                )
                max_angle = self.angle + radii[members].max() + radii[probes].max()
                candidates = np.nonzero(
                    (cosines >= np.cos(min(max_angle, np.pi)))
                    & (nodes[members, None] != nodes[probes])
                )
                if not len(candidates[0]):
                    continue
                pairs = np.array(candidates) + [[members.start], [probes.start]]
                keep_mask = (sizes[pairs] > 1).any(axis=0)
                if not keep_mask.all():
                    bucket = buckets[members.start]
                    keep_mask[~keep_mask] = self._meet_first(
                        pairs[:, ~keep_mask], nodes, codes, bucket
                    )
                pairs = pairs[:, keep_mask]
                angles = cosines_to_angles(cosines[candidates][keep_mask])
                radius_sums = radii[pairs].sum(axis=0)
                has_clique = (sizes[pairs] > 1).any(axis=0)
                is_certain = angles + radius_sums <= self.angle
                singleton_links = pairs[:, is_certain & ~has_clique]
                clique_links = pairs[:, is_certain & has_clique]
                ambiguous_pairs = pairs[
                    :, ~is_certain & (angles - radius_sums <= self.angle)
                ]
                results += [
                    _build_link_results(
                        _NODE_LINKS,
                        *np.unique(nodes[singleton_links], return_counts=True),
                    ),
                    _build_link_results(
                        _EDGE, *build_star_edges(*nodes[singleton_links])
                    ),
                    _build_link_results(
                        _ALL_LINK, *np.sort(nodes[clique_links], axis=0)
                    ),
                    _build_link_results(
                        _DOUBT, *np.sort(nodes[ambiguous_pairs], axis=0)
                    ),
                ]
            yield _link_results_to_batch(results)

    def _meet_first(
        self, pairs: np.ndarray, nodes: np.ndarray, codes: np.ndarray, bucket: int
    ) -> np.ndarray:
        """Return a mask of the pairs whose first collision, in table order, is in `bucket`.

        If a pair collides in both directions within a table, only the direction with the smaller
        node as the bucket member is kept.
        """
        rows, inverse = np.unique(pairs, return_inverse=True)
        member, probe = inverse.reshape(pairs.shape)
        is_first = np.zeros(len(member), bool)
        is_unseen = np.ones(len(member), bool)
        is_smaller = nodes[pairs[0]] < nodes[pairs[1]]
        for buckets in self.hashes.buckets(codes[rows]).transpose(1, 0, 2):
            forward = (buckets[member, :1] == buckets[probe]).any(axis=1)
            backward = (buckets[probe, :1] == buckets[member]).any(axis=1)
            is_first |= (
                is_unseen & (buckets[member, 0] == bucket) & (is_smaller | ~backward)
            )
            is_unseen &= ~(forward | backward)
            if not is_unseen.any():
                break
        return is_first

    def compare_members(
        self, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        """Count the links between two member blocks using exact cosine similarity."""
        for batch in batches:
            results = []
            columns = batch.select(
                ["first", "second", "first_members", "second_members"]
            ).columns
            for first, second, *blocks in zip(*columns):
                ids = [block.values.field("vec_id").to_numpy() for block in blocks]
                left, right = (
                    self._scaled(block.values.field("embedding")) for block in blocks
                )
                sq_norm_products = np.outer(
                    (left * left).sum(axis=1), (right * right).sum(axis=1)
                )
                is_link = left @ right.T / np.sqrt(sq_norm_products) >= self.min_cosine
                if is_link.any():
                    results += [
                        _build_link_results(_EDGE, [first.as_py()], [second.as_py()]),
                        _build_link_results(_VECTOR_LINKS, ids[0], is_link.sum(axis=1)),
                        _build_link_results(_VECTOR_LINKS, ids[1], is_link.sum(axis=0)),
                    ]
            yield _link_results_to_batch(results)

    def _scaled(self, embeddings: pa.Array) -> np.ndarray:
        """Scale vectors losslessly by powers of two so squared norms cannot over- or underflow."""
        vectors = to_matrix(embeddings, self.hashes.dimensions)
        return np.ldexp(
            vectors, -np.frexp(np.abs(vectors).max(axis=1, keepdims=True))[1]
        )

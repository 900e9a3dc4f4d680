"""Near-duplicate detection using weighted MinHash LSH over TF-IDF shingles.

Two distinct texts are linked if they share a signature band and their exact weighted Jaccard
similarity meets the threshold. Duplicate classes are the connected components of that graph.

An LSH bucket is never expanded into pairs. Its texts are assigned to tiles (comparison groups of
bounded size), and a task compares the texts in a tile that are not yet in the same class:

1. Exact duplicates are collapsed into one node.
2. Nodes are randomly assigned to tiles with other nodes from their buckets. This takes linear work
   and connects a cluster of near-duplicates of any size.
3. Buckets that still contain multiple classes are tiled exhaustively, so no link is missed.
   Before that, texts that provably have no match are pruned from oversized buckets.
"""

import math
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import cached_property
from itertools import groupby

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    count,
    desc,
    explode,
    expr,
    least,
    lit,
    max_by,
    monotonically_increasing_id,
    pmod,
    sequence,
    struct,
    when,
    xxhash64,
)

from shelfmark.llm.columns import digest, named, pack_rows, unpack_rows, sanitize_text
from shelfmark.llm.components import connected_components
from shelfmark.llm.joins import GroupSummary, Lookup
from shelfmark.llm.minhash import (
    WeightedMinHashSampler,
    WeightedShingles,
    band_keys,
    document_frequencies,
)
from shelfmark.llm.workers import broadcast_model, iter_text_slices
from shelfmark.sources.scratch import materialize, materialize_and_count

# A text's load is its shingle count plus TEXT_LOAD. A task keeps one block of texts in memory at a
# time: on average at most 256 texts and 4 MB of shingles.
TEXT_LOAD = 1_000
BLOCK_LOAD = 256_000
# Random tiles gain nothing from being large, so they are smaller by this factor to balance tasks.
RANDOM_TILES_PER_BLOCK = 4
# Exhaustive tiling shuffles a bucket's texts once per block outside its main class. Above these
# block counts it is cheaper to first prune isolated nodes and repeat random tiling, respectively.
CROWDED_BLOCKS = 4
REDEAL_BLOCKS = 16

TileEntry = tuple[dict, WeightedShingles]


@dataclass(frozen=True)
class SimilarityConfig:
    """Near-duplicate settings. 25 bands of 5 samples miss 1 in 20,000 pairs at similarity 0.8."""

    threshold: float = 0.8
    shingle_words: int = 5
    bands: int = 25
    band_samples: int = 5
    idf_smoothing: float = 0.01


def near_duplicate_classes(
    documents: DataFrame,
    similarity: SimilarityConfig = SimilarityConfig(),
    doc_id: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Return ``doc_id``, ``class_id`` and ``class_size`` for each input row.

    ``class_id`` is the smallest id in the class, or null if all its ids are null. Rows are compared
    by text only, so repeated rows are exact duplicates. Null and empty texts form one class, other
    texts without words match only identical texts, and long texts are compared in full. Other
    columns are ignored, and empty input produces empty output.
    """
    corpus = _Corpus(documents, similarity, doc_id, text)
    return corpus.classified().selectExpr(
        "key.id AS doc_id", "keeper.id AS class_id", "class_size"
    )


def drop_near_duplicates(
    documents: DataFrame,
    similarity: SimilarityConfig = SimilarityConfig(),
    doc_id: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Keep exactly one row per class of ``near_duplicate_classes``, with all its columns.

    The row with the smallest id is kept, nulls last. Ties are broken by a digest of the text, and
    arbitrarily if that is also equal. No columns are added, so names cannot collide. Empty input
    produces empty output.
    """
    return unpack_rows(_Corpus(documents, similarity, doc_id, text).keepers())


class _Corpus:
    """Documents with their materialized sketches. A row's ``key`` sorts by id, then by digest."""

    def __init__(
        self, documents: DataFrame, similarity: SimilarityConfig, doc_id: str, text: str
    ):
        id_col = named(doc_id).alias("id")
        text_col = sanitize_text(text)
        key = struct(
            id_col.isNull().alias("no_id"), id_col, digest(text_col).alias("digest")
        )
        self._rows = pack_rows(documents, key=key, text=text_col)
        self._threshold = similarity.threshold

        frequencies = document_frequencies(
            self._rows.select("text"), similarity.shingle_words
        )
        sampler = WeightedMinHashSampler(
            frequencies / max(documents.count(), 1),
            similarity.idf_smoothing,
            similarity.shingle_words,
            similarity.bands * similarity.band_samples,
        )
        self._sampler = broadcast_model(documents.sparkSession, sampler)
        self._sketches = materialize(
            _compute_sketches(self._rows, self._sampler, similarity.bands)
        )

    def classified(self) -> DataFrame:
        """Return each row's ``key``, the smallest key in its class, and the class size."""
        rows = self._sketches.withColumn("digest", col("key.digest"))
        aggregates = [
            F.min(name).alias(name) for name in ("key", "node", "load", "bands")
        ]
        distinct_texts = GroupSummary(
            rows.groupBy("digest").agg(*aggregates, _member_count()), "digest"
        )

        banded = distinct_texts.rows.select(
            "node", "load", explode("bands").alias("bucket")
        )
        shared_buckets = GroupSummary(
            banded.groupBy("bucket").agg(_member_count()).filter("members > 1"),
            "bucket",
        )
        members = materialize(shared_buckets.describe(banded, "node").drop("members"))
        candidate_keys = distinct_texts.rows.select("key", "node", "bands").join(
            members, "node", "semi"
        )
        candidates = materialize(
            self._fetch("text", Lookup(candidate_keys, "key")).drop("key")
        )
        roots = _BucketLinker(candidates, self._sampler, self._threshold).link(members)

        row_nodes = distinct_texts.describe(
            rows.select("digest", struct("key", "node").alias("own")), "own"
        )
        row_roots = materialize(
            _with_roots(row_nodes.select("own", "node"), roots).drop("node")
        )
        representative = F.min("own.key").alias("keeper")
        classes = GroupSummary(
            row_roots.groupBy("root").agg(representative, _member_count()), "root"
        )
        return classes.describe(row_roots, "own").selectExpr(
            "own.key", "keeper", "members class_size"
        )

    def keepers(self) -> DataFrame:
        """Return one representative ``row`` per class. Rows without duplicates are not shuffled."""
        is_representative = expr("any(key = keeper) AS keeps")
        duplicates = (
            self.classified()
            .filter("class_size > 1")
            .groupBy("key")
            .agg(is_representative, _member_count())
        )
        # A representative with a repeated key is removed with the duplicates, then added back once.
        removed_keys = Lookup(
            duplicates.filter("NOT keeps OR members > 1").drop("members"), "key"
        )
        retained_rows = removed_keys.sift(
            self._rows.select("key", "row"), "anti", self._sketches
        )
        if not self._has_repeated_rows:
            return retained_rows
        repeated_keys = Lookup(removed_keys.rows.filter("keeps").select("key"), "key")
        return retained_rows.unionByName(self._fetch("row", repeated_keys))

    def _fetch(self, column: str, keys: Lookup) -> DataFrame:
        """Join a wide column to the given keys and deduplicate by key."""
        matched = keys.sift(self._rows.select("key", column), "inner", self._sketches)
        if not self._has_repeated_rows:
            return matched
        # Spark applies this limit in each task before the shuffle, so a hot key shuffles few rows.
        row_number = F.row_number().over(Window.partitionBy("key").orderBy("key.no_id"))
        return matched.withColumn("turn", row_number).filter("turn = 1").drop("turn")

    @cached_property
    def _has_repeated_rows(self) -> bool:
        return not self._sketches.groupBy("key").count().filter("count > 1").isEmpty()


def _compute_sketches(
    keyed_rows: DataFrame, sampler: Broadcast, num_bands: int
) -> DataFrame:
    """Return each row's key, unique node id, load and LSH bucket for each band."""

    def sketch_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in iter_text_slices(batches):
            loads, bucket_keys = [], []
            for vector in sampler.value.weigh(batch["text"]):
                loads.append(len(vector.shingles) + TEXT_LOAD)
                signature = sampler.value.signature(vector)
                bucket_keys.append(
                    band_keys(signature, num_bands) if vector.total else []
                )
            columns = [
                pa.array(loads, pa.int64()),
                pa.array(bucket_keys, pa.list_(pa.int64())),
            ]
            yield pa.record_batch([batch["key"], *columns], ["key", "load", "bands"])

    output_schema = f"key {keyed_rows.schema['key'].dataType.simpleString()}, load bigint, bands array<bigint>"
    sketches = keyed_rows.select("key", "text").mapInArrow(
        sketch_partition, output_schema
    )
    return sketches.withColumn("node", monotonically_increasing_id())


def _with_roots(nodes: DataFrame, roots: Lookup | None) -> DataFrame:
    if roots is None:
        return nodes.withColumn("root", col("node"))
    return roots.join(nodes, "left").withColumn("root", coalesce("root", "node"))


def _member_count() -> Column:
    return count("*").alias("members")


def _block_count(load: Column) -> Column:
    return ceil(load / BLOCK_LOAD)


class _BucketLinker:
    """Verifies candidate pairs within LSH buckets and tracks their connected components."""

    def __init__(
        self, candidates: DataFrame, sampler: Broadcast, threshold: float
    ) -> None:
        self._candidates = candidates
        self._sampler = sampler
        self._threshold = threshold
        self._roots: Lookup | None = None

    def link(self, members: DataFrame) -> Lookup | None:
        """Map each linked ``node`` to its ``root``, given materialized (bucket, node, load) rows."""
        iteration, previous_blocks = 0, math.inf
        while True:
            self._compare(self._random_seats(members, iteration))
            members, max_blocks = self._undecided(members)
            if max_blocks > CROWDED_BLOCKS and iteration == 0:
                members, max_blocks = self._undecided(self._without_loners(members))
            # Random tiling is only worth repeating while it halves the largest block count.
            if max_blocks <= REDEAL_BLOCKS or max_blocks > previous_blocks / 2:
                break
            iteration = iteration + 1
            previous_blocks = max_blocks
        if max_blocks:
            self._compare(_assign_exhaustive_tiles(_merge_buckets(members)))
        return self._roots

    def _random_seats(self, members: DataFrame, seed: int) -> DataFrame:
        """Assign nodes to random tiles, grouped by the minimum seeded node hash in their buckets.

        A group (``party``) too large for one tile is assigned twice, so that its tiles overlap.
        """
        min_node_hash = F.min(xxhash64("node", lit(seed))).alias("party")
        buckets = GroupSummary(
            members.groupBy("bucket").agg(min_node_hash, _member_count()), "bucket"
        )
        node_groups = materialize(
            buckets.describe(members.select("bucket", "node", "load"), "node")
            .groupBy("node", "load")
            .agg(F.min("party").alias("party"))
        )
        num_tiles = _block_count(F.sum("load") * RANDOM_TILES_PER_BLOCK)
        # Cap the tile count so that tiles still contain several texts when the texts are long.
        num_blocks = least(num_tiles, ceil(count("*") / 4)).alias("blocks")
        group_sizes = node_groups.groupBy("party").agg(num_blocks, _member_count())
        grouped_nodes = GroupSummary(
            group_sizes.filter("members > 1"), "party"
        ).describe(node_groups, "node")
        replica = explode(sequence(lit(1), least("blocks", lit(2))))
        block = pmod(xxhash64("node", "sitting", lit(seed)), col("blocks"))
        return (
            _with_roots(grouped_nodes, self._roots)
            .withColumn("sitting", replica)
            .select(
                xxhash64("party", "sitting", block).alias("tile"),
                "node",
                "root",
                lit(True).alias("held"),
            )
        )

    def _undecided(self, members: DataFrame) -> tuple[DataFrame, int]:
        """Return the members of buckets with multiple classes, and the maximum ``other_blocks``.

        A bucket's largest class is its ``main`` class. ``other_blocks`` counts blocks for the rest.
        """
        labelled = _with_roots(members.select("bucket", "node", "load"), self._roots)
        unresolved = (
            labelled.groupBy("bucket", "root")
            .agg(F.sum("load").alias("load"), _member_count())
            .groupBy("bucket")
            .agg(
                max_by("root", "load").alias("main"),
                _block_count(F.max("load")).alias("main_blocks"),
                _block_count(F.sum("load") - F.max("load")).alias("other_blocks"),
                F.sum("members").alias("members"),
            )
            .filter("other_blocks > 0")
        )
        buckets = GroupSummary(unresolved, "bucket")
        max_blocks = buckets.rows.agg(F.max("other_blocks")).first()[0] or 0
        return materialize(buckets.describe(labelled, "node")), max_blocks

    def _without_loners(self, members: DataFrame) -> DataFrame:
        """Prune texts that are in oversized buckets only because of a shared passage.

        A text cannot match any other text in an oversized bucket if more than ``1 - threshold`` of
        its weight comes from shingles that none of those texts contain.
        """
        sampler = self._sampler

        def explode_shingles(
            batches: Iterable[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in iter_text_slices(batches):
                vectors, nodes = (
                    list(sampler.value.weigh(batch["text"])),
                    batch["node"].to_numpy(),
                )
                columns = {
                    "node": np.repeat(
                        nodes, [len(vector.shingles) for vector in vectors]
                    ),
                    "shingle": np.concatenate(
                        [vector.shingles for vector in vectors]
                    ).view(np.int64),
                    "part": np.concatenate(
                        [vector.weights / vector.total for vector in vectors]
                    ),
                }
                yield pa.record_batch(columns)

        is_oversized = col("other_blocks") > CROWDED_BLOCKS
        oversized_buckets = members.filter(is_oversized)
        isolated_nodes = (
            self._candidates.join(oversized_buckets, "node", "semi")
            .select("node", "text")
            .mapInArrow(explode_shingles, "node bigint, shingle bigint, part double")
            .groupBy("shingle")
            .agg(
                _member_count(),
                F.max("node").alias("node"),
                F.max("part").alias("part"),
            )
            .filter("members = 1")
            .groupBy("node")
            .agg(F.sum("part").alias("unshared"))
            .filter(col("unshared") > 1 - self._threshold + 1e-9)
        )
        remaining_members = Lookup(isolated_nodes, "node").join(
            oversized_buckets, "anti"
        )
        return members.filter(~is_oversized).unionByName(remaining_members)

    def _compare(self, assignments: DataFrame) -> None:
        sampler = self._sampler
        threshold = self._threshold

        def compare_partition(
            batches: Iterable[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            union_find = _UnionFind()
            for _, tile in groupby(
                _iter_weighted_entries(batches, sampler.value),
                lambda entry: entry[0]["tile"],
            ):
                _compare_tile(tile, union_find, threshold)
            yield union_find.links()

        links, num_links = materialize_and_count(
            assignments.join(self._candidates, "node")
            .repartitionByRange("tile")
            .sortWithinPartitions("tile", desc("held"))
            .mapInArrow(compare_partition, "node bigint, root bigint")
        )
        if num_links:
            all_links = links.unionByName(self._roots.rows) if self._roots else links
            self._roots = connected_components(all_links)


def _merge_buckets(members: DataFrame) -> DataFrame:
    """Merge buckets with the same main class when that reduces tile assignments.

    A cluster and its outliers collide in many bands, and would otherwise be shuffled and compared
    once per band.
    """
    nodes = materialize(members.groupBy("main", "node", "root", "load").count())
    merge_groups = nodes.groupBy("main").agg(
        _block_count(expr("sum(if(root = main, load, 0))")).alias("main_blocks"),
        _block_count(expr("sum(if(root = main, 0, load))")).alias("other_blocks"),
        F.sum("count").alias("seats_apart"),
        _member_count(),
    )
    merge_groups = GroupSummary(
        merge_groups.filter("members * other_blocks <= seats_apart"), "main"
    )
    merged_members = merge_groups.describe(nodes, "node").withColumn(
        "bucket", col("main")
    )
    return merge_groups.join(members, "anti").unionByName(
        merged_members.select(members.columns)
    )


def _assign_exhaustive_tiles(members: DataFrame) -> DataFrame:
    """Assign tiles that pair each block outside a main class with itself and all later blocks."""
    node_hash = xxhash64("node", "bucket")
    block = when(
        col("root") == col("main"), col("other_blocks") + pmod(node_hash, "main_blocks")
    ).otherwise(pmod(node_hash, "other_blocks"))
    num_paired_blocks = col("other_blocks") + expr("if(root = main, 0, main_blocks)")
    return (
        members.withColumn("block", block)
        .withColumn("partner", explode(sequence(lit(0), num_paired_blocks - 1)))
        .selectExpr(
            "xxhash64(bucket, least(block, partner), greatest(block, partner)) AS tile",
            "node",
            "root",
            "block <= partner AS held",
        )
    )


class _UnionFind:
    """A union-find forest of the classes merged within one task."""

    def __init__(self) -> None:
        self._parents: dict[int, int] = {}

    def root_of(self, node: int) -> int:
        while (parent := self._parents.get(node, node)) != node:
            self._parents[node] = node = self._parents.get(parent, parent)
        return node

    def join(self, root_a: int, root_b: int) -> None:
        self._parents[max(root_a, root_b)] = min(root_a, root_b)

    def links(self) -> pa.RecordBatch:
        nodes = list(self._parents)
        columns = nodes, list(map(self.root_of, nodes))
        return pa.record_batch(
            [pa.array(c, pa.int64()) for c in columns], ["node", "root"]
        )


def _iter_weighted_entries(
    batches: Iterable[pa.RecordBatch], sampler: WeightedMinHashSampler
) -> Iterator[TileEntry]:
    for batch in iter_text_slices(batches):
        yield from zip(
            batch.drop_columns("text").to_pylist(), sampler.weigh(batch["text"])
        )


def _compare_tile(
    entries: Iterable[TileEntry], union_find: _UnionFind, threshold: float
) -> None:
    """Compare each text with earlier buffered (``held``) texts that share a band but not a class."""
    buffered = []
    bucket_index: dict[int, list[int]] = {}
    for row, vector in entries:
        for position in set().union(
            *(bucket_index.get(bucket, ()) for bucket in row["bands"])
        ):
            other_root, other_vector = buffered[position]
            root_a = union_find.root_of(row["root"])
            root_b = union_find.root_of(other_root)
            if root_a != root_b and vector.similarity(other_vector) >= threshold:
                union_find.join(root_a, root_b)
        if row["held"]:
            for bucket in row["bands"]:
                bucket_index.setdefault(bucket, []).append(len(buffered))
            buffered.append((row["root"], vector))

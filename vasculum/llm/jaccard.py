"""Exact Jaccard similarity self-join of documents on their word shingles.

Similar pairs (edges) are found by searching an R-tree of count vectors (``count_tree``) and verifying the candidates
that pass its bound. A single tree over the whole corpus would neither fit in a task nor prune well, so the corpus is
first split into overlapping *cells*, each with its own tree, such that any two similar sets share a cell:

1. Pruning: a set with too many shingles that occur nowhere else cannot match any other, and needs no cell.
2. Exact deduplication: identical sets are reduced to one representative.
3. Prefix filtering: with shingles sorted by ascending frequency, similar sets share a shingle in their prefixes.
   All sets with a given prefix shingle are assigned to the cell of the one with the highest ``typicality``, so a
   cluster of near-duplicates spans few cells.

A cell too large for one task is split into shards, which are compared in bounded *tiles*. When only the clusters are
needed, sets that are already connected are not compared, so even a very large cluster takes linear work.

Words are split on ASCII whitespace, with A-Z lowercased. Shingles are compared by 64-bit hashes.
"""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import partial
from hashlib import blake2b
from itertools import groupby, pairwise
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import any_value, col, expr, size

from vasculum.columns import quoted
from vasculum.graphs.components import connected_components, with_component
from vasculum.llm.arrays import lengths_to_offsets, to_list_array, iter_text_slices
from vasculum.llm.count_tree import CountTree, is_similar
from vasculum.llm.frames import (
    semi_join_ids,
    anti_join_ids,
    checkpoint_and_clean_shuffle,
)
from vasculum.llm.shingles import build_shingle_sets
from vasculum.scaling.joins import join_hot
from vasculum.sources.scratch import self_cleaning

_SLICE_BYTES = 1 << 20
# Fixed per-set overhead added to the shingle count when sizing shards. It limits the number of tiny sets per tree.
_SET_WEIGHT = 500
_TILE_COLUMNS = ["cell", "shard", "visiting_shard"]
_EDGE_SCHEMA = "a bigint, b bigint, similarity double"


@dataclass(frozen=True)
class SimilarityConfig:
    """Settings for near-duplicate detection.

    Two sets of ``shingle_words``-word shingles match when their Jaccard similarity is at least ``percent`` percent.

    ``shard_weight`` is the target number of shingles per tree. It controls partitioning and does not affect results.
    """

    shingle_words: int = 5
    percent: int = 75
    shard_weight: int = 1_000_000

    def __post_init__(self) -> None:
        if (
            not 0 < self.percent <= 100
            or min(self.shingle_words, self.shard_weight) < 1
        ):
            raise ValueError(f"out of range: {self}")


def cluster_near_duplicates(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return each row's ``doc_id``, ``n_shingles`` and ``component_id``, the minimum id in its connected component.

    A text shorter than a shingle counts as one shingle. A null text or one without words has no shingles and no
    edges. Rows that share an id form one node with the edges of all their texts. A row with a null id has no edges
    and a null component. Other columns are ignored.
    """
    assignments = _assign_components(docs, similarity)
    component_ids = assignments.groupBy("component").agg(
        F.min("doc_id").alias("component_id")
    )
    return join_hot(assignments, component_ids, "component", "left").select(
        "doc_id", "n_shingles", "component_id"
    )


def find_similar_pairs(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return the edges ``(a, b, similarity)``, with ``a < b``, between the ids of similar documents.

    Documents with identical sets are paired only with their minimum id, with similarity 1, and that id represents
    them in all other edges. Unlike ``cluster_near_duplicates``, the output is quadratic in the size of a
    near-duplicate cluster. Short texts, nulls and duplicate ids are handled as in that function. If two ids have
    several edges, the highest similarity is kept.
    """
    sets = _build_candidate_sets(docs, similarity)
    representatives = _find_identical_sets(sets)
    distinct = _build_ranked_sets(sets, similarity)
    members = _assign_cells(distinct, similarity)

    multi_shard_members = members.filter("shards > 1").selectExpr(
        "*", "doc_id AS component", "true AS stray"
    )
    edges = _tile_links(
        _build_intra_shard_tiles(members).unionByName(
            _build_cross_shard_tiles(multi_shard_members)
        ),
        distinct,
        similarity,
        spanning=False,
    )
    exact_match_edges = representatives.filter("representative_id < doc_id").selectExpr(
        "representative_id", "doc_id", "1D"
    )
    return (
        edges.union(exact_match_edges)
        .groupBy("a", "b")
        .agg(F.max("similarity").alias("similarity"))
    )


def drop_near_duplicates(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Keep the document with the minimum id in each near-duplicate cluster, preserving all columns.

    Rows with the same id and text are deduplicated. Documents with no matches are all kept. That row-level
    deduplication compares texts only where the id is duplicated or null.
    """
    id_counts = (
        cluster_near_duplicates(docs, similarity)
        .filter("doc_id IS NOT NULL")
        .groupBy("doc_id", "component_id")
        .count()
    )
    affected_ids = checkpoint_and_clean_shuffle(
        id_counts.filter("doc_id > component_id OR count > 1")
    )
    duplicate_id_docs = semi_join_ids(
        docs, affected_ids.filter("doc_id = component_id").select("doc_id")
    )
    deduplicated_docs = duplicate_id_docs.unionByName(
        docs.filter("doc_id IS NULL")
    ).dropDuplicates(["doc_id", "text"])
    result = anti_join_ids(docs, affected_ids.select("doc_id")).unionByName(
        deduplicated_docs
    )
    return result.select(*map(quoted, docs.columns))


@self_cleaning
def _assign_components(docs: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    """Return each row's ``doc_id``, ``n_shingles`` and connected ``component`` label."""
    sets = _build_candidate_sets(docs, similarity)
    representatives = _find_identical_sets(sets)
    distinct = _build_ranked_sets(sets, similarity)
    members = _assign_cells(distinct, similarity)

    edges = _tile_links(
        _build_intra_shard_tiles(members), distinct, similarity, spanning=True
    )
    labels = checkpoint_and_clean_shuffle(
        connected_components(
            edges.select("a", "b").union(
                representatives.select("doc_id", "representative_id")
            )
        )
    )
    assignments = with_component(sets.select("doc_id", "n_shingles"), "doc_id", labels)

    multi_shard_members = members.filter("shards > 1")
    if not multi_shard_members.isEmpty():
        cross_shard_tiles = _build_cross_shard_tiles(
            _flag_outliers(with_component(multi_shard_members, "doc_id", labels))
        )
        cross_shard_edges = _tile_links(
            cross_shard_tiles, distinct, similarity, spanning=True
        )
        assignments = with_component(
            assignments.withColumnRenamed("component", "part"),
            "part",
            connected_components(cross_shard_edges),
        )
    return checkpoint_and_clean_shuffle(assignments)


def _build_candidate_sets(docs: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    """Return each row's ``doc_id`` and ``n_shingles``, plus ``digest`` and ``shingles`` unless it cannot match."""
    docs = docs.selectExpr("bigint(doc_id) AS doc_id", "text")
    isolated_docs = checkpoint_and_clean_shuffle(
        _find_isolated_documents(docs, similarity)
    )
    candidate_ids = checkpoint_and_clean_shuffle(
        docs.select("doc_id")
        .dropna()
        .distinct()
        .join(isolated_docs, "doc_id", "left_anti")
    )
    remaining_docs = semi_join_ids(docs, candidate_ids).unionByName(
        docs.filter("doc_id IS NULL")
    )
    schema = "doc_id bigint, n_shingles bigint, digest binary, shingles array<bigint>"
    sets = checkpoint_and_clean_shuffle(
        remaining_docs.mapInArrow(
            partial(_extract_full_shingle_sets, similarity), schema
        )
    )
    return sets.unionByName(isolated_docs, allowMissingColumns=True)


def _find_isolated_documents(
    docs: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Return the ``doc_id`` and ``n_shingles`` of documents with too many unshared shingles to match any other.

    Counting only part of the hash range gives a valid lower bound at a fraction of the shuffle cost. An id with
    multiple rows is never pruned, since the count would mix their texts.
    """
    schema = "doc_id bigint, size bigint, shingles array<bigint>"
    max_overlap = expr("size - count")
    isolated_docs = (
        docs.mapInArrow(partial(_extract_low_hash_shingles, similarity), schema)
        .selectExpr("explode(shingles) AS shingle", "doc_id", "size")
        .groupBy("shingle")
        .agg(
            F.min("doc_id").alias("doc_id"),
            F.max("doc_id").alias("last_id"),
            F.max("size").alias("size"),
        )
        .filter("doc_id = last_id")
        .groupBy("doc_id", "size")
        .count()
        .filter(~is_similar(max_overlap, col("size"), max_overlap, similarity.percent))
        .selectExpr("doc_id", "size AS n_shingles")
    )
    return isolated_docs.join(
        docs.groupBy("doc_id").count().filter("count > 1"), "doc_id", "left_anti"
    )


def _extract_low_hash_shingles(
    similarity: SimilarityConfig, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    # Sample 1.5 times the fraction of unshared shingles needed to prune a set.
    sample_fraction = min(1.0, 1.5 * (101 - similarity.percent) / 100)
    max_hash = int(sample_fraction * 2**64) - 2**63 - 1
    for batch, shingles, offsets in _iter_shingle_slices(batches, similarity):
        is_sampled = shingles <= max_hash
        sampled_shingles = to_list_array(
            shingles[is_sampled], lengths_to_offsets(is_sampled)[offsets]
        )
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"],
                "size": np.diff(offsets),
                "shingles": sampled_shingles,
            }
        )


def _extract_full_shingle_sets(
    similarity: SimilarityConfig, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch, shingles, offsets in _iter_shingle_slices(batches, similarity):
        digests = [
            (
                blake2b(shingles[start:end], digest_size=16).digest()
                if doc_id.is_valid and end > start
                else None
            )
            for doc_id, (start, end) in zip(batch["doc_id"], pairwise(offsets))
        ]
        columns = [
            batch["doc_id"],
            np.diff(offsets),
            pa.array(digests, pa.binary()),
            to_list_array(shingles, offsets),
        ]
        yield pa.record_batch(
            columns, names=["doc_id", "n_shingles", "digest", "shingles"]
        )


def _iter_shingle_slices(
    batches: Iterable[pa.RecordBatch], similarity: SimilarityConfig
) -> Iterator[tuple[pa.RecordBatch, np.ndarray, np.ndarray]]:
    for batch in batches:
        row_offset = 0
        for texts in iter_text_slices(batch["text"], _SLICE_BYTES):
            yield batch.slice(row_offset, len(texts)), *build_shingle_sets(
                texts, similarity.shingle_words
            )
            row_offset += len(texts)


def _find_identical_sets(sets: DataFrame) -> DataFrame:
    """Return each candidate set's ``digest``, ``doc_id`` and ``representative_id``, the minimum id with that set."""
    digests = sets.filter("digest IS NOT NULL").select("digest", "doc_id")
    return join_hot(
        digests,
        digests.groupBy("digest").agg(F.min("doc_id").alias("representative_id")),
        "digest",
    )


@self_cleaning
def _build_ranked_sets(sets: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    """Return the distinct sets that share enough shingles with other sets for a match to be possible.

    ``shared`` lists those shingles by ascending frequency, and ``typicality`` is the sum of their frequencies
    divided by the set size.
    """
    unique_sets = checkpoint_and_clean_shuffle(
        sets.filter("digest IS NOT NULL")
        .groupBy("digest")
        .agg(F.min("doc_id").alias("doc_id"), any_value("shingles").alias("shingles"))
        .selectExpr(
            "monotonically_increasing_id() AS set_id",
            "doc_id",
            "bigint(size(shingles)) AS size",
            "shingles",
        )
    )
    set_shingles = unique_sets.selectExpr("explode(shingles) AS shingle", "set_id")
    frequencies = set_shingles.groupBy("shingle").count().filter("count > 1")
    ranked_sets = (
        join_hot(set_shingles, frequencies, "shingle")
        .repartition("set_id")
        .groupBy("set_id")
        .agg(
            expr("sort_array(collect_list(struct(count, shingle))).shingle AS shared"),
            expr("sum(count) AS holders"),
        )
        .join(unique_sets.drop("shingles"), "set_id")
        .filter(
            is_similar(
                expr("bigint(size(shared))"),
                col("size"),
                size("shared"),
                similarity.percent,
            )
        )
    )
    return checkpoint_and_clean_shuffle(
        ranked_sets.selectExpr(
            "set_id", "doc_id", "size", "shared", "holders / size AS typicality"
        )
    )


def _assign_cells(distinct: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    """Return ``(cell, set_id, doc_id, shard, shards)`` for the members of every cell with at least two sets."""
    prefix_sql = f"slice(shared, 1, int(size(shared) - (size * {similarity.percent} + 99) DIV 100 + 1))"
    prefix_shingles = distinct.selectExpr(
        "set_id",
        "doc_id",
        "size",
        "typicality",
        "size(shared) AS shareable",
        f"{prefix_sql} AS leading",
    ).selectExpr("* EXCEPT (leading)", "posexplode(leading) AS (place, shingle)")
    blocks = (
        prefix_shingles.groupBy("shingle")
        .agg(
            expr("max(struct(typicality, set_id)).set_id AS cell"),
            expr("min(size) AS smallest"),
            expr("count(*) AS sets"),
        )
        .filter("sets > 1")
    )
    # Positional filter: if this is the first shingle two sets share, only shingles from this position on can overlap.
    max_overlap = expr("bigint(shareable - place)")
    members = checkpoint_and_clean_shuffle(
        join_hot(prefix_shingles, blocks, "shingle")
        .filter(
            is_similar(max_overlap, col("size"), col("smallest"), similarity.percent)
        )
        .select("cell", "set_id", "doc_id", "shareable")
        .distinct()
    )
    shard_count = expr(
        f"ceil(sum(shareable + {_SET_WEIGHT}) / {similarity.shard_weight}) AS shards"
    )
    cells = (
        members.groupBy("cell")
        .agg(shard_count, expr("count(*) AS sets"))
        .filter("sets > 1")
    )
    sharded_members = join_hot(members, cells, "cell").withColumn(
        "shard", expr("pmod(xxhash64(cell, set_id), shards)")
    )
    return checkpoint_and_clean_shuffle(
        sharded_members.select("cell", "set_id", "doc_id", "shard", "shards")
    )


def _build_intra_shard_tiles(members: DataFrame) -> DataFrame:
    """Build one tile per shard.

    The cell's highest-``typicality`` set is replicated to every shard, which connects most of a cluster across shards.
    """
    return members.selectExpr(
        "cell",
        "explode(IF(set_id = cell, sequence(0, shards - 1), array(shard))) AS shard",
        "-1L AS visiting_shard",
        "set_id",
        "doc_id AS label",
        "true AS searches",
    )


def _flag_outliers(members: DataFrame) -> DataFrame:
    """Add a ``stray`` flag for members outside the largest ``component`` of their cell."""
    component_sizes = members.groupBy("cell", "component").count()
    largest_components = component_sizes.groupBy("cell").agg(
        expr("max(struct(count, component)).component AS largest")
    )
    return checkpoint_and_clean_shuffle(
        join_hot(members, largest_components, "cell").withColumn(
            "stray", expr("component <> largest")
        )
    )


def _build_cross_shard_tiles(members: DataFrame) -> DataFrame:
    """Build tiles that probe every shard of a cell with its outliers, packed into as few shards as possible."""
    probe_shard_count = expr(
        "ceil(max(shards) * count_if(stray) / count(*)) AS visiting_shards"
    )
    members_with_counts = join_hot(
        members,
        members.groupBy("cell").agg(probe_shard_count).filter("visiting_shards > 0"),
        "cell",
    )
    build_side = members_with_counts.selectExpr(
        "cell",
        "shard",
        "explode(sequence(0, visiting_shards - 1))",
        "set_id",
        "component",
        "false",
    )
    probe_side = members_with_counts.filter("stray").selectExpr(
        "cell",
        "explode(sequence(0, shards - 1))",
        "pmod(xxhash64(set_id), visiting_shards)",
        "set_id",
        "component",
        "true",
    )
    return build_side.union(probe_side).toDF(
        *_TILE_COLUMNS, "set_id", "label", "searches"
    )


def _tile_links(
    tiles: DataFrame, distinct: DataFrame, similarity: SimilarityConfig, spanning: bool
) -> DataFrame:
    """Return the edges between the labels in each tile, or only a spanning forest per tile if ``spanning`` is set."""
    tile_sets = join_hot(tiles, distinct.select("set_id", "size", "shared"), "set_id")
    partitioned_tiles = tile_sets.repartition(*_TILE_COLUMNS).sortWithinPartitions(
        *_TILE_COLUMNS
    )
    return checkpoint_and_clean_shuffle(
        partitioned_tiles.mapInArrow(
            partial(_join_tiles, similarity.percent, spanning), _EDGE_SCHEMA
        )
    )


def _join_tiles(
    percent: int, spanning: bool, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    schema = pa.schema({"a": pa.int64(), "b": pa.int64(), "similarity": pa.float64()})
    for _, members in groupby(_iter_tile_members(batches), itemgetter(0)):
        _, labels, is_probe, sizes, sets = zip(*members)
        if edges := list(
            _search_tile(
                labels, np.array(is_probe), np.array(sizes), sets, percent, spanning
            )
        ):
            yield pa.record_batch(
                [list(column) for column in zip(*edges)], schema=schema
            )


def _iter_tile_members(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple]:
    for batch in batches:
        shingles, offsets = (
            batch["shared"].values.to_numpy(),
            batch["shared"].offsets.to_numpy(),
        )
        tile_keys = zip(*(batch[name].to_pylist() for name in _TILE_COLUMNS))
        member_columns = (
            batch[name].to_pylist() for name in ("label", "searches", "size")
        )
        yield from zip(
            tile_keys,
            *member_columns,
            (np.sort(shingles[start:end]) for start, end in pairwise(offsets)),
        )


def _search_tile(
    labels: tuple[int, ...],
    is_pending: np.ndarray,
    sizes: np.ndarray,
    sets: tuple[np.ndarray, ...],
    percent: int,
    spanning: bool,
) -> Iterator[tuple[int, int, float]]:
    """Probe the tree with each pending member, matching only non-pending members so no pair is compared twice."""
    tree = CountTree(sets, sizes)
    components = np.array(labels)
    for probe in np.flatnonzero(is_pending):
        is_pending[probe] = False
        for candidate in tree.candidates(
            probe, percent, ~is_pending & (components != components[probe])
        ):
            if components[candidate] == components[probe]:
                continue
            overlap = np.count_nonzero(
                sets[candidate].take(
                    sets[candidate].searchsorted(sets[probe]), mode="clip"
                )
                == sets[probe]
            )
            if is_similar(overlap, sizes[probe], sizes[candidate], percent):
                yield *sorted((labels[probe], labels[candidate])), overlap / (
                    sizes[probe] + sizes[candidate] - overlap
                )
                if spanning:
                    components[components == components[probe]] = components[candidate]

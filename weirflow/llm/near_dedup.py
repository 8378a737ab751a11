"""Near-duplicate document detection based on shingle set similarity.

1. Documents with identical shingle sets are collapsed into one *node*.
2. Nodes that match on an LSH band of their min-max signatures share a bucket. Buckets with the same smallest node,
   their *leader*, are merged into one *candidate group*, so a text is not shuffled once per band.
3. Each group is split into blocks of bounded size. A task compares the full shingle sets in a block and returns only
   the edges needed to connect the matches. Almost all groups fit in a single block.
4. By then, a larger group usually forms one connected component. Members outside its largest component are compared,
   block against block, with every member that an exact bound cannot prune. No edge is missed, and no task holds more
   than two blocks.
"""

from __future__ import annotations

from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from weirflow.functions.expressions import derive, summarize
from weirflow.llm.batches import concat_ranges, text_udf
from weirflow.llm.components import (
    STAR_EDGE_SCHEMA,
    connected_components,
    contract_edges,
)
from weirflow.llm.frames import pack_columns, stable_id, text_or_empty, unpack_columns
from weirflow.llm.minhash import SKETCH_SCHEMA, SimilarityConfig, sketch
from weirflow.llm.occurrences import (
    buckets_for,
    build_occurrences,
    find_duplicate_positions,
)
from weirflow.llm.text import shingle_sets
from weirflow.operators.joins import lookup_join, salted_join
from weirflow.operators.series import choose_num_partitions
from weirflow.workspace import checkpoint

# Target block size. Each node counts as ceil(size / MEMBER_SHINGLES) members.
BLOCK_MEMBERS = 250
MEMBER_SHINGLES = 1000
# Outliers are compared against size classes, whose members' set sizes are within this factor of each other.
_SIZE_CLASS_FACTOR = 1.04
# Maximum number of membership matrix cells that a task holds in memory at once.
_MATRIX_CELLS = 1 << 22


def mark_near_duplicates(
    docs: DataFrame,
    similarity: SimilarityConfig = SimilarityConfig(),
    id_col: str = "doc_id",
    text_col: str = "text",
    block_members: int = BLOCK_MEMBERS,
) -> DataFrame:
    """Add ``n_shingles``, ``component_id`` (the smallest connected id) and ``kept`` (whether the row has that id).

    Every edge is verified against the full shingle sets. ``block_members`` bounds task memory and does not affect any
    edge proposed by the LSH bands.

    A text that is null or has no words matches nothing. A row with a null id gets a surrogate id above 2**62.
    Duplicate rows get the same result, and different texts that share an id may merge their components.
    """
    rows = _with_id_and_text_hash(docs, id_col, text_col)
    assignments = _assign_components(rows, similarity, block_members).dropDuplicates(
        ["id", "text_hash"]
    )
    marked = rows.drop("text").join(assignments, ["id", "text_hash"])
    return unpack_columns(
        marked,
        n_shingles=F.col("n_shingles"),
        component_id=F.col("component"),
        kept=F.expr("id = component"),
    )


def drop_near_duplicates(
    docs: DataFrame,
    similarity: SimilarityConfig = SimilarityConfig(),
    id_col: str = "doc_id",
    text_col: str = "text",
    block_members: int = BLOCK_MEMBERS,
) -> DataFrame:
    """Return the document with the smallest id in each component, unchanged. See ``mark_near_duplicates``."""
    rows = _with_id_and_text_hash(docs, id_col, text_col)
    duplicates = (
        _assign_components(rows, similarity, block_members)
        .where("id != component")
        .select("id", "text_hash")
    )
    return unpack_columns(
        lookup_join(rows.drop("text"), duplicates, ["id", "text_hash"], "left_anti")
    )


def _with_id_and_text_hash(docs: DataFrame, id_col: str, text_col: str) -> DataFrame:
    text = text_or_empty(text_col)
    return pack_columns(
        docs, id=stable_id(id_col, text_col), text=text, text_hash=F.xxhash64(text)
    )


def _assign_components(
    rows: DataFrame, similarity: SimilarityConfig, block_members: int
) -> DataFrame:
    """Return the ``id``, ``text_hash``, ``n_shingles`` and connected ``component`` of each row."""
    sketched = rows.withColumn(
        "sketch",
        text_udf(partial(sketch, similarity=similarity), SKETCH_SCHEMA)("text"),
    )
    sketches = checkpoint(sketched.select("id", "text_hash", "sketch.*"))
    nodes = summarize(
        sketches.where("n_shingles > 0"),
        ["digest"],
        node="min(id)",
        copies="count(*)",
        size="min(n_shingles)",
        bands="any_value(bands)",
    ).transform(checkpoint)

    candidates = _materialize_coalesced(_candidate_groups(nodes))
    # Deduplicate so that repeated rows cannot inflate a tile.
    texts = checkpoint(
        _lookup_member_texts(
            candidates, rows.selectExpr("id AS node", "text")
        ).distinct()
    )
    components = _connect_candidates(candidates, texts, similarity, block_members)

    labelled = _with_component(
        nodes.select("digest", "node", "copies"), components
    ).transform(checkpoint)
    assignments = salted_join(
        sketches.drop("bands"), labelled, ["digest"], "left", row_count="copies"
    )
    return assignments.selectExpr(
        "id", "text_hash", "n_shingles", "nvl(component, id) AS component"
    )


def _candidate_groups(nodes: DataFrame) -> DataFrame:
    """Pair each ``leader`` with every ``node`` in its LSH buckets, including itself, and that node's ``size``."""
    node_bands = nodes.selectExpr("node", "size", "explode(bands) AS band")
    buckets = checkpoint(
        summarize(node_bands, ["band"], leader="min(node)", members="count(*)").where(
            "members > 1"
        )
    )
    return (
        salted_join(node_bands, buckets, ["band"], row_count="members")
        .select("leader", "node", "size")
        .distinct()
    )


def _connect_candidates(
    candidates: DataFrame,
    texts: DataFrame,
    similarity: SimilarityConfig,
    block_members: int,
) -> DataFrame:
    """Return the connected components formed by the similar pairs within each candidate group."""
    large_groups = summarize(
        candidates,
        ["leader"],
        members="count(*)",
        blocks=_block_count_expr(block_members),
    )
    large_groups = _materialize_coalesced(large_groups.where("blocks > 1"))
    with_block_counts = _materialize_coalesced(
        salted_join(
            candidates, large_groups, ["leader"], "left", row_count="members"
        ).fillna({"blocks": 1})
    )
    # Replicate the leader to every block so that a component can be connected across blocks.
    block_ids_expr = (
        f"if(node = leader, sequence(0, blocks - 1), array({_block_id_expr('blocks')}))"
    )
    tiles = derive(
        with_block_counts, component="node", tile=f"explode({block_ids_expr})"
    )
    components = connected_components(_links(tiles, texts, similarity))
    if large_groups.isEmpty():
        return components

    members = _materialize_coalesced(
        _with_component(with_block_counts.where("blocks > 1"), components)
    )
    component_sizes = summarize(members, ["leader", "component"], members="count(*)")
    largest_components = summarize(
        component_sizes,
        ["leader"],
        crowd="max_by(component, struct(members, component))",
        parts="count(*)",
    )
    members = lookup_join(members, largest_components.where("parts > 1"), ["leader"])
    if members.isEmpty():
        return components
    texts = checkpoint(_lookup_member_texts(members, texts))
    tiles = _outlier_comparison_tiles(
        _materialize_coalesced(_with_max_match_size(members, texts, similarity)),
        block_members,
    )
    return connected_components(components.union(_links(tiles, texts, similarity)))


def _materialize_coalesced(ids: DataFrame) -> DataFrame:
    """Checkpoint a narrow DataFrame that is read several times, and coalesce it according to its row count."""
    checkpointed = checkpoint(ids)
    return checkpointed.coalesce(
        choose_num_partitions(ids.sparkSession, checkpointed.count())
    )


def _lookup_member_texts(members: DataFrame, texts: DataFrame) -> DataFrame:
    return lookup_join(texts, members.select("node").distinct(), ["node"], "left_semi")


def _with_max_match_size(
    members: DataFrame, texts: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Add ``reach``, the largest set size that a member can match given how many shingles it shares with others.

    Members that cannot match anything are dropped. This prunes, in linear time, candidate groups whose texts only
    share some boilerplate.
    """

    def extract_shingles(batch: pa.RecordBatch) -> np.ndarray:
        sets = shingle_sets(batch["text"], similarity.shingle_words)
        sizes = np.array([len(shingles) for shingles in sets])
        return build_occurrences(
            np.repeat(batch["node"].to_numpy(), sizes),
            concat_ranges(0, sizes),
            np.concatenate(sets),
        )

    shared_positions = find_duplicate_positions(
        texts, extract_shingles, buckets_for(texts), with_first=True
    )
    with_shared_counts = members.join(
        shared_positions.selectExpr(
            "doc AS node", "CAST(size(places) AS LONG) AS shared"
        ),
        "node",
    )
    numerator, denominator = similarity.ratio.as_integer_ratio()
    eligible = with_shared_counts.where(f"shared * {denominator} >= size * {numerator}")
    return derive(
        eligible, reach=f"shared * {denominator + numerator} DIV {numerator} - size"
    )


def _outlier_comparison_tiles(members: DataFrame, block_members: int) -> DataFrame:
    """Build tiles that pair members outside their group's largest component (``crowd``) with all possible matches."""
    targets = derive(members, size_class=f"floor(log({_SIZE_CLASS_FACTOR}, size))")
    keys = ["leader", "size_class"]
    size_classes = summarize(
        targets,
        keys,
        host_blocks=_block_count_expr(block_members),
        smallest="min(size)",
        widest="max(reach)",
    )
    outliers = lookup_join(members, size_classes, ["leader"])
    outliers = outliers.where(
        "component != crowd AND smallest <= reach AND size <= widest"
    )
    block_counts = summarize(
        outliers, [*keys, "host_blocks"], guest_blocks=_block_count_expr(block_members)
    )
    both_sides = derive(targets, is_host="true").unionByName(
        derive(outliers.select(*targets.columns), is_host="false")
    )

    def explode_blocks_expr(count_col: str, is_own_side: str) -> str:
        """Return SQL that assigns a member to one block on its own side and replicates it across the other side."""
        return f"explode(if({is_own_side}, array({_block_id_expr(count_col)}), sequence(0, {count_col} - 1)))"

    tiles = derive(
        lookup_join(both_sides, block_counts, keys),
        host=explode_blocks_expr("host_blocks", "is_host"),
    )
    tiles = derive(tiles, guest=explode_blocks_expr("guest_blocks", "NOT is_host"))
    return derive(tiles, tile="array(size_class, host, guest)")


def _block_count_expr(block_members: int) -> str:
    """Return a SQL aggregate for the number of blocks that a group of members needs."""
    return (
        f"least(count(*), ceil(sum(ceil(size / {MEMBER_SHINGLES})) / {block_members}))"
    )


def _block_id_expr(blocks: str) -> str:
    return f"pmod(xxhash64(leader, node), {blocks})"


def _with_component(nodes: DataFrame, components: DataFrame) -> DataFrame:
    return derive(
        nodes.join(components, "node", "left"), component="nvl(component, node)"
    )


def _links(
    tiles: DataFrame, texts: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Return edges connecting the components of similar nodes in each tile. A tile yields fewer edges than nodes."""

    def compute_tile_edges(tile: pa.Table) -> pa.Table:
        sets = shingle_sets(tile["text"].combine_chunks(), similarity.shingle_words)
        sizes = np.array([len(shingles) for shingles in sets])
        intersections = _pairwise_intersection_sizes(sets)
        unions = sizes[:, None] + sizes - intersections
        is_similar = (
            intersections * similarity.ratio.denominator
            >= unions * similarity.ratio.numerator
        )
        return contract_edges(
            *tile["component"].to_numpy()[np.argwhere(np.triu(is_similar, 1)).T]
        )

    tile_texts = tiles.select("leader", "tile", "node", "component").join(texts, "node")
    return tile_texts.groupBy("leader", "tile").applyInArrow(
        compute_tile_edges, STAR_EDGE_SCHEMA
    )


def _pairwise_intersection_sizes(sets: list[np.ndarray]) -> np.ndarray:
    """Count the shingles shared by each pair of sets, using chunked products of the membership matrix."""
    _, columns, counts = np.unique(
        np.concatenate(sets), return_inverse=True, return_counts=True
    )
    is_shared = counts > 1
    rows = np.repeat(np.arange(len(sets)), [len(shingles) for shingles in sets])[
        is_shared[columns]
    ]
    columns = (np.cumsum(is_shared) - 1)[columns[is_shared[columns]]]

    intersections = np.zeros((len(sets), len(sets)), np.int64)
    chunk_width = max(min(_MATRIX_CELLS // len(sets), is_shared.sum()), 1)
    for start in range(0, is_shared.sum(), chunk_width):
        in_chunk = (columns >= start) & (columns < start + chunk_width)
        matrix = np.zeros((len(sets), chunk_width), np.float32)
        matrix[rows[in_chunk], columns[in_chunk] - start] = 1
        intersections += (matrix @ matrix.T).astype(np.int64)
    return intersections

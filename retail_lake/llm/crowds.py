"""Find all edges between documents that share a bucket but are not yet in the same group, without enumerating pairs.

The ``crowd`` column identifies such a bucket. Most are caused by a passage quoted in many otherwise different
documents. A per-document filter prunes these: a document can only be similar to one in another group if most of its
shingles also occur outside its own group. The remaining candidates are compared in tiles (pairs of blocks), and the
largest group in a bucket is never compared with itself.
"""

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import ceil, col, explode, expr, greatest, least, struct

from retail_lake.llm import arrays, corpus
from retail_lake.llm.shingles import SimilarityConfig, Shingles
from retail_lake.operators.joins import lookup_join

HASHED_SETS_SCHEMA = "doc_id long, n_shingles long, group long, shingles array<long>"

# When sizing blocks, a document counts as one extra row per this many shingles.
SHINGLES_PER_ROW = 512
COLUMNS_PER_BATCH = 2048


def find_cross_group_edges(
    members: DataFrame, texts: DataFrame, config: SimilarityConfig, block_rows: int
) -> DataFrame:
    """Return (``group``, ``other``) edges that connect all groups with similar documents in a shared bucket.

    ``members`` has ``crowd``, ``doc_id`` and ``group``; ``texts`` has ``doc_id``, ``text`` and ``n_shingles``.
    """
    members = corpus.checkpoint_rows(_filter_multi_group_buckets(members))
    doc_groups = members.select("doc_id", "group").distinct()
    docs = texts.select("doc_id", "text", "n_shingles").join(doc_groups, "doc_id")
    members = corpus.checkpoint_rows(
        lookup_join(
            members, _filter_by_shingle_overlap(docs, config), "doc_id", how="inner"
        )
    )
    tiles = lookup_join(
        _assign_tiles(members, block_rows), texts.select("doc_id", "text"), "doc_id"
    ).groupBy("crowd", "row", "col")
    return tiles.applyInArrow(
        lambda tile: _compare_blocks(tile, config), "group long, other long"
    )


def _filter_multi_group_buckets(members: DataFrame) -> DataFrame:
    mixed_buckets = (
        members.groupBy("crowd")
        .agg((F.min("group") != F.max("group")).alias("mixed"))
        .filter("mixed")
    )
    return lookup_join(members, mixed_buckets, "crowd", how="left_semi")


def _filter_by_shingle_overlap(docs: DataFrame, config: SimilarityConfig) -> DataFrame:
    """Return ``doc_id`` and ``n_shingles`` for documents with enough cross-group overlap to be match candidates.

    Shingles are compared by hash, so collisions can cause false positives but not false negatives.
    """

    def hash_shingles(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in arrays.rebatch_by_text_bytes(batches):
            shingles = Shingles(batch["text"], config.width)
            hashes = arrays.list_array(
                shingles.hashes().view(np.int64),
                arrays.lengths_to_offsets(shingles.sizes),
            )
            yield batch.select(["doc_id", "n_shingles", "group"]).append_column(
                "shingles", hashes
            )

    shingle_sets = corpus.checkpoint_rows(
        docs.mapInArrow(hash_shingles, HASHED_SETS_SCHEMA)
    )
    shingles = shingle_sets.select(
        "doc_id", "group", explode("shingles").alias("shingle")
    )
    shared = (
        shingles.groupBy("shingle")
        .agg((F.min("group") != F.max("group")).alias("shared"))
        .filter("shared")
    )
    counts = (
        lookup_join(shingles.drop("group"), shared, "shingle", how="left_semi")
        .groupBy("doc_id")
        .count()
    )
    overlaps = counts.join(shingle_sets.select("doc_id", "n_shingles"), "doc_id")
    return overlaps.filter(
        100 * col("count") >= config.percent * col("n_shingles")
    ).drop("count")


def _assign_tiles(members: DataFrame, block_rows: int) -> DataFrame:
    """Replicate each member to every tile of its ``block``. The blocks of a bucket's largest group come last."""
    weight = F.sum(1 + col("n_shingles") / SHINGLES_PER_ROW).alias("weight")
    buckets = members.groupBy("crowd", "group").agg(weight).groupBy("crowd")
    layout = buckets.agg(
        F.max(struct("weight", "group"))["group"].alias("largest"),
        ceil((F.sum("weight") - F.max("weight")) / block_rows).alias("others"),
        ceil(F.max("weight") / block_rows).alias("own"),
    )
    block = expr(
        "if(group = largest, others + pmod(xxhash64(doc_id), own), pmod(xxhash64(doc_id), others))"
    )
    paired_block = explode(
        expr("sequence(0, others - 1 + if(group = largest, 0, own))")
    )
    with_layout = lookup_join(
        members, layout.filter("others > 0"), "crowd", how="inner"
    )
    block_pairs = with_layout.select(
        "crowd", "doc_id", "group", block.alias("block"), paired_block.alias("partner")
    )
    return block_pairs.withColumns(
        {"row": least("block", "partner"), "col": greatest("block", "partner")}
    )


def _compare_blocks(tile: pa.Table, config: SimilarityConfig) -> pa.Table:
    """Find group edges between two blocks, counting shared shingles as the product of their incidence matrices."""
    shingles = Shingles(tile["text"].combine_chunks(), config.width)
    left, right = (
        np.flatnonzero(tile["block"].to_numpy() == tile[side][0].as_py())
        for side in ("row", "col")
    )
    repeated = np.bincount(shingles.ids) > 1
    rows = shingles.texts[repeated[shingles.ids]]
    columns = np.cumsum(repeated)[shingles.ids[repeated[shingles.ids]]]

    overlaps = np.zeros((len(left), len(right)), np.int64)
    for _, entries in arrays.groups(columns // COLUMNS_PER_BATCH):
        incidence = np.zeros(
            (len(tile), min(COLUMNS_PER_BATCH, columns[entries].max() + 1)), np.float32
        )
        incidence[rows[entries], columns[entries] % COLUMNS_PER_BATCH] = 1
        overlaps += (incidence[left] @ incidence[right].T).astype(np.int64)
    left_matches, right_matches = np.nonzero(
        config.holds(overlaps, shingles.sizes[left, None], shingles.sizes[right])
    )
    groups, roots = arrays.spanning_stars(
        left[left_matches], right[right_matches], tile["group"].to_numpy()
    )
    return pa.table({"group": groups, "other": roots})

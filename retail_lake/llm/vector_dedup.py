"""Group near-duplicate embeddings using inverted lists and product quantisation (Jégou, Douze and Schmid, 2011).

Each vector is assigned to its nearest coarse centroid, and its residual is encoded in several subspaces. It then probes
its own list and every list with a nearby cell boundary. Lookup tables give its distance to each entry's reconstruction.
Entries store their quantisation error, so pruning never drops a true match. Candidates are verified by exact cosine.

A vector may probe a large fraction of the lists, so it is not replicated to each one. The index is stored once, in
bundles of consecutive lists, and tasks read one pair of bundles at a time.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import accumulate, product

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_overlap,
    arrow_udf,
    broadcast,
    col,
    count,
    floor,
    pmod,
    xxhash64,
)

from retail_lake.llm import arrays, corpus, vectors
from retail_lake.llm.components import find_connected_components
from retail_lake.operators.frames import create_small_dataframe
from retail_lake.operators.joins import lookup_join

ENCODED_SCHEMA = "list long, probes binary, codes binary, error double"
# Each row is either a partial link count for a vector or an edge to a neighbour in its component.
LINKS_SCHEMA = "vec_id long, links long, neighbour long"
# Entries serialised as an Arrow IPC stream, the lists they belong to, and the union of the lists they probe.
BUNDLE_SCHEMA = "entries binary, lists array<long>, probed array<long>"

BLOCKS_PER_BUNDLE = 8
VALUES_PER_BUNDLE = 1 << 21
SAMPLES_PER_LIST = 4
SUBSPACE_DIMENSIONS = 4
NUM_CODEWORDS = 64
# Allow for rounding error in the single-precision lookup tables.
DISTANCE_TABLE_TOLERANCE = 1e-4


@dataclass(frozen=True)
class Quantiser:
    """An IVF-PQ quantiser: coarse centroids and one residual codebook per subspace."""

    centroids: np.ndarray
    codebooks: list[np.ndarray]

    @classmethod
    def fit(cls, sample: np.ndarray, lists: int) -> "Quantiser":
        """Fit the coarse and product quantisers on unit vectors, which must be in random order."""
        centroids = vectors.fit_codebook(sample, lists)
        residuals = sample - centroids[vectors.nearest(sample, centroids)]
        subspaces = np.array_split(
            residuals, math.ceil(sample.shape[1] / SUBSPACE_DIMENSIONS), axis=1
        )
        return cls(
            centroids,
            [vectors.fit_codebook(subspace, NUM_CODEWORDS) for subspace in subspaces],
        )

    def subspaces(self, points: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Split the points by subspace and return ``(subvectors, codebook)`` pairs."""
        return zip(np.array_split(points, len(self.codebooks), axis=1), self.codebooks)

    def encode(self, unit_vectors: np.ndarray, margin: float) -> pa.Array:
        """Return each vector's list id, probe bitmap, PQ codes and quantisation error.

        The bitmap marks every list whose cell boundary is within ``margin`` of the vector.
        """
        distances = vectors.squared_distances(unit_vectors, self.centroids)
        list_ids = distances.argmin(axis=1)
        centroid_distances = np.sqrt(
            np.maximum(
                vectors.squared_distances(self.centroids[list_ids], self.centroids), 0
            )
        )
        probe_mask = (
            distances - distances.min(axis=1, keepdims=True)
            <= 2 * margin * centroid_distances
        )
        probe_bitmaps = _as_binary(np.packbits(probe_mask, axis=1))

        residuals = unit_vectors - self.centroids[list_ids]
        codes = [
            vectors.nearest(subvectors, codebook)
            for subvectors, codebook in self.subspaces(residuals)
        ]
        error = vectors.norms(
            residuals
            - np.hstack(
                [codebook[code] for codebook, code in zip(self.codebooks, codes)]
            )
        )
        fields = [
            pa.array(list_ids),
            probe_bitmaps,
            _as_binary(np.column_stack(codes).astype(np.uint8)),
            pa.array(error),
        ]
        return pa.StructArray.from_arrays(fields, ["list", "probes", "codes", "error"])

    def distances(
        self, query_vectors: np.ndarray, list_id: int, codes: np.ndarray
    ) -> np.ndarray:
        """Compute squared distances from a list's encoded entries (rows) to exact queries (columns) by table lookup."""
        total = np.zeros((len(codes), len(query_vectors)), np.float32)
        for code, (subvectors, codebook) in zip(
            codes.T, self.subspaces(query_vectors - self.centroids[list_id])
        ):
            total += vectors.squared_distances(
                codebook.astype(np.float32), subvectors.astype(np.float32)
            )[code]
        return total


def group_embeddings(
    embeddings: DataFrame,
    threshold: float = 0.9,
    sample_rows: int = 20_000,
    block_rows: int = 1024,
) -> DataFrame:
    """Link vectors with cosine similarity of at least ``threshold``, and keep one per connected component.

    Returns one row per vector: ``vec_id``, ``n_links`` (links to other vectors), ``component_id`` (the smallest id in
    its component) and ``kept``. There are no false positives or false negatives, regardless of the data distribution.
    The quantiser is fitted on at most ``sample_rows`` vectors, which also bounds the number of lists, but every
    vector is indexed. Pairs are counted within tiles and never emitted, and each vector is shuffled and stored
    a small, fixed number of times, regardless of how many lists it probes.

    Vectors get no links if they are null, zero or non-finite, contain a null, or differ from the most common dimension.
    Identical vectors are linked to each other and searched once. Rows with a null id are dropped, rows are
    deduplicated by id, and empty input gives empty output. Other columns are ignored.
    """
    if not -1 <= threshold <= 1:
        raise ValueError("threshold must be a cosine.")
    embeddings = corpus.deduplicate_by_id(embeddings, "vec_id", "embedding")
    valid_vectors = vectors.filter_valid_vectors(
        embeddings, vectors.infer_dimension(embeddings)
    )
    min_id = F.min("vec_id").alias("vec_id")
    copy_count = count("*").alias("copies")
    distinct_vectors = corpus.checkpoint_rows(
        valid_vectors.groupBy("embedding").agg(min_id, copy_count)
    )
    links = create_small_dataframe(embeddings.sparkSession, [], LINKS_SCHEMA)
    if num_vectors := distinct_vectors.count():
        sample = vectors.to_unit_vectors(
            vectors.sample(distinct_vectors, sample_rows)["embedding"]
        )
        quantiser = Quantiser.fit(
            sample,
            min(math.isqrt(num_vectors), math.ceil(sample_rows / SAMPLES_PER_LIST)),
        )
        links = corpus.checkpoint_rows(
            _search_neighbours(distinct_vectors, quantiser, threshold, block_rows)
        )

    link_counts = links.groupBy("vec_id").agg(F.sum("links").alias("links"))
    components = find_connected_components(
        links.filter("neighbour IS NOT NULL"), "vec_id", "neighbour"
    )
    embedding_groups = distinct_vectors.join(link_counts, "vec_id", "left").join(
        components, "vec_id", "left"
    )
    embedding_groups = embedding_groups.selectExpr(
        "embedding",
        "coalesce(links, 0) + copies - 1 AS n_links",
        "coalesce(component_id, vec_id) AS component_id",
    )
    all_vectors = lookup_join(
        embeddings.select("vec_id", "embedding"), embedding_groups, "embedding"
    )
    return all_vectors.selectExpr(
        "vec_id",
        "coalesce(n_links, 0) AS n_links",
        "coalesce(component_id, vec_id) AS component_id",
    ).withColumn("kept", col("vec_id") == col("component_id"))


def _search_neighbours(
    distinct_vectors: DataFrame, quantiser: Quantiser, threshold: float, block_rows: int
) -> DataFrame:
    radius = math.sqrt(2 - 2 * threshold)
    # A pair can be found from either side, so each vector only needs to probe within half the radius.
    margin = radius / 2 + DISTANCE_TABLE_TOLERANCE

    @arrow_udf(ENCODED_SCHEMA)
    def encode(embedding: pa.Array) -> pa.Array:
        chunk_size = math.ceil(vectors.DISTANCES_PER_BATCH / len(quantiser.centroids))
        chunks = (
            embedding[start : start + chunk_size]
            for start in range(0, len(embedding), chunk_size)
        )
        return pa.concat_arrays(
            [
                quantiser.encode(vectors.to_unit_vectors(chunk), margin)
                for chunk in chunks
            ]
        )

    def find_links(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        link_tables = []
        for pair in arrays.rebatch_by_rows(batches, 1):
            query_bundle, entry_bundle = (
                pa.ipc.open_stream(side[0].as_py()).read_all() for side in pair.columns
            )
            link_tables += [
                _find_tile_links(*tile, quantiser, threshold, radius)
                for tile in _iter_tiles(query_bundle, entry_bundle, block_rows)
            ]
            link_tables = [_merge_tile_links(pa.concat_tables(link_tables))]
        for table in link_tables:
            yield from table.to_batches()

    entries = distinct_vectors.withColumn("coded", encode("embedding")).select(
        *distinct_vectors.columns, "coded.*"
    )
    bundle_rows = min(
        BLOCKS_PER_BUNDLE * block_rows,
        math.ceil(VALUES_PER_BUNDLE / quantiser.centroids.shape[1]),
    )
    bundles = corpus.checkpoint_rows(_bundle_entries(entries, bundle_rows))
    left = bundles.selectExpr("entries AS asking", "probed")
    right = bundles.select("entries", "lists")
    # Despite the hint's name, this join reads both sides from their files, with neither a shuffle nor a broadcast.
    pairs = left.join(
        right.hint("shuffle_replicate_nl"), arrays_overlap("probed", "lists")
    )
    return pairs.select("asking", "entries").mapInArrow(find_links, LINKS_SCHEMA)


def _bundle_entries(entries: DataFrame, bundle_rows: int) -> DataFrame:
    """Pack about ``bundle_rows`` entries into each row, ordered by list id. A long list spans several bundles."""

    def serialise_bundle(members: pa.Table) -> pa.Table:
        members = members.drop_columns("bundle").combine_chunks()
        stream = pa.BufferOutputStream()
        with pa.ipc.new_stream(stream, members.schema) as writer:
            writer.write_table(members)
        member_lists = arrays.distinct(members["list"].to_numpy())
        probed_lists = np.flatnonzero(
            np.unpackbits(np.bitwise_or.reduce(_as_matrix(members["probes"])))
        )
        return pa.table(
            {
                "entries": [stream.getvalue().to_pybytes()],
                "lists": [member_lists],
                "probed": [probed_lists],
            }
        )

    # Safe to collect: the codebook bounds the number of lists.
    list_ids, sizes = zip(*sorted(entries.groupBy("list").count().collect()))
    *starts, num_entries = accumulate(sizes, initial=0)
    layout = create_small_dataframe(
        entries.sparkSession,
        zip(list_ids, starts, sizes),
        "list long, start long, size long",
    )
    bundle_id = floor(
        (col("start") + pmod(xxhash64("vec_id"), "size")) / bundle_rows
    ).alias("bundle")
    assigned_entries = entries.join(broadcast(layout), "list", "left").select(
        *entries.columns, bundle_id
    )
    return (
        assigned_entries.repartition(math.ceil(num_entries / bundle_rows), "bundle")
        .groupBy("bundle")
        .applyInArrow(serialise_bundle, BUNDLE_SCHEMA)
    )


def _iter_tiles(
    queries: pa.Table, entries: pa.Table, block_rows: int
) -> Iterator[tuple[pa.Table, pa.Table]]:
    """Yield every (query block, entry block) pair for each list, using only the queries that probe that list."""

    def iter_blocks(table: pa.Table, row_idx: np.ndarray) -> Iterator[pa.Table]:
        return (
            table.take(row_idx[start : start + block_rows])
            for start in range(0, len(row_idx), block_rows)
        )

    probe_bitmaps = _as_matrix(queries["probes"])
    query_idx = np.arange(len(queries))
    for list_id, entry_idx in arrays.groups(entries["list"].to_numpy()):
        yield from product(
            iter_blocks(
                queries, query_idx[_has_bit(probe_bitmaps, query_idx, list_id)]
            ),
            iter_blocks(entries, entry_idx),
        )


def _find_tile_links(
    queries: pa.Table,
    entries: pa.Table,
    quantiser: Quantiser,
    threshold: float,
    radius: float,
) -> pa.Table:
    """Return a tile's links as per-vector counts and a minimal set of edges that preserves connectivity."""
    query_vectors = vectors.to_unit_vectors(queries["embedding"])
    list_id = entries["list"][0].as_py()
    codes = _as_matrix(entries["codes"])
    max_squared_distances = (
        radius + entries["error"].to_numpy()
    ) ** 2 + DISTANCE_TABLE_TOLERANCE
    entry_idx, query_idx = np.nonzero(
        quantiser.distances(query_vectors, list_id, codes)
        <= max_squared_distances.astype(np.float32)[:, None]
    )

    # Vectors that probe each other's lists are paired twice, so count the pair only when the query has the smaller id.
    ids = entries["vec_id"].to_numpy()
    query_ids = queries["vec_id"].to_numpy()
    is_mutual_probe = _has_bit(
        _as_matrix(entries["probes"]), entry_idx, queries["list"].to_numpy()[query_idx]
    )
    should_count = (query_ids[query_idx] < ids[entry_idx]) | ~is_mutual_probe
    entry_idx, query_idx = entry_idx[should_count], query_idx[should_count]

    (unique_entries, entry_inverse), (unique_queries, query_inverse) = (
        np.unique(indices, return_inverse=True) for indices in (entry_idx, query_idx)
    )
    is_match = (
        vectors.to_unit_vectors(entries["embedding"])[unique_entries]
        @ query_vectors[unique_queries].T
    )[entry_inverse, query_inverse] >= threshold
    entry_idx, query_idx = entry_idx[is_match], query_idx[is_match] + len(entries)

    ids = np.append(ids, query_ids)
    copy_counts = np.append(entries["copies"].to_numpy(), queries["copies"].to_numpy())
    link_counts = np.bincount(
        np.append(entry_idx, query_idx),
        copy_counts[np.append(query_idx, entry_idx)],
        len(ids),
    ).astype(np.int64)
    return _build_links_table(ids, link_counts, entry_idx, query_idx)


def _merge_tile_links(tile_links: pa.Table) -> pa.Table:
    """Merge results from multiple tiles into at most one link count and one edge per vector."""
    counts, edges = (
        tile_links.select(["vec_id", name]).drop_null()
        for name in ("links", "neighbour")
    )
    id_columns = [column.to_numpy() for column in (counts["vec_id"], *edges.columns)]
    ids = arrays.distinct(np.concatenate(id_columns))
    count_idx, src_idx, dst_idx = (
        np.searchsorted(ids, column) for column in id_columns
    )
    return _build_links_table(
        ids,
        np.bincount(count_idx, counts["links"].to_numpy(), len(ids)).astype(np.int64),
        src_idx,
        dst_idx,
    )


def _build_links_table(
    ids: np.ndarray, link_counts: np.ndarray, src_idx: np.ndarray, dst_idx: np.ndarray
) -> pa.Table:
    counts = pa.table(
        {"vec_id": ids[link_counts > 0], "links": link_counts[link_counts > 0]}
    )
    edges = pa.table(
        list(arrays.spanning_stars(src_idx, dst_idx, ids)), ["vec_id", "neighbour"]
    )
    return pa.concat_tables([counts, edges], promote_options="default")


def _has_bit(
    bitmaps: np.ndarray, row_idx: np.ndarray, bit_idx: np.ndarray | int
) -> np.ndarray:
    return bitmaps[row_idx, bit_idx >> 3] & (128 >> (bit_idx & 7)) > 0


def _as_binary(matrix: np.ndarray) -> pa.Array:
    return arrays.binary_array(
        matrix, np.arange(len(matrix) + 1) * matrix.shape[1]
    ).cast(pa.binary())


def _as_matrix(rows: pa.ChunkedArray) -> np.ndarray:
    return arrays.flatten_bytes(rows.combine_chunks())[0].reshape(len(rows), -1)

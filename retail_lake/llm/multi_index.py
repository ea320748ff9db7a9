"""Approximate nearest neighbour search by cosine similarity with an inverted multi-index (Babenko and Lempitsky, 2012).

Each vector is split into two subvectors, each quantised with its own codebook, and the pair of codes identifies its
cell. A query probes cells in order of summed distance until it has enough candidates, which are then reranked by exact
cosine similarity. The candidate count is calibrated by running a few trial queries by brute force over all entries.
"""

import heapq
import logging
import math
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, col, desc, floor

from retail_lake.llm import arrays, corpus, vectors
from retail_lake.llm.tiles import apply_per_tile
from retail_lake.operators.frames import (
    create_small_dataframe,
    repartition_without_coalescing,
)
from retail_lake.operators.ranking import top_per_group

log = logging.getLogger(__name__)

NEIGHBOURS_SCHEMA = "query_id long, rank int, vec_id long, score double"
SCORES_SCHEMA = "query_id long, vec_id long, score double"

ENTRIES_PER_CELL = 16
MAX_CENTROIDS = 1024
MIN_ENTRIES = 100
PROBES_PER_BATCH = 1 << 18
# Matrix products may differ from the final score by floating-point rounding error.
SCORE_TOLERANCE = 1e-12


@dataclass(frozen=True)
class MultiIndex:
    """Codebooks for the two subvectors. Cell ids are row-major over (first code, second code)."""

    first: np.ndarray
    second: np.ndarray

    @classmethod
    def fit(cls, sample: np.ndarray, num_entries: int) -> "MultiIndex":
        """Fit codebooks sized for ``num_entries`` entries. ``sample`` must hold unit vectors in random order."""
        num_centroids = min(
            math.ceil(math.sqrt(num_entries / ENTRIES_PER_CELL)), MAX_CENTROIDS
        )
        return cls(
            *(
                vectors.fit_codebook(subvectors, num_centroids)
                for subvectors in _split_subvectors(sample)
            )
        )

    @property
    def cell_count(self) -> int:
        """The total number of cells, including empty ones."""
        return len(self.first) * len(self.second)

    def cells(self, unit_vectors: np.ndarray) -> np.ndarray:
        """Return the cell id of each unit vector."""
        first_codes, second_codes = map(
            vectors.nearest, _split_subvectors(unit_vectors), (self.first, self.second)
        )
        return first_codes * len(self.second) + second_codes

    def distances(
        self, unit_vectors: np.ndarray
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """For each unit vector, yield the squared distances from each subvector to all centroids in its codebook."""
        return zip(
            *map(
                vectors.squared_distances,
                _split_subvectors(unit_vectors),
                (self.first, self.second),
            )
        )


def find_nearest_neighbours(
    embeddings: DataFrame,
    queries: DataFrame,
    count: int = 5,
    target_recall: float = 0.96,
    sample_rows: int = 20_000,
    num_trial_queries: int = 500,
    block_rows: int = 2048,
) -> DataFrame:
    """Return each query's ``count`` approximate nearest neighbours as ``query_id``, ``rank``, ``vec_id`` and ``score``.

    Both inputs need ``vec_id`` and ``embedding``. Self-matches are excluded. The score is the double-precision cosine
    similarity, with ties broken by the smaller id. Codebooks are fitted on at most ``sample_rows`` vectors. Every
    distinct vector is indexed, with duplicates limited to the ids that could appear in a result. All queries use the
    probe depth at which ``num_trial_queries`` sampled queries reach ``target_recall``.

    Vectors are skipped if they are null, zero or non-finite, contain a null, or differ from the most common dimension.
    A query returns fewer rows only if there are fewer candidates. Rows with a null id are dropped, duplicate ids count
    once, empty input gives empty output, and other columns are ignored.
    """
    embeddings, queries = (
        corpus.deduplicate_by_id(df, "vec_id", "embedding")
        for df in (embeddings, queries)
    )
    dimension = vectors.infer_dimension(embeddings)
    queries = vectors.filter_valid_vectors(queries, dimension)
    trial_queries = vectors.sample(queries, num_trial_queries)
    if not len(trial_queries):
        return create_small_dataframe(embeddings.sparkSession, [], NEIGHBOURS_SCHEMA)

    valid_df = corpus.checkpoint_rows(
        top_per_group(
            vectors.filter_valid_vectors(embeddings, dimension),
            ["embedding"],
            ["vec_id"],
            count + 1,
        )
    )
    index = MultiIndex.fit(
        vectors.to_unit_vectors(vectors.sample(valid_df, sample_rows)["embedding"]),
        valid_df.count(),
    )

    @arrow_udf("long")
    def assign_cell(embedding: pa.Array) -> pa.Array:
        return pa.array(index.cells(vectors.to_unit_vectors(embedding)))

    entries = corpus.checkpoint_rows(
        valid_df.select("vec_id", "embedding", assign_cell("embedding").alias("cell"))
    )
    nonempty_cells = entries.groupBy("cell").count().toArrow()
    cell_sizes = np.zeros(index.cell_count, np.int64)
    cell_sizes[nonempty_cells["cell"].to_numpy()] = nonempty_cells["count"].to_numpy()

    depths = _measure_probe_depths(entries, trial_queries, index, cell_sizes, count)
    probe_depth = max(
        math.ceil(np.quantile(depths, target_recall)), MIN_ENTRIES, count + 1
    )
    log.info(
        "Visiting %d of %d entries gives a recall of %.3f.",
        probe_depth,
        cell_sizes.sum(),
        (depths <= probe_depth).mean(),
    )

    cells_per_list = math.ceil(block_rows / cell_sizes.mean())
    probes = repartition_without_coalescing(queries).mapInArrow(
        lambda batches: _plan_probes(
            batches, index, cell_sizes.tolist(), probe_depth, cells_per_list
        ),
        f"{queries.schema.toDDL()}, list long, cells array<int>",
    )
    inverted_lists = entries.withColumn("list", floor(col("cell") / cells_per_list))
    scores = apply_per_tile(
        corpus.checkpoint_rows(probes),
        inverted_lists,
        block_rows,
        lambda *tile: _rerank(*tile, count),
        SCORES_SCHEMA,
    )
    top_k = top_per_group(scores, ["query_id"], [desc("score"), "vec_id"], count)
    return top_k.select("query_id", col("position").alias("rank"), "vec_id", "score")


def cells_by_distance(
    first: Sequence[float], second: Sequence[float]
) -> Iterator[tuple[int, int]]:
    """Yield all index pairs of two distance sequences by ascending sum, keeping only the frontier in a heap."""
    rows, columns = (
        sorted(range(len(distances)), key=distances.__getitem__)
        for distances in (first, second)
    )
    frontier = [(first[rows[0]] + second[columns[0]], 0, 0)]
    while frontier:
        _, row, column = heapq.heappop(frontier)
        yield rows[row], columns[column]
        if column + 1 < len(columns):
            heapq.heappush(
                frontier,
                (first[rows[row]] + second[columns[column + 1]], row, column + 1),
            )
        if column == 0 and row + 1 < len(rows):
            heapq.heappush(
                frontier, (first[rows[row + 1]] + second[columns[0]], row + 1, 0)
            )


def _split_subvectors(unit_vectors: np.ndarray) -> list[np.ndarray]:
    return np.hsplit(np.pad(unit_vectors, [(0, 0), (0, unit_vectors.shape[1] % 2)]), 2)


def _measure_probe_depths(
    entries: DataFrame,
    trial_queries: pa.Table,
    index: MultiIndex,
    cell_sizes: np.ndarray,
    count: int,
) -> np.ndarray:
    """Return the probe depth, in entries, needed to reach the cell of each trial query's true neighbours."""
    query_ids = trial_queries["vec_id"].to_numpy()
    query_vectors = vectors.to_unit_vectors(trial_queries["embedding"])

    def find_top_k_per_block(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for block in arrays.rebatch_by_rows(
            batches, math.ceil(vectors.DISTANCES_PER_BATCH / len(query_ids))
        ):
            cosines = query_vectors @ vectors.to_unit_vectors(block["embedding"]).T
            cosines[query_ids[:, None] == block["vec_id"].to_numpy()] = -np.inf
            k = min(count, len(block))
            trial_idx = np.arange(len(query_ids)).repeat(k)
            entry_idx = np.argpartition(cosines, -k)[:, -k:].ravel()
            yield pa.record_batch(
                {
                    "trial": trial_idx,
                    "cell": block["cell"].take(entry_idx),
                    "cosine": cosines[trial_idx, entry_idx],
                }
            )

    candidates = entries.mapInArrow(
        find_top_k_per_block, "trial long, cell long, cosine double"
    )
    ground_truth = (
        top_per_group(candidates, ["trial"], [desc("cosine"), "cell"], count)
        .toArrow()
        .sort_by("trial")
    )
    depths = []
    for subvector_distances, cells in zip(
        index.distances(query_vectors),
        ground_truth["cell"].to_numpy().reshape(len(query_ids), -1),
    ):
        distances = np.add.outer(*subvector_distances).ravel()
        depths.extend(
            (distances <= distances[cells, None]) @ cell_sizes - cell_sizes[cells] + 1
        )
    return np.array(depths)


def _plan_probes(
    batches: Iterable[pa.RecordBatch],
    index: MultiIndex,
    cell_sizes: list[int],
    probe_depth: int,
    cells_per_list: int,
) -> Iterator[pa.RecordBatch]:
    """Emit one row per query and inverted list (a range of consecutive cells), with the cells to probe in it."""
    for batch in arrays.rebatch_by_rows(
        batches, max(PROBES_PER_BATCH // min(probe_depth, len(cell_sizes)), 1)
    ):
        probes: dict[tuple[int, int], list[int]] = {}
        for query_idx, subvector_distances in enumerate(
            index.distances(vectors.to_unit_vectors(batch["embedding"]))
        ):
            num_candidates = 0
            for first_code, second_code in cells_by_distance(
                *(distances.tolist() for distances in subvector_distances)
            ):
                cell = first_code * len(index.second) + second_code
                if cell_sizes[cell]:
                    probes.setdefault((query_idx, cell // cells_per_list), []).append(
                        cell
                    )
                    num_candidates += cell_sizes[cell]
                    if num_candidates >= probe_depth:
                        break
        query_indices, list_ids = map(pa.array, zip(*probes))
        cells = pa.array(probes.values(), pa.list_(pa.int32()))
        yield batch.take(query_indices).append_column("list", list_ids).append_column(
            "cells", cells
        )


def _rerank(probes: pa.Table, entries: pa.Table, count: int) -> pa.Table:
    """Return each query's top ``count`` entries by exact cosine similarity from the cells it probes in this tile."""
    entries = entries.sort_by("vec_id")
    query_vectors = vectors.to_scaled_matrix(probes["embedding"])
    entry_vectors = vectors.to_scaled_matrix(entries["embedding"])
    query_norms = vectors.norms(query_vectors)
    entry_norms = vectors.norms(entry_vectors)
    query_ids = probes["vec_id"].to_numpy()
    entry_ids = entries["vec_id"].to_numpy()
    cells, lengths = arrays.flatten_lists(probes["cells"])
    probe_to_query = arrays.parent_indices(lengths)
    entries_by_cell = dict(arrays.groups(entries["cell"].to_numpy()))

    cosines = np.full((len(query_vectors), max(len(entry_vectors), count)), -np.inf)
    for cell, probe_idx in arrays.groups(cells):
        if cell in entries_by_cell:
            rows = probe_to_query[probe_idx]
            columns = entries_by_cell[cell]
            cosines[np.ix_(rows, columns)] = (
                query_vectors[rows]
                @ entry_vectors[columns].T
                / np.outer(query_norms[rows], entry_norms[columns])
            )
    self_match_idx = arrays.find_sorted_indices(entry_ids, query_ids)
    cosines[self_match_idx >= 0, self_match_idx[self_match_idx >= 0]] = -np.inf

    cutoff = np.partition(cosines, -count, axis=1)[:, -count, None] - SCORE_TOLERANCE
    query_idx, entry_idx = np.nonzero(cosines > cutoff)
    chunks = np.array_split(
        np.arange(len(query_idx)),
        1 + len(query_idx) * query_vectors.shape[1] // vectors.DISTANCES_PER_BATCH,
    )
    dot_products = np.concatenate(
        [
            (query_vectors[query_idx[chunk]] * entry_vectors[entry_idx[chunk]]).sum(
                axis=1
            )
            for chunk in chunks
        ]
    )
    scores = dot_products / (query_norms[query_idx] * entry_norms[entry_idx])
    top_k = np.lexsort((entry_idx, -scores, query_idx))[
        arrays.concat_ranges(0, np.bincount(query_idx)) < count
    ]
    return pa.table(
        {
            "query_id": query_ids[query_idx[top_k]],
            "vec_id": entry_ids[entry_idx[top_k]],
            "score": scores[top_k],
        }
    )

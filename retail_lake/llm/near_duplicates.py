"""Near-duplicate document grouping, using SetSketch registers as MinHash signatures.

Documents with identical words are deduplicated first. The rest are bucketed by LSH bands of their registers, and each
is compared only with the *pivot* (the smallest id) of each of its buckets: first by a likelihood test on the sketches,
then on the full shingle sets. This connects most groups of any size with a linear number of comparisons. Where
documents that share a pivot remain in different components, ``crowds`` finds the missing edges exactly.
"""

import hashlib
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    explode,
    lit,
    sequence,
    substring,
    xxhash64,
)

from retail_lake.llm import arrays, corpus, set_sketch
from retail_lake.llm.components import find_connected_components
from retail_lake.llm.crowds import find_cross_group_edges
from retail_lake.llm.shingles import SimilarityConfig, Shingles
from retail_lake.llm.words import Words
from retail_lake.operators.joins import semi_join, lookup_join

SKETCHES_SCHEMA = "doc_id long, n_shingles long, digest binary, registers binary"

# A pair is pruned before exact verification if the log-likelihood ratio against a match reaches this value. Fewer than
# one in ten million pairs at the similarity threshold are pruned.
LOG_LIKELIHOOD_RATIO_THRESHOLD = 15.0
DIGEST_BYTES = 16
PAIRS_PER_BATCH = 4096


def group_near_duplicates(
    docs: DataFrame,
    likeness: SimilarityConfig = SimilarityConfig(),
    bands: int = 48,
    band_size: int = 5,
    block_rows: int = 1024,
) -> DataFrame:
    """Group near-duplicate documents into connected components and mark one per component to keep.

    Returns one row per document: ``doc_id``, ``n_shingles``, ``component_id`` (the smallest id in its component) and
    ``kept``. Every match is verified on the full shingle sets. A match is missed only if the pair shares no band: with
    the defaults, about two in a million pairs at 75 percent similarity, and far fewer above. Buckets are not capped.

    Null or blank texts have no shingles and match nothing, and long texts are not truncated. Rows with a null id are
    dropped, duplicate ids count once, empty input gives empty output, and other columns are ignored.
    """
    texts = corpus.select_texts(corpus.deduplicate_by_id(docs))
    sketches = corpus.checkpoint_rows(
        sketch_documents(texts, likeness.width, bands * band_size)
    )
    canonical_ids = (
        sketches.filter("n_shingles > 0")
        .groupBy("digest")
        .agg(F.min("doc_id").alias("first"))
    )
    exact_groups = lookup_join(sketches.drop("registers"), canonical_ids, "digest")
    exact_groups = corpus.checkpoint_rows(
        exact_groups.select(
            "doc_id", "n_shingles", coalesce("first", "doc_id").alias("component_id")
        )
    )
    canonical_sketches = sketches.join(
        exact_groups.filter("doc_id != component_id OR n_shingles = 0"),
        "doc_id",
        "left_anti",
    )

    pivot_pairs = corpus.checkpoint_rows(
        _group_candidates_by_pivot(canonical_sketches, bands, band_size)
    )
    candidates = corpus.checkpoint_rows(
        texts.join(semi_join(sketches.drop("digest"), pivot_pairs, "doc_id"), "doc_id")
    )
    components = corpus.checkpoint_rows(
        find_connected_components(
            _find_pivot_matches(pivot_pairs, candidates, likeness), "doc_id", "pivot"
        )
    )

    large_bucket_docs = pivot_pairs.filter("crowded").select(
        col("pivot").alias("crowd"), "doc_id", col("doc_id").alias("group")
    )
    members = _relabel(
        _relabel(large_bucket_docs, "crowd", components), "group", components
    ).distinct()
    merged_components = find_connected_components(
        find_cross_group_edges(members, candidates, likeness, block_rows),
        "group",
        "other",
    )

    grouped = _relabel(
        _relabel(exact_groups, "component_id", components),
        "component_id",
        merged_components,
    )
    return grouped.withColumn("kept", col("doc_id") == col("component_id"))


def sketch_documents(
    texts: DataFrame, shingle_width: int, num_registers: int
) -> DataFrame:
    """Compute ``n_shingles``, a ``digest`` of the lower-cased words and sketch ``registers`` for each ``doc_id``."""

    def sketch_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in arrays.rebatch_by_text_bytes(batches):
            shingles = Shingles(batch["text"], shingle_width)
            registers = set_sketch.sketch(
                shingles.hashes(), shingles.sizes, num_registers
            )
            packed = arrays.binary_array(
                registers.view(np.uint8),
                np.arange(len(batch) + 1) * registers[0].nbytes,
            )
            columns = [
                batch["doc_id"],
                shingles.sizes,
                _compute_digests(shingles.words),
                packed.cast(pa.binary()),
            ]
            yield pa.record_batch(
                columns, ["doc_id", "n_shingles", "digest", "registers"]
            )

    return texts.mapInArrow(sketch_batches, SKETCHES_SCHEMA)


def _compute_digests(words: Words) -> list[bytes]:
    texts = np.split(words.data, words.starts[words.offsets[1:-1]])
    return [hashlib.sha256(text).digest()[:DIGEST_BYTES] for text in texts]


def _group_candidates_by_pivot(
    sketches: DataFrame, bands: int, band_size: int
) -> DataFrame:
    """Pair each ``pivot`` with its buckets' documents, including itself. ``crowded`` flags a bucket size above two."""
    band_bytes = band_size * set_sketch.REGISTER_DTYPE.itemsize
    banded = sketches.withColumn("band", explode(sequence(lit(0), lit(bands - 1))))
    bucket = xxhash64(
        "band", substring("registers", col("band") * band_bytes + 1, band_bytes)
    )
    members = banded.select("doc_id", bucket.alias("bucket"))
    buckets = members.groupBy("bucket").agg(
        F.min("doc_id").alias("pivot"), count("*").alias("size")
    )
    collisions = lookup_join(members, buckets.filter("size > 1"), "bucket", how="inner")
    return collisions.groupBy("pivot", "doc_id").agg(
        F.max(col("size") > 2).alias("crowded")
    )


def _find_pivot_matches(
    pivot_pairs: DataFrame, candidates: DataFrame, likeness: SimilarityConfig
) -> DataFrame:
    """Return the (``doc_id``, ``pivot``) pairs that meet the similarity threshold."""

    def join_pair_columns(pairs: DataFrame, *column_names: str) -> DataFrame:
        docs = candidates.select("doc_id", *column_names)
        pivots = docs.toDF("pivot", *(f"pivot_{name}" for name in column_names))
        return lookup_join(
            lookup_join(pairs.select("doc_id", "pivot"), docs, "doc_id"),
            pivots,
            "pivot",
        )

    def filter_by_sketch(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for pairs in arrays.rebatch_by_rows(batches, PAIRS_PER_BATCH):
            packed = (
                arrays.flatten_bytes(pairs[name])[0]
                for name in ("registers", "pivot_registers")
            )
            registers = (
                values.view(set_sketch.REGISTER_DTYPE).reshape(len(pairs), -1)
                for values in packed
            )
            sizes = pairs["n_shingles"].to_numpy(), pairs["pivot_n_shingles"].to_numpy()
            _, log_likelihood_ratio = set_sketch.estimate_similarity(
                *registers, *sizes, likeness.percent / 100
            )
            yield pairs.select(["doc_id", "pivot"]).filter(
                log_likelihood_ratio < LOG_LIKELIHOOD_RATIO_THRESHOLD
            )

    def filter_by_exact_jaccard(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            pair_bytes = (
                pc.binary_length(batch["text"]).to_numpy()
                + pc.binary_length(batch["pivot_text"]).to_numpy()
            )
            for pairs in (
                batch[batch_slice]
                for batch_slice in arrays.slice_by_size(pair_bytes, arrays.BATCH_BYTES)
            ):
                shingles = Shingles(
                    pa.concat_arrays([pairs["text"], pairs["pivot_text"]]),
                    likeness.width,
                )
                union_sizes = np.bincount(
                    arrays.distinct(shingles.texts % len(pairs) << 32 | shingles.ids)
                    >> 32
                )
                doc_sizes, pivot_sizes = shingles.sizes.reshape(2, -1)
                yield pairs.select(["doc_id", "pivot"]).filter(
                    likeness.holds(
                        doc_sizes + pivot_sizes - union_sizes, doc_sizes, pivot_sizes
                    )
                )

    schema = "doc_id long, pivot long"
    likely_pairs = join_pair_columns(
        pivot_pairs.filter("doc_id != pivot"), "n_shingles", "registers"
    ).mapInArrow(filter_by_sketch, schema)
    return join_pair_columns(likely_pairs, "text").mapInArrow(
        filter_by_exact_jaccard, schema
    )


def _relabel(df: DataFrame, id_column: str, components: DataFrame) -> DataFrame:
    """Replace each id in ``id_column`` with its component id, leaving unmatched ids unchanged."""
    joined = lookup_join(df, components.toDF(id_column, "smallest"), id_column)
    return joined.withColumn(id_column, coalesce("smallest", id_column)).drop(
        "smallest"
    )

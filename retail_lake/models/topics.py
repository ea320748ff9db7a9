"""Topic modelling of review comments with latent Dirichlet allocation (LDA).

The model is fitted by expectation maximization (Asuncion, Welling, Smyth and Teh, 2009) in full passes over all
comments. Feature hashing bounds the model size without dropping any terms. Each pass sums fixed-point integers,
so results are reproducible on any cluster.
"""

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    col,
    desc,
    explode,
    get,
    isnotnull,
    lit,
    pmod,
    transform,
    xxhash64,
)

from retail_lake.models.reviews import comment_terms
from retail_lake.operators.frames import repartition_without_coalescing
from retail_lake.operators.lineage import materialize
from retail_lake.operators.ranking import top_per_group

NUM_TOPICS = 5
TERMS_PER_TOPIC = 8
NUM_TERM_BUCKETS = 1 << 18
NUM_RESTARTS = 3
NUM_PASSES = 16
ITERATIONS_PER_COMMENT = 6
COMMENTS_PER_BATCH = 1024

# Dirichlet priors (pseudo-counts) for the document-topic and topic-term distributions.
DOC_TOPIC_PRIOR = 0.5
TOPIC_TERM_PRIOR = 0.1
# Scale factor for summing fractional counts as integers.
FIXED_POINT_SCALE = 1 << 16

# Maps comments (lists of term buckets) to each token's bucket index, topic responsibilities and likelihood,
# and each comment's topic mixture.
TopicInferenceFn = Callable[[pa.Array], tuple[np.ndarray, ...]]


def assign_topics(
    reviews: DataFrame, num_topics: int = NUM_TOPICS, seed: int = 0
) -> DataFrame:
    """Return each comment's dominant ``topic`` (1-based), its share of the comment and its most distinctive terms.

    The topic is null only for comments with no words.
    """
    buckets = transform(
        "terms", lambda term: pmod(xxhash64(term), lit(NUM_TERM_BUCKETS))
    )
    comments = reviews.filter(isnotnull("review_comment_message")).select(
        "review_id", comment_terms()
    )
    comments = materialize(
        repartition_without_coalescing(
            comments.withColumn("cells", buckets), "review_id"
        )
    )
    non_empty = comments.filter("size(terms) > 0")
    empty = comments.filter("size(terms) = 0")
    infer = _fit(non_empty.select("cells"), num_topics, seed)

    @arrow_udf("topic int, topic_share double")
    def main_topic(bucket_lists: pa.Array) -> pa.Array:
        mixtures = infer(bucket_lists)[-1][:, 0]
        fields = [
            pa.array(mixtures.argmax(axis=1) + 1, pa.int32()),
            pa.array(mixtures.max(axis=1)),
        ]
        return pa.StructArray.from_arrays(fields, ["topic", "topic_share"])

    assignments = non_empty.withColumn("main", main_topic("cells")).select(
        "review_id", "main.*", "terms"
    )
    assignments = materialize(
        assignments.unionByName(empty.drop("cells"), allowMissingColumns=True)
    )
    topic_terms = get(
        lit(_get_distinctive_terms(assignments, num_topics)), col("topic") - 1
    )
    return assignments.drop("terms").withColumn("topic_terms", topic_terms)


def _fit(comments: DataFrame, num_topics: int, seed: int) -> TopicInferenceFn:
    """Fit the model and return an inference function for the random restart with the highest likelihood.

    A single run can converge to a local optimum that merges two topics, so several restarts share each pass.
    """
    buckets = np.sort(
        comments.select(explode("cells")).distinct().toArrow()[0].to_numpy()
    )
    counts = np.random.default_rng(seed).gamma(
        20, size=(len(buckets), NUM_RESTARTS, num_topics)
    )
    log_likelihoods = np.zeros(NUM_RESTARTS)
    for _ in range(NUM_PASSES if len(buckets) else 0):
        sums = _run_expectation_step(
            comments,
            _make_inference_fn(buckets, counts),
            (len(buckets), NUM_RESTARTS, num_topics + 1),
        )
        counts = sums[:, :, :-1] / FIXED_POINT_SCALE
        log_likelihoods = sums[:, :, -1].sum(axis=0)
    return _make_inference_fn(buckets, counts[:, [log_likelihoods.argmax()]])


def _make_inference_fn(buckets: np.ndarray, counts: np.ndarray) -> TopicInferenceFn:
    """Build a topic inference function from ``counts``, indexed by term bucket, restart and topic."""
    term_probs = (counts + TOPIC_TERM_PRIOR) / (counts + TOPIC_TERM_PRIOR).sum(axis=0)

    def infer(comments: pa.Array) -> tuple[np.ndarray, ...]:
        indices = np.searchsorted(buckets, comments.flatten().to_numpy())
        lengths = comments.value_lengths().to_numpy()
        token_probs = term_probs[indices]
        mixtures = np.full(
            (len(lengths), *term_probs.shape[1:]), 1 / term_probs.shape[2]
        )
        for _ in range(ITERATIONS_PER_COMMENT):
            joint = token_probs * np.repeat(mixtures, lengths, axis=0)
            likelihoods = joint.sum(axis=2, keepdims=True)
            responsibilities = joint / likelihoods
            mixtures = (
                np.add.reduceat(responsibilities, np.cumsum(lengths) - lengths)
                + DOC_TOPIC_PRIOR
            )
            mixtures /= mixtures.sum(axis=2, keepdims=True)
        return indices, responsibilities, likelihoods, mixtures

    return infer


def _run_expectation_step(
    comments: DataFrame, infer: TopicInferenceFn, shape: tuple[int, int, int]
) -> np.ndarray:
    """Return expected topic counts followed by the log-likelihood, in fixed point, for each term bucket and restart."""
    sum_cols = [f"sum_{i}" for i in range(shape[1] * shape[2])]

    def aggregate_partition(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        sums = np.zeros(shape, np.int64)
        for batch in batches:
            for start in range(0, len(batch), COMMENTS_PER_BATCH):
                indices, responsibilities, likelihoods, _ = infer(
                    batch["cells"][start : start + COMMENTS_PER_BATCH]
                )
                np.add.at(
                    sums,
                    indices,
                    np.rint(
                        FIXED_POINT_SCALE
                        * np.dstack((responsibilities, np.log(likelihoods)))
                    ).astype(np.int64),
                )
        nonzero = np.flatnonzero(sums.any(axis=(1, 2)))
        yield pa.record_batch(
            [nonzero, *sums[nonzero].reshape(-1, len(sum_cols)).T], ["cell", *sum_cols]
        )

    partial_sums = comments.mapInArrow(
        aggregate_partition, ", ".join(f"{name} long" for name in ["cell", *sum_cols])
    )
    totals = partial_sums.groupBy("cell").sum(*sum_cols).toArrow().sort_by("cell")
    return np.column_stack(totals.columns[1:]).reshape(shape)


def _get_distinctive_terms(assignments: DataFrame, num_topics: int) -> list[str]:
    """For each topic, return the terms that are frequent in its comments and rare in the others.

    The model's topic-term distributions are unsuitable, since words common to all comments must also go to some topic.
    """
    grouped = (
        assignments.dropna(subset="topic")
        .select("topic", explode("terms").alias("term"))
        .groupBy("topic", "term")
    )
    count = col("count")
    relevance = count * (count / F.sum(count).over(Window.partitionBy("term"))) ** 2
    scored_terms = grouped.count().withColumn("relevance", relevance)
    top_terms = top_per_group(
        scored_terms, ["topic"], [desc("relevance"), "term"], TERMS_PER_TOPIC
    )
    rows = sorted(top_terms.select("position", "topic", "term").collect())
    return [
        " ".join(row.term for row in rows if row.topic == topic)
        for topic in range(1, num_topics + 1)
    ]

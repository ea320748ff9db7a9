"""Dropping boilerplate lines, also where parts of them vary, with a fixed-depth template tree as in log parsing.

A line descends the tree by its number of tokens and then by its leading tokens (He et al., 2017). Tokens with a digit
or an at sign are variables from the start. Within a leaf, a token that too few lines have at its position becomes a
variable too, and what remains is the line's template. Counting, unlike merging lines one by one, gives the same
templates in any order.

In a large leaf even the values of a variable field recur. So a line has up to two more general templates, which go by
ratios and hold at any size: one without the tokens that are much rarer than the bulk of the line, and one without
those at whose position many more values recur. The line is boilerplate if any of its templates is.

A leaf is counted in one task. One that would overfill a task is counted by aggregation instead, with the same result.
"""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_distinct,
    array_repeat,
    arrow_udf,
    broadcast,
    ceil,
    coalesce,
    col,
    collect_list,
    collect_set,
    count,
    count_distinct,
    explode,
    get,
    greatest,
    lit,
    pmod,
    posexplode,
    size,
    sort_array,
    when,
    xxhash64,
    zip_with,
)

from retail_lake.llm import arrays, corpus
from retail_lake.llm.words import Words
from retail_lake.operators.joins import lookup_join

WILDCARD_TOKEN = 0
WILDCARD_CHARS = b"0123456789@"
NOT_A_NUMBER = r"[\pL@]"
# A token may be a variable if it is over this many times as rare, or its position as varied, as the bulk of its line.
CONTRAST = 2
SAMPLE_DENOMINATOR = 50
# Hot leaves hold at least one part in this many of the text, which bounds their number.
MAX_HOT_KEYS = 1 << 20
BUCKET_SHARE = 0.5

LINES_SCHEMA = "doc_id long, line int, leaf long, tokens array<int>, bytes long"
TEMPLATES_SCHEMA = "doc_id long, line int, template long, tokens array<int>"


@dataclass(frozen=True)
class TemplateTreeConfig:
    """How lines are generalised.

    ``depth`` leading tokens must agree. A token can be constant if ``recurrence`` lines of the leaf have it there, and
    a template is boilerplate if that many documents hold it. A line has a template only if ``percent`` of its tokens,
    not counting those with digits, are constant. If all have a digit or an at sign, the line is its own template.
    """

    depth: int = 2
    recurrence: int = 5
    percent: int = 70

    def bulk(self, literals: np.ndarray | Column) -> np.ndarray | Column:
        """How many of a line's tokens must be constant."""
        if isinstance(literals, Column):
            return greatest(ceil(self.percent * literals / 100), lit(1)).cast("int")
        return np.maximum(np.ceil(self.percent * literals / 100), 1).astype(np.int64)


def remove_recurring_lines(
    docs: DataFrame,
    tree: TemplateTreeConfig = TemplateTreeConfig(),
    keep_first: bool = True,
    bucket_bytes: int = 8 << 20,
) -> DataFrame:
    """Drop the lines whose template recurs across documents.

    Returns the documents with ``removed``, the numbers of those lines from 0, and ``kept``, the remaining text. With
    ``keep_first``, a template stays in the document with the smallest id, so a much copied text is not lost
    altogether. A task counts about ``bucket_bytes`` of text at a time, which does not change the result.

    Lines end at line feeds. Blank lines, lines of numbers alone and repeats within a single document stay. A null
    text counts as empty, and texts and lines of any length are read whole. Rows without an id are left out, rows that
    repeat one count once, and no rows give no rows. Other columns pass through unless a result has their name.
    """
    docs = corpus.deduplicate_by_id(docs)
    lines = extract_line_templates(corpus.select_texts(docs), tree, bucket_bytes)
    holders = lines.groupBy("template").agg(
        count_distinct("doc_id").alias("docs"), F.min("doc_id").alias("first")
    )
    dropped = lookup_join(
        lines, holders.filter(col("docs") >= tree.recurrence), "template", how="inner"
    )
    if keep_first:
        dropped = dropped.filter("doc_id != first")
    removed = corpus.checkpoint_rows(
        dropped.groupBy("doc_id").agg(sort_array(collect_set("line")).alias("removed"))
    )

    result = corpus.join_annotations(docs, removed).withColumn(
        "removed", coalesce("removed", array())
    )
    return result.withColumn(
        "kept", arrow_udf(_remove_lines, "string")(corpus.text_or_empty(), "removed")
    )


def extract_line_templates(
    texts: DataFrame, tree: TemplateTreeConfig, bucket_bytes: int
) -> DataFrame:
    """The ``doc_id`` and ``line`` number of a line for each ``template`` that it has, named by a 64-bit hash."""

    def parse(rows: DataFrame) -> DataFrame:
        return rows.mapInArrow(
            lambda batches: _parse_lines(batches, tree.depth), LINES_SCHEMA
        )

    total = corpus.text_bytes(texts)
    buckets = corpus.bucket_count(texts, total, bucket_bytes)
    sizes = (
        parse(corpus.one_in(texts, SAMPLE_DENOMINATOR))
        .groupBy("leaf")
        .agg(F.sum("bytes").alias("sampled"))
    )
    limit = max(BUCKET_SHARE * bucket_bytes, total / MAX_HOT_KEYS)
    hot = corpus.checkpoint_rows(
        sizes.filter(col("sampled") * SAMPLE_DENOMINATOR > limit)
    )

    lines = (
        parse(texts)
        .join(broadcast(hot), "leaf", "left")
        .withColumn("hot", col("sampled").isNotNull())
    )
    spread = when(col("hot"), xxhash64("doc_id", "line")).otherwise(col("leaf"))
    dealt = lines.select(
        pmod(spread, lit(buckets)).alias("bucket"),
        "doc_id",
        "line",
        "leaf",
        "tokens",
        "hot",
    )
    counted = corpus.checkpoint_rows(
        dealt.groupBy("bucket").applyInArrow(
            lambda rows: _generalise(rows, tree), TEMPLATES_SCHEMA
        )
    )
    done = counted.filter("tokens IS NULL").drop("tokens")
    if hot.isEmpty():
        return done
    waiting = counted.filter("tokens IS NOT NULL").withColumnRenamed("template", "leaf")
    return done.union(corpus.checkpoint_rows(_generalise_hot(waiting, tree)))


def _parse_lines(
    batches: Iterable[pa.RecordBatch], depth: int
) -> Iterator[pa.RecordBatch]:
    """Each line that is not blank, with its leaf and a 32-bit hash of each token."""
    marks = np.isin(np.arange(256), list(WILDCARD_CHARS))
    for batch in arrays.rebatch_by_text_bytes(batches):
        lines = pc.split_pattern(batch["text"], "\n")
        words = Words(lines.flatten())
        per_doc = lines.value_lengths().to_numpy()
        hashes = words.word_hashes()
        literals = np.maximum(hashes >> np.uint64(32), 1)
        tokens = literals.copy()
        tokens[
            np.searchsorted(words.starts, np.flatnonzero(marks[words.data]), "right")
            - 1
        ] = WILDCARD_TOKEN

        filled = np.flatnonzero(words.counts)
        counts = words.counts[filled]
        first = words.offsets[filled]
        leaves = arrays.hash64(counts)
        for level in range(depth):
            leaves = arrays.hash64(
                leaves + tokens[first + np.minimum(level, counts - 1)]
            )

        # A line of nothing but variables is taken literally, in a leaf of its own, unless they are just numbers.
        bare = np.flatnonzero(
            arrays.list_sums(tokens, words.offsets)[filled] == WILDCARD_TOKEN
        )
        bare = bare[
            np.asarray(
                pc.match_substring_regex(
                    lines.flatten().take(filled[bare]), NOT_A_NUMBER
                )
            )
        ]
        own = arrays.concat_ranges(first[bare], counts[bare])
        tokens[own] = literals[own]
        placed = arrays.hash64(
            hashes[own] ^ arrays.hash64(arrays.concat_ranges(0, counts[bare]))
        )
        leaves[bare] = arrays.list_sums(placed, arrays.lengths_to_offsets(counts[bare]))
        yield pa.record_batch(
            {
                "doc_id": np.repeat(batch["doc_id"].to_numpy(), per_doc)[filled],
                "line": arrays.concat_ranges(0, per_doc)[filled].astype(np.int32),
                "leaf": leaves.view(np.int64),
                "tokens": arrays.list_array(
                    tokens.astype(np.int32), arrays.lengths_to_offsets(counts)
                ),
                "bytes": words.starts[first + counts] - words.starts[first],
            }
        )


def _generalise(bucket: pa.Table, tree: TemplateTreeConfig) -> pa.Table:
    """The templates of a bucket's lines. Lines of hot leaves keep their tokens, and have their leaf as template."""
    waiting = bucket.filter(bucket["hot"]).select(["doc_id", "line", "leaf", "tokens"])
    lines = bucket.filter(pc.invert(bucket["hot"]))
    tokens, counts = arrays.flatten_lists(lines["tokens"])
    positions = np.repeat(lines["leaf"].to_numpy(), counts) + (
        arrays.concat_ranges(0, counts) << 32
    )
    fields = arrays.hash64(positions + tokens)
    _, field, holders = np.unique(fields, return_inverse=True, return_counts=True)
    literal = tokens != WILDCARD_TOKEN
    recurs = literal & (holders[field] >= tree.recurrence)

    offsets = arrays.lengths_to_offsets(counts)
    sizes, literals = (
        arrays.list_sums(flags.astype(np.int64), offsets) for flags in (recurs, literal)
    )
    accepted = sizes >= tree.bulk(literals)
    candidates = np.flatnonzero(recurs & np.repeat(accepted, counts))
    positions = positions[candidates]
    fields = fields[candidates]
    field = field[candidates]
    sizes = sizes[accepted]
    position = np.unique(positions, return_inverse=True)[1]
    variety = np.bincount(position[np.unique(field, return_index=True)[1]])

    line, offsets = arrays.parent_indices(sizes), arrays.lengths_to_offsets(sizes)
    templates = [arrays.list_sums(fields, offsets)]
    for measure in (1 / holders[field], variety[position]):
        usual = measure[np.lexsort((measure, line))][
            offsets[:-1] + tree.bulk(literals[accepted]) - 1
        ]
        templates.append(
            arrays.list_sums(fields * (measure <= CONTRAST * usual[line]), offsets)
        )
    rows = np.repeat(np.flatnonzero(accepted), len(templates))
    templates = np.sort(np.column_stack(templates)).ravel().view(np.int64)
    done = (
        lines.select(["doc_id", "line"])
        .take(rows)
        .append_column("template", pa.array(templates))
    )
    done = done.filter(arrays.key_change_mask(rows, templates))
    return pa.concat_tables(
        [done, waiting.rename_columns({"leaf": "template"})], promote_options="default"
    )


def _generalise_hot(lines: DataFrame, tree: TemplateTreeConfig) -> DataFrame:
    """What ``_generalise`` does, by aggregations over the distinct lines."""

    def steady(measure: str) -> Column:
        ordered = sort_array(col("candidates")[measure])
        limits = array_repeat(
            CONTRAST * get(ordered, col("bulk") - 1), size("candidates")
        )
        return zip_with(
            "candidates",
            limits,
            lambda own, top: when(own[measure] <= top, own["field"]).otherwise(0),
        )

    def named(constants: Column) -> Column:
        return aggregate(
            constants, lit(0).cast("long"), lambda name, field: name.bitwiseXOR(field)
        )

    lines = lines.withColumn("shape", xxhash64("leaf", "tokens"))
    shapes = lines.groupBy("shape", "leaf", "tokens").count()
    fields = shapes.select("shape", "leaf", "count", posexplode("tokens")).filter(
        col("col") != WILDCARD_TOKEN
    )
    fields = fields.selectExpr(
        "shape",
        "count",
        "xxhash64(leaf, pos) AS position",
        "xxhash64(leaf, pos, col) AS field",
    )
    counted = fields.groupBy("position", "field").agg(F.sum("count").alias("holders"))
    recurring = corpus.checkpoint_rows(
        counted.filter(col("holders") >= tree.recurrence)
    )
    rated = lookup_join(
        recurring,
        recurring.groupBy("position").agg(count("*").alias("variety")),
        "position",
    )
    rated = rated.selectExpr(
        "field", "struct(field, 1 / holders AS rarity, variety) AS candidate"
    )
    judged = (
        lookup_join(fields.select("shape", "field"), rated, "field")
        .groupBy("shape")
        .agg(
            collect_list("candidate").alias("candidates"),
            tree.bulk(count("*")).alias("bulk"),
        )
    )
    names = array_distinct(
        array(
            *map(named, (col("candidates.field"), steady("rarity"), steady("variety")))
        )
    )
    templates = judged.filter("size(candidates) >= bulk").select(
        "shape", names.alias("templates")
    )
    found = lookup_join(
        lines.select("doc_id", "line", "shape"), templates, "shape", how="inner"
    )
    return found.select("doc_id", "line", explode("templates").alias("template"))


def _remove_lines(texts: pa.Array, removed: pa.Array) -> pa.Array:
    lines = pc.split_pattern(texts, "\n")
    offsets, (numbers, counts) = lines.offsets.to_numpy(), arrays.flatten_lists(removed)
    kept = np.ones(offsets[-1], bool)
    kept[np.repeat(offsets[:-1], counts) + numbers] = False
    rest = arrays.list_array(
        lines.flatten().filter(kept), arrays.lengths_to_offsets(kept)[offsets]
    )
    return pc.binary_join(rest, pa.scalar("\n", texts.type))

"""End-to-end pipeline tests on a corpus that gives each stage something to remove."""

import random

import numpy as np
from tokenizers import Tokenizer

import corpus_pipeline
from retail_lake.operators.frames import create_small_dataframe
from retail_lake.operators.lineage import materialize
from tests.llm.made_up import mutate_text, generate_text

DOCUMENT_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


def test_applies_every_stage_and_preserves_clean_documents(
    spark, tmp_path, tokenizer_file
):
    rng = random.Random(17)
    clean = {doc_id: generate_text(rng, 80, "cc") for doc_id in range(12)} | {
        12: generate_text(rng, 30_000, "cc")
    }
    unique_text = generate_text(rng, 200, "cc")
    short_text = generate_text(rng, 6, "cc")
    texts = clean | {
        doc_id: f"{clean[doc_id]}\nда {doc_id} ми гра ло" for doc_id in range(6)
    }
    texts |= {20: None, 21: "1234 5678", 22: "语言识别测试文本"}
    texts |= {30: mutate_text(rng, clean[7], 1), 31: short_text, 32: short_text}
    texts |= {40: f"{unique_text}:{clean[8]}"}
    rows = [
        (doc_id, text, "cc" if doc_id in clean else None, "one", 0)
        for doc_id, text in texts.items()
    ]
    create_small_dataframe(spark, rows, DOCUMENT_SCHEMA).write.parquet(
        f"{tmp_path}/documents.parquet"
    )

    token_ids_by_doc = {}
    for piece in sorted(corpus_pipeline.run(spark, str(tmp_path)).collect()):
        token_ids_by_doc.setdefault(piece.doc_id, []).extend(
            np.frombuffer(piece.ids, "<u4").tolist()
        )
    tokenizer = Tokenizer.from_file(tokenizer_file)
    decoded = {
        doc_id: tokenizer.decode(token_ids[:-1])
        for doc_id, token_ids in token_ids_by_doc.items()
    }
    assert decoded == clean | {0: texts[0], 31: short_text, 40: f"{unique_text}:"}


def test_stages_preserve_schema_and_recompute_n_chars(spark):
    rng = random.Random(18)
    first = generate_text(rng, 40, "bb")
    second = generate_text(rng, 40, "bb")
    docs = create_small_dataframe(
        spark,
        [(1, first, "bb", None, None), (2, f"{second}:{first}", None, "x", 5)],
        DOCUMENT_SCHEMA,
    )
    schema = docs.dtypes
    for _, stage in corpus_pipeline.STAGES[:-1]:
        docs = materialize(stage(spark, docs, ""))
        assert docs.dtypes == schema
    assert sorted(docs.collect()) == [
        (1, first, "bb", None, len(first)),
        (2, f"{second}:", "bb", "x", len(second) + 1),
    ]

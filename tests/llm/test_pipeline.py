import numpy as np
import pytest
from tokenizers import Tokenizer

import corpus_pipeline
from foliomill.llm.packing import assemble_sequences
from foliomill.llm.queries import VOCABULARY_FILE
from foliomill.llm.tables import DOCUMENT_COLUMNS
from foliomill.llm.tokenizing import TOKEN_ID_DTYPE, resolve_tokenizer_path
from foliomill.workspace import materialize
from tests.llm.corpora import (
    make_dirty_corpus_df,
    apply_random_edits,
    make_edge_case_corpus,
    generate_text,
)
from tests.support.frames import assert_rows_equal, collect_dicts, make_df

DOCS_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
# Synthetic phrase that stands in for toxic content.
INSULT = "grubwit snarfle grubwit"
FOOTER = generate_text("footer", 9)
PASSAGE = generate_text("passage", 60)
CLEAN_DOCS = {100 + n: generate_text(n + 100, 120) for n in range(60)}
TOXIC_DOCS = {
    200 + n: f"{generate_text(-n - 1, 30)} {INSULT} {generate_text(n + 900, 30)}"
    for n in range(25)
}
SYNTHETIC_DOCS = {
    **{300 + n: f"{generate_text(n + 300, 70)}\n{FOOTER}" for n in range(5)},
    400: CLEAN_DOCS[100],
    401: apply_random_edits(CLEAN_DOCS[101], 0, 1),
    500: f"{generate_text(500, 90)} {PASSAGE}",
    501: f"{generate_text(501, 40)} {PASSAGE} {generate_text(502, 40)}",
}


@pytest.fixture(scope="module")
def corpus_dir(tmp_path_factory):
    data_dir = tmp_path_factory.mktemp("corpus")
    rows = [
        (doc_id, text, "xx", None, len(text))
        for doc_id, text in (CLEAN_DOCS | TOXIC_DOCS | SYNTHETIC_DOCS).items()
    ]
    make_df(rows, DOCS_SCHEMA).write.parquet(f"{data_dir}/documents.parquet")
    labels = [(doc_id, int(doc_id in TOXIC_DOCS)) for doc_id in CLEAN_DOCS | TOXIC_DOCS]
    make_df(labels, "doc_id long, toxic int").write.parquet(
        f"{data_dir}/labels.parquet"
    )
    return str(data_dir)


def test_each_stage_applies_only_expected_changes(spark, corpus_dir):
    docs, texts = (
        spark.read.parquet(f"{corpus_dir}/documents.parquet"),
        CLEAN_DOCS | TOXIC_DOCS | SYNTHETIC_DOCS,
    )
    expected_changes = [
        dict.fromkeys(TOXIC_DOCS),
        {doc_id: generate_text(doc_id, 70) for doc_id in range(300, 304)},
        {400: None, 401: None},
        {501: f"{generate_text(501, 40)}  {generate_text(502, 40)}"},
    ]
    for (_, stage), stage_changes in zip(corpus_pipeline.STAGES, expected_changes):
        docs = materialize(stage(spark, docs, corpus_dir))
        texts = {
            doc_id: text for doc_id, text in (texts | stage_changes).items() if text
        }
        assert_rows_equal(
            docs,
            [(doc_id, text, "xx", None, len(text)) for doc_id, text in texts.items()],
        )
    packed_rows = collect_dicts(corpus_pipeline.pack(spark, docs, corpus_dir))
    assert {row["doc_id"] for row in packed_rows} == set(texts)
    result = corpus_pipeline.run(spark, corpus_dir)
    assert_rows_equal(result, packed_rows)

    chunks_by_doc = {doc_id: [] for doc_id in texts}
    for sequence in collect_dicts(assemble_sequences(result)):
        token_ids = np.frombuffer(sequence["ids"], TOKEN_ID_DTYPE).tolist()
        for offset, length, chunk_doc_id, start in map(dict.values, sequence["pieces"]):
            chunks_by_doc[chunk_doc_id].append(
                (start, token_ids[offset : offset + length])
            )
    tokenizer = Tokenizer.from_file(str(resolve_tokenizer_path(VOCABULARY_FILE)))
    for doc_id, text in texts.items():
        *token_ids, end_id = (
            token for _, chunk in sorted(chunks_by_doc[doc_id]) for token in chunk
        )
        assert (tokenizer.decode(token_ids), end_id) == (text, 2)


@pytest.mark.parametrize("name, stage", corpus_pipeline.STAGES)
def test_stages_handle_edge_cases_and_empty_input(spark, corpus_dir, name, stage):
    corpus = make_edge_case_corpus()
    result = stage(
        spark,
        make_dirty_corpus_df(corpus, "lang", "source", "n_chars", "score", "kept"),
        corpus_dir,
    )
    duplicate_ids = {8, 57} if name == "near_dedup" else set()
    assert {row["doc_id"] for row in collect_dicts(result)} == set(
        corpus
    ) - duplicate_ids
    assert name == "packing" or result.columns == list(DOCUMENT_COLUMNS)
    assert collect_dicts(stage(spark, make_df([], DOCS_SCHEMA), corpus_dir)) == []

import hashlib
import re
from collections import defaultdict

import pytest

from foliomill.llm import groups, queries
from foliomill.llm.line_dedup import compute_keep_bitmaps, remove_repeated_lines
from foliomill.llm.passage_dedup import remove_repeated_passages
from foliomill.operators import joins
from tests.llm.corpora import (
    DOCS_SCHEMA,
    make_dirty_corpus_df,
    apply_random_edits,
    make_edge_case_corpus,
    generate_text,
    query_table,
)
from tests.support.frames import (
    assert_rows_equal,
    collect_dicts,
    make_df,
    get_physical_plan,
    read_table_rows,
)

NOTICE = "All rights to this page are reserved, été"


@pytest.fixture(params=["light", "hot"])
def skew(request, monkeypatch):
    if request.param == "hot":
        monkeypatch.setattr(groups, "HOT_ROWS", 2)
        monkeypatch.setattr(groups, "MAX_HOT_GROUPS", 2)
        monkeypatch.setattr(joins, "BROADCAST_BYTES", 0)


def test_line_dedup_matches_sql_without_python_udfs(spark, sample_dir):
    result = queries.deduplicated_lines(spark, sample_dir)
    assert not re.search("Python|Arrow|Pandas", get_physical_plan(result))
    assert_rows_equal(
        result, query_table(sample_dir, "documents", queries.DEDUPLICATED_LINES_SQL)
    )


def test_line_dedup_matches_reference(spark, sample_dir):
    documents = read_table_rows(sample_dir, "documents")
    corpus = {
        row["doc_id"]: (row["text"] or "").encode().split(b"\n") for row in documents
    }
    doc_ids_by_line = defaultdict(set)
    for doc_id, lines in corpus.items():
        for line in lines:
            doc_ids_by_line[line.strip().lower()].add(doc_id)
    canonical_doc_ids = {
        key: max(ids)
        for key, ids in doc_ids_by_line.items()
        if len(ids) >= 5 and len(key.decode()) >= 40
    }
    expected = []
    for doc_id, lines in corpus.items():
        retained_lines = [
            line
            for line in lines
            if canonical_doc_ids.get(line.strip().lower(), doc_id) == doc_id
        ]
        digest = hashlib.sha256(b"\n".join(retained_lines)).hexdigest()
        expected.append((doc_id, len(lines), len(lines) - len(retained_lines), digest))
    assert canonical_doc_ids
    assert_rows_equal(queries.deduplicated_lines(spark, sample_dir), expected)


def test_line_in_five_documents_is_retained_only_in_highest_doc_id(skew):
    short_line = "é" * 39
    infrequent_line = "four documents hold this line, however often"
    dedup_cases = {
        101: (
            f"a\n{NOTICE}\n\nb\n{short_line}\n{infrequent_line}\n{infrequent_line}",
            [1],
        ),
        102: (f"\t ALL{NOTICE[3:]}\x0b\r\n{short_line}\n{infrequent_line}", [0]),
        103: (NOTICE, [0]),
        104: (f"{NOTICE}\n{short_line}\n{NOTICE}\n{infrequent_line}\n", [0, 2]),
        105: (f"{NOTICE}\n{NOTICE}\n{short_line}\n{infrequent_line}", []),
        100: (f"{NOTICE.upper()}\n {NOTICE}\n{short_line}", []),
    }
    cases = {
        doc_id: (text, []) for doc_id, text in make_edge_case_corpus().items()
    } | dedup_cases
    expected = []
    for doc_id, (text, dropped_indices) in cases.items():
        lines = (text or "").split("\n")
        expected_text = "\n".join(
            line for i, line in enumerate(lines) if i not in dropped_indices
        )
        expected.append(
            (doc_id, expected_text, "kept", "a.b", len(lines), len(dropped_indices))
        )
    docs = make_dirty_corpus_df(
        {doc_id: text for doc_id, (text, _) in cases.items()}, "kept", "a.b", "n_lines"
    )
    assert_rows_equal(remove_repeated_lines(docs), expected)


def test_keep_bitmaps_omit_words_with_all_bits_set():
    dropped_indices = (0, 63, 64, 1000)
    lines = [NOTICE if i in dropped_indices else str(i) for i in range(2000)]
    docs = make_df([(1, "\n".join(lines)), (2, NOTICE)], DOCS_SCHEMA)
    entries = [(0, 2**63 - 2), (0, -2), (13, ~(1 << 40))]
    bitmap = [{"n_full": n_full, "bits": bits} for n_full, bits in entries]
    assert collect_dicts(compute_keep_bitmaps(docs, min_docs=2)) == [
        {"doc_id": 1, "keep": bitmap}
    ]
    deduplicated = remove_repeated_lines(docs, min_docs=2).where("doc_id = 1").first()
    assert deduplicated.text.split("\n") == [line for line in lines if line != NOTICE]


def reference_dedup_passages(corpus, width, lines_only=False):
    """Deduplicate long lines, then word n-grams not already fully removed, without hashing."""
    word_matches = {
        doc_id: list(re.finditer(r"[^ \t-\r]+", corpus[doc_id] or ""))
        for doc_id in sorted(corpus)
    }
    dropped_indices = defaultdict(set)

    def find_long_line_spans(doc_id):
        start = 0
        for line in (corpus[doc_id] or "").split("\n"):
            end = start + len(re.findall(r"[^ \t-\r]+", line))
            yield from [range(start, end)] * (end - start >= width)
            start = end

    def find_ngram_spans(doc_id):
        spans = (
            range(i, i + width) for i in range(len(word_matches[doc_id]) - width + 1)
        )
        return [span for span in spans if not dropped_indices[doc_id].issuperset(span)]

    for find_spans in (
        [find_long_line_spans]
        if lines_only
        else [find_long_line_spans, find_ngram_spans]
    ):
        occurrences = defaultdict(list)
        for doc_id, matches in word_matches.items():
            words = [match[0].encode().lower() for match in matches]
            for span in find_spans(doc_id):
                occurrences[b" ".join(words[span.start : span.stop])].append(
                    (doc_id, span)
                )
        for (first_doc_id, first_span), *duplicates in occurrences.values():
            for doc_id, span in duplicates:
                is_eligible = (
                    find_spans is find_long_line_spans
                    or duplicates[-1][0] != first_doc_id
                )
                if is_eligible and (
                    doc_id != first_doc_id or span.start >= first_span.stop
                ):
                    dropped_indices[doc_id].update(span)

    for doc_id, matches in word_matches.items():
        begins = [
            matches[i].start()
            for i in sorted(dropped_indices[doc_id])
            if i - 1 not in dropped_indices[doc_id]
        ]
        ends = [
            matches[i].end()
            for i in sorted(dropped_indices[doc_id])
            if i + 1 not in dropped_indices[doc_id]
        ]
        text = corpus[doc_id] or ""
        for begin, end in reversed(list(zip(begins, ends))):
            text = text[:begin] + text[end:]
        removed_spans = [
            {"begin": begin, "end": end} for begin, end in zip(begins, ends)
        ]
        yield dict(
            doc_id=doc_id,
            text=text,
            removed=removed_spans,
            n_removed_chars=sum(ends) - sum(begins),
        )


def test_passage_dedup_matches_reference(spark, sample_dir):
    corpus = {
        row["doc_id"]: row["text"] for row in read_table_rows(sample_dir, "documents")
    }
    assert_rows_equal(
        queries.deduplicated_passages(spark, sample_dir),
        reference_dedup_passages(corpus, 50),
    )


def test_lines_only_passage_dedup_matches_reference(sample_dir):
    corpus = {
        row["doc_id"]: row["text"] for row in read_table_rows(sample_dir, "documents")
    }
    deduplicated = remove_repeated_passages(
        make_df(corpus.items(), DOCS_SCHEMA), lines_only=True
    )
    assert_rows_equal(
        deduplicated, reference_dedup_passages(corpus, 50, lines_only=True)
    )


def test_removes_duplicate_passages_at_any_position(skew):
    passage = generate_text("passage", 50)
    short_passage = generate_text("short", 49)
    single_doc_passage = generate_text("own", 60)
    reformatted = passage.replace(" ", " \n", 30).replace("b", "B")
    corpus = make_edge_case_corpus() | {
        100: f"first {passage}\n{short_passage}\nagain {passage}",
        101: f"😀 before {passage} after {short_passage} end",
        102: f"{reformatted}\nrest",
        103: f"{single_doc_passage}\n{single_doc_passage}",
        104: "la " * 170,
        105: "la " * 60,
        106: f"{generate_text('refrain', 60)} " * 2,
    }
    corpus |= {
        200 + seed: apply_random_edits(generate_text("base", 400), seed, 4)
        for seed in range(12)
    }
    deduplicated = remove_repeated_passages(
        make_dirty_corpus_df(corpus, "cut", "removed")
    )
    rows = {row["doc_id"]: row for row in collect_dicts(deduplicated)}
    assert rows[100]["text"] == f"first {passage}\n{short_passage}\nagain "
    assert rows[101]["text"] == f"😀 before  after {short_passage} end"
    assert rows[101]["removed"] == [{"begin": 9, "end": 9 + len(passage)}]
    assert (rows[102]["text"], rows[103]["text"]) == (
        "\nrest",
        f"{single_doc_passage}\n",
    )
    assert rows[106]["removed"] == []
    assert rows == {
        row["doc_id"]: row | {"cut": "cut"}
        for row in reference_dedup_passages(corpus, 50)
    }


def test_long_passage_ngrams_are_merged_into_one_span_before_join(monkeypatch):
    monkeypatch.setattr(joins, "BROADCAST_BYTES", 20_000)
    passage = generate_text("passage", 20_000)
    deduplicated = remove_repeated_passages(
        make_df([(1, f"a {passage}"), (2, f"b {passage} c")], DOCS_SCHEMA)
    )
    plan = get_physical_plan(deduplicated)
    assert "BroadcastHashJoin" in plan and "hashpartitioning" not in plan
    assert_rows_equal(
        deduplicated.select("doc_id", "text"), [(1, f"a {passage}"), (2, "b  c")]
    )


@pytest.mark.parametrize("remove", [remove_repeated_lines, remove_repeated_passages])
def test_empty_input_returns_no_rows(remove):
    assert collect_dicts(remove(make_df([], DOCS_SCHEMA))) == []

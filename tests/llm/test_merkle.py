"""Test Merkle manifests against an in-memory reference tree, using synthetic documents."""

import pytest
from pyspark.sql import functions as F

from foliomill.llm import groups, merkle
from foliomill.llm.merkle import (
    audit_documents,
    compute_root_from_proof,
    build_merkle_manifest,
    proof_digest,
)
from tests.llm.corpora import EDGE_CASE_TEXTS, generate_text
from tests.llm.plain_versions import digest, build_manifest
from tests.support.frames import (
    assert_rows_equal,
    collect_dicts,
    make_df,
    get_physical_plan,
)

DOCS_SCHEMA = "doc_id long, source string, lang string, n_chars long, text string"


def documents(source_counts: dict) -> list[tuple]:
    sources = [source for source, count in source_counts.items() for _ in range(count)]
    return [
        (37 * i % 1009 - 500, source, "en", i, generate_text(i, 3))
        for i, source in enumerate(sources)
    ]


@pytest.mark.parametrize("fan_out, block_nodes", [(3, 4096), (3, 9), (2, 8)])
def test_manifest_matches_reference_tree(monkeypatch, fan_out, block_nodes):
    monkeypatch.setattr(merkle, "BLOCK_NODES", block_nodes)
    monkeypatch.setattr(groups, "HOT_ROWS", 20)
    source_counts = {
        None: 4,
        "": 1,
        "Z": 2,
        "a": 3,
        "é": 9,
        "～": 10,
        "😀": 27,
        "hot": 82,
        "-": 28,
    }
    rows = documents(source_counts | {"b": 1, "c": 7})
    rows += [
        (2**63 - 1 - i, "odd", None, None, text)
        for i, text in enumerate(EDGE_CASE_TEXTS)
    ]
    rows += [
        rows[0],
        (*rows[0][:4], "twin"),
        (None, "a", "", 0, generate_text(1, 200_000)),
        (None,) * 5,
    ]
    conflicting_columns = ["root", "tree", "at", "proof", "node"]
    docs = make_df(rows, DOCS_SCHEMA).withColumns(
        {name: F.col("n_chars") for name in conflicting_columns}
    )

    manifest = build_merkle_manifest(
        docs.repartition(3), carry=conflicting_columns[:3], fan_out=fan_out
    )
    assert manifest.columns[6:] == ["tree", "at"]
    expected = build_manifest(collect_dicts(docs), fan_out)
    for entry in expected:
        siblings = (step["left"] + step["right"] for step in entry["proof"])
        entry |= {"folded": entry["root"], "siblings": digest(*siblings)}
    verification_columns = {
        "folded": compute_root_from_proof("leaf", "proof"),
        "siblings": proof_digest("proof"),
    }
    assert_rows_equal(manifest.withColumns(verification_columns), expected)
    plan = get_physical_plan(manifest)
    assert "Python" not in plan and "Exchange" not in plan.partition("Window")[0]


def test_single_leaf_equals_root_and_empty_input_returns_no_rows():
    docs = make_df(documents({"only": 1}), DOCS_SCHEMA)
    (entry,) = collect_dicts(build_merkle_manifest(docs))
    assert entry["leaf"] == entry["subroot"] == entry["root"] and entry["proof"] == []
    assert_rows_equal(build_merkle_manifest(docs.limit(0)), [])


def test_audit_verifies_documents_against_trusted_root():
    rows = [
        (i, "s", "en", 1, text) for i, text in enumerate(["a", None, "c", "d", "e"])
    ]
    entries = build_manifest(collect_dicts(make_df(rows, DOCS_SCHEMA)))
    current_rows = [
        rows[0],
        (*rows[1][:4], ""),
        rows[3],
        rows[3],
        rows[4],
        (9, "s", "en", 1, "new"),
    ]
    (forged_entry,) = build_manifest(
        collect_dicts(make_df(current_rows[-1:], DOCS_SCHEMA))
    )
    manifest_rows = [
        (entry["doc_id"], entry["leaf"], entry["proof"])
        for entry in (*entries, forged_entry)
    ]
    manifest = make_df(
        manifest_rows, f"doc_id long, leaf string, proof {merkle.PROOF_TYPE}"
    )
    expected_statuses = ["intact", "altered", "missing", "altered", "intact"]
    audit = audit_documents(
        make_df(current_rows, DOCS_SCHEMA), manifest, entries[0]["root"]
    )
    assert_rows_equal(audit, [*enumerate(expected_statuses), (9, "unlisted")])

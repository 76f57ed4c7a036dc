import random
import re
from collections import Counter
from itertools import combinations

import numpy as np
import pytest

from foliomill.llm import groups, linking, queries
from foliomill.llm.fingerprints import (
    Fingerprinter,
    group_by_fingerprint,
    estimate_jaccard,
)
from foliomill.llm.linking import JaccardSimilarity
from foliomill.llm.near_duplicates import CirculantMinHash, group_near_duplicates
from foliomill.llm.shingles import hash_shingles
from tests.llm.corpora import (
    DOCS_SCHEMA,
    EDGE_CASE_TEXTS,
    make_dirty_corpus_df,
    apply_random_edits,
    make_edge_case_corpus,
    generate_text,
)
from tests.support.frames import (
    apply,
    assert_rows_equal,
    make_df,
    get_physical_plan,
    read_table_rows,
)


def reference_shingles(text, width):
    lowercase_text = re.sub("[A-Z]", lambda match: match[0].lower(), text or "")
    words = re.findall(r"[^ \t-\r]+", lowercase_text)
    starts = range(max(len(words) - width + 1, bool(words)))
    return {" ".join(words[start : start + width]) for start in starts}


def reference_duplicate_groups(corpus, width):
    shingle_sets = {
        doc_id: reference_shingles(text, width) for doc_id, text in corpus.items()
    }
    group_ids = {doc_id: doc_id for doc_id in shingle_sets}
    for (id_a, set_a), (id_b, set_b) in combinations(shingle_sets.items(), 2):
        if set_a and 5 * min(len(set_a), len(set_b)) >= 4 * max(len(set_a), len(set_b)):
            if 9 * len(set_a & set_b) >= 4 * (len(set_a) + len(set_b)):
                merged_ids = group_ids[id_a], group_ids[id_b]
                group_ids = {
                    doc_id: min(merged_ids) if group_id in merged_ids else group_id
                    for doc_id, group_id in group_ids.items()
                }
    return [
        (
            doc_id,
            len(shingle_sets[doc_id]),
            group_ids[doc_id],
            group_ids[doc_id] == doc_id,
        )
        for doc_id in shingle_sets
    ]


def make_near_duplicate_corpus():
    """Build a corpus with near-duplicates above and below the similarity threshold.

    Also includes a chain of transitive matches and pages that are mostly boilerplate.
    """
    base = generate_text("base", 100)
    boilerplate = generate_text("boilerplate", 60)
    chain_words = generate_text("c", 200).split()
    texts = [apply_random_edits(base, seed, 1 + seed % 7) for seed in range(50)]
    texts += [
        f"{boilerplate} {generate_text(seed // 2, 6 + seed % 11)}" for seed in range(60)
    ]
    texts += [" ".join(chain_words[start : start + 100]) for start in range(0, 100, 9)]
    at_threshold = generate_text("edge", 11).split()
    below_threshold = generate_text("below", 20).split()
    texts += map(
        " ".join,
        [at_threshold, at_threshold[:9], below_threshold, below_threshold[:16]],
    )
    return make_edge_case_corpus() | {1000 - i: text for i, text in enumerate(texts)}


def test_sample_groups_match_brute_force_reference(spark, sample_dir):
    corpus = {
        row["doc_id"]: row["text"] for row in read_table_rows(sample_dir, "documents")
    }
    assert_rows_equal(
        queries.near_duplicates(spark, sample_dir),
        reference_duplicate_groups(corpus, 2),
    )


@pytest.mark.parametrize("crowd", [1, 12])
def test_finds_all_matches_in_large_or_skewed_buckets(monkeypatch, crowd):
    monkeypatch.setattr(linking, "CROWD", crowd)
    monkeypatch.setattr(linking, "PAIRS_PER_SLICE", 5)
    monkeypatch.setattr(groups, "HOT_ROWS", 3)
    monkeypatch.setattr(groups, "MAX_HOT_GROUPS", 90)
    corpus = make_near_duplicate_corpus()
    result = group_near_duplicates(
        make_dirty_corpus_df(corpus, "bucket", "kept"),
        JaccardSimilarity(shingle_words=2),
    )
    assert_rows_equal(result, reference_duplicate_groups(corpus, 2))


def test_templated_docs_scale_linearly_without_broadcasting_text(monkeypatch):
    original_filter = linking._plausible
    original_map_slices = linking.map_slices
    candidate_counts = Counter()

    def count_and_filter_candidates(pairs, *args):
        candidate_counts[n_copies] += pairs.count()
        return original_filter(pairs, *args)

    def check_plan_and_map_slices(df, *args):
        assert (
            "a_text" not in df.columns
            or get_physical_plan(df).count("SortMergeJoin") == 2
        )
        return original_map_slices(df, *args)

    monkeypatch.setattr(linking, "_plausible", count_and_filter_candidates)
    monkeypatch.setattr(linking, "map_slices", check_plan_and_map_slices)
    rng = random.Random(0)
    template_parts = [generate_text(f"part {i}", 5) for i in range(50)]
    for n_copies in (300, 1200):
        variants = (
            (f"{part} {rng.choice('xy')}" for part in template_parts)
            for _ in range(n_copies)
        )
        corpus = dict(enumerate(map(" ".join, variants)))
        result = group_near_duplicates(
            make_df(corpus.items(), DOCS_SCHEMA), JaccardSimilarity(shingle_words=2)
        )
        assert_rows_equal(result, reference_duplicate_groups(corpus, 2))
    assert candidate_counts[1200] <= 5 * candidate_counts[300]


def test_fingerprint_banding_matches_reference_groups():
    corpus = make_near_duplicate_corpus()
    expected = [
        (doc_id, group_id)
        for doc_id, _, group_id, _ in reference_duplicate_groups(corpus, 5)
    ]
    assert_rows_equal(
        group_by_fingerprint(make_dirty_corpus_df(corpus, "group_id")), expected
    )


def test_empty_input_returns_no_groups():
    assert group_near_duplicates(make_df([], DOCS_SCHEMA)).count() == 0


def test_circulant_minhash_uses_shifts_of_one_permutation():
    minhash = CirculantMinHash(bands=4, band_rows=2, universe=64)
    initial_permutation, shifted_ranks = minhash._permutations
    ranks = shifted_ranks[:, 0]
    shingles = np.array([3, 17, 63, 64 + 40], np.uint64)
    assert sorted(initial_permutation) == sorted(ranks) == list(range(64))
    assert minhash(shingles).tolist() == [
        min(
            ranks[(initial_permutation[shingle % 64] + shift) % 64]
            for shingle in shingles
        )
        for shift in range(8)
    ]


@pytest.mark.parametrize("signature", [CirculantMinHash(), Fingerprinter().signature])
def test_signatures_estimate_jaccard_similarity_without_bias(signature):
    errors = []
    for seed in range(60):
        pair = generate_text(seed, 1200), apply_random_edits(
            generate_text(seed, 1200), seed, 3 * seed
        )
        set_a, set_b = (reference_shingles(text, 5) for text in pair)
        signature_a, signature_b = (signature(hash_shingles(text, 5)) for text in pair)
        errors.append(
            (signature_a == signature_b).mean()
            - len(set_a & set_b) / len(set_a | set_b)
        )
    assert abs(np.mean(errors)) < 0.02 and np.std(errors) < 0.06


def test_fingerprints_and_jaccard_estimate_match_reference():
    fingerprinter = Fingerprinter(bands=4)
    multipliers, increments = fingerprinter._coefficients.reshape(2, -1).tolist()
    texts = [generate_text(0, 700), apply_random_edits(generate_text(0, 700), 0, 40)]
    signatures = []
    for text in texts:
        keys = [shingle_hash >> 32 for shingle_hash in hash_shingles(text, 5).tolist()]
        assert len(keys) == len(reference_shingles(text, 5))
        signatures.append(
            [
                min((a * x + b) % 2**64 >> 32 for x in keys)
                for a, b in zip(multipliers, increments)
            ]
        )
    fingerprints = [
        "".join(f"{value:08x}" for value in signature) for signature in signatures
    ]
    assert apply(fingerprinter.fingerprint, texts) == fingerprints
    expected_similarity = np.mean(np.equal(*signatures))
    assert apply(
        lambda pair: estimate_jaccard(pair[0], pair[1]), [fingerprints], "array<string>"
    ) == [expected_similarity]


def test_fingerprints_handle_edge_cases_and_use_full_text():
    prefix = generate_text("start", 30_000)
    texts = [*EDGE_CASE_TEXTS, prefix, f"{prefix} {generate_text('end', 30_000)}"]
    fingerprints = apply(Fingerprinter().fingerprint, texts)
    assert (
        fingerprints[0]
        == fingerprints[1]
        == fingerprints[2]
        != fingerprints[3]
        == fingerprints[4]
    )
    pairs = [
        (fingerprints[0], fingerprints[1]),
        (fingerprints[3], fingerprints[5]),
        (None, fingerprints[0]),
        (fingerprints[0], None),
    ]
    *edge_case_similarities, prefix_similarity = apply(
        lambda pair: estimate_jaccard(pair[0], pair[1]),
        [*pairs, fingerprints[-2:]],
        "array<string>",
    )
    assert edge_case_similarities == [
        1.0,
        0.0,
        None,
        None,
    ] and prefix_similarity == pytest.approx(0.5, abs=0.15)
    assert apply(Fingerprinter().fingerprint, []) == []

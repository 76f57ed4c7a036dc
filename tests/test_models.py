"""Test the ML models against held-out records or dense NumPy reference implementations."""

import random
from collections import Counter, defaultdict
from itertools import product

import numpy as np
import pytest
from pyspark.sql import functions as F

from foliomill.models import similarity as search
from foliomill.models.classifier import FormClassifier
from foliomill.models.clusters import cluster_documents
from foliomill.models.cross_validation import CrossValidation
from foliomill.models.labels import assign_fold_by_url
from foliomill.models.similarity import find_nearest_known
from foliomill.models.tagger import EntityTagger
from foliomill.models.topics import model_topics
from foliomill.operators.corpus import Corpus
from foliomill.plans import entities, forms
from foliomill.records import NOT_FILLABLE
from foliomill.sources.tables import read_table
from tests.support import plain_text
from tests.support.frames import (
    assert_rows_equal,
    collect_dicts,
    make_df,
    run_duckdb_query,
    read_table_rows,
)

SYNTHETIC_WORDS = [
    "".join(letters) for letters in product("bdfgklmnprst", "aeiou", repeat=2)
]


def auc(rows) -> float:
    positives, negatives = (
        np.array([r["score"] for r in rows if r["label"] is label])
        for label in (True, False)
    )
    return (np.sign(np.subtract.outer(positives, negatives)).mean() + 1) / 2


def get_labels_by_record(data_dir) -> dict:
    return {
        row["record_id"]: row["label"]
        for row in run_duckdb_query(data_dir, forms.FORM_LOG_ODDS_SQL)
    }


def get_column_by_record(data_dir, column: str) -> dict:
    return {
        record["record_id"]: record[column]
        for record in read_table_rows(data_dir, "scrape_records")
    }


def compute_dense_tfidf(texts: dict, stop_words=()) -> dict[int, np.ndarray]:
    words = {key: plain_text.words(text) for key, text in texts.items()}
    counts = {
        key: plain_text.count_terms(tokens, stop_words) for key, tokens in words.items()
    }
    term_indices = {term: i for i, term in enumerate(set().union(*counts.values()))}
    dense = defaultdict(lambda: np.zeros(len(term_indices)))
    for key, vector in plain_text.tfidf(counts).items():
        for term, value in vector.items():
            dense[key][term_indices[term]] = value
    return dict(dense)


def test_classifier_generalizes_to_held_out_records(spark, large_dir):
    rows = collect_dicts(forms.form_classifier(spark, large_dir))
    urls = get_column_by_record(large_dir, "pdf_url")
    texts = get_column_by_record(large_dir, "text")
    assert {row["record_id"]: row["label"] for row in rows} == get_labels_by_record(
        large_dir
    )
    splits = {
        (urls[r["record_id"]], r["held_out"]) for r in rows if r["label"] is not None
    }
    assert (
        len(splits) == len(dict(splits))
        and 0.15 < np.mean(list(dict(splits).values())) < 0.25
    )
    scores = {(texts[row["record_id"]], row["score"]) for row in rows}
    assert len(scores) == len(dict(scores))
    held_out = [row for row in rows if row["held_out"]]
    assert auc(held_out) >= 0.85
    assert np.mean([row["predicted"] == row["label"] for row in held_out]) >= 0.8


def test_classifier_requires_labelled_texts():
    with pytest.raises(ValueError, match="no labelled texts"):
        FormClassifier.fit(
            make_df([("text", None), (None, True)], "text string, label boolean")
        )


def test_cross_validation_meets_auc_threshold_for_each_vectorizer(
    spark, large_dir, tmp_path
):
    rows = collect_dicts(
        forms.form_classifier_validation(spark, large_dir, f"{tmp_path}/report")
    )
    reported_auc = dict(
        spark.read.json(f"{tmp_path}/report").select("method", "auc").collect()
    )
    urls = get_column_by_record(large_dir, "pdf_url")
    folds = {(urls[row["record_id"]], row["fold"]) for row in rows}
    sizes = Counter(dict(folds).values())
    assert len(folds) == sizes.total() and min(
        sizes[fold] for fold in range(5)
    ) > 0.15 * len(folds)
    labelled = {
        key: label
        for key, label in get_labels_by_record(large_dir).items()
        if label is not None
    }
    for method in ("counter", "tfid", "hash"):
        scored = [row for row in rows if row["method"] == method]
        assert sorted((r["record_id"], r["label"]) for r in scored) == sorted(
            labelled.items()
        )
        assert auc(scored) >= 0.8 and reported_auc[method] == pytest.approx(
            auc(scored), abs=1e-3
        )


@pytest.mark.parametrize("method", ["counter", "tfid", "hash"])
def test_cross_validation_does_not_leak_held_out_fold(tight_limits, method):
    def score_first_row(same_fold_rows: list[tuple]) -> float:
        first = (0, "tax form fee", True, 0)
        others = [
            (1, "tax form", True, 1),
            (2, "tax news news", False, 2),
            (3, "", False, 3),
        ]
        schema = "id int, text string, label boolean, fold int"
        scores = CrossValidation(
            make_df([first, *others, *same_fold_rows], schema), "id"
        ).scores(method)
        return scores.filter("id = 0").first()["score"]

    assert score_first_row([]) == pytest.approx(
        score_first_row([(4, "form fee fee tax", False, 0)])
    )


def test_detects_flat_forms_without_labels(spark, large_dir):
    rows = collect_dicts(forms.find_flat_forms(spark, large_dir))
    fillable_status = get_column_by_record(large_dir, "is_fillable")
    expected = [
        item
        for item in get_labels_by_record(large_dir).items()
        if fillable_status[item[0]] == NOT_FILLABLE
    ]
    assert sorted((row["record_id"], row["label"]) for row in rows) == sorted(expected)
    assert all(0 <= row["score"] <= 1 for row in rows) and auc(rows) >= 0.78


@pytest.mark.parametrize(
    "job, measure",
    [
        (forms.form_classifier, "score"),
        (forms.form_classifier_validation, "score"),
        (forms.find_flat_forms, "score"),
        (forms.document_topics, "share"),
        (entities.entity_model_annotate, "confidence"),
    ],
)
def test_models_return_valid_probabilities_for_edge_cases(
    spark, awkward_dir, job, measure
):
    probabilities = [row[measure] for row in collect_dicts(job(spark, awkward_dir))]
    assert probabilities and all(0 <= probability <= 1 for probability in probabilities)


def assert_nearest_neighbors(
    pairs: list[tuple], vectors: dict, known_ids: list, query_ids: list
) -> None:
    known_vectors = np.array([vectors[key] for key in known_ids if key in vectors])
    best_scores = {
        key: (known_vectors @ vectors[key]).max() for key in query_ids if key in vectors
    }
    assert len({key for key, _, _ in pairs}) == len(pairs)
    assert (
        len(pairs)
        >= 0.95 * sum(similarity >= 0.7 for similarity in best_scores.values())
        > 0
    )
    for key, neighbor, similarity in pairs:
        assert neighbor in known_ids and similarity == pytest.approx(
            vectors[key] @ vectors[neighbor]
        )
        assert similarity >= max(0.7, best_scores[key] - 0.05)


def test_matches_unlabelled_records_to_nearest_known_form(spark, data_dir):
    labels = get_labels_by_record(data_dir)
    known_ids, query_ids = (
        [key for key in labels if labels[key] is label] for label in (True, None)
    )
    pairs = forms.nearest_known_form(spark, data_dir).collect()
    assert_nearest_neighbors(
        pairs,
        compute_dense_tfidf(get_column_by_record(data_dir, "text")),
        known_ids,
        query_ids,
    )


def test_search_finds_nearest_neighbor_among_near_duplicates():
    rng = random.Random(2)
    template = SYNTHETIC_WORDS[:120]
    suffixes = [rng.sample(SYNTHETIC_WORDS[120:], 2) for _ in range(150)]
    texts = [" ".join(template + suffix) for suffix in suffixes]
    texts += [" ".join(template[1:] + suffix) for suffix in suffixes[:100]]
    texts += [" ".join(rng.sample(SYNTHETIC_WORDS[120:], 30)) for _ in range(500)]
    rows = [(key, text, key < 150) for key, text in enumerate(texts)]
    pairs = find_nearest_known(
        make_df(rows, "key int, text string, known boolean"), "key"
    ).collect()
    assert_nearest_neighbors(
        pairs, compute_dense_tfidf(dict(enumerate(texts))), range(150), range(150, 750)
    )


def test_exact_search_finds_best_matches_missed_by_approximate_search():
    rng = random.Random(8)
    template = SYNTHETIC_WORDS[:60]
    other_words = SYNTHETIC_WORDS[60:]
    words = [rng.sample(template, 45) + rng.sample(other_words, 1) for _ in range(400)]
    words += [rng.sample(other_words, 30) for _ in range(400)]
    texts = dict(enumerate(map(" ".join, words)))
    known_ids = range(0, 800, 2)
    rows = [(key, text, key in known_ids) for key, text in texts.items()]
    documents = make_df(rows, "key int, text string, known boolean")
    vectors = compute_dense_tfidf(texts)
    known_vectors = np.array([vectors[key] for key in known_ids])
    best_scores = {
        key: (known_vectors @ vectors[key]).max()
        for key in texts
        if key not in known_ids
    }
    approximate, exact = (
        {
            key: score
            for key, _, score in find_nearest_known(
                documents, "key", exact=is_exact
            ).collect()
        }
        for is_exact in (False, True)
    )
    assert exact == pytest.approx(
        {key: score for key, score in best_scores.items() if score >= 0.7}
    )
    assert (
        all(score <= exact[key] + 1e-9 for key, score in approximate.items())
        and approximate != exact
    )


def test_candidate_pairs_scale_linearly_with_near_duplicates(monkeypatch):
    original_compare = search._compare
    n_pairs = Counter()

    def spy_compare(pairs, *args):
        n_pairs[n_copies] += pairs.count()
        return original_compare(pairs, *args)

    monkeypatch.setattr(search, "_compare", spy_compare)
    for n_copies in (1000, 4000):
        rng, template, other_words = (
            random.Random(6),
            SYNTHETIC_WORDS[:120],
            SYNTHETIC_WORDS[120:],
        )
        words = [
            rng.sample(template, 116) + rng.sample(other_words, 2)
            for _ in range(n_copies)
        ]
        words += [rng.sample(other_words, 30) for _ in range(n_copies)]
        texts = dict(enumerate(map(" ".join, words)))
        known_ids, query_ids = range(n_copies // 2), range(n_copies // 2, len(texts))
        rows = [(key, text, key in known_ids) for key, text in texts.items()]
        matches = find_nearest_known(
            make_df(rows, "key int, text string, known boolean"), "key"
        ).collect()
        vectors = compute_dense_tfidf(texts)
        query_vectors, known_vectors = (
            np.array([vectors[key] for key in ids]) for ids in (query_ids, known_ids)
        )
        best_scores = dict(
            zip(query_ids, (query_vectors @ known_vectors.T).max(axis=1))
        )
        assert (
            len(matches)
            >= 0.95 * sum(score >= 0.7 for score in best_scores.values())
            > 0
        )
        assert (
            np.mean([score >= best_scores[key] - 0.05 for key, _, score in matches])
            >= 0.95
        )
    assert n_pairs[4000] <= 5 * n_pairs[1000]


def test_clustering_converges_and_reports_exact_sizes_and_distances(spark, data_dir):
    stop_words = {row["word"] for row in read_table_rows(data_dir, "stop_words")}
    vectors = compute_dense_tfidf(get_column_by_record(data_dir, "text"), stop_words)
    result = forms.document_clusters(spark, data_dir)
    assignments = {row["record_id"]: row["cluster"] for row in collect_dicts(result)}
    points = np.array(list(vectors.values()))
    clusters = np.array([assignments[k] for k in vectors])
    sizes = Counter(clusters.tolist())
    distances = {
        c: ((points - points[clusters == c].mean(0)) ** 2).sum(1) for c in sizes
    }
    assigned_distances = np.array(
        [distances[cluster][i] for i, cluster in enumerate(clusters)]
    )
    expected = zip(
        vectors,
        clusters.tolist(),
        map(sizes.get, clusters),
        assigned_distances.tolist(),
    )
    assert_rows_equal(result, expected)
    assert set(sizes) <= set(range(10))
    assert (
        np.mean(assigned_distances <= np.min(list(distances.values()), axis=0) + 1e-9)
        >= 0.95
    )
    assert assigned_distances.sum() <= 0.96 * ((points - points.mean(0)) ** 2).sum()
    point_clusters = {
        (point.tobytes(), cluster) for point, cluster in zip(points, clusters)
    }
    assert len(point_clusters) == len(dict(point_clusters))


def test_topic_model_recovers_disjoint_topics():
    rng = random.Random(4)
    topic_words = [SYNTHETIC_WORDS[:20], SYNTHETIC_WORDS[20:40]]
    texts = [(n, " ".join(rng.choices(topic_words[n % 2], k=40))) for n in range(60)]
    corpus = Corpus(
        make_df([*texts, (98, None), (99, "1")], "id int, text string"), "id"
    )
    rows = collect_dicts(model_topics(corpus, k=2, iterations=10))
    dominant_topics = [row for row in rows if row["share"] > 0.9]
    assert len(rows) == 120 and sum(row["share"] for row in rows) == pytest.approx(60)
    assert len(dominant_topics) == 60
    assert all(
        set(row["leading_terms"]) <= set(topic_words[row["id"] % 2])
        for row in dominant_topics
    )


@pytest.mark.parametrize("group", [cluster_documents, model_topics])
def test_corpus_without_terms_yields_no_clusters_or_topics(group):
    assert group(
        Corpus(make_df([(1, None), (2, "a 1")], "id int, text string"), "id")
    ).isEmpty()


def test_tagger_finds_mentions_in_held_out_records(spark, large_dir, tmp_path):
    records = read_table(spark, large_dir, "scrape_records")
    is_held_out = assign_fold_by_url("pdf_url") == 0
    EntityTagger.fit(records.filter(~is_held_out), "record_id").save(
        str(tmp_path / "tagger")
    )
    tagger = EntityTagger.load(str(tmp_path / "tagger"))
    mentions = collect_dicts(tagger.tag(records.filter(is_held_out), "record_id"))
    texts = get_column_by_record(large_dir, "text")
    assert all(
        texts[m["record_id"]][m["char_begin"] : m["char_end"]] == m["text"]
        for m in mentions
    )

    fields = ("record_id", "char_begin", "char_end", "ner")
    stored_mentions = records.filter(is_held_out).select("record_id", F.inline("nlp"))
    expected = set(stored_mentions.select(*fields).collect())
    last_end = {key: end for key, _, end, _ in sorted(expected)}
    predicted = {tuple(mention[name] for name in fields) for mention in mentions}
    comparable = {
        mention for mention in predicted if mention[1] < last_end.get(mention[0], 0)
    }
    assert len(expected & comparable) >= 0.9 * max(len(expected), len(comparable))
    assert len(predicted) > 2 * len(comparable)
    assert {m[3] for m in predicted} == {
        "PERSON",
        "ORGANIZATION",
        "CITY",
        "LOCATION",
        "DATE",
        "MONEY",
    }

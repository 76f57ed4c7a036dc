"""Test the LDA topic model against a reference that processes one document at a time."""

import math
import random

import numpy as np
import pytest

from foliomill.models.lda import TopicModel
from foliomill.models.topics import model_topics
from foliomill.operators.corpus import Corpus
from tests.support.frames import collect_dicts, make_df


@np.vectorize
def digamma(x):
    return (math.lgamma(x * 1.00001) - math.lgamma(x * 0.99999)) / (x * 0.00002)


def trigamma(x):
    return (digamma(x * 1.001) - digamma(x * 0.999)) / (x * 0.002)


def reference_e_step(bag, topics, prior):
    """Return a document's Dirichlet parameters (gamma) and per-word topic probabilities (phi)."""
    e_log_beta = digamma(topics[bag]) - digamma(topics.sum(0))
    gamma = np.ones(len(prior))
    delta = 1
    while True:
        phi = np.exp(e_log_beta + digamma(gamma))
        phi /= phi.sum(1, keepdims=True)
        if delta <= 1e-3:
            return gamma, phi
        delta = np.abs(prior + phi.sum(0) - gamma).mean()
        gamma = prior + phi.sum(0)


def reference_em_step(bags, topics, prior, step_size):
    counts = np.zeros_like(topics)
    gradient = digamma(prior.sum()) - digamma(prior)
    for bag in bags:
        gamma, phi = reference_e_step(bag, topics, prior)
        np.add.at(counts, bag, phi)
        gradient += (digamma(gamma) - digamma(gamma.sum())) / len(bags)
    newton_step = np.linalg.solve(
        trigamma(prior.sum()) - np.diag(trigamma(prior)), gradient
    )
    return (1 - step_size) * topics + step_size * (
        counts + 1 / len(prior)
    ), prior - step_size * newton_step


def test_fit_with_blocks_and_weighted_duplicates_matches_reference():
    rng = random.Random(4)
    features = np.arange(30) * 7
    lengths = [1, 1, 2, 5000, *(rng.randint(5, 60) for _ in range(80))]
    topic_terms = [range(12), range(9, 21), range(18, 30)]
    bags = [
        sorted(rng.choices(topic_terms[n % 3], k=size))
        for n, size in enumerate(lengths)
    ]
    bags += [bags[7]] * 9
    df = make_df(
        enumerate(features[bag].tolist() for bag in bags), "id int, bag array<int>"
    )
    initial_model, model = (
        TopicModel.fit(df, features, 3, iterations, seed=1) for iterations in (0, 3)
    )
    topics = initial_model.topics
    prior = initial_model.prior
    for iteration in (1, 2, 3):
        topics, prior = reference_em_step(bags, topics, prior, (1 + iteration) ** -0.51)
    assert model.topics == pytest.approx(topics, rel=1e-3)
    assert model.prior == pytest.approx(prior, rel=1e-3)
    for row in collect_dicts(
        df.coalesce(1).select("id", model.shares("bag").alias("shares"))
    ):
        gamma, _ = reference_e_step(bags[row["id"]], topics, prior)
        assert row["shares"] == pytest.approx(gamma / gamma.sum(), abs=1e-3)


def test_topic_distributions_are_independent_of_partitioning():
    rng = random.Random(4)
    words = [first + second for first in "abcde" for second in "abcde"]
    texts = (" ".join(rng.choices(words[n % 3 * 7 :][:11], k=20)) for n in range(40))
    df = make_df(enumerate(texts), "id int, text string")

    def compute_topic_shares(documents_df):
        shares_df = model_topics(Corpus(documents_df, "id"), k=3, iterations=3)
        return {
            (row["id"], row["topic"]): row["share"] for row in collect_dicts(shares_df)
        }

    assert compute_topic_shares(df.repartition(5)) == pytest.approx(
        compute_topic_shares(df.coalesce(1)), abs=1e-3
    )

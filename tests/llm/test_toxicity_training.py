"""Test toxicity model weights, calibration and scores against a pure Python reference."""

import math
import random
from collections import Counter

import pytest

from foliomill.llm.toxicity import train_toxicity
from tests.llm.corpora import DOCS_SCHEMA
from tests.support.frames import collect_dicts, make_df

# Synthetic insults. The last two share a stem.
INSULTS = ["grub", "snarfle", "snarfing"]


def example(seed: int) -> tuple[list[str], int]:
    rng = random.Random(seed)
    label = int(seed % 4 == 0)
    tokens = [f"w{rng.randrange(500)}" for _ in range(rng.randrange(15, 30))]
    for _ in range(rng.randrange(5) if label else int(seed % 50 == 1)):
        tokens.insert(rng.randrange(len(tokens)), rng.choice(INSULTS))
    return tokens, label


def compute_segment_scores(values: list[float]) -> list[float]:
    """Find the maximum-scoring segment, then recurse on both sides. Return scores above 1."""
    spans = [(a, b) for a in range(len(values)) for b in range(a + 1, len(values) + 1)]
    score, a, b = max(((sum(values[a:b]), a, b) for a, b in spans), default=(0, 0, 0))
    return (
        [
            *compute_segment_scores(values[:a]),
            score,
            *compute_segment_scores(values[b:]),
        ]
        if score > 1
        else []
    )


class ReferenceModel:
    def __init__(self, examples: list[tuple[list[str], int]]):
        self.counts = Counter(), Counter()
        for tokens, label in examples:
            self.counts[label].update(
                [*{*tokens}, *(f"{t[:5]}*" for t in {*tokens} if len(t) > 4)]
            )
        self.totals = [counts.total() for counts in self.counts]
        self.priors = [4 * total / sum(self.totals) for total in self.totals]
        clean_counts = self.counts[0]
        vocab = self.counts[0] | self.counts[1]
        tilt = sum(
            (clean_counts[t] + self.priors[0]) * math.expm1(self.weight(t))
            for t in vocab
        )
        self.cost = max(0.01, math.log1p(tilt / self.totals[0]))
        tail_scores = [
            s
            for tokens, label in examples
            if not label
            for s in self.segments(tokens, 0)
        ]
        n_tokens = sum(len(tokens) for tokens, label in examples if not label)
        self.rate = (len(tail_scores) + 1) / (n_tokens + 1)
        self.decay = (len(tail_scores) + 1) / (
            sum(score - 1 for score in tail_scores) + 1
        )

    def weight(self, token: str, held_out_label: int | None = None) -> float:
        clean, toxic = (
            max(self.counts[label][token] - (label == held_out_label), 0)
            + self.priors[label]
            for label in (0, 1)
        )
        log_odds = math.log(toxic / self.totals[1] / (clean / self.totals[0]))
        return log_odds if log_odds - 2 * math.sqrt(1 / toxic + 1 / clean) > 1 else 0.0

    def segments(
        self, tokens: list[str], held_out_label: int | None = None
    ) -> list[float]:
        weights = (
            max(
                self.weight(t, held_out_label), self.weight(f"{t[:5]}*", held_out_label)
            )
            for t in tokens
        )
        return compute_segment_scores([weight - self.cost for weight in weights])

    def evidence(self, tokens: list[str], held_out_label: int | None = None) -> float:
        scores = self.segments(tokens, held_out_label)
        e_values = [
            len(tokens) * self.rate * math.exp(-self.decay * (s - 1)) for s in scores
        ]
        return math.log1p(
            sum(-math.log(e) for e in e_values if 1 - math.exp(-e) <= 0.05)
        )


def test_training_and_scoring_match_reference_model():
    examples = [example(n) for n in range(400)]
    docs = make_df(
        [(n, " ".join(tokens)) for n, (tokens, _) in enumerate(examples)], DOCS_SCHEMA
    )
    labels = make_df(
        [(n, label) for n, (_, label) in enumerate(examples)], "doc_id long, toxic int"
    )
    model = train_toxicity(docs, labels)
    reference = ReferenceModel(examples)

    expected_weights = {
        token: reference.weight(token)
        for token in reference.counts[1]
        if reference.weight(token)
    }
    assert set(expected_weights) >= {
        *INSULTS,
        "snarf*",
    } and model.weights == pytest.approx(expected_weights)
    fitted_params = model.token_cost, model.rate, model.decay
    assert fitted_params == pytest.approx(
        (reference.cost, reference.rate, reference.decay)
    )

    def predict_proba(evidence: float) -> float:
        return 1 / (1 + math.exp(-model.slope * evidence - model.intercept))

    # At the optimum, the log-likelihood gradient equals the gradient of the L2 penalty.
    samples = [
        (round(reference.evidence(tokens, label), 2), label)
        for tokens, label in examples
    ]
    gradient = [
        sum(x**power * (y - predict_proba(x)) for x, y in samples) for power in (1, 0)
    ]
    assert model.slope > 0 and gradient == pytest.approx(
        [model.slope / 10, model.intercept / 10]
    )

    scores = {row["doc_id"]: row["score"] for row in collect_dicts(model.score(docs))}
    expected = {
        n: predict_proba(reference.evidence(tokens))
        for n, (tokens, _) in enumerate(examples)
    }
    assert scores == pytest.approx(expected, abs=1e-6)

"""Detect toxic passages and use them to score documents.

1. Weight each token by its log-odds of appearing in a toxic document, under a Dirichlet prior
   (Monroe, Colaresi and Quinn, "Fightin' words", 2008). Neutral tokens score slightly below zero.
2. Find all maximal scoring segments of a text in one pass (Ruzzo and Tompa, 1999), so a short
   toxic passage is not diluted by a long clean text around it.
3. Segment scores in clean text follow an extreme value distribution (Karlin and Altschul, 1993).
   Fit it to the clean examples to get each segment's significance given the text length. Sum over
   the significant segments and convert the result to a probability with logistic regression.
"""

import math
import re
from collections import Counter
from collections.abc import Iterable, Mapping
from dataclasses import dataclass, replace

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from foliomill.functions.columns import unique_column_name
from foliomill.llm.batches import map_slices, map_values
from foliomill.llm.shingles import mix64, hash_shingles
from foliomill.llm.tables import deduplicate_by_key, select_unique_texts
from foliomill.workspace import materialize, scratch_scope

# Prior pseudo-count per token, in documents, split between the classes in proportion to their size.
PRIOR_STRENGTH = 4.0
# Keep a token only if its log-odds exceed MIN_LOG_ODDS by this many standard errors. Otherwise,
# common words in a language with slightly more toxic examples would inflate scores of long texts.
STANDARD_ERRORS = 2.0
MIN_LOG_ODDS = 1.0
MIN_TOKEN_COST = 0.01
# The extreme value distribution is fitted to segments that score above this threshold.
TAIL_START = 1.0
SIGNIFICANCE_LEVEL = 0.05
STEM_CHARS = 5

_TOKEN_PATTERN = re.compile(r"\w+")
_NUM_MINHASHES = 3
_PREDICTION_TYPE = (
    "struct<score: double,"
    " passages: array<struct<begin: long, end: long, log_odds: double, p_value: double>>>"
)


@dataclass(frozen=True)
class ToxicityModel:
    """Toxicity classifier fitted by :func:`train_toxicity`.

    A token's score is the larger of its own and its stem's ``weights``, minus ``token_cost``.
    A clean text of ``n`` tokens is expected to have ``n * rate * exp(-decay * (s - TAIL_START))``
    segments that score at least ``s``.
    """

    weights: Mapping[str, float]
    token_cost: float
    rate: float = 1.0
    decay: float = 1.0
    slope: float = 0.0
    intercept: float = 0.0

    def score(self, docs_df: DataFrame) -> DataFrame:
        """Add ``score``, the probability that ``text`` is toxic, and its significant ``passages``.

        Each passage has ``begin`` and ``end`` code point offsets, ``log_odds`` and a ``p_value``.
        Only ``text`` is read, without truncation, and every row is scored regardless of its ID.
        Null or empty texts get no passages and the minimum score. Existing ``score`` and
        ``passages`` columns are overwritten.
        """
        prediction_col = unique_column_name(docs_df, "verdict")
        predictions_df = docs_df.withColumn(
            prediction_col, map_values(self.judge, _PREDICTION_TYPE, "text")
        )
        output_cols = {
            name: F.col(prediction_col)[name] for name in ("score", "passages")
        }
        return predictions_df.withColumns(output_cols).drop(prediction_col)

    def judge(self, text: str | None) -> tuple[float, list[tuple]]:
        n_tokens, segments = self.scan(text or "")
        significant = [s for s in segments if self.evidence(n_tokens, [s[2]])]
        spans = (
            [token.span() for token in _TOKEN_PATTERN.finditer(text)]
            if significant
            else []
        )
        passages = [
            (
                spans[first][0],
                spans[last][1],
                score,
                _p_value(self._surprise(n_tokens, score)),
            )
            for first, last, score in significant
        ]
        evidence = self.evidence(n_tokens, [score for *_, score in significant])
        return float(_sigmoid(self.slope * evidence + self.intercept)), passages

    def scan(self, text: str) -> tuple[int, list[tuple[int, int, float]]]:
        """Return the token count and the maximal segments that score above ``TAIL_START``."""
        tokens = _tokenize(text)
        get_weight = self.weights.get
        weights = {
            token: max(get_weight(token, 0), get_weight(stem, 0))
            for token in set(tokens)
            if get_weight(stem := token[:STEM_CHARS] + "*") or get_weight(token)
        }
        hits = (
            [(i, weights[t]) for i, t in enumerate(tokens) if t in weights]
            if weights
            else []
        )
        segments = find_maximal_segments(hits, self.token_cost)
        return len(tokens), [segment for segment in segments if segment[2] > TAIL_START]

    def evidence(self, n_tokens: int, scores: Iterable[float]) -> float:
        """Return the log-scaled sum statistic of the significant segment scores."""
        normalized_scores = (self._surprise(n_tokens, score) for score in scores)
        return math.log1p(
            sum(s for s in normalized_scores if _p_value(s) <= SIGNIFICANCE_LEVEL)
        )

    def _surprise(self, n_tokens: int, score: float) -> float:
        """Normalize a segment score to the standard Gumbel distribution."""
        return self.decay * (score - TAIL_START) - math.log(n_tokens * self.rate)


def find_maximal_segments(
    hits: Iterable[tuple[int, float]], cost: float
) -> list[tuple[int, int, float]]:
    """Return the first position, last position and score of each maximal scoring segment.

    Every position is penalized by ``cost``, and positions in ``hits`` also add their weight.
    ``hits`` must be sorted by position. Runs in linear time.
    """
    # Each entry holds the first and last positions, the cumulative scores before and after the
    # segment, and the index of the nearest earlier entry that starts at a lower cumulative score.
    stack: list[tuple[int, int, float, float, int]] = []
    total_weight = 0.0
    for position, weight in hits:
        first, start_score = position, total_weight - cost * position
        total_weight += weight
        end_score = total_weight - cost * (position + 1)
        if end_score <= start_score:
            continue
        lower_idx = len(stack) - 1
        while True:
            while lower_idx >= 0 and stack[lower_idx][2] >= start_score:
                lower_idx = stack[lower_idx][4]
            if lower_idx < 0 or stack[lower_idx][3] >= end_score:
                break
            first, _, start_score, _, next_lower_idx = stack[lower_idx]
            del stack[lower_idx:]
            lower_idx = next_lower_idx
        stack.append((first, position, start_score, end_score, lower_idx))
    return [
        (first, last, end_score - start_score)
        for first, last, start_score, end_score, _ in stack
    ]


def train_toxicity(
    docs_df: DataFrame, labels_df: DataFrame, max_examples: int = 200_000
) -> ToxicityModel:
    """Train a model on the documents whose ``toxic`` label in ``labels_df`` is 0 or 1.

    At most ``max_examples`` labels are sampled by a hash of the document ID, and the model keeps
    every discriminative token in those texts. Duplicate and near-duplicate texts count once. Other
    label values and labels with no matching document are ignored, and conflicting labels resolve
    to 1. If either class has no examples, the model predicts everything as non-toxic. Document IDs
    are handled as described in the package docstring.
    """
    targets_df = labels_df.select(
        F.col("doc_id").cast("long"), F.col("toxic").cast("int")
    )
    targets_df = deduplicate_by_key(
        targets_df.filter(F.col("toxic").isin(0, 1)), prefer="toxic"
    )
    sampled_df = targets_df.orderBy(F.xxhash64("doc_id")).limit(max_examples)
    with scratch_scope(docs_df.sparkSession):
        examples_df = materialize(
            select_unique_texts(docs_df).join(F.broadcast(sampled_df), "doc_id")
        )
        deduplicated_ids_df = F.broadcast(
            materialize(_deduplicate_examples(examples_df))
        )
        examples_df = examples_df.join(
            deduplicated_ids_df, "doc_id", "left_semi"
        ).select("text", "toxic")
        partial_counts_df = map_slices(
            examples_df,
            _count_document_frequencies,
            "token string, n_toxic long, n_clean long",
        )
        agg_exprs = [F.sum(name).alias(name) for name in ("n_toxic", "n_clean")]
        counts_df = materialize(partial_counts_df.groupBy("token").agg(*agg_exprs))
        n_toxic, n_clean = counts_df.agg(*agg_exprs).first()
        if not n_toxic or not n_clean:
            return ToxicityModel({}, MIN_TOKEN_COST, intercept=-math.inf)
        model, *leave_one_out_models = _fit_token_weights(counts_df, n_toxic, n_clean)
        return _calibrate(model, leave_one_out_models, examples_df)


def _tokenize(text: str) -> list[str]:
    # Replace the dotted capital I first: it is the only letter whose lowercase form splits a token.
    return _TOKEN_PATTERN.findall(text.replace("İ", "i").lower())


def _deduplicate_examples(examples_df: DataFrame) -> DataFrame:
    """Return the IDs of examples that share no MinHash value with an earlier one in their class."""

    def compute_minhashes(text: str) -> list[int]:
        shingles = hash_shingles(text, 5)
        salted_hashes = (
            mix64(shingles + salt).view(np.int64) for salt in range(_NUM_MINHASHES)
        )
        return [int(values.min(initial=2**63 - 1)) for values in salted_hashes]

    return (
        examples_df.withColumn(
            "families", map_values(compute_minhashes, "array<long>", "text")
        )
        .select("doc_id", "toxic", F.posexplode("families").alias("salt", "family"))
        .groupBy("toxic", "salt", "family")
        .agg(F.min("doc_id").alias("doc_id"))
        .groupBy("doc_id")
        .count()
        .filter(F.col("count") == _NUM_MINHASHES)
    )


def _count_document_frequencies(texts: list, labels: list) -> tuple:
    """Count each token's toxic and clean document frequencies, and sum them for each stem."""
    clean_counts, toxic_counts = Counter(), Counter()
    for text, label in zip(texts, labels):
        tokens = set(_tokenize(text))
        stems = [
            token[:STEM_CHARS] + "*" for token in tokens if len(token) >= STEM_CHARS
        ]
        (toxic_counts if label else clean_counts).update([*tokens, *stems])
    vocab = list(clean_counts.keys() | toxic_counts.keys())
    return (
        vocab,
        [toxic_counts.get(token, 0) for token in vocab],
        [clean_counts.get(token, 0) for token in vocab],
    )


def _fit_token_weights(
    counts_df: DataFrame, n_toxic: int, n_clean: int
) -> list[ToxicityModel]:
    """Return the full model, then its leave-one-out variants for a clean and a toxic example."""
    toxic_prior = PRIOR_STRENGTH * n_toxic / (n_toxic + n_clean)
    clean_prior = PRIOR_STRENGTH - toxic_prior

    def compute_weight(held_out_clean: int, held_out_toxic: int) -> Column:
        toxic_count = (
            F.greatest(F.col("n_toxic") - held_out_toxic, F.lit(0)) + toxic_prior
        )
        clean_count = (
            F.greatest(F.col("n_clean") - held_out_clean, F.lit(0)) + clean_prior
        )
        log_odds = F.log(toxic_count / n_toxic) - F.log(clean_count / n_clean)
        lower_bound = log_odds - STANDARD_ERRORS * F.sqrt(
            1 / toxic_count + 1 / clean_count
        )
        return F.when(lower_bound > MIN_LOG_ODDS, log_odds).otherwise(0.0)

    selected_tokens = (
        counts_df.filter(compute_weight(1, 0) > 0)
        .orderBy(compute_weight(0, 0).desc(), "token")
        .select(
            "token",
            "n_clean",
            F.array(compute_weight(0, 0), compute_weight(1, 0), compute_weight(0, 1)),
        )
        .collect()
    )
    # This cost makes the scores log-odds relative to clean text, where they have negative drift.
    excess_mass = sum(
        (n + clean_prior) / n_clean * math.expm1(w[0]) for _, n, w in selected_tokens
    )
    cost = max(MIN_TOKEN_COST, math.log1p(excess_mass))
    return [
        ToxicityModel({t: w[i] for t, _, w in selected_tokens if w[i] > 0}, cost)
        for i in range(3)
    ]


def _calibrate(
    model: ToxicityModel,
    leave_one_out_models: list[ToxicityModel],
    examples_df: DataFrame,
) -> ToxicityModel:
    """Fit the tail distribution and the logistic calibration on leave-one-out segment scores."""

    def scan_examples(texts: list, labels: list) -> tuple:
        token_counts, segment_lists = zip(
            *(
                leave_one_out_models[label].scan(text)
                for text, label in zip(texts, labels)
            )
        )
        return (
            labels,
            token_counts,
            [[score for *_, score in segments] for segments in segment_lists],
        )

    schema = "toxic int, n_tokens long, scores array<double>"
    scores_df = materialize(map_slices(examples_df, scan_examples, schema))
    excess = F.aggregate(
        "scores", F.lit(0.0), lambda acc, score: acc + score - TAIL_START
    )
    agg_exprs = (
        F.sum("n_tokens"),
        F.sum(F.size("scores")),
        F.sum(excess.cast("decimal(24, 6)")),
    )
    # Add-one smoothing keeps the estimates finite when the clean examples have no segments.
    n_tokens, n_segments, total_excess = (
        float(value or 0) + 1
        for value in scores_df.filter("toxic = 0").agg(*agg_exprs).first()
    )
    model = replace(model, rate=n_segments / n_tokens, decay=n_segments / total_excess)

    evidence = map_values(
        replace(model, weights={}).evidence, "double", "n_tokens", "scores"
    )
    evidence_df = scores_df.select(F.round(evidence, 2).alias("evidence"), "toxic")
    histogram = sorted(evidence_df.groupBy("evidence", "toxic").count().collect())
    slope, intercept = _fit_logistic(*np.array(histogram, float).T)
    return replace(model, slope=slope, intercept=intercept)


def _fit_logistic(
    x: np.ndarray, y: np.ndarray, counts: np.ndarray
) -> tuple[float, float]:
    """Fit a weighted logistic regression with Newton's method and return (slope, intercept).

    A small ridge penalty keeps the fit finite when the classes are perfectly separable.
    """
    design = np.column_stack([x, np.ones_like(x)])
    ridge = 0.1 * np.eye(2)
    coef = np.zeros(2)
    for _ in range(50):
        p = _sigmoid(design @ coef)
        hessian = design.T @ (design * (counts * p * (1 - p))[:, None]) + ridge
        coef += np.linalg.solve(hessian, design.T @ (counts * (y - p)) - ridge @ coef)
    return float(coef[0]), float(coef[1])


def _sigmoid(x):
    return (1 + np.tanh(x / 2)) / 2


def _p_value(normalized_score: float) -> float:
    return -math.expm1(-math.exp(-normalized_score))

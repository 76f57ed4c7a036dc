"""Test spelling groups against a brute-force search of all edits, using synthetic words."""

import random

import pytest

from foliomill.llm import variable_grams
from foliomill.llm.spelling import count_words, group_spellings, extract_words
from foliomill.llm.variable_grams import (
    GramDictionary,
    GramSettings,
    find_one_edit_pairs,
)
from tests.llm.corpora import DOCS_SCHEMA, make_dirty_corpus_df, generate_text
from tests.llm.plain_versions import find_spelling_neighbors, compute_spelling_groups
from tests.support.frames import assert_rows_equal, make_df


def generate_similar_words(n_words: int) -> list[str]:
    rng = random.Random(n_words)
    alphabet = "abcé😀\0"
    weights = [9, 6, 3, 1, 1, 1]
    samples = (
        rng.choices(alphabet, weights, k=rng.randrange(12)) for _ in range(n_words)
    )
    return sorted(set(map("".join, samples)))


def test_grams_are_longer_for_frequent_substrings():
    words = make_df(
        zip(["nation", "motion", "potion", "lotion", "quiz"]), "word string"
    )
    dictionary = GramDictionary.build(words, GramSettings(max_length=4, rare_up_to=2))
    grams = [gram for _, gram in dictionary.decompose("quotion")]
    assert grams == ["###q", "qu", "uo", "otio", "tion", "ion#", "on##", "n###"]


@pytest.mark.parametrize(
    "settings",
    [
        GramSettings(),
        GramSettings(1, 8, 3),
        GramSettings(2, 3, 10**6),
        GramSettings(3, 6, 5, 40),
    ],
)
def test_finds_each_one_edit_pair_once_with_any_dictionary(settings):
    words = generate_similar_words(4000)
    pairs = find_one_edit_pairs(make_df(zip([*words, None]), "word string"), settings)
    actual = sorted(
        sorted(pair) for pair in pairs.select("one.word", "other.word").collect()
    )
    assert actual == sorted(
        [a, b]
        for a, neighbors in find_spelling_neighbors(words).items()
        for b in neighbors
        if a < b
    )


def test_spelling_groups_match_reference():
    rng = random.Random(0)
    counts = {word: 2 ** rng.randrange(7) for word in generate_similar_words(1500)}
    rows = [
        *counts.items(),
        (None, 5),
        ("uncounted", None),
        ("never", 0),
        ("aa", 3),
        ("aa", 3),
    ]
    counts["aa"] += 6
    counts_df = make_df(
        [(*row, "x", "y") for row in rows],
        "word string, n long, root string, id string",
    )
    assert_rows_equal(group_spellings(counts_df), compute_spelling_groups(counts))


def test_extracts_words_from_full_text_and_resolves_variants_to_root():
    long_word = generate_text(0, 50_000).replace(" ", "")
    texts = {
        1: "Colour colour-COLOUR,colour " * 3 + "color color2color\tCOLOR'color color",
        2: "colon colon colon Étage étage Étage ÉTAGE once twice twice four four four",
        3: None,
        4: "",
        5: f"{long_word} " * 6 + f"{long_word[:200_000]}{long_word[200_001:]} " * 3,
    }
    expected = [
        ("colour", None, "colour", 12, 1, None),
        ("color", "colour", "colour", 6, 2, 12),
        ("colon", "color", "colour", 3, 1, 6),
        ("Étage", None, "Étage", 3, 0, None),
        (long_word, None, long_word, 6, 1, None),
        (long_word[:200_000] + long_word[200_001:], long_word, long_word, 3, 1, 6),
    ]
    assert_rows_equal(
        group_spellings(
            count_words(extract_words(make_dirty_corpus_df(texts, "word", "run")))
        ),
        expected,
    )


def test_empty_input_returns_no_groups():
    assert_rows_equal(
        group_spellings(count_words(extract_words(make_df([], DOCS_SCHEMA)))), []
    )


def test_gram_shared_by_all_words_does_not_generate_candidates():
    rng = random.Random(1)
    words = {
        f"inter{''.join(rng.choices('bcdfghklmp', k=7))}ation" for _ in range(5000)
    }
    words_df = make_df(enumerate(words), "id long, word string")
    assert variable_grams._generate_candidates(words_df, GramSettings()).count() < len(
        words
    )

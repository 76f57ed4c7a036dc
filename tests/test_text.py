"""Test tokenization, stemming and lemmatization against reference code and known outputs."""

import random
from collections import defaultdict
from functools import cache, partial
from itertools import product

import pytest

from foliomill.functions import stemming
from foliomill.functions.stemming import porter_stem, snowball_stem
from foliomill.functions.text import tokens, words
from foliomill.operators import normalizing
from foliomill.operators.corpus import Corpus
from foliomill.operators.normalizing import (
    Normalizer,
    english_stop_words,
    strip_accents,
)
from foliomill.operators.raw_text import concatenate, with_substring_counts
from foliomill.operators.vectors import (
    to_dense_counts,
    hashed_vectors,
    legacy_vectors,
    tfidf_vectors,
    vectorize,
)
from foliomill.plans import features, text
from tests.support import plain_text
from tests.support.frames import (
    apply,
    assert_rows_equal,
    collect_dicts,
    make_df,
    run_duckdb_query,
    read_table_rows,
)

PORTER_PAIRS = """
    caresses:caress ponies:poni ties:ti caress:caress cats:cat feed:feed agreed:agre
    plastered:plaster bled:bled motoring:motor sing:sing conflated:conflat troubled:troubl
    sized:size hopping:hop tanned:tan falling:fall hissing:hiss fizzed:fizz failing:fail
    filing:file happy:happi sky:sky relational:relat conditional:condit rational:ration
    valenci:valenc hesitanci:hesit digitizer:digit conformabli:conform radicalli:radic
    differentli:differ vileli:vile analogousli:analog vietnamization:vietnam predication:predic
    operator:oper feudalism:feudal decisiveness:decis hopefulness:hope callousness:callous
    formaliti:formal sensitiviti:sensit sensibiliti:sensibl triplicate:triplic formative:form
    formalize:formal electriciti:electr electrical:electr goodness:good revival:reviv
    allowance:allow inference:infer airliner:airlin gyroscopic:gyroscop adjustable:adjust
    defensible:defens irritant:irrit replacement:replac adjustment:adjust dependent:depend
    adoption:adopt homologou:homolog communism:commun activate:activ angulariti:angular
    homologous:homolog effective:effect bowdlerize:bowdler probate:probat rate:rate cease:ceas
    controll:control roll:roll generalizations:gener oscillators:oscil was:wa is:is
    apology:apologi possibly:possibli
"""
SNOWBALL_PAIRS = """
    running:run generously:generous skies:sky dying:die news:news consign:consign
    consigned:consign consignment:consign consistency:consist consistently:consist
    consolation:consol consolatory:consolatori consolingly:consol conspicuously:conspicu
    conspiracy:conspiraci conspirators:conspir constables:constabl knackeries:knackeri
    kneeling:kneel knightly:knight knitting:knit knives:knive ties:tie cries:cri gas:gas gaps:gap
    kiwis:kiwi cry:cri by:by say:say innings:inning proceeds:proceed communism:communism
    arsenal:arsenal apology:apolog luxuriating:luxuri hoped:hope owed:owe hopelessly:hopeless
    beautifully:beauti was:was
"""


def generate_random_texts() -> list[str]:
    fragments = [
        *"aNé𝑥İΣ1.,:-'_ (”!\u00a0\u0301\u0085\f\n",
        "n't",
        "'S",
        "'ll",
        "...",
        "--",
        "word",
    ]
    rng = random.Random(7)
    return ["".join(rng.choices(fragments, k=rng.randrange(12))) for _ in range(20_000)]


def generate_synthetic_words() -> list[str]:
    stems = "b a y ay by yy hop ow ox tr agr sens contr fall gener commun arsen ars café 𝑥o𝑦"
    suffix_rules = (
        stemming.SNOWBALL_STEP_2 | stemming.SNOWBALL_STEP_3 | stemming.PORTER_STEP_4
    )
    suffixes = ["", "at", "bl", "iz", "e", "l", "ll", "p", "y", *suffix_rules]
    endings = "s es sses ies ied us ed eed ing ly edly eedly ingly y e ful ness ative"
    combinations = product(stems.split(), ("", "ol"), suffixes, ["", *endings.split()])
    return sorted(set(map("".join, combinations)))


def test_tokenizes_sentence():
    sentence = "The tax-form, W2, isn't DUE... Pay $1,000.50 at 10:30--or (else)."
    expected = (
        "The tax-form , W2 , is n't DUE ... Pay $ 1,000.50 at 10:30 -- or ( else ) ."
    )
    assert apply(tokens, [sentence, " \f", None]) == [expected.split(), [], None]
    assert apply(words, [sentence + " Café ñu"]) == [
        "the is due pay at or else café ñu".split()
    ]


@pytest.mark.parametrize(
    "function, plain", [(tokens, plain_text.tokens), (words, plain_text.words)]
)
def test_tokenization_matches_reference_on_random_texts(function, plain):
    texts = generate_random_texts()
    assert [
        (t, actual)
        for t, actual in zip(texts, apply(function, texts))
        if actual != plain(t)
    ] == []


@pytest.mark.parametrize(
    "stem, pairs", [(porter_stem, PORTER_PAIRS), (snowball_stem, SNOWBALL_PAIRS)]
)
def test_stemmer_matches_published_examples(stem, pairs):
    expected = dict(pair.split(":") for pair in pairs.split())
    assert dict(zip(expected, apply(stem, expected))) == expected


@pytest.mark.parametrize(
    "stem, plain",
    [(porter_stem, plain_text.porter), (snowball_stem, plain_text.snowball)],
)
def test_stemmer_matches_reference_on_suffix_combinations(stem, plain):
    inputs = [*generate_synthetic_words(), "ab" * 5000 + "ational"]
    assert [
        (w, actual)
        for w, actual in zip(inputs, apply(stem, inputs))
        if actual != plain(w)
    ] == []


@cache
def plain_steps(data_dir: str) -> dict:
    lexicon = {row["lemma"] for row in read_table_rows(data_dir, "noun_lexicon")}
    stop_words = {row["word"] for row in read_table_rows(data_dir, "stop_words")}
    exceptions = defaultdict(list)
    for row in read_table_rows(data_dir, "lemma_exceptions"):
        exceptions[row["form"]].append(row["lemma"])
    return {
        "none": lambda word: word,
        "porter": plain_text.porter,
        "snowball": plain_text.snowball,
        "lemma": partial(plain_text.lemma, lexicon=lexicon, exceptions=exceptions),
        "custom": lambda word: strip_accents(word)[:6],
        "stop": lambda word: None if word in stop_words else word,
    }


@cache
def plain_tokens(data_dir: str, *steps: str) -> dict[int, list[str] | None]:
    if not steps:
        records = read_table_rows(data_dir, "scrape_records")
        return {
            record["record_id"]: plain_text.words(record["text"]) for record in records
        }
    step = cache(plain_steps(data_dir)[steps[-1]])
    previous = plain_tokens(data_dir, *steps[:-1])
    return {
        key: terms and list(filter(None, map(step, terms)))
        for key, terms in previous.items()
    }


@pytest.mark.parametrize(
    "job, steps",
    [
        (text.stem_porter, ["porter"]),
        (text.stem_snowball, ["snowball"]),
        (text.custom_normalizer, ["custom"]),
        (text.preprocess, ["porter", "lemma", "stop"]),
    ],
)
def test_normalized_texts_match_reference(spark, data_dir, job, steps):
    assert_rows_equal(job(spark, data_dir), plain_tokens(data_dir, *steps).items())


def test_normalized_vectors_match_reference(spark, data_dir):
    normalized = plain_tokens(data_dir, "porter", "lemma", "stop")
    counts = {key: plain_text.count_terms(terms) for key, terms in normalized.items()}
    vectors = plain_text.tfidf(counts)
    expected = [
        (key, t, n, vectors[key][t]) for key in counts for t, n in counts[key].items()
    ]
    assert_rows_equal(features.vectorize_normalized(spark, data_dir), expected)


def test_matrix_sizes_for_each_normalizer(spark, data_dir):
    expected = []
    for name, remove_stop_words in product(
        ("none", "porter", "snowball", "lemma"), (False, True)
    ):
        normalized = plain_tokens(
            data_dir, name, "stop" if remove_stop_words else "none"
        )
        counts = [plain_text.count_terms(terms) for terms in normalized.values()]
        sizes = (
            sum(c.total() for c in counts),
            len(set().union(*counts)),
            sum(map(len, counts)),
        )
        expected.append((name, remove_stop_words, *sizes))
    assert_rows_equal(features.normalizer_comparison(spark, data_dir), expected)


def test_approx_frequent_terms_stay_within_error_bounds(spark, data_dir):
    filtered_words = [
        word
        for terms in plain_tokens(data_dir, "stop").values()
        for word in terms or ()
    ]
    counts = plain_text.count_terms(filtered_words)
    total = counts.total()
    actual = collect_dicts(features.approx_frequent_terms(spark, data_dir))
    assert {t for t, n in counts.items() if n >= 0.002 * total} <= {
        r["term"] for r in actual
    }
    for row in actual:
        assert row["total_terms"] == total and counts[row["term"]] >= 0.001 * total
        assert abs(row["approx_count"] - counts[row["term"]]) <= 0.0005 * total


def test_stop_word_join_fallback_matches_reference(spark, awkward_dir, monkeypatch):
    monkeypatch.setattr(normalizing, "MAX_INLINE_STOP_WORDS", 2)
    expected = run_duckdb_query(awkward_dir, text.FILTERED_WORDS_SQL)
    assert_rows_equal(text.remove_stopwords(spark, awkward_dir), expected)


def test_normalizer_accepts_custom_lemmatizer_and_removes_stop_words_last():
    class UppercaseLemmatizer:
        def lemmatize(self, word):
            return word.upper() if word == "form" else word

    df = make_df([(1, "This was the forms")], "id int, body string")
    corpus = Corpus(
        df,
        "id",
        "body",
        Normalizer("porter", UppercaseLemmatizer(), english_stop_words()),
    )
    assert_rows_equal(corpus.tokens(), [(1, ["thi", "wa", "FORM"])])


def test_substring_counts_match_python_str_count():
    texts = generate_random_texts()[:500]
    substrings = ["..", "-", "", "'S", "𝑥", "(", "a`b"]
    df = make_df(enumerate(texts), "id int, body string")
    for lowercase in (False, True):
        normalized = [body.lower() if lowercase else body for body in texts]
        expected = [
            (i, texts[i], *map(body.count, substrings))
            for i, body in enumerate(normalized)
        ]
        assert_rows_equal(
            with_substring_counts(df, "body", substrings, lowercase), expected
        )


def test_concatenates_entire_column_in_order():
    df = make_df(
        [(10**9, "cd"), (-(10**9), "ab"), (0, None), (5, "")], "at long, text string"
    )
    assert_rows_equal(concatenate(df, [], "at"), [(2, "abcd")])
    assert_rows_equal(concatenate(df.limit(0), [], "at"), [(0, "")])


def test_vectors_match_hand_computed_values():
    df = make_df(
        enumerate(["Tax form form", "a tax bill", "tax 2018"]), "id int, text string"
    )

    def collect_second_vector(vectors_df) -> dict:
        return {
            row[1]: round(row["value"], 6)
            for row in vectors_df.filter("id = 1").collect()
        }

    corpus = Corpus(df, "id")
    assert collect_second_vector(tfidf_vectors(corpus)) == {
        "bill": 0.861037,
        "tax": 0.508542,
    }
    assert collect_second_vector(legacy_vectors(corpus)) == {
        "bill": 0.815564,
        "tax": 0.578667,
    }
    assert collect_second_vector(hashed_vectors(corpus)) == {
        482684: -0.707107,
        417366: 0.707107,
    }


@pytest.mark.parametrize("method", ["counter", "tfidf", "hash"])
def test_texts_without_terms_produce_no_vectors(method):
    df = make_df([(1, None), (2, "a 1")], "id int, text string")
    assert vectorize(df, "id", method=method, stemmer="snowball").isEmpty()


def test_invalid_arguments_raise_value_error():
    df = make_df([(1, "text")], "id int, text string")
    with pytest.raises(ValueError, match="unknown method"):
        vectorize(df, "id", method="bm25")
    with pytest.raises(ValueError, match="unknown stemmer"):
        Normalizer(stemmer="lancaster")
    with pytest.raises(ValueError, match="only in case"):
        with_substring_counts(df, "text", ["Form", "form"])
    with pytest.raises(ValueError, match="key column"):
        to_dense_counts(Corpus(df, "id"), ["id"])

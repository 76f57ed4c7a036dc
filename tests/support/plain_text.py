"""Pure Python reference implementations of the text preprocessing functions."""

import math
from collections import Counter
from collections.abc import Mapping

from foliomill.functions import stemming

CLITICS = ("n't", "'s", "'m", "'d", "'ll", "'re", "'ve")
PLURAL_SUFFIX_RULES = "s: ses:s ves:f xes:x zes:z ches:ch shes:sh men:man ies:y"


def tokens(text: str | None) -> list[str] | None:
    if text is None:
        return None
    result, buffer, pos = [], "", 0
    while pos < len(text):
        char = text[pos]
        next_char = text[pos + 1 : pos + 2]
        punct = next(
            (punct for punct in ("...", "--") if text.startswith(punct, pos)), ""
        )
        if char in '()[]{}<>"“”;@#$%&*?!' or (
            char in ",:" and not "0" <= next_char <= "9"
        ):
            punct = char
        if punct or (char.isspace() and char not in "\x1c\x1d\x1e\x1f"):
            result, buffer = [*result, *_split_token(buffer), punct], ""
        else:
            buffer += char
        pos += len(punct) or 1
    return [token for token in (*result, *_split_token(buffer)) if token]


def _split_token(token: str) -> tuple[str, str, str]:
    body = token.removesuffix(".")
    clitic_start = next(
        (len(body) - len(c) for c in CLITICS if body[-len(c) :].lower() == c), len(body)
    )
    return body[:clitic_start], body[clitic_start:], token[len(body) :]


def words(text: str | None) -> list[str] | None:
    return (
        None
        if text is None
        else [token.lower() for token in tokens(text) if token.isalpha()]
    )


def count_terms(terms: list[str] | None, stop_words=()) -> Counter:
    return Counter(
        term for term in terms or () if len(term) > 1 and term not in stop_words
    )


def tfidf(counts: Mapping[object, Counter]) -> dict[object, dict[str, float]]:
    doc_freq = Counter(term for term_freq in counts.values() for term in term_freq)
    vectors = {}
    for doc_id, term_freq in counts.items():
        idf = {
            term: math.log((1 + len(counts)) / (1 + doc_freq[term])) + 1
            for term in term_freq
        }
        weights = {term: count * idf[term] for term, count in term_freq.items()}
        l2_norm = math.hypot(*weights.values())
        vectors[doc_id] = {term: weight / l2_norm for term, weight in weights.items()}
    return vectors


def lemma(word: str, lexicon: set[str], exceptions: Mapping[str, list[str]]) -> str:
    rules = (rule.split(":") for rule in PLURAL_SUFFIX_RULES.split())
    regular_forms = [
        word.removesuffix(old) + new for old, new in rules if word.endswith(old)
    ]
    candidates = [
        form for form in (word, *exceptions.get(word, regular_forms)) if form in lexicon
    ]
    return min(candidates, key=lambda form: (len(form), form), default=word)


def _consonant_vowel_pattern(word: str) -> str:
    pattern = ""
    for char in word:
        pattern += (
            "v" if char in "aeiou" or (char == "y" and pattern.endswith("c")) else "c"
        )
    return pattern


def _measure(stem: str) -> int:
    return _consonant_vowel_pattern(stem).count("vc")


def _ends_with_cvc(stem: str) -> bool:
    return _consonant_vowel_pattern(stem).endswith("cvc") and stem[-1] not in "wxy"


def _split_longest_suffix(word: str, suffixes) -> tuple[str, str]:
    suffix = max(
        (suffix for suffix in suffixes if word.endswith(suffix)), key=len, default=""
    )
    return word.removesuffix(suffix), suffix


def porter(word: str) -> str:
    if len(word) < 3:
        return word
    stem, suffix = _split_longest_suffix(word, ("sses", "ies", "ss", "s"))
    word = stem + {"sses": "ss", "ies": "i", "ss": "ss"}.get(suffix, "")
    stem, suffix = _split_longest_suffix(word, ("eed", "ed", "ing"))
    if suffix == "eed":
        word = word[:-1] if _measure(stem) else word
    elif suffix and "v" in _consonant_vowel_pattern(stem):
        has_double_consonant = (
            _consonant_vowel_pattern(stem).endswith("cc") and stem[-1] == stem[-2]
        )
        word = stem[:-1] if has_double_consonant and stem[-1] not in "lsz" else stem
        if stem.endswith(("at", "bl", "iz")) or (
            _measure(stem) == 1 and _ends_with_cvc(stem)
        ):
            word += "e"
    if word.endswith("y") and "v" in _consonant_vowel_pattern(word[:-1]):
        word = word[:-1] + "i"
    steps = (stemming.PORTER_STEP_2, stemming.PORTER_STEP_3, stemming.PORTER_STEP_4)
    for rules, min_measure in zip(steps, (1, 1, 2)):
        stem, suffix = _split_longest_suffix(word, rules)
        if (
            suffix
            and _measure(stem) >= min_measure
            and (suffix != "ion" or stem[-1] in "st")
        ):
            word = stem + rules[suffix]
    if word.endswith("e") and _measure(word[:-1]) > _ends_with_cvc(word[:-1]):
        word = word[:-1]
    return word[:-1] if word.endswith("ll") and _measure(word) > 1 else word


def snowball(word: str) -> str:
    if (
        len(word) < 3
        or word in stemming.SNOWBALL_INVARIANT_WORDS
        or word in stemming.SNOWBALL_IRREGULAR_STEMS
    ):
        return stemming.SNOWBALL_IRREGULAR_STEMS.get(word, word)
    pattern = _consonant_vowel_pattern(word) + "vc"
    prefix_lengths = [
        len(prefix)
        for prefix in ("gener", "commun", "arsen")
        if word.startswith(prefix)
    ]
    r1 = prefix_lengths[0] if prefix_lengths else pattern.index("vc") + 2
    r2 = (pattern + "vc").index("vc", r1) + 2

    def ends_with_short_syllable(stem: str) -> bool:
        return _ends_with_cvc(stem) or _consonant_vowel_pattern(stem) == "vc"

    stem, suffix = _split_longest_suffix(word, ("sses", "ied", "ies", "us", "ss", "s"))
    if suffix in ("sses", "ied", "ies"):
        word = stem + ("ss" if suffix == "sses" else "i" if len(stem) > 1 else "ie")
    elif suffix == "s" and "v" in _consonant_vowel_pattern(stem[:-1]):
        word = stem
    if word in stemming.SNOWBALL_STEP_1A_EXCEPTIONS:
        return word
    stem, suffix = _split_longest_suffix(
        word, ("eed", "eedly", "ed", "edly", "ing", "ingly")
    )
    if suffix.startswith("eed"):
        word = stem + "ee" if len(stem) >= r1 else word
    elif suffix and "v" in _consonant_vowel_pattern(stem):
        word = (
            stem[:-1] if stem[-2:] == stem[-1] * 2 and stem[-1] in "bdfgmnprt" else stem
        )
        if stem.endswith(("at", "bl", "iz")) or (
            len(stem) == r1 and ends_with_short_syllable(stem)
        ):
            word += "e"
    if (
        len(word) > 2
        and word.endswith("y")
        and _consonant_vowel_pattern(word)[-2] == "c"
    ):
        word = word[:-1] + "i"
    steps = (
        stemming.SNOWBALL_STEP_2,
        stemming.SNOWBALL_STEP_3,
        stemming.SNOWBALL_STEP_4,
    )
    for rules, region_start in zip(steps, (r1, r1, r2)):
        stem, suffix = _split_longest_suffix(word, rules)
        valid_endings = {"ogi": "l", "li": "cdeghkmnrt", "ion": "st"}.get(suffix, stem)
        if (
            suffix
            and len(stem) >= (r2 if suffix == "ative" else region_start)
            and stem[-1] in valid_endings
        ):
            word = stem + rules[suffix]
    stem = word[:-1]
    if word.endswith(("e", "ll")) and len(stem) >= r2:
        return stem
    return (
        stem
        if word.endswith("e") and len(stem) >= r1 and not ends_with_short_syllable(stem)
        else word
    )


def find_entities(text: str, entity_types: Mapping[str, str]) -> list[dict]:
    """Find known entity names in the text using a brute-force longest-match search."""
    lengths = sorted({len(name) for name in entity_types if name}, reverse=True)

    def is_boundary(pos: int) -> bool:
        return not (
            0 <= pos < len(text) and (text[pos].isalpha() or text[pos].isdecimal())
        )

    mentions, pos = [], 0
    while pos < len(text):
        candidates = (
            (text[pos : pos + n] for n in lengths if is_boundary(pos + n))
            if is_boundary(pos - 1)
            else ()
        )
        name = next((name for name in candidates if name in entity_types), "")
        if name:
            offsets = {"char_begin": pos, "char_end": pos + len(name)}
            mentions.append({"text": name, "ner": entity_types[name], **offsets})
        pos += len(name) or 1
    return mentions

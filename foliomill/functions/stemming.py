"""Porter and English Snowball stemmers implemented as column expressions.

Both expect a lowercase word and return words of one or two letters unchanged. Letters outside a-z
are treated as consonants. During stemming, a ``y`` that acts as a consonant is marked as ``Y``.

The suffix tables come from Porter, "An algorithm for suffix stripping" (1980), and Porter,
"Snowball: a language for stemming algorithms" (2001).
"""

from collections.abc import Callable, Mapping, Sequence
from functools import partial, reduce

from pyspark.sql import Column
from pyspark.sql import functions as F

from foliomill.functions.columns import let

PORTER_STEP_2 = {
    "ational": "ate",
    "tional": "tion",
    "enci": "ence",
    "anci": "ance",
    "izer": "ize",
    "abli": "able",
    "alli": "al",
    "entli": "ent",
    "eli": "e",
    "ousli": "ous",
    "ization": "ize",
    "ation": "ate",
    "ator": "ate",
    "alism": "al",
    "iveness": "ive",
    "fulness": "ful",
    "ousness": "ous",
    "aliti": "al",
    "iviti": "ive",
    "biliti": "ble",
}
PORTER_STEP_3 = {
    "icate": "ic",
    "ative": "",
    "alize": "al",
    "iciti": "ic",
    "ical": "ic",
    "ful": "",
    "ness": "",
}
PORTER_STEP_4 = dict.fromkeys(
    "al ance ence er ic able ible ant ement ment ent ion ou ism ate iti ous ive ize".split(),
    "",
)

SNOWBALL_STEP_2 = {
    **{
        suffix: replacement
        for suffix, replacement in PORTER_STEP_2.items()
        if suffix != "eli"
    },
    "bli": "ble",
    "ogi": "og",
    "fulli": "ful",
    "lessli": "less",
    "li": "",
}
SNOWBALL_STEP_3 = PORTER_STEP_3 | {"ational": "ate", "tional": "tion"}
SNOWBALL_STEP_4 = {suffix: "" for suffix in PORTER_STEP_4 if suffix != "ou"}
SNOWBALL_IRREGULAR_STEMS = {
    "skis": "ski",
    "skies": "sky",
    "dying": "die",
    "lying": "lie",
    "tying": "tie",
    "idly": "idl",
    "gently": "gentl",
    "ugly": "ugli",
    "early": "earli",
    "only": "onli",
    "singly": "singl",
}
SNOWBALL_INVARIANT_WORDS = "sky news howe atlas cosmos bias andes".split()
SNOWBALL_STEP_1A_EXCEPTIONS = (
    "inning outing canning herring earring proceed exceed succeed".split()
)

# Suffixes that match only when preceded by one of the given letters.
_REQUIRED_PRECEDING_CHARS = {"ion": "st", "ogi": "l", "li": "cdeghkmnrt"}

_VOWEL = "[aeiouy]"
_CONSONANT = "[^aeiouy]"
# Matches through the first consonant after a vowel. Porter's measure m is the number of matches.
_SYLLABLE = f"{_CONSONANT}*+{_VOWEL}++{_CONSONANT}"
_SHORT_SYLLABLE = f"{_CONSONANT}{_VOWEL}[^aeiouywxY]"
_SNOWBALL_R1_PREFIX = f"(?>gener|commun|arsen|{_SYLLABLE})"


def porter_stem(word: Column) -> Column:
    """Stem a word with the original 1980 Porter algorithm, without later extensions."""
    return _apply_steps(
        word,
        [
            lambda w: F.regexp_replace(w, "(?<=ss|i)es$|(?<!s)s$", ""),
            _porter_step_1b,
            lambda w: F.regexp_replace(w, f"^({_CONSONANT}*+{_VOWEL}.*)[yY]$", "$1i"),
            partial(_replace_suffix, swaps=PORTER_STEP_2, head=_SYLLABLE),
            partial(_replace_suffix, swaps=PORTER_STEP_3, head=_SYLLABLE),
            partial(_replace_suffix, swaps=PORTER_STEP_4, head=_SYLLABLE * 2),
            lambda w: F.regexp_replace(
                w, f"^(?!{_CONSONANT}*{_SHORT_SYLLABLE}e$)({_SYLLABLE}.*)e$", "$1"
            ),
            lambda w: F.regexp_replace(w, f"^(?={_SYLLABLE * 2})(.*l)l$", "$1"),
        ],
    )


def snowball_stem(word: Column) -> Column:
    """Stem a word with the classic English Snowball algorithm, also known as Porter2."""
    regular_stem = _apply_steps(
        word,
        [
            _snowball_step_1a,
            _snowball_step_1b,
            lambda w: F.regexp_replace(w, f"(.{_CONSONANT})[yY]$", "$1i"),
            partial(_replace_suffix, swaps=SNOWBALL_STEP_2, head=_SNOWBALL_R1_PREFIX),
            _snowball_step_3,
            partial(
                _replace_suffix,
                swaps=SNOWBALL_STEP_4,
                head=_SNOWBALL_R1_PREFIX + _SYLLABLE,
            ),
            _snowball_step_5,
        ],
    )
    singular = F.regexp_replace(word, "s$", "")
    return F.coalesce(
        _map_lookup(SNOWBALL_IRREGULAR_STEMS, word),
        F.when(word.isin(SNOWBALL_INVARIANT_WORDS), word),
        F.when(singular.isin(SNOWBALL_STEP_1A_EXCEPTIONS), singular),
        regular_stem,
    )


def _apply_steps(word: Column, steps: Sequence[Callable[[Column], Column]]) -> Column:
    marked_word = F.regexp_replace(word, f"(^|{_VOWEL})y", "$1Y")
    stem = F.replace(reduce(let, steps, marked_word), F.lit("Y"), F.lit("y"))
    return F.when(F.length(word) > 2, stem).otherwise(word)


def _map_lookup(mapping: Mapping[str, str], key: Column) -> Column:
    keys, values = (
        F.split(F.lit(",".join(strings)), ",")
        for strings in (mapping, mapping.values())
    )
    return F.try_element_at(F.map_from_arrays(keys, values), key)


def _replace_suffix(word: Column, swaps: Mapping[str, str], head: str) -> Column:
    """Replace the longest suffix found in ``swaps`` if the ``head`` pattern matches before it."""
    suffix_pattern = "|".join(
        (
            f"(?<=[{_REQUIRED_PRECEDING_CHARS[suffix]}]){suffix}"
            if suffix in _REQUIRED_PRECEDING_CHARS
            else suffix
        )
        for suffix in swaps
    )

    def apply_replacement(longest_suffix: Column) -> Column:
        suffix_in_region = F.regexp_extract(word, f"^{head}.*?({suffix_pattern})$", 1)
        stem = F.left(word, F.length(word) - F.length(longest_suffix))
        replaced = F.concat(stem, _map_lookup(swaps, longest_suffix))
        return F.when(
            (longest_suffix != "") & (suffix_in_region == longest_suffix), replaced
        ).otherwise(word)

    return let(F.regexp_extract(word, f"({suffix_pattern})$", 1), apply_replacement)


def _restore_stem(stem: Column, doubled: str, short: str) -> Column:
    """Undouble the final consonant or restore a dropped e after removing -ed or -ing."""
    return (
        F.when(stem.rlike(f"({doubled})\\1$"), F.left(stem, F.length(stem) - 1))
        .when(stem.rlike(f"(?:at|bl|iz|^(?:{short}))$"), F.concat(stem, F.lit("e")))
        .otherwise(stem)
    )


def _porter_step_1b(word: Column) -> Column:
    stem = F.regexp_replace(word, "(?:ed|ing)$", "")
    restore = partial(
        _restore_stem, doubled="[^aeiouylsz]", short=f"{_CONSONANT}*{_SHORT_SYLLABLE}"
    )
    return (
        F.when(
            word.endswith("eed"), F.regexp_replace(word, f"^({_SYLLABLE}.*ee)d$", "$1")
        )
        .when(word.rlike(f"^{_CONSONANT}*+{_VOWEL}.*(?:ed|ing)$"), let(stem, restore))
        .otherwise(word)
    )


def _snowball_step_1a(word: Column) -> Column:
    return (
        F.when(word.rlike("(?:sses|..ie[sd])$"), F.left(word, F.length(word) - 2))
        .when(
            word.rlike(f"(?:ie[sd]|^{_CONSONANT}*+{_VOWEL}.*[^us]s)$"),
            F.left(word, F.length(word) - 1),
        )
        .otherwise(word)
    )


def _snowball_step_1b(word: Column) -> Column:
    stem = F.regexp_replace(word, "(?:ed|ing)(?:ly)?$", "")
    short_word_pattern = (
        f"gener|commun|arsen|{_VOWEL}{_CONSONANT}|{_CONSONANT}*{_SHORT_SYLLABLE}"
    )
    restore = partial(_restore_stem, doubled="[bdfgmnprt]", short=short_word_pattern)
    return (
        F.when(
            word.rlike("eed(?:ly)?$"),
            F.regexp_replace(word, f"^({_SNOWBALL_R1_PREFIX}.*ee)d(?:ly)?$", "$1"),
        )
        .when(
            word.rlike(f"^{_CONSONANT}*+{_VOWEL}.*(?:ed|ing)(?:ly)?$"),
            let(stem, restore),
        )
        .otherwise(word)
    )


def _snowball_step_3(word: Column) -> Column:
    without_ative = F.regexp_replace(
        word, f"^({_SNOWBALL_R1_PREFIX}{_SYLLABLE}.*)ative$", "$1"
    )
    return F.when(word.endswith("ative"), without_ative).otherwise(
        _replace_suffix(word, SNOWBALL_STEP_3, _SNOWBALL_R1_PREFIX)
    )


def _snowball_step_5(word: Column) -> Column:
    is_suffix_in_r2 = word.rlike(f"^{_SNOWBALL_R1_PREFIX}{_SYLLABLE}.*(?:e|(?<=l)l)$")
    follows_short_syllable = word.rlike(
        f"(?:^{_VOWEL}{_CONSONANT}|{_SHORT_SYLLABLE})e$"
    )
    should_drop_last_char = is_suffix_in_r2 | (
        word.rlike(f"^{_SNOWBALL_R1_PREFIX}.*e$") & ~follows_short_syllable
    )
    return F.when(should_drop_last_char, F.left(word, F.length(word) - 1)).otherwise(
        word
    )

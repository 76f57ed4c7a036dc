"""Parse entity mentions from annotator responses.

A response is valid if the entire string is a JSON object with a ``sentences`` list. It is parsed
into ``SENTENCES_TYPE``, one array of mentions per sentence. A malformed sentence, mention or field
becomes null, which preserves positions. All other fields are ignored, regardless of their content.
"""

import ast
import json
import re
import warnings
from collections.abc import Callable, Mapping

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

from foliomill.records import MENTIONS_TYPE

# Mention field names in the annotator response, in MENTIONS_TYPE order.
MENTION_FIELDS = ("text", "ner", "characterOffsetBegin", "characterOffsetEnd")
SENTENCES_TYPE = f"array<{MENTIONS_TYPE}>"

_GUARDED_RESPONSE_SCHEMA = """
    parts array<struct<
        seal: bigint,
        sentences: array<struct<entitymentions: array<struct<
            text: string, ner: string, characterOffsetBegin: int, characterOffsetEnd: int>>>>>>,
    refused string
"""
_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "refused",
}
_JSON_WHITESPACE = " \t\r\n"
# Spark would coerce a non-string text or ner value to a string. Also match Unicode-escaped
# letters, which could disguise those keys.
_MISTYPED_STRING_PATTERN = r'"(?:text|ner)"\s*+:\s*+[^"n]|\\u00[67]'
# Nesting depth of a mention: response > sentences > sentence > entitymentions > mention.
_MENTION_DEPTH = 5
_JSON_CHUNK_PATTERN = re.compile(
    r'[\[\]{}]|(?:[^\[\]{}"]++|"(?:[^"\\]++|\\.)*+"?)++', re.DOTALL
)


def with_sentences(df: DataFrame, response_col: str = "response") -> DataFrame:
    """Replace the JSON column ``response_col`` with parsed ``sentences``; null if invalid.

    Responses are parsed in the JVM with an explicit schema. Only objects that have malformed
    fields or exceed the limits of Spark's JSON reader fall back to a Python UDF.
    """
    response = F.col(response_col)
    trimmed = F.btrim(response, F.lit(_JSON_WHITESPACE))
    is_brace_enclosed = trimmed.startswith("{") & trimmed.endswith("}")
    # Spark ignores anything after the first JSON value, so wrap the response in two hash sentinels
    # that it cannot forge. It is exactly one value if the result parses as a three-element array.
    sentinel = F.concat(
        F.lit('{"seal":'), F.xxhash64(response).cast("string"), F.lit("}")
    )
    wrapped = F.concat(
        F.lit('{"parts":['), F.concat_ws(",", sentinel, response, sentinel), F.lit("]}")
    )
    parsed = F.from_json(
        F.when(is_brace_enclosed, wrapped),
        _GUARDED_RESPONSE_SCHEMA,
        _STRICT_JSON_OPTIONS,
    )

    start_sentinel, payload, end_sentinel = (
        F.get("_parsed.parts", i) for i in range(3)
    )
    is_parsed_in_jvm = (
        F.isnull("_parsed.refused")
        & (F.array_size("_parsed.parts") == 3)
        & (start_sentinel["seal"] == F.xxhash64(response))
        & (end_sentinel["seal"] == start_sentinel["seal"])
        & ~response.rlike(_MISTYPED_STRING_PATTERN)
    )
    fallback_input = F.when(F.isnotnull("_parsed") & ~F.col("_is_judged"), response)
    sentences = F.when(
        F.col("_is_judged"), payload["sentences"]["entitymentions"].cast(SENTENCES_TYPE)
    ).otherwise(_apply_parser_udf(read_answer, SENTENCES_TYPE, fallback_input))
    return (
        df.withColumn("_parsed", parsed)
        .withColumn("_is_judged", F.coalesce(is_parsed_in_jvm, F.lit(False)))
        .withColumn("sentences", sentences)
        .drop(response_col, "_parsed", "_is_judged")
    )


def all_mentions(sentences: Column | str) -> Column:
    """Flatten the mentions of all sentences in order; null for an invalid response."""
    return F.array_compact(F.flatten(F.array_compact(sentences)))


def first_sentence_mentions(sentences: Column | str) -> Column:
    """Return the first sentence's mentions, or null. Earlier runs stored only these."""
    return F.get(sentences, 0)


def parse_python_literal_mentions(field: Column | str) -> Column:
    """Parse mentions from a Python list-of-dicts literal; null for any other input.

    The field is parsed as a literal and never executed as code.
    """
    return _apply_parser_udf(_parse_mentions_literal, MENTIONS_TYPE, field)


def read_answer(answer: Mapping | str | None) -> list | None:
    """Extract the sentences from one response (JSON string or mapping); None if it is invalid."""
    if isinstance(answer, str):
        try:
            answer = _load_json(answer)
        except ValueError:
            return None
    sentences = _get_list_field(answer, "sentences")
    mention_lists = (
        _get_list_field(sentence, "entitymentions") for sentence in sentences or ()
    )
    return sentences and [
        mentions and list(map(_parse_mention, mentions)) for mentions in mention_lists
    ]


def _apply_parser_udf(
    parser: Callable[[str], list | None], result_type: str, text: Column | str
) -> Column:
    arrow_type = to_arrow_type(DataType.fromDDL(result_type))

    @F.arrow_udf(result_type)
    def parse_mentions(values: pa.Array) -> pa.Array:
        with warnings.catch_warnings(action="ignore"):
            return pa.array(
                [parser(v) if v else None for v in values.to_pylist()], arrow_type
            )

    # Mark the UDF nondeterministic so the optimizer does not duplicate it in a pushed-down filter.
    return parse_mentions.asNondeterministic()(text)


def _load_json(text: str) -> object:
    try:
        # Python accepts NaN and Infinity by default; ``parse_constant=int`` makes them raise.
        return json.loads(text, parse_int=_parse_bounded_int, parse_constant=int)
    except RecursionError:
        return _load_json(_prune_nested_values(text))


def _parse_bounded_int(digits: str) -> int | None:
    """Parse an integer, or return None if too long for an offset (Python rejects huge ones)."""
    return int(digits) if len(digits) <= 11 else None


def _prune_nested_values(text: str) -> str:
    """Validate arrays and objects nested below mention depth, then empty them, innermost first."""
    stack: list[list[str]] = [[]]
    for chunk in _JSON_CHUNK_PATTERN.findall(text):
        if chunk in ("[", "{"):
            stack.append([])
        stack[-1].append(chunk)
        if chunk in ("]", "}") and len(stack) > 1:
            value = "".join(stack.pop())
            if len(stack) > _MENTION_DEPTH:
                _load_json(value)
                value = "[]"
            stack[-1].append(value)
    if len(stack) > 1:
        raise ValueError("the text ends inside a value")
    return "".join(stack[0])


def _parse_mentions_literal(field: str) -> list | None:
    try:
        mentions = ast.literal_eval(field.strip())
    except (SyntaxError, ValueError, TypeError, RecursionError):
        return None
    except MemoryError as error:
        # Python's parser raises MemoryError on long operator chains, which are not valid literals.
        if "too complex" not in str(error):
            raise
        return None
    is_valid = isinstance(mentions, list) and all(isinstance(m, dict) for m in mentions)
    return list(map(_parse_mention, mentions)) if is_valid else None


def _get_list_field(value: object, name: str) -> list | tuple | None:
    field_value = value.get(name) if isinstance(value, Mapping) else None
    return field_value if isinstance(field_value, (list, tuple)) else None


def _parse_mention(value: object) -> tuple | None:
    if not isinstance(value, Mapping):
        return None
    text, ner, begin, end = map(value.get, MENTION_FIELDS)
    return (
        _parse_string(text),
        _parse_string(ner),
        _parse_offset(begin),
        _parse_offset(end),
    )


def _parse_string(value: object) -> bytes | None:
    return value.encode(errors="replace") if isinstance(value, str) else None


def _parse_offset(value: object) -> int | None:
    return value if type(value) is int and -(2**31) <= value < 2**31 else None

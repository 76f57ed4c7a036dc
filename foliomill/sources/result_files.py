"""Read and write result files, which store scrape records as backtick-delimited text.

Each file starts with a header. Fields are separated by backticks and records are terminated by
CRLF. Fields containing a backtick, a double quote or a line break are double-quoted, with inner
quotes doubled. Null is written as an empty field, so an empty string is read back as null.

Each run's files are stored as one generation in the location's :class:`GenerationStore`.
"""

from collections.abc import Sequence
from functools import reduce
from operator import or_
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from foliomill.functions.columns import let
from foliomill.operators.ordering import row_index_in_partition
from foliomill.records import DOWNLOAD_STATUSES, ERROR, MENTIONS_TYPE, RECORD_FIELDS
from foliomill.sources.generations import GENERATION_PREFIX, MARKED, GenerationStore
from foliomill.workspace import list_paths

SEPARATOR = "`"
RECORD_END = "\r\n"
_NUMBER_FIELDS = {"pdf_id": "bigint", "num_pages": "int", "num_pages_scraped": "int"}
# A worker that crashes on a link writes only the first four fields, followed by an error message.
_ERROR_RECORD_LENGTH = 5

# Possessive quantifiers keep matching linear in time and avoid stack overflows on long fields.
_QUOTED = r'(?:[^"]++|"")*+'
_UNQUOTED = r"(?:[^`\r]++|\r(?!\n))*+"
_FIELD = rf'(?:"{_QUOTED}"|(?!")){_UNQUOTED}'
_WHOLE_RECORD = rf"{_FIELD}(?:`{_FIELD})*+\r\n"
_HEADER = r'\A(?:"pdf_id(?:"|\z)|(?:"")?pdf_id)(?:`|\r\n|\z)'


def write_result_files(records: DataFrame, location: str) -> str:
    """Atomically replace the result at ``location`` with ``records`` and return the new folder.

    Readers see the previous result until the last file is written, or if the job fails.
    """
    folder = GenerationStore(records.sparkSession, location).next()
    write_record_folder(records, folder)
    return folder


def read_result_files(spark: SparkSession, location: str) -> DataFrame:
    """Read the current result at ``location``, which may also be a single committed folder."""
    folder = GenerationStore(spark, location).current()
    if folder is None and not list_paths(spark, location, "_SUCCESS"):
        raise FileNotFoundError(f"{location} holds no finished result")
    return read_record_folders(spark, [folder or f"{location}/part-*"])


def read_raw_result_files(spark: SparkSession, root: str) -> DataFrame:
    """Recursively read each file's ``file_path`` and ``content``, skipping stale generations."""
    files_df = spark.read.text(root, wholetext=True, recursiveFileLookup=True)
    folders = {path.rpartition("/")[0] for path in files_df.inputFiles()}
    generations = {
        unquote(f)
        for f in folders
        if f.rpartition("/")[2].startswith(GENERATION_PREFIX)
    }
    locations = {folder.rpartition("/")[0] for folder in generations}
    current_generations = [
        GenerationStore(spark, location).current() for location in locations
    ]
    # File paths are URIs, where "+" is literal. Escape it so it is not decoded as a space.
    path = F.url_decode(F.replace("_metadata.file_path", F.lit("+"), F.lit("%2B")))
    generation = F.regexp_extract(path, f"(.*/{GENERATION_PREFIX}[^/]*)/[^/]*$", 1)
    current_df = files_df.filter(
        generation.isin("", *filter(None, current_generations))
    )
    return current_df.select("_metadata.file_path", F.col("value").alias("content"))


def write_record_folder(records: DataFrame, folder: str) -> None:
    """Write the record fields of ``records`` to a new ``folder``, serializing ``nlp`` as JSON."""
    spark = records.sparkSession
    # Build the lines manually because Spark's CSV writer replaces a line feed inside a field with
    # the record terminator.
    records = records.withColumn("nlp", F.to_json("nlp"))
    line = F.concat_ws(
        SEPARATOR, *(_quote_field(F.col(name).cast("string")) for name in RECORD_FIELDS)
    )
    # The first task writes a file even with no rows. A null placeholder row gives it a header.
    placeholder_df = spark.range(1, numPartitions=1).select(
        F.lit(None).cast("string").alias("line")
    )
    header = F.when(row_index_in_partition() == 0, SEPARATOR.join(RECORD_FIELDS))
    lines_df = placeholder_df.union(records.select(line)).select(
        F.concat_ws(RECORD_END, header, "line")
    )
    lines_df.write.options(**MARKED, maxRecordsPerFile=0).text(
        folder, lineSep=RECORD_END
    )


def read_record_folders(spark: SparkSession, folders: Sequence[str]) -> DataFrame:
    """Read records from folders written by :func:`write_record_folder`."""
    schema = ", ".join(
        f"{name} {_NUMBER_FIELDS.get(name, 'string')}" for name in RECORD_FIELDS
    )
    records = spark.read.csv(
        list(folders),
        schema=schema,
        header=True,
        sep=SEPARATOR,
        lineSep=RECORD_END,
        multiLine=True,
        escape='"',
        charToEscapeQuoteEscaping='"',
        mode="FAILFAST",
    )
    return records.withColumn("nlp", F.from_json("nlp", MENTIONS_TYPE))


def parse_result_files(files_df: DataFrame) -> DataFrame:
    """Parse the ``content`` of untrusted result files into validated, typed records.

    Headers are skipped wherever they appear. Every other record produces a row with the file's
    remaining columns, a 1-based ``record_no``, ``reject_reason``, the record fields with ``nlp``
    unparsed, ``error`` and ``raw_record``. Rejected records have null fields and a reason of
    ``cut_off``, ``field_count`` or ``bad_value``.
    """
    passthrough_cols = [name for name in files_df.columns if name != "content"]
    raw_records = F.regexp_extract_all("content", F.lit(rf"(?s){_WHOLE_RECORD}|.++"), 0)
    data_records = F.filter(raw_records, lambda record: ~record.rlike(_HEADER))
    # Each match is a field including its trailing separator or record terminator.
    terminated_fields = F.regexp_extract_all(
        "raw_record", F.lit(rf"\G{_FIELD}(?:`|\r\n)"), 0
    )
    return (
        files_df.select(
            *passthrough_cols,
            F.posexplode(data_records).alias("position", "raw_record"),
        )
        .withColumn("closed", terminated_fields)
        .withColumn("fields", F.transform("closed", _parse_field_value))
        .withColumn("reject_reason", _reject_reason(F.col("closed"), F.col("fields")))
        .select(
            *passthrough_cols,
            (F.col("position") + 1).alias("record_no"),
            "reject_reason",
            *_cast_fields(F.when(F.isnull("reject_reason"), F.col("fields"))),
            "raw_record",
        )
    )


def _quote_field(field: Column) -> Column:
    quoted = F.concat(F.lit('"'), F.replace(field, F.lit('"'), F.lit('""')), F.lit('"'))
    needs_quotes = reduce(or_, map(field.contains, f'"{SEPARATOR}{RECORD_END}'))
    return F.coalesce(F.when(needs_quotes, quoted), field, F.lit(""))


def _parse_field_value(closed: Column) -> Column:
    def unquote_field(field: Column) -> Column:
        quoted_text, suffix = (
            F.regexp_extract(field, rf'(?s)"({_QUOTED})"(.*)', n) for n in (1, 2)
        )
        unquoted = F.concat(F.replace(quoted_text, F.lit('""'), F.lit('"')), suffix)
        return F.when(field.startswith('"'), unquoted).otherwise(field)

    delimiter_length = F.when(closed.endswith(SEPARATOR), len(SEPARATOR)).otherwise(
        len(RECORD_END)
    )
    return let(F.left(closed, F.length(closed) - delimiter_length), unquote_field)


def _reject_reason(closed: Column, fields: Column) -> Column:
    fields_by_name = {name: F.get(fields, i) for i, name in enumerate(RECORD_FIELDS)}
    is_terminated = F.coalesce(
        F.try_element_at(closed, F.lit(-1)).endswith(RECORD_END), F.lit(False)
    )
    is_error = (F.size(fields) == _ERROR_RECORD_LENGTH) & (
        fields_by_name["dl_status"] == ERROR
    )
    has_valid_values = (
        fields_by_name["pdf_id"].rlike(r"\A[0-9]{1,9}\z")
        & fields_by_name["dl_status"].isin(*DOWNLOAD_STATUSES)
        & F.coalesce(fields_by_name["num_pages"].rlike(r"\A[0-9]{0,9}\z"), F.lit(True))
        & F.coalesce(
            fields_by_name["num_pages_scraped"].rlike(r"\A[0-9]{0,9}\z"), F.lit(True)
        )
    )
    return (
        F.when(~is_terminated, "cut_off")
        .when((F.size(fields) != len(RECORD_FIELDS)) & ~is_error, "field_count")
        .when(~has_valid_values, "bad_value")
    )


def _cast_fields(fields: Column) -> list[Column]:
    values = {
        name: F.nullif(F.get(fields, i), F.lit(""))
        for i, name in enumerate(RECORD_FIELDS)
    }
    is_error = F.size(fields) == _ERROR_RECORD_LENGTH
    values["error"] = F.when(is_error, values["scrape_status"])
    values["scrape_status"] = F.when(~is_error, values["scrape_status"])
    return [
        value.cast(_NUMBER_FIELDS.get(name, "string")).alias(name)
        for name, value in values.items()
    ]

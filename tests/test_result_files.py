"""Test writing, reading and loading result files. The malformed records are synthetic."""

import ast
import random
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from foliomill.functions.mentions import MENTION_FIELDS
from foliomill.operators.loading import LatestRecords
from foliomill.plans import entities, results, scraping
from foliomill.records import RECORD_FIELDS
from foliomill.sources.generations import GenerationStore
from foliomill.sources.result_files import (
    parse_result_files,
    read_raw_result_files,
    read_result_files,
    write_result_files,
)
from foliomill.sources.tables import read_table
from tests.support.frames import (
    assert_rows_equal,
    collect_dicts,
    make_df,
    run_duckdb_query,
    read_table_rows,
)
from tests.support.plain_scraping import load_files

SPECIAL_STRINGS = [*"\r\n\"` \\a\f\x00\ufeff#\t📄'\u2028\x85,", "\r\n", "null"]


def make_records_df(texts):
    rows = [
        (
            n,
            0,
            None,
            n,
            text,
            text,
            "Success",
            None,
            n,
            None,
            text,
            text,
            [(text, None, 0, n)],
        )
        for n, text in enumerate(texts)
    ]
    return make_df(rows, "scrape_records").select(*RECORD_FIELDS)


def test_round_trip_preserves_arbitrary_text(spark, tmp_path):
    rng = random.Random(3)
    texts = [
        "".join(rng.choices(SPECIAL_STRINGS, k=rng.randint(1, 5))) for _ in range(3000)
    ]
    records = make_records_df([*texts, '"`' * 200_000])
    write_result_files(records, str(tmp_path))
    assert_rows_equal(read_result_files(spark, str(tmp_path)), collect_dicts(records))
    files = read_raw_result_files(spark, str(tmp_path))
    assert_rows_equal(
        parse_result_files(files).select(*RECORD_FIELDS[:-1]), collect_dicts(records)
    )


def test_overwrite_replaces_result_and_retains_old_generations(spark, tmp_path):
    output = tmp_path / "results"
    write_result_files(make_records_df(["a", "b"]), str(output))
    write_result_files(
        read_result_files(spark, str(output)).filter("text = 'a'"), str(output)
    )
    assert_rows_equal(
        read_result_files(spark, str(output)), collect_dicts(make_records_df(["a"]))
    )
    latest_folder = write_result_files(make_records_df([]), str(output))
    assert_rows_equal(read_result_files(spark, str(output)), [])
    header = "`".join(RECORD_FIELDS).encode() + b"\r\n"
    assert [path.read_bytes() for path in Path(latest_folder).glob("part-*")] == [
        header
    ]
    first_folder, _ = GenerationStore(spark, str(output)).obsolete_folders()
    assert_rows_equal(
        read_result_files(spark, first_folder),
        collect_dicts(make_records_df(["a", "b"])),
    )
    assert list(tmp_path.iterdir()) == [output]


def test_failed_write_preserves_previous_result(spark, tmp_path):
    output = f"{tmp_path}/100% é+"
    previous_df = make_records_df(["a", "b"])
    with pytest.raises(FileNotFoundError):
        read_result_files(spark, output)
    write_result_files(make_records_df(["replaced"]), output)
    write_result_files(previous_df, output)
    failing_expr = F.when(F.col("pdf_id") == 1, F.raise_error("lost"))
    with pytest.raises(Exception, match="lost"):
        write_result_files(
            make_records_df(["c", "d"]).repartition(2).withColumn("text", failing_expr),
            output,
        )
    # Simulate a run that crashed partway through committing its output files.
    uncommitted_folder = Path(GenerationStore(spark, output).next())
    uncommitted_folder.mkdir()
    (uncommitted_folder / "part-00000.txt").write_bytes(b"0`p`u`Failed``````\r\n")
    assert_rows_equal(read_result_files(spark, output), collect_dicts(previous_df))

    (tmp_path / "loose.csv").write_bytes(b"0`p`loose`Failed``````\r\n")
    loaded = parse_result_files(read_raw_result_files(spark, str(tmp_path)))
    assert_rows_equal(loaded.select("pdf_url"), zip(["a", "b", "loose"]))
    write_result_files(make_records_df(["e"]), output)
    assert_rows_equal(
        read_result_files(spark, output), collect_dicts(make_records_df(["e"]))
    )


@pytest.mark.parametrize(
    "job",
    [
        scraping.scrape_links,
        scraping.scrape_links_sampled,
        scraping.scrape_links_compat,
        scraping.scrape_links_entities,
        results.scrape_csv,
    ],
)
def test_job_overwrites_existing_output(spark, awkward_dir, tmp_path, job):
    write_result_files(make_records_df(["stale"] * 200), str(tmp_path))
    expected = collect_dicts(job(spark, awkward_dir, str(tmp_path)))
    assert_rows_equal(
        read_result_files(spark, str(tmp_path)).select("pdf_id", "dl_status"), expected
    )


def test_reload_overwrites_decoded_documents(spark, awkward_dir, sample_dir, tmp_path):
    folder = f"{tmp_path}/it's 100%"
    for data_dir in (sample_dir, awkward_dir):
        results.load_decoded_documents(spark, data_dir, folder, "decoded")
        expected = run_duckdb_query(data_dir, results.DECODED_RECORDS_SQL)
        assert_rows_equal(spark.sql("SELECT * FROM decoded"), expected)
    with pytest.raises(ValueError, match="not stored in"):
        results.load_decoded_documents(
            spark, awkward_dir, f"{tmp_path}/elsewhere", "decoded"
        )


def test_parser_matches_reference_on_malformed_files():
    rng = random.Random(5)
    fragments = [
        "7`p`u`Error`",
        "7`p`u`Success`s`1`",
        "`",
        "`",
        '"',
        '""',
        "\r\n",
        "\r",
        "\n",
        "x",
    ]
    fragments.append("pdf_id")
    contents = [
        "".join(rng.choices(fragments, k=rng.randrange(14))) for _ in range(8000)
    ]
    files = make_df(enumerate(contents), "file int, content string")
    assert_rows_equal(
        parse_result_files(files).drop("raw_record"), load_files(collect_dicts(files))
    )


def test_load_result_files_is_idempotent(spark, data_dir, tmp_path):
    files = read_table_rows(data_dir, "result_files")
    table = tmp_path.name
    expected = load_files(files)
    assert_rows_equal(
        results.load_result_files(spark, data_dir, str(tmp_path), table), expected
    )
    assert_rows_equal(
        results.load_result_files(spark, data_dir, str(tmp_path), table), expected
    )
    accepted = [record for record in expected if not record["reject_reason"]]
    assert_rows_equal(spark.sql(f"SELECT * FROM {table}"), accepted)
    contents = {file["file_path"]: file["content"] for file in files}
    rejects = collect_dicts(spark.table(f"{table}_rejects"))
    assert rejects and all(
        row["raw_record"] in contents[row["file_path"]] for row in rejects
    )


def test_parses_mentions_from_python_literals(spark, data_dir):
    expected = []
    for record in load_files(read_table_rows(data_dir, "result_files")):
        try:
            mentions = [
                [m.get(name) for name in MENTION_FIELDS]
                for m in ast.literal_eval(record["nlp"])
            ]
        except (ValueError, SyntaxError, AttributeError):
            continue
        record_key = record["file_path"], record["record_no"]
        expected.extend(
            (*record_key, n, record["pdf_url"], *values)
            for n, values in enumerate(mentions)
        )
    assert_rows_equal(entities.result_file_entities(spark, data_dir), expected)


def test_merge_is_idempotent_and_order_independent(spark, awkward_dir, tmp_path):
    records = read_table(spark, awkward_dir, "scrape_records")
    latest = LatestRecords(spark, str(tmp_path))
    for predicate in ("record_id > 100", "record_id <= 150", "record_id > 100"):
        latest.merge(records.filter(predicate))
    expected = run_duckdb_query(awkward_dir, results.LATEST_RECORDS_SQL)
    assert_rows_equal(latest.table.read().select(*expected[0]), expected)
    rejected_df = records.filter("pdf_url IS NULL OR dl_status = 'Error'")
    assert_rows_equal(latest.set_aside.read(), collect_dicts(rejected_df))


def test_output_is_partitioned_by_label(spark, awkward_dir, tmp_path):
    runs = results.run_label(spark, awkward_dir, f"{tmp_path}/runs")
    labels = {run["label"] for run in collect_dicts(runs)}
    partitions = {
        path.name.removeprefix("label=") for path in tmp_path.glob("runs/label=*")
    }
    assert (
        None in labels
        and len(partitions) == len(labels)
        and labels - {None} < partitions
    )

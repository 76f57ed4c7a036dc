"""The command line: scrape or archive links, export files, load results, or vectorize texts."""

import argparse
from collections.abc import Sequence

from pyspark.sql import SparkSession
from pyspark.sql import functions as F

from foliomill.deadline import DEFAULT_TIMEOUT_SECONDS
from foliomill.functions.pages import PageSelection
from foliomill.operators.annotating import NameListAnnotator
from foliomill.operators.archiving import Archive
from foliomill.operators.decoding import Decoder
from foliomill.operators.loading import ResultTables
from foliomill.operators.normalizing import STEMMERS, NounLexicon, english_stop_words
from foliomill.operators.scraping import ScrapeOptions, scrape_to_result_files
from foliomill.operators.vectors import VECTORIZERS, vectorize
from foliomill.session import build_session
from foliomill.sources.result_files import read_raw_result_files
from foliomill.sources.tables import SCHEMAS
from foliomill.sources.web import LiveWeb, StoredWeb, WebClient


def main(argv: Sequence[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="foliomill", description=__doc__)
    commands = parser.add_subparsers(required=True)
    for add_command in (
        _add_scrape_command,
        _add_archive_command,
        _add_compact_command,
        _add_export_command,
        _add_load_command,
        _add_vectorize_command,
    ):
        add_command(commands)
    args = parser.parse_args(argv)
    args.run(build_session(), args)


def _add_web_options(parser: argparse.ArgumentParser) -> None:
    source_group = parser.add_mutually_exclusive_group()
    source_group.add_argument(
        "--stored-web", help="Parquet of a stored crawl, to use instead of hosts"
    )
    source_group.add_argument(
        "--from-archive", help="an archive to use instead of hosts"
    )
    parser.add_argument(
        "--web-index", help="folder that keeps the stored crawl's index"
    )
    parser.add_argument(
        "--seconds", type=float, default=DEFAULT_TIMEOUT_SECONDS, help="time per file"
    )


def _create_web_client(spark: SparkSession, given: argparse.Namespace) -> WebClient:
    if given.stored_web:
        return StoredWeb(spark.read.parquet(given.stored_web), given.web_index)
    return (
        Archive(spark, given.from_archive)
        if given.from_archive
        else LiveWeb(given.seconds)
    )


def _add_scrape_command(commands) -> None:
    parser = commands.add_parser("scrape", help="scrape queued links into result files")
    parser.add_argument("links", help="Parquet with link_seq, from_page and pdf_url")
    parser.add_argument(
        "output", help="location of the result files, which a rerun replaces"
    )
    _add_web_options(parser)
    parser.add_argument("--max-pages", type=int, default=0, help="page cap; 0 is none")
    parser.add_argument(
        "--leading-pages", type=int, default=0, help="pages that every sample has"
    )
    parser.add_argument(
        "--sample-size", type=int, default=0, help="random pages; 0 reads all"
    )
    parser.add_argument("--budget", type=int, help="how many links to attempt")
    parser.add_argument(
        "--names", help="Parquet with the entity_name and ner values to look for"
    )
    parser.add_argument(
        "--legacy", action="store_true", help="use the rules of earlier runs"
    )
    parser.set_defaults(run=_run_scrape)


def _run_scrape(spark: SparkSession, given: argparse.Namespace) -> None:
    read_parquet = spark.read.parquet
    options = ScrapeOptions(
        pages=PageSelection(given.max_pages, given.leading_pages, given.sample_size),
        annotator=(
            NameListAnnotator.from_table(read_parquet(given.names))
            if given.names
            else None
        ),
        legacy=given.legacy,
        decoder=Decoder(seconds=given.seconds),
    )
    links_df = spark.read.schema(SCHEMAS["pdf_links"]).parquet(given.links)
    records_df = scrape_to_result_files(
        links_df, _create_web_client(spark, given), given.output, options, given.budget
    )
    status_cols = ["dl_status", "scrape_status", "is_fillable"]
    records_df.groupBy(status_cols).count().orderBy(status_cols).show(truncate=False)


def _add_archive_command(commands) -> None:
    parser = commands.add_parser(
        "archive", help="download linked files into an archive"
    )
    parser.add_argument("links", help="Parquet with pdf_url")
    parser.add_argument("archive", help="folder of the archive")
    _add_web_options(parser)
    parser.add_argument(
        "--only-missing", action="store_true", help="download no file again"
    )
    parser.set_defaults(run=_run_archive)


def _run_archive(spark: SparkSession, given: argparse.Namespace) -> None:
    archive = Archive(spark, given.archive)
    add_to_archive = archive.add_missing if given.only_missing else archive.add
    add_to_archive(spark.read.parquet(given.links), _create_web_client(spark, given))
    archive.entries().groupBy("visit").count().orderBy("visit").show()


def _add_compact_command(commands) -> None:
    parser = commands.add_parser(
        "compact", help="compact an archive and list what may be removed"
    )
    parser.add_argument("archive", help="folder of the archive")
    parser.add_argument(
        "--min-live-share", type=float, default=0.5, help="1 leaves no old body"
    )
    parser.set_defaults(run=_run_compact)


def _run_compact(spark: SparkSession, given: argparse.Namespace) -> None:
    archive = Archive(spark, given.archive)
    archive.compact(given.min_live_share)
    for folder in archive.obsolete_folders():
        print(folder)


def _add_export_command(commands) -> None:
    parser = commands.add_parser("export", help="write archived files to a folder")
    parser.add_argument("archive", help="folder of the archive")
    parser.add_argument("urls", help="Parquet with pdf_url")
    parser.add_argument("output", help="folder for the files")
    parser.add_argument(
        "--listing", help="new folder for a Parquet table of URLs and paths"
    )
    parser.set_defaults(run=_run_export)


def _run_export(spark: SparkSession, given: argparse.Namespace) -> None:
    listing_df = Archive(spark, given.archive).export(
        spark.read.parquet(given.urls), given.output
    )
    if given.listing:
        listing_df.write.parquet(given.listing)
    listing_df.groupBy(F.isnotnull("file_path").alias("exported")).count().show()


def _add_load_command(commands) -> None:
    parser = commands.add_parser(
        "load", help="load result files into a table for querying"
    )
    parser.add_argument("files", help="folder tree of result files")
    parser.add_argument(
        "output", help="folder for the accepted and the rejected records"
    )
    parser.add_argument("--table", default="scrape_results", help="name in the catalog")
    parser.set_defaults(run=_run_load)


def _run_load(spark: SparkSession, given: argparse.Namespace) -> None:
    tables = ResultTables(spark, given.output, given.table)
    tables.load(read_raw_result_files(spark, given.files))
    tables.all_records().groupBy("reject_reason").count().show()


def _add_vectorize_command(commands) -> None:
    parser = commands.add_parser(
        "vectorize", help="turn a text column into vectors in long form"
    )
    parser.add_argument("documents", help="Parquet with a text column")
    parser.add_argument("output", help="new folder for the vectors")
    parser.add_argument(
        "--key", nargs="+", help="columns to name each row by; default is all"
    )
    parser.add_argument("--text", default="text", help="the text column")
    parser.add_argument("--method", choices=VECTORIZERS, default="counter")
    parser.add_argument("--stemmer", choices=STEMMERS)
    parser.add_argument(
        "--lexicon", nargs=2, metavar=("LEMMAS", "EXCEPTIONS"), help="Parquet"
    )
    parser.add_argument(
        "--stop-words", help="'english', or Parquet with the column word"
    )
    parser.set_defaults(run=_run_vectorize)


def _run_vectorize(spark: SparkSession, given: argparse.Namespace) -> None:
    read_parquet = spark.read.parquet
    if given.stop_words == "english":
        stop_words = english_stop_words()
    else:
        stop_words = read_parquet(given.stop_words) if given.stop_words else None
    vectors_df = vectorize(
        read_parquet(given.documents),
        given.key,
        given.text,
        given.method,
        stop_words=stop_words,
        stemmer=given.stemmer,
        lemmatizer=(
            NounLexicon(*map(read_parquet, given.lexicon)) if given.lexicon else None
        ),
    )
    vectors_df.write.parquet(given.output)

"""End-to-end tests that run the CLI commands in sequence."""

import os

from foliomill.cli import main
from foliomill.sources.result_files import read_result_files
from tests.support.crawls import make_links_df, write_crawl
from tests.support.frames import assert_rows_equal, collect_dicts
from tests.support.plain_scraping import scrape_queue


def test_scrape_load_and_vectorize(spark, awkward_dir, tmp_path, capsys):
    links_path, web_path = (
        f"{awkward_dir}/{name}.parquet" for name in ("pdf_links", "web_files")
    )
    main(
        f"scrape {links_path} {tmp_path}/results --stored-web {web_path} --max-pages 2 --budget 9".split()
    )
    assert "Fillable PDF." in capsys.readouterr().out

    relative_dir = os.path.relpath(tmp_path)
    main(f"load {relative_dir}/results {relative_dir}/loaded --table from_cli".split())
    loaded_df = spark.table("from_cli").select(
        "pdf_id", "pdf_url", "is_fillable", "num_pages_scraped"
    )
    # One PDF declares two billion pages, which exceeds the limit allowed in result files.
    scraped = scrape_queue(awkward_dir, cap=2)[:9]
    assert_rows_equal(
        loaded_df,
        [record for record in scraped if "overcounted" not in record["pdf_url"]],
    )
    assert_rows_equal(
        spark.table("from_cli_rejects").select("reject_reason"), [("bad_value",)]
    )

    options = "--key pdf_id --stemmer porter --stop-words english"
    main(f"vectorize {tmp_path}/loaded/accepted {tmp_path}/vectors {options}".split())
    first_pdf_rows = collect_dicts(
        spark.read.parquet(f"{tmp_path}/vectors").filter("pdf_id = 0")
    )
    counts = {row["term"]: row["value"] for row in first_pdf_rows}
    assert counts["quill"] == 2 and "and" not in counts


def test_archive_export_and_scrape_from_archive(spark, awkward_dir, tmp_path):
    links_path, web_path = (
        f"{awkward_dir}/{name}.parquet" for name in ("pdf_links", "web_files")
    )
    main(f"archive {links_path} {tmp_path}/archive --stored-web {web_path}".split())
    main(
        f"export {tmp_path}/archive {links_path} {tmp_path}/files --listing {tmp_path}/listing".split()
    )
    exported_rows = (
        spark.read.parquet(f"{tmp_path}/listing").dropna(subset="file_path").collect()
    )
    downloaded_urls = {
        r["pdf_url"] for r in scrape_queue(awkward_dir) if r["dl_status"] == "Success"
    }
    assert {row.pdf_url for row in exported_rows} == downloaded_urls
    assert all((tmp_path / "files" / row.file_path).is_file() for row in exported_rows)

    main(
        f"scrape {links_path} {tmp_path}/results --from-archive {tmp_path}/archive".split()
    )
    results_df = read_result_files(spark, f"{tmp_path}/results")
    assert_rows_equal(
        results_df.select("pdf_id", "dl_status", "num_pages"), scrape_queue(awkward_dir)
    )


def test_compact_prints_obsolete_folder(tmp_path, capsys):
    write_crawl(tmp_path / "crawl", 1, 4)
    archive_args = f"{tmp_path}/archive --stored-web {tmp_path}/crawl"
    for n_links, options in ((3, ""), (2, ""), (4, "--only-missing")):
        make_links_df(range(n_links)).write.parquet(f"{tmp_path}/links-{n_links}")
        main(f"archive {tmp_path}/links-{n_links} {archive_args} {options}".split())
    capsys.readouterr()
    main(["compact", f"{tmp_path}/archive"])
    (obsolete_folder,) = (
        line for line in capsys.readouterr().out.splitlines() if "/bodies/" in line
    )
    assert "/bodies/load=0/" in obsolete_folder

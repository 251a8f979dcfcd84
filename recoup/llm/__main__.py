"""Command-line entry point for the corpus jobs: ``python -m recoup.llm JOB SOURCE OUT``."""

import argparse
import inspect
from collections.abc import Sequence

from pyspark.sql import SparkSession

from recoup.llm import arc, queries, warc
from recoup.llm.archives import read_archive_files
from recoup.session import build_session
from recoup.sources import filesystem

TABLE_JOBS = (
    queries.document_toxicity,
    queries.document_languages,
    queries.near_duplicate_groups,
    queries.repeated_passage_removal,
    queries.piece_round_trip,
    queries.packed_documents,
    queries.embedding_neighbours,
)


def convert_archives(spark: SparkSession, source: str, out: str) -> None:
    """Convert a directory of ARC files to WARC files with revisit records, and report parse errors."""
    records = arc.read_arc(read_archive_files(spark, source))
    warc.write_warc(
        warc.deduplicate_payloads(arc.convert_to_warc(records)),
        filesystem.join(out, "warc"),
    )
    parse_errors = records.filter("problem IS NOT NULL").select(
        "archive", "offset", "problem"
    )
    parse_errors.write.parquet(filesystem.join(out, "problems.parquet"))


def main(argv: Sequence[str] | None = None) -> None:
    parser = argparse.ArgumentParser(
        prog="recoup.llm", description="Jobs on text corpora."
    )
    subparsers = parser.add_subparsers(required=True, metavar="job")
    for job in (*TABLE_JOBS, convert_archives):
        subparser = subparsers.add_parser(job.__name__, help=inspect.getdoc(job))
        subparser.add_argument(
            "source",
            help="folder with the input tables, each as <name>.parquet, or the archives",
        )
        subparser.add_argument("out", help="new folder for the result")
        subparser.set_defaults(job=job)
    args = parser.parse_args(argv)
    if args.job is convert_archives:
        convert_archives(build_session(), args.source, args.out)
    else:
        args.job(build_session(), args.source).write.parquet(args.out)


if __name__ == "__main__":
    main()

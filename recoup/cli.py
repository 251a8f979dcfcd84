"""The command line: whole runs, single stages, reports, incremental loads and streams."""

import argparse
import inspect
import logging
from argparse import Namespace
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from recoup import schemas
from recoup.catalog import BATCH_JOBS, STREAMING_JOBS, get_job_description
from recoup.experiments import reports, sql_reports
from recoup.experiments.cash import DailyRecoveryStore
from recoup.plans import publishing, runs, stages
from recoup.plans.run_folder import TABLE_FORMATS, RunFolder
from recoup.policy import SEED, STANDARD_OFFERS, OfferPolicy
from recoup.portfolio.offers import load_draft_policy
from recoup.portfolio.refresh import LOAN_STATE_SCHEMA, PortfolioTable
from recoup.reporting import log, log_report
from recoup.schemas import LOAN_ID
from recoup.session import build_session
from recoup.sources import files, filesystem
from recoup.sources.lines import read_lines
from recoup.sources.tables import read_tables
from recoup.streaming.feeds import MAX_FILES_PER_BATCH

Command = Callable[[SparkSession, Namespace], None]

_OPTIONS = {
    "--out": {"help": "folder for the outputs"},
    "--data": {"help": "folder with the input tables, each as <name>.parquet"},
    "--applications": {"help": "CSV or Parquet table of loan applications"},
    "--deliveries": {
        "help": "folder of application CSV files, each with its own header"
    },
    "--risk-config": {
        "help": "JSON file with low_min_ext_score, high_max_ext_score or both"
    },
    "--offer-matrix": {
        "nargs": 2,
        "metavar": ("TABLE", "NAME"),
        "help": "a drafted matrix for the standard one",
    },
    "--format": {
        "choices": TABLE_FORMATS,
        "default": TABLE_FORMATS[0],
        "help": "format of the stage tables",
    },
    "--responses": {"help": "CSV or Parquet log of responses"},
    "--fraction": {
        "type": float,
        "default": 0.5,
        "help": "Treatment's share of each bucket",
    },
    "--seed": {"type": int, "default": SEED, "help": "seed of the split"},
    "--enrolments": {"help": "CSV or Parquet roster of the running experiment"},
    "--resume": {"action": "store_true", "help": "start at the first unfinished stage"},
    "--results": {"help": "CSV or Parquet results table"},
    "--input-spelling": {
        "action": "store_true",
        "help": "spell the applications' own columns in upper case",
    },
    "--updates": {"help": "CSV or Parquet batch of new, changed and deleted loans"},
    "--repayments": {"help": "CSV or Parquet load of the payment ledger"},
    "--export": {
        "action": "store_true",
        "help": "also write the current rows as the plain table current.parquet",
    },
    "--feeds": {
        "help": "folder in which each feed's Parquet files land, in a folder named like its table"
    },
    "--every": {
        "help": "keep running at this interval, such as '5 minutes'; otherwise stop once caught up"
    },
    "--files-per-batch": {
        "type": int,
        "default": MAX_FILES_PER_BATCH,
        "help": "most files per feed and micro-batch",
    },
    "statement": {
        "help": f"a query on the relation ab, or one of: {', '.join(sql_reports.REPORTS)}"
    },
    "job": {
        "choices": BATCH_JOBS,
        "metavar": "job",
        "help": "a name from 'recoup list'",
    },
    "stream": {"choices": STREAMING_JOBS},
}


def main(arguments: Sequence[str] | None = None) -> int:
    """Run one command. The exit code is 1 if its input or config was refused."""
    options = _build_parser().parse_args(arguments)
    if options.command is None:
        for name, job in (BATCH_JOBS | STREAMING_JOBS).items():
            print(
                f"{'job' if name in BATCH_JOBS else 'stream'} {name}: {get_job_description(job)}"
            )
        return 0
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    log.setLevel(logging.INFO)
    try:
        options.command(build_session(), options)
    except (FileNotFoundError, ValueError) as error:
        log.error("\n".join([str(error), *getattr(error, "__notes__", [])]))
        return 1
    return 0


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="recoup", description="Debt-recovery experiments on loan portfolios."
    )
    commands = parser.add_subparsers(required=True, metavar="command")

    def add(command: Command, needs: str, takes: str = "", one_of: str = "") -> None:
        own = commands.add_parser(
            command.__name__.lstrip("_"),
            help=command.__doc__,
            description=command.__doc__,
        )
        own.set_defaults(command=command)
        for name in needs.split():
            own.add_argument(
                name,
                **_OPTIONS[name],
                **({"required": True} if name.startswith("-") else {}),
            )
        alternatives = (
            own.add_mutually_exclusive_group(required=True) if one_of else None
        )
        for name in one_of.split():
            alternatives.add_argument(name, **_OPTIONS[name])
        for name in takes.split():
            own.add_argument(name, **_OPTIONS[name])

    whole_run = "--risk-config --offer-matrix --format --resume"
    add(_run, "--applications --responses --out", f"{whole_run} --fraction --seed")
    add(_observe, "--applications --enrolments --responses --out", whole_run)
    add(
        _profile,
        "--out",
        "--risk-config --format",
        one_of="--applications --deliveries",
    )
    add(_offer, "--out", "--offer-matrix --format")
    add(_experiment, "--responses --out", "--fraction --seed --format")
    add(_readout, "--out", "--results --format")
    add(_publish, "--results --out", "--input-spelling")
    add(_sql, "statement --results", "--out")
    add(_job, "job --data --out")
    add(_refresh, "--applications --updates --out", "--export")
    add(_restate, "--repayments --enrolments --out", "--export")
    add(_stream, "stream --feeds --out", "--data --every --files-per-batch --export")
    commands.add_parser("list", help="Name the batch and streaming jobs.").set_defaults(
        command=None
    )
    return parser


def _run(spark: SparkSession, options: Namespace) -> None:
    """Run all four stages, from the applications to the reports and the BI master."""
    split = options.fraction, options.seed
    runs.run_experiment(
        spark,
        _build_portfolio(spark, options),
        _folder(options),
        options.responses,
        *split,
        options.resume,
    )


def _observe(spark: SparkSession, options: Namespace) -> None:
    """Build and summarize the results of a running experiment, whose arms are in a roster."""
    logs = options.enrolments, options.responses
    runs.run_observation(
        spark, _build_portfolio(spark, options), _folder(options), *logs, options.resume
    )


def _profile(spark: SparkSession, options: Namespace) -> None:
    """Stage one: profile an application table, or a folder of raw deliveries."""
    if options.deliveries:
        stages.delivery_profile_stage(
            read_lines(spark, options.deliveries), _folder(options), options.risk_config
        )
    else:
        stages.profile_stage(
            spark, options.applications, _folder(options), options.risk_config
        )


def _offer(spark: SparkSession, options: Namespace) -> None:
    """Stage two: give each stored profile its offer."""
    stages.offer_stage(spark, _folder(options), _load_policy(spark, options))


def _experiment(spark: SparkSession, options: Namespace) -> None:
    """Stage three: split the stored offers into arms and value the responses."""
    responses = files.read_columns_by_name(
        spark, options.responses, {LOAN_ID: schemas.RESPONSES[LOAN_ID]}
    )
    stages.experiment_stage(
        spark, _folder(options), responses, options.fraction, options.seed
    )


def _readout(spark: SparkSession, options: Namespace) -> None:
    """Stage four: write the reports and the BI master for the stored results, or for any others."""
    stages.readout_stage(spark, _folder(options), options.results)


def _publish(spark: SparkSession, options: Namespace) -> None:
    """Write the reports and the BI master of a results table under the fixed names that a dashboard links to."""
    required = (*reports.READOUT_COLUMNS, "amt_credit", "strategy_response_rate")
    publishing.publish(
        stages.read_results(spark, options.results, required),
        options.out,
        options.input_spelling,
    )


def _sql(spark: SparkSession, options: Namespace) -> None:
    """Run a starter report, or any other SQL, on a results table."""
    statement = sql_reports.REPORTS.get(options.statement, options.statement)
    answer = sql_reports.run_report(
        stages.read_results(spark, options.results, required=()), statement
    )
    if options.out:
        answer = files.store_csv(answer, filesystem.join(options.out, "answer.csv"))
    if not log_report(options.statement, answer) and not options.out:
        raise ValueError(
            "the answer is too long for the log: give --out to store all of it"
        )


def _job(spark: SparkSession, options: Namespace) -> None:
    """Run a batch job on a data folder, and store its result as result.parquet."""
    job = BATCH_JOBS[options.job]
    outputs = (
        {"out_dir": options.out}
        if "out_dir" in inspect.signature(job).parameters
        else {}
    )
    result = job(spark, options.data, **outputs)
    log_report(
        options.job,
        files.store_parquet(result, filesystem.join(options.out, "result.parquet")),
    )


def _refresh(spark: SparkSession, options: Namespace) -> None:
    """Merge a batch of updates into the stored portfolio, which starts as the applications."""
    portfolio = PortfolioTable(spark, options.out)
    portfolio.start_from(
        files.read_columns_by_name(spark, options.applications, schemas.APPLICATIONS)
    )
    portfolio.apply(
        files.read_columns_by_name(spark, options.updates, LOAN_STATE_SCHEMA)
    )
    log.info(
        "The portfolio holds %d loans",
        _export_if_requested(portfolio.read(), options).count(),
    )


def _restate(spark: SparkSession, options: Namespace) -> None:
    """Add a ledger load to the daily recovery per arm, correcting the days that it touches."""
    recovery = DailyRecoveryStore(spark, options.out)
    repayments = files.read_columns_by_name(
        spark, options.repayments, recovery.ledger.schema
    )
    recovery.load(
        repayments,
        files.read_columns_by_name(spark, options.enrolments, schemas.ENROLMENTS),
    )
    log_report(
        "Daily recovery",
        _export_if_requested(recovery.read(), options).orderBy(
            "paid_on", "arm", ascending=False
        ),
    )


def _stream(spark: SparkSession, options: Namespace) -> None:
    """Start a streaming job, or resume it on the same output folder."""
    job_type = STREAMING_JOBS[options.stream]
    if job_type.fixed_tables and not options.data:
        raise ValueError(
            f"{options.stream} needs --data, a folder with: {', '.join(job_type.fixed_tables)}"
        )
    job = job_type(
        spark, options.out, *read_tables(spark, options.data, *job_type.fixed_tables)
    )
    job.start(
        *job.open_feeds(options.feeds, options.files_per_batch), every=options.every
    ).awaitTermination()
    log_report(options.stream, _export_if_requested(job.read(), options))


def _export_if_requested(table: DataFrame, options: Namespace) -> DataFrame:
    return (
        files.store_parquet(table, filesystem.join(options.out, "current.parquet"))
        if options.export
        else table
    )


def _folder(options: Namespace) -> RunFolder:
    return RunFolder(options.out, options.format)


def _build_portfolio(spark: SparkSession, options: Namespace) -> runs.Portfolio:
    return runs.Portfolio(
        options.applications, options.risk_config, _load_policy(spark, options)
    )


def _load_policy(spark: SparkSession, options: Namespace) -> OfferPolicy:
    if not options.offer_matrix:
        return STANDARD_OFFERS
    path, name = options.offer_matrix
    return load_draft_policy(
        files.read_columns_by_name(spark, path, schemas.OFFER_RULES), name
    )

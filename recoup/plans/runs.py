"""End-to-end pipeline runs. Stages execute in order, and a run stops at the first failure and can resume from it."""

import json
from collections.abc import Callable, Sequence
from dataclasses import asdict, dataclass
from functools import partial

from pyspark.sql import SparkSession

from recoup import schemas
from recoup.plans import stages
from recoup.plans.run_folder import RunFolder
from recoup.plans.tallies import RunAggregates
from recoup.policy import SEED, STANDARD_OFFERS, OfferPolicy
from recoup.reporting import log
from recoup.schemas import LOAN_ID
from recoup.sources import files, filesystem


@dataclass(frozen=True)
class Portfolio:
    """Inputs to the profile and offer stages."""

    applications_path: str
    risk_config: str | None = None
    policy: OfferPolicy = STANDARD_OFFERS


@dataclass(frozen=True)
class _Stage:
    name: str
    outputs: Sequence[str]
    start: Callable[[], object]


def run_experiment(
    spark: SparkSession,
    portfolio: Portfolio,
    run: RunFolder,
    responses_path: str,
    fraction: float = 0.5,
    seed: int = SEED,
    resume: bool = False,
) -> list[str]:
    """Run the profile, offer, experiment and readout stages. Return the names of the stages that ran.

    With ``resume``, the run restarts at its first incomplete stage. The settings and input paths must match
    the original run, and the input data is assumed to be unchanged.
    """
    tallies = RunAggregates(spark, run)

    def run_experiment_stage() -> None:
        responses = files.read_columns_by_name(
            spark, responses_path, {LOAN_ID: schemas.RESPONSES[LOAN_ID]}
        )
        stages.experiment_stage(spark, run, responses, fraction, seed, tallies=tallies)

    pipeline = [
        *_build_offer_stages(spark, portfolio, run, tallies),
        _Stage(
            "experiment",
            [run.results.path, run.report(stages.ARM_SUMMARY)],
            run_experiment_stage,
        ),
        _Stage(
            "readout",
            [run.report(name) for name in stages.READOUT_OUTPUTS],
            partial(stages.readout_stage, spark, run, tallies=tallies),
        ),
    ]
    _save_or_validate_settings(
        spark,
        run,
        portfolio,
        {"fraction": fraction, "seed": seed, "responses": responses_path},
        resume,
    )
    return _run_stages(spark, run, pipeline, resume)


def run_observation(
    spark: SparkSession,
    portfolio: Portfolio,
    run: RunFolder,
    enrolments_path: str,
    responses_path: str,
    resume: bool = False,
) -> list[str]:
    """Build profiles and offers, join a running experiment's enrolments and summarize. Return the names of the stages that ran."""

    def run_observation_stage() -> None:
        enrolments = files.read_columns_by_name(
            spark, enrolments_path, schemas.ENROLMENTS
        )
        responses = files.read_columns_by_name(
            spark, responses_path, schemas.RESPONSES, required=[LOAN_ID, "responded_at"]
        )
        stages.observation_stage(spark, run, enrolments, responses)

    pipeline = [
        *_build_offer_stages(spark, portfolio, run, RunAggregates(spark, run)),
        _Stage("observation", [run.results.path], run_observation_stage),
        _Stage(
            "summary",
            [run.report(stages.ARM_SUMMARY)],
            partial(stages.summary_stage, spark, run),
        ),
    ]
    _save_or_validate_settings(
        spark,
        run,
        portfolio,
        {"enrolments": enrolments_path, "responses": responses_path},
        resume,
    )
    return _run_stages(spark, run, pipeline, resume)


def _save_or_validate_settings(
    spark: SparkSession,
    run: RunFolder,
    portfolio: Portfolio,
    extra_settings: dict,
    resume: bool,
) -> None:
    """Save a new run's settings to its folder, or check that a resumed run's settings match the saved ones."""
    settings = {
        "applications": portfolio.applications_path,
        "thresholds": asdict(stages.read_thresholds(spark, portfolio.risk_config)),
        "offers": asdict(portfolio.policy),
        **extra_settings,
    }
    settings_json = json.dumps(settings, indent=2, sort_keys=True)
    if not resume:
        filesystem.write_text(spark, run.settings, settings_json)
    elif (
        filesystem.exists(spark, run.settings)
        and filesystem.read_text(spark, run.settings) != settings_json
    ):
        raise ValueError(
            f"the run can't be resumed with other settings than those in {run.settings}"
        )


def _run_stages(
    spark: SparkSession, run: RunFolder, pipeline: Sequence[_Stage], resume: bool
) -> list[str]:
    num_completed = _count_completed_stages(spark, run, pipeline) if resume else 0
    for stage in pipeline[:num_completed]:
        log.info("Reusing the %s stage", stage.name)
    for stage in pipeline[num_completed:]:
        log.info("Starting the %s stage", stage.name)
        try:
            stage.start()
        except Exception as error:
            error.add_note(
                f"The run stopped in the {stage.name} stage; earlier outputs are in place."
            )
            raise
    return [stage.name for stage in pipeline[num_completed:]]


def _count_completed_stages(
    spark: SparkSession, run: RunFolder, pipeline: Sequence[_Stage]
) -> int:
    """Count the leading stages that are complete. Outputs older than their input are treated as stale."""
    input_time = filesystem.get_modification_time(spark, run.settings) or 0
    for index, stage in enumerate(pipeline):
        commit_times = [
            filesystem.get_commit_time(spark, output) for output in stage.outputs
        ]
        if None in commit_times or min(commit_times) < input_time:
            return index
        input_time = max(commit_times)
    return len(pipeline)


def _build_offer_stages(
    spark: SparkSession, portfolio: Portfolio, run: RunFolder, tallies: RunAggregates
) -> list[_Stage]:
    run_profile_stage = partial(
        stages.profile_stage,
        spark,
        portfolio.applications_path,
        run,
        portfolio.risk_config,
        tallies,
    )
    return [
        _Stage("profile", [run.profiles.path], run_profile_stage),
        _Stage(
            "offer",
            [run.offers.path],
            partial(stages.offer_stage, spark, run, portfolio.policy, tallies),
        ),
    ]

"""Registry of batch and streaming jobs, keyed by name."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame

from recoup.contacts import queries as contacts
from recoup.experiments import queries as experiments
from recoup.models import queries as models
from recoup.plans import queries as plans
from recoup.portfolio import queries as portfolio
from recoup.sources import queries as sources
from recoup.streaming.allocation import AdaptiveAllocation
from recoup.streaming.arm_monitor import ArmMonitor
from recoup.streaming.contact_feed import ChannelWindows, ContactIngest, FloodAlerts
from recoup.streaming.feeds import FeedJob
from recoup.streaming.follow_ups import UnansweredContacts
from recoup.streaming.offer_upsert import OfferUpsert
from recoup.streaming.settlements import SettlementTracker

# Every public function in a ``queries`` module is a job that takes a session and a data directory.
BATCH_JOBS: dict[str, Callable[..., DataFrame]] = {
    name: job
    for module in (plans, sources, portfolio, experiments, contacts, models)
    for name, job in vars(module).items()
    if inspect.isfunction(job)
    and job.__module__ == module.__name__
    and not name.startswith("_")
}

STREAMING_JOBS: dict[str, type[FeedJob]] = {
    "contact_ingest": ContactIngest,
    "channel_windows": ChannelWindows,
    "flood_alerts": FloodAlerts,
    "arm_monitor": ArmMonitor,
    "offer_upsert": OfferUpsert,
    "settlement_tracker": SettlementTracker,
    "unanswered_contacts": UnansweredContacts,
    "adaptive_allocation": AdaptiveAllocation,
}


def get_job_description(job: Callable) -> str:
    """Return the first line of a job's docstring."""
    return inspect.getdoc(job).splitlines()[0]

"""Domain constants and default business rules. Jobs take the rules as arguments, so any of them can be overridden."""

from collections.abc import Mapping
from dataclasses import dataclass
from datetime import timedelta
from typing import NamedTuple

SEED = 42

ARMS = CONTROL, TREATMENT = ("Control", "Treatment")
HOLDOUT = "Holdout"
BUCKETS = CURRENT, DPD_1_30, DPD_31_60, DPD_61_90 = (
    "Current",
    "DPD_1_30",
    "DPD_31_60",
    "DPD_61_90",
)
TIERS = LOW, MEDIUM, HIGH = ("Low", "Medium", "High")
CHANNELS = CALL, SMS, EMAIL = ("CALL", "SMS", "EMAIL")
WINDOWS = MORNING, AFTERNOON, EVENING = (
    "Morning (9-11 AM)",
    "Afternoon (2-4 PM)",
    "Evening (6-8 PM)",
)

# Hours of the day covered by each contact window.
WINDOW_HOURS = {MORNING: (9, 10), AFTERNOON: (14, 15), EVENING: (18, 19)}

SEGMENT = ("dpd_bucket", "risk_tier")

# Contact log outcomes, and how long a borrower has to respond to an attempt.
REACHED = "reached"
FAILED = "failed"
WRONG_PERSON = "wrong_person"
RESPONSE_PERIOD = timedelta(hours=72)

# Frequency cap: the maximum number of contact attempts per borrower within the cap period.
CONTACT_CAP = 7
CAP_PERIOD = timedelta(days=7)


class Offer(NamedTuple):
    offer_type: str
    discount_pct: int
    urgency_flag: bool


class OfferRates(NamedTuple):
    base_response_rate: float
    recovery_rate_if_responded: float


@dataclass(frozen=True)
class OfferPolicy:
    """The offer for each DPD bucket and risk tier, and the expected response and recovery rates per offer type."""

    matrix: Mapping[str, Mapping[str, Offer]]
    fallback: Offer
    rates: Mapping[str, OfferRates]


@dataclass(frozen=True)
class ContactStrategy:
    """The Control arm's baseline contact settings and the assumed uplift from personalizing them in Treatment."""

    control_channel: str
    control_window: str
    control_offer: str
    control_response_rate: float
    control_recovery_rate: float
    channel_gain: Mapping[str, float]
    unknown_channel_gain: float
    timing_gain: float
    urgency_bonus: float
    max_response_rate: float


# Default offer matrix, with each offer type's response rate and its recovery rate given a response.
STANDARD_OFFERS = OfferPolicy(
    matrix={
        CURRENT: {
            LOW: Offer("Payment Reminder", 0, False),
            MEDIUM: Offer("Payment Reminder", 0, False),
            HIGH: Offer("Early Intervention", 0, True),
        },
        DPD_1_30: {
            LOW: Offer("Payment Reminder", 0, False),
            MEDIUM: Offer("Settlement Offer", 5, False),
            HIGH: Offer("Settlement Offer", 8, True),
        },
        DPD_31_60: {
            LOW: Offer("Settlement Offer", 5, False),
            MEDIUM: Offer("Settlement Offer", 10, True),
            HIGH: Offer("Restructuring Proposal", 0, True),
        },
        DPD_61_90: {
            LOW: Offer("Settlement Offer", 12, True),
            MEDIUM: Offer("Restructuring Proposal", 0, True),
            HIGH: Offer("Legal Warning + Offer", 15, True),
        },
    },
    fallback=Offer("Payment Reminder", 0, False),
    rates={
        "Payment Reminder": OfferRates(0.45, 1.00),
        "Early Intervention": OfferRates(0.55, 0.90),
        "Settlement Offer": OfferRates(0.38, 0.85),
        "Restructuring Proposal": OfferRates(0.30, 0.60),
        "Legal Warning + Offer": OfferRates(0.22, 0.50),
    },
)

# Default contact settings for Control and assumed uplift factors for Treatment.
STANDARD_STRATEGY = ContactStrategy(
    control_channel=CALL,
    control_window=MORNING,
    control_offer="Payment Reminder",
    control_response_rate=0.38,
    control_recovery_rate=0.90,
    channel_gain={CALL: 1.15, SMS: 1.12, EMAIL: 1.10},
    unknown_channel_gain=1.10,
    timing_gain=1.20,
    urgency_bonus=0.05,
    max_response_rate=0.95,
)

"""Small synthetic tables covering the edge cases that the inputs may contain.

Values are sampled from short lists, so ties and boundary values are frequent. Nulls, NaN and duplicate rows are
common, one hot-key loan accounts for a third of each loan event log, and timestamps span a daylight-saving transition.
"""

import csv
import io
import math
import random
from collections.abc import Callable, Sequence
from datetime import datetime, timedelta
from decimal import Decimal

from recoup import policy
from recoup.schemas import APPLICATIONS

NUM_LOANS = 240
HOT_KEY_LOAN_ID = 7
START_TIME = datetime(2025, 3, 2, 2, 30)

_SCORES = [None, math.nan, 0.0, 0.25, 0.45, 0.5, 0.6, 0.65, 0.8, 1.5]
_CHANNELS = [*policy.CHANNELS, *policy.CHANNELS, " sms", "Call ", "LETTER", "", None]
_LOAN_VALUES = {
    "target": [0, 0, 0, 1, 1, 2, None],
    "amt_credit": [100.0, 250.0, 300.004, 1_234.56, 1e6, 0.0, -50.0, math.nan, None],
    "amt_annuity": [0.0, 20_000.0, 35_000.0, 36_000.0, -1.0, math.nan, None],
    "amt_income_total": [0.0, 1e5, 1e5, 2e5, 3e8, math.nan, None],
    "days_birth": [0, 400, -7_300, -10_950, -16_425, -21_900, -45_000, -(2**31), None],
    "days_employed": [0, 365_243, -1_095, -1_113, -1_114, -9_000, None],
    "code_gender": ["F", "M", "X", " f", "M ", "É", None],
    "name_contract_type": ["Cash loans", "Revolving loans", ' "Cash", loans ', None],
    "amt_goods_price": [0.0, 500.0, 700.5, math.nan, None],
    "cnt_fam_members": [0.0, 1.0, 2.0, 5.0, math.nan, None],
    "region_rating_client": [1, 2, 2, 3, 3, -1, 9, None],
    "ext_source_1": _SCORES,
    "ext_source_2": _SCORES,
    "ext_source_3": _SCORES,
}
_HISTORY_VALUES = {
    "experiment_id": [1, 1, 1, 2, 3, 4],
    "sk_id_curr": [None] * 20 + [1] * 60 + list(range(2, 120)),
    "arm": [*policy.ARMS] * 4 + ["control", "Treatment ", "", None],
    "dpd_bucket": [*policy.BUCKETS] * 3 + ["DPD_91_PLUS", " Current", None],
    "risk_tier": [*policy.TIERS] * 3 + ["low", "", None],
    "strategy_channel": [*policy.CHANNELS, "sms", None],
    "strategy_window": [*policy.WINDOWS, None],
    "strategy_offer": [*policy.STANDARD_OFFERS.rates, 'Offer, "new"\nstyle', None],
    "discount_pct": [0, 5, None],
    "urgency_flag": [True, False, None],
    "strategy_response_rate": [0.0, 0.38, 0.5, 1.0, 1.4, -0.2, math.nan, None],
    "responded": [0, 0, 1, 1, None],
    "amount_recovered": [
        0.0,
        0.0,
        0.0,
        100.0,
        100.0,
        250.25,
        1e6,
        -5.0,
        math.nan,
        None,
    ],
    "age_years": [0.0, 29.9, 30.0, 61.5, math.inf, None],
    "employment_years": [0.1],
    "dti": [0.0, 0.2, 0.35, 3.0, math.inf, -math.inf, math.nan, None],
    "ext_score_avg": _SCORES,
}
_THRESHOLD_CONFIGS = [
    "{}",
    '{"low_min_ext_score": 0.6, "high_max_ext_score": 0.5}',
    '{"low_min_ext_score": 2, "high_max_ext_score": -1}',
    '{"low_min_ext_score": "typo", "low_min_ext_score": 8e-1}',
    '{"low_min_ext_score": 0.45}',
    '{"low_min_ext_score": true}',
    '{"low_min_ext_score": 0.7} and more',
    "{'low_min_ext_score': 0.7}",
    '{"owner": 1}',
    "[]",
    "",
    None,
]


def generate_edge_case_tables(seed: int) -> dict[str, list[dict]]:
    rng = random.Random(seed)

    def sample_fields(choices: dict[str, Sequence]) -> dict:
        return {name: rng.choice(values) for name, values in choices.items()}

    def sample_timestamp(days: int) -> datetime:
        hours = rng.choice([0, 0, 0, 7, 12, 16])
        microseconds = rng.choice([0, 0, 0, 0, 1])
        return START_TIME + timedelta(
            days=rng.randrange(days), hours=hours, microseconds=microseconds
        )

    def generate_events(
        size: int,
        columns: Sequence[str],
        days: int,
        make_fields: Callable[[], dict],
        loan_ids: Sequence,
    ) -> list[dict]:
        id_col, event_time_col, arrival_time_col = columns
        records = []
        for event_id in rng.sample(range(size), size):
            event_time = sample_timestamp(days)
            delay = timedelta(hours=rng.choice([0, 0, 1, 2, 480]))
            loan_id = HOT_KEY_LOAN_ID if rng.random() < 1 / 3 else rng.choice(loan_ids)
            records.append(
                {
                    id_col: event_id,
                    "sk_id_curr": loan_id,
                    event_time_col: event_time,
                    arrival_time_col: event_time + delay,
                    **make_fields(),
                }
            )
        return rng.sample(
            records + records[: size // 10] + records[:1] * 40, size + size // 10 + 40
        )

    def sample_attempt() -> dict:
        contact_point_ids = [None, 3, *range(2_000)]
        costs = [None, Decimal("0.05"), Decimal("12.50")]
        outcomes = [
            "reached",
            "reached",
            "no_answer",
            "failed",
            "wrong_person",
            "Reached",
            None,
        ]
        return sample_fields(
            {
                "channel": _CHANNELS,
                "contact_point_id": contact_point_ids,
                "outcome": outcomes,
                "cost_amt": costs,
            }
        )

    def sample_payment() -> dict:
        return sample_fields(
            {
                "amount": [
                    None,
                    *map(
                        Decimal,
                        ["0.00", "50.00", "100.00", "100.00", "250.00", "-100.00"],
                    ),
                ]
            }
        )

    def sample_acceptance() -> dict:
        due_dates = [
            None,
            *(
                START_TIME.date() + timedelta(days=days)
                for days in (0, 10, 20, 30, 40, 50, 120, 121)
            ),
        ]
        amounts = [
            None,
            *map(Decimal, ["0.00", "-5.00", "50.00", "100.00", "100.00", "350.00"]),
        ]
        return sample_fields(
            {
                "offer_type": ["Settlement Offer", " plan", None],
                "agreed_amt": amounts,
                "due_on": due_dates,
            }
        )

    def sample_consent() -> dict:
        return sample_fields(
            {
                "contact_point_id": [None, *[3] * 200, *range(400)],
                "is_allowed": [True, False, False, None],
            }
        )

    def sample_update() -> dict:
        fields = (
            sample_fields(_LOAN_VALUES)
            if rng.random() < 0.5
            else dict.fromkeys(_LOAN_VALUES)
        )
        return {**fields, "is_deleted": rng.random() < 0.2}

    update_loan_ids = range(NUM_LOANS - 60, NUM_LOANS + 20)
    event_loan_ids = [None, None, *range(0, NUM_LOANS + 20, 3)]
    applications = [
        {
            "sk_id_curr": n,
            **sample_fields({**_LOAN_VALUES, "branch_id": [1, 1, 1, 2, None]}),
        }
        for n in range(NUM_LOANS)
    ]
    applications[HOT_KEY_LOAN_ID]["amt_credit"] = 5_000.0
    arms = [*policy.ARMS] * 3 + ["Holdout", "control"]
    enrolments = [
        {"sk_id_curr": n, "arm": rng.choice(arms), "enrolled_at": sample_timestamp(12)}
        for n in range(30, NUM_LOANS + 10)
    ]
    history = [sample_fields(_LOAN_VALUES | _HISTORY_VALUES) for _ in range(900)]
    updates = generate_events(
        400,
        ["update_id", "changed_at", "received_at"],
        45,
        sample_update,
        update_loan_ids,
    )
    timestamps_after_gap = dict.fromkeys(
        ["changed_at", "received_at"], datetime(2025, 7, 1)
    )
    return {
        "applications": applications,
        "application_updates": [
            *updates,
            {
                "update_id": 999,
                "sk_id_curr": 1,
                **timestamps_after_gap,
                **sample_update(),
            },
        ],
        "intake_lines": _generate_intake_lines(rng, applications),
        "enrolments": [
            *enrolments,
            {
                "sk_id_curr": HOT_KEY_LOAN_ID,
                "arm": policy.TREATMENT,
                "enrolled_at": sample_timestamp(5),
            },
        ],
        "contact_attempts": generate_events(
            1_500,
            ["attempt_id", "attempted_at", "logged_at"],
            20,
            sample_attempt,
            event_loan_ids,
        ),
        "responses": generate_events(
            200, ["response_id", "responded_at", "logged_at"], 21, dict, event_loan_ids
        ),
        "repayments": generate_events(
            600,
            ["payment_id", "paid_at", "booked_at"],
            50,
            sample_payment,
            event_loan_ids,
        ),
        "ab_history": [
            *history,
            *history[:50],
            history[0] | {"experiment_id": 5, "arm": policy.CONTROL},
        ],
        "experiments": [
            {
                "experiment_id": experiment_id,
                "title": f"Trial {experiment_id}",
                "treatment_share": share,
            }
            for experiment_id, share in [
                (1, 0.5),
                (2, 0.1),
                (3, math.nan),
                (5, 1.0),
                (9, 0.5),
            ]
        ],
        "offer_rules": [
            sample_fields(
                {
                    "offer_type": [*policy.STANDARD_OFFERS.rates, "Holiday"],
                    **_HISTORY_VALUES,
                }
            )
            | {"policy_name": name, "dpd_bucket": bucket, "risk_tier": tier}
            for name in ("first", "second")
            for bucket in (*policy.BUCKETS, "current")
            for tier in rng.sample(policy.TIERS, 2)
        ],
        "risk_configs": [
            {"config_name": f"config {n}", "config_json": text}
            for n, text in enumerate(_THRESHOLD_CONFIGS)
        ],
        "accepted_offers": generate_events(
            300,
            ["acceptance_id", "accepted_at", "logged_at"],
            45,
            sample_acceptance,
            event_loan_ids,
        ),
        "consent_changes": generate_events(
            3_000, ["consent_id", "changed_at", "logged_at"], 20, sample_consent, [None]
        ),
    }


def _generate_intake_lines(
    rng: random.Random, applications: Sequence[dict]
) -> list[dict]:
    """Generate the lines of CSV files with shuffled columns and malformed records.

    One file has missing columns, one has no header, and one has no data rows.
    """
    noise_values = (
        "NA|N/A|null|1.0| 2 |+3e0|1.5|.5|5.|1e999|3000000000|nan|1,5|0x1| ".split("|")
    )
    lines = []
    for file_index, num_rows in enumerate([150, 40, 40, 10, 10, 0]):
        header = rng.sample([*APPLICATIONS, "remark"], len(APPLICATIONS) + 1)
        header = [
            name
            for name in header
            if file_index != 3 or name not in ("target", "amt_credit")
        ]
        records = [[name.upper() if file_index else name for name in header]]
        for application in rng.choices(applications, k=num_rows):
            values = {
                name: "NaN" if value != value else value
                for name, value in application.items()
            }
            values["remark"] = 'said "no", twice'
            fields = [
                rng.choice(noise_values) if rng.random() < 0.05 else values[name]
                for name in header
            ]
            records.append(
                rng.choice(
                    [fields] * 20 + [fields[1:], [*fields, ""], [], ["  "], records[0]]
                )
            )
        buffer = io.StringIO()
        csv.writer(
            buffer, quoting=csv.QUOTE_ALL if file_index == 2 else csv.QUOTE_MINIMAL
        ).writerows(records)
        numbered_lines = list(enumerate(buffer.getvalue().splitlines(), 1))[
            file_index == 4 :
        ]
        lines += [
            {"file_name": f"loans_{file_index}.csv", "line_no": n, "line_text": line}
            for n, line in numbered_lines
        ]
    return lines

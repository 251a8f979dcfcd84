"""Schemas for every input and stage table, as ordered mappings of column name to Spark SQL type."""

from collections.abc import Iterable, Mapping

from pyspark.sql import DataFrame

Schema = Mapping[str, str]

LOAN_ID = "sk_id_curr"
MONEY_TYPE = "decimal(18,2)"
BUREAU_SCORES = ("ext_source_1", "ext_source_2", "ext_source_3")

LOAN_FIELDS: Schema = {
    "target": "int",
    "amt_credit": "double",
    "amt_annuity": "double",
    "amt_income_total": "double",
    "days_birth": "int",
    "days_employed": "int",
    "code_gender": "string",
    "name_contract_type": "string",
    "amt_goods_price": "double",
    "cnt_fam_members": "double",
    "region_rating_client": "int",
    "ext_source_1": "double",
    "ext_source_2": "double",
    "ext_source_3": "double",
}

APPLICATIONS: Schema = {LOAN_ID: "bigint", **LOAN_FIELDS}

PROFILES: Schema = {
    LOAN_ID: "bigint",
    "target": "int",
    "amt_credit": "double",
    "amt_annuity": "double",
    "amt_income_total": "double",
    "age_years": "double",
    "employment_years": "double",
    "code_gender": "string",
    "name_contract_type": "string",
    "ext_score_avg": "double",
    "dti": "double",
    "cnt_fam_members": "double",
    "region_rating_client": "int",
    "dpd_bucket": "string",
    "risk_tier": "string",
    "call_affinity_score": "double",
    "sms_affinity_score": "double",
    "email_affinity_score": "double",
    "preferred_channel": "string",
    "optimal_contact_window": "string",
}

OFFERS: Schema = {
    **PROFILES,
    "offer_type": "string",
    "discount_pct": "int",
    "urgency_flag": "boolean",
    "base_response_rate": "double",
    "recovery_rate_if_responded": "double",
    "expected_recovery_amt": "double",
}

RESULTS: Schema = {
    **OFFERS,
    "arm": "string",
    "strategy_channel": "string",
    "strategy_window": "string",
    "strategy_offer": "string",
    "strategy_response_rate": "double",
    "responded": "int",
    "amount_recovered": "double",
}

ARM_SUMMARY: Schema = {
    "arm": "string",
    "total_borrowers": "bigint",
    "total_responded": "bigint",
    "total_recovered_inr": "double",
    "avg_credit_amt": "double",
    "avg_response_rate": "double",
    "actual_response_rate_pct": "double",
    "avg_recovery_per_borrower": "double",
    "contact_efficiency": "double",
}

# Result columns exported to BI tools, in export order.
BI_MASTER_COLUMNS = (
    LOAN_ID,
    "arm",
    "dpd_bucket",
    "risk_tier",
    "preferred_channel",
    "optimal_contact_window",
    "offer_type",
    "discount_pct",
    "urgency_flag",
    "strategy_channel",
    "strategy_window",
    "strategy_offer",
    "strategy_response_rate",
    "responded",
    "amt_credit",
    "amount_recovered",
    "expected_recovery_amt",
    "age_years",
    "employment_years",
    "dti",
    "ext_score_avg",
    "code_gender",
    "name_contract_type",
    "region_rating_client",
)

APPLICATION_UPDATES: Schema = {
    "update_id": "bigint",
    LOAN_ID: "bigint",
    "changed_at": "timestamp_ntz",
    "received_at": "timestamp_ntz",
    "is_deleted": "boolean",
    **LOAN_FIELDS,
}

ENROLMENTS: Schema = {
    LOAN_ID: "bigint",
    "arm": "string",
    "enrolled_at": "timestamp_ntz",
}

CONTACT_ATTEMPTS: Schema = {
    "attempt_id": "bigint",
    LOAN_ID: "bigint",
    "attempted_at": "timestamp_ntz",
    "logged_at": "timestamp_ntz",
    "channel": "string",
    "contact_point_id": "bigint",
    "outcome": "string",
    "cost_amt": "decimal(14,2)",
    "agent_note": "string",
}

RESPONSES: Schema = {
    "response_id": "bigint",
    LOAN_ID: "bigint",
    "responded_at": "timestamp_ntz",
    "logged_at": "timestamp_ntz",
    "channel": "string",
    "message_text": "string",
}

REPAYMENTS: Schema = {
    "payment_id": "bigint",
    LOAN_ID: "bigint",
    "paid_at": "timestamp_ntz",
    "booked_at": "timestamp_ntz",
    "amount": "decimal(14,2)",
    "pay_method": "string",
}

ACCEPTED_OFFERS: Schema = {
    "acceptance_id": "bigint",
    LOAN_ID: "bigint",
    "accepted_at": "timestamp_ntz",
    "logged_at": "timestamp_ntz",
    "offer_type": "string",
    "agreed_amt": "decimal(14,2)",
    "due_on": "date",
}

CONSENT_CHANGES: Schema = {
    "consent_id": "bigint",
    "contact_point_id": "bigint",
    "changed_at": "timestamp_ntz",
    "logged_at": "timestamp_ntz",
    "is_allowed": "boolean",
    "source": "string",
}

EXPERIMENT_HISTORY: Schema = {
    "experiment_id": "bigint",
    LOAN_ID: "bigint",
    "arm": "string",
    "dpd_bucket": "string",
    "risk_tier": "string",
    "strategy_channel": "string",
    "strategy_window": "string",
    "strategy_offer": "string",
    "discount_pct": "int",
    "urgency_flag": "boolean",
    "strategy_response_rate": "double",
    "responded": "int",
    "amount_recovered": "double",
    "target": "int",
    "amt_credit": "double",
    "amt_income_total": "double",
    "age_years": "double",
    "employment_years": "double",
    "dti": "double",
    "ext_score_avg": "double",
    "code_gender": "string",
    "name_contract_type": "string",
    "cnt_fam_members": "double",
    "region_rating_client": "int",
}

EXPERIMENTS: Schema = {
    "experiment_id": "bigint",
    "title": "string",
    "started_on": "date",
    "ended_on": "date",
    "treatment_share": "double",
}

OFFER_RULES: Schema = {
    "policy_name": "string",
    "dpd_bucket": "string",
    "risk_tier": "string",
    "offer_type": "string",
    "discount_pct": "int",
    "urgency_flag": "boolean",
}

RISK_CONFIGS: Schema = {"config_name": "string", "config_json": "string"}

INTAKE_LINES: Schema = {"file_name": "string", "line_no": "int", "line_text": "string"}


class MissingColumnsError(ValueError):
    """Raised when an input is missing required columns."""


def to_ddl(schema: Schema) -> str:
    """Return the schema as a DDL string for Spark readers."""
    return ", ".join(f"`{name}` {data_type}" for name, data_type in schema.items())


def require_columns(
    columns: Iterable[str], required: Iterable[str], source: str
) -> None:
    """Raise ``MissingColumnsError`` naming ``source`` unless ``columns``, lowercased, include all of ``required``."""
    present = {name.lower() for name in columns}
    missing = [name for name in required if name not in present]
    if missing:
        raise MissingColumnsError(
            f"{source} lacks required columns: {', '.join(missing)}"
        )


def conform_to_schema(
    df: DataFrame, schema: Schema, source: str = "the table"
) -> DataFrame:
    """Select only the schema's columns, matching its name casing, column order and types."""
    require_columns(df.columns, schema, source)
    return df.selectExpr(
        *(
            f"CAST(`{name}` AS {data_type}) AS `{name}`"
            for name, data_type in schema.items()
        )
    )

-- uses: arm_summary
WITH arms AS (
    SELECT any_value(s) FILTER (arm = 'Treatment') AS t, any_value(s) FILTER (arm = 'Control') AS c
    FROM arm_summary AS s
), lifts AS (
    SELECT t.actual_response_rate_pct - c.actual_response_rate_pct AS response_rate_lift_pct,
           (t.total_recovered_inr - c.total_recovered_inr) / nullif(c.total_recovered_inr, 0) * 100
               AS recovery_lift_pct,
           (t.contact_efficiency - c.contact_efficiency) / nullif(c.contact_efficiency, 0) * 100 AS efficiency_lift_pct,
           t.total_recovered_inr - c.total_recovered_inr AS incremental_recovery_inr
    FROM arms
)
SELECT round_even(COLUMNS('.+') * 100, 0) / 100 AS "\0" FROM lifts

-- uses: row_measures
SELECT rate - lag(rate) OVER arms AS response_rate_lift_pp,
       round_even((money - lag(money) OVER arms) / nullif(lag(money) OVER arms, 0) * 100 * 100, 0) / 100
           AS recovery_lift_pct,
       money - lag(money) OVER arms AS incremental_recovery
FROM row_measures
WHERE label = 'none' AND arm IN ('Control', 'Treatment')
WINDOW arms AS (ORDER BY arm)
QUALIFY row_number() OVER arms = 2

-- The finished experiments' records, with NaN as null in the columns that are summed.
SELECT * REPLACE (if(isnan(amount_recovered), NULL, amount_recovered) AS amount_recovered,
                  if(isnan(amt_credit), NULL, amt_credit) AS amt_credit,
                  if(isnan(strategy_response_rate), NULL, strategy_response_rate) AS strategy_response_rate)
FROM ab_history

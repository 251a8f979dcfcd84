-- The records of the two exactly spelt arms, with unknown outcomes as none.
-- uses: clean_history
SELECT *, arm = 'Treatment' AS treated, if(responded = 1, 1, 0) AS yes, coalesce(amount_recovered, 0) AS amount
FROM clean_history
WHERE arm IN ('Control', 'Treatment')

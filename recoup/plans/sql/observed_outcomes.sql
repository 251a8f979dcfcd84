-- uses: first_responses
SELECT sk_id_curr, arm, (first_response_at IS NOT NULL)::INT AS responded
FROM first_responses
WHERE arm IN ('Control', 'Treatment')

-- uses: unique_attempts
WITH matched AS (
    SELECT response_id, r.sk_id_curr, responded_at, count(attempt_id) AS candidate_attempts,
           max({'made_at': attempted_at, 'id': attempt_id, 'channel': channel}) AS latest
    FROM (SELECT DISTINCT response_id, sk_id_curr, responded_at FROM responses) AS r
    LEFT JOIN (SELECT * FROM unique_attempts WHERE outcome IS DISTINCT FROM 'failed') AS a
           ON a.sk_id_curr = r.sk_id_curr AND attempted_at BETWEEN responded_at - INTERVAL 72 HOUR AND responded_at
    GROUP BY ALL
)
SELECT response_id, sk_id_curr, candidate_attempts, latest.id AS attempt_id, latest.channel AS attempt_channel,
       (epoch_us(responded_at) - epoch_us(latest.made_at)) // 1000000 AS delay_seconds
FROM matched

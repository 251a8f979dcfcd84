-- uses: dpd_distribution
SELECT arm, sum(size)::BIGINT AS count
FROM (SELECT unnest(['Control', 'Treatment']) AS arm, unnest([count - count // 2, count // 2]) AS size
      FROM dpd_distribution)
GROUP BY arm
HAVING sum(size) > 0
ORDER BY count DESC, arm

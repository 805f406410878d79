SELECT $place, epoch AS gap_start, lead(epoch) OVER (PARTITION BY $place ORDER BY epoch) AS gap_end,
       gap_end - gap_start AS gap_seconds
FROM (SELECT DISTINCT $place, epoch FROM $identified)
QUALIFY gap_seconds > 7200

WITH gaps AS (
    SELECT topic, arrival_time AS gap_start,
           lead(arrival_time) OVER (PARTITION BY topic ORDER BY arrival_time) AS next_arrival,
           coalesce(next_arrival, max(arrival_time) OVER ()) AS gap_end
    FROM (SELECT DISTINCT topic, arrival_time FROM deliveries)
)
SELECT topic, gap_start, gap_end, epoch_us(gap_end) - epoch_us(gap_start) AS gap_micros,
       next_arrival IS NULL AS ongoing
FROM gaps
WHERE gap_micros > 600000000

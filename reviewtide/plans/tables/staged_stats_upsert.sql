WITH winners AS (
    SELECT url, num_reviews, score, first_date, last_date
    FROM typed_stats
    WHERE reason IS NULL AND first_date IS NOT NULL
    QUALIFY row_id = max(row_id) OVER (PARTITION BY url, first_date)
)
SELECT *, 'kept' AS merge_action FROM past_stats ANTI JOIN winners USING (url, first_date)
UNION ALL
SELECT *, 'updated' FROM winners SEMI JOIN past_stats USING (url, first_date)
UNION ALL
SELECT *, 'inserted' FROM winners ANTI JOIN past_stats USING (url, first_date)

SELECT window_start, url, h.num_reviews, h.score, (t.positives + 1) / (t.num_reviews + 2) AS baseline,
       (h.score - baseline) / sqrt(baseline * (1 - baseline) / h.num_reviews) AS z_score
FROM hour_stats h JOIN url_totals t USING (url)
WHERE h.num_reviews >= 10

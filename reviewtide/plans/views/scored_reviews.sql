SELECT *, date_trunc('second', arrival_time) AS processed FROM deliveries JOIN valid_payloads USING (payload)

SELECT * FROM typed_stats

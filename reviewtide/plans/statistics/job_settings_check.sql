SELECT * FROM checked_jobs

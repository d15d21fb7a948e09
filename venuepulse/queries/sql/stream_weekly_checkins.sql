SELECT * FROM week_counts

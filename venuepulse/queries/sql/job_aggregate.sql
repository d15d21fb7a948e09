SELECT * EXCLUDE (items) FROM facts

SELECT * FROM outputs

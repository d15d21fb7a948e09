SELECT * FROM tips

SELECT reviews.* REPLACE (day AS date), week
FROM reviews LEFT JOIN (SELECT DISTINCT date, day, week FROM events) USING (date)

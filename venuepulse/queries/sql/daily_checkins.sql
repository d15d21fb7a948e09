SELECT business_id, day, count(*) AS item_count, count(day) AS checkin_count
FROM events WHERE kind = 'checkin' GROUP BY ALL

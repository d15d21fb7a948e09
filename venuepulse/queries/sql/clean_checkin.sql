SELECT business_id, landed_at, CAST(len(items) AS INT) AS item_count, array_to_string(items, '|') AS date
FROM (SELECT *, string_split_regex(trim(date, ' '), '[\s\v]*,[\s\v]*') AS items FROM checkins)

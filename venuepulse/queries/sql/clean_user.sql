SELECT user_id, name, elite, CAST(len(items) AS INT) AS item_count, array_to_string(items, '|') AS friends
FROM (SELECT *, string_split_regex(trim(friends, ' '), '[\s\v]*,[\s\v]*') AS items FROM user_profiles)

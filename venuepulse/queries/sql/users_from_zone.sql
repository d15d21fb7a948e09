SELECT * REPLACE (regexp_replace(trim(friends, ' '), '[\s\v]*,[\s\v]*', '|', 'g') AS friends)
FROM user_profiles

WITH day_hours AS (
    SELECT business_id, unnest([1, 2, 3, 4, 5, 6, 7]) AS weekday, unnest([
        hours.monday, hours.tuesday, hours.wednesday, hours.thursday, hours.friday, hours.saturday, hours.sunday
    ]) AS text
    FROM businesses
),
spans AS (
    SELECT business_id, weekday, part[1] * 60 + part[2] AS opens, part[3] * 60 + part[4] AS closes
    FROM (SELECT *, try_cast(string_split_regex(text, '[:-]') AS INT[]) AS part FROM day_hours)
    WHERE regexp_full_match(text, '\d\d?:\d\d?-\d\d?:\d\d?')
        AND part[1] <= 23 AND part[2] <= 59 AND part[3] <= 23 AND part[4] <= 59
),
visits AS (
    SELECT business_id, isodow(time) AS today, hour(time) * 60 + minute(time) AS minute
    FROM events WHERE kind = 'checkin' AND time IS NOT NULL
)
SELECT business_id, count(*) AS checkin_count, count(*) FILTER (NOT EXISTS (
    SELECT 1 FROM spans WHERE spans.business_id = visits.business_id AND (
        today = weekday AND minute >= opens AND (minute < closes OR closes <= opens)
        OR today = weekday % 7 + 1 AND minute < closes AND closes <= opens
    )
)) AS outside_count
FROM visits WHERE business_id IN (SELECT business_id FROM spans) GROUP BY business_id

SELECT name, count(*) AS checkin_estimate, CAST(sum(count(*)) OVER () AS BIGINT) AS checkin_total
FROM dated_events JOIN least_values USING (business_id)
WHERE kind = 'checkin' AND name IS NOT NULL
GROUP BY name QUALIFY checkin_estimate * 200 >= checkin_total

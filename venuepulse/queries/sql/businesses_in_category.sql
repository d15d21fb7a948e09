SELECT DISTINCT category, name FROM bridge
WHERE category <> '' AND category IN (SELECT category FROM dashboard_picks)

SELECT binding, week, checkin_count, average_stars
FROM facts
JOIN (VALUES (1, 'Quillo''s Coffee'), (2, 'Café Zumbrél'), (3, 'x'' OR ''1''=''1')) AS bindings(binding, name)
    USING (name)
WHERE list_contains(items, 'Cafes')

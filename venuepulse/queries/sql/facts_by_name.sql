SELECT * EXCLUDE (items) FROM facts WHERE name = 'Quillo''s Coffee'

SELECT * EXCLUDE (items) FROM facts WHERE list_contains(items, 'Cafes')

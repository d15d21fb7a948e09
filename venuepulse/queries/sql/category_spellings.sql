SELECT category, business_count, first(category) OVER (variants ORDER BY business_count DESC, category) AS preferred
FROM (
    SELECT category, count(*) AS business_count,
        regexp_replace(lower(strip_accents(category)), '[^\pL\pN\pS]', '', 'g') AS signs
    FROM named_categories GROUP BY category
)
WHERE signs <> ''
WINDOW variants AS (PARTITION BY signs)
QUALIFY count(*) OVER variants > 1

WITH audiences AS (
    SELECT *, count(*) OVER (PARTITION BY business_id) AS size
    FROM (SELECT DISTINCT business_id, user_id FROM reviews WHERE user_id IS NOT NULL)
),
scored AS (
    SELECT one.business_id, other.business_id AS other_id, count(*) AS shared_users,
        count(*) / (one.size + other.size - count(*)) AS similarity
    FROM audiences AS one JOIN audiences AS other USING (user_id)
    WHERE one.business_id <> other.business_id
    GROUP BY one.business_id, other.business_id, one.size, other.size HAVING count(*) >= 2
)
SELECT business_id,
    CAST(row_number() OVER (PARTITION BY business_id ORDER BY similarity DESC, other_id) AS INT) AS rank,
    other_id, shared_users, similarity
FROM scored QUALIFY rank <= 5

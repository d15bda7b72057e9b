WITH RECURSIVE owners AS (
    SELECT DISTINCT tour_id, user_id FROM tour_history
), reachable(supplier_id, origin) AS (
    SELECT user_id, user_id FROM owners
    UNION
    SELECT other.user_id, origin
    FROM reachable JOIN owners own ON own.user_id = supplier_id JOIN owners other USING (tour_id)
    WHERE other.user_id > origin
), members AS (
    SELECT supplier_id, min(origin) AS group_id FROM reachable GROUP BY ALL
)
SELECT * FROM members JOIN (
    SELECT group_id, count(DISTINCT supplier_id) AS group_suppliers, count(DISTINCT tour_id) AS group_tours
    FROM members JOIN owners ON user_id = supplier_id
    GROUP BY ALL
) USING (group_id)

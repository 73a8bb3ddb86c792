WITH RECURSIVE sightings AS (
    SELECT user_id, session_id FROM user_activity UNION SELECT user_id, session_id FROM purchases
), links AS (
    SELECT DISTINCT a.user_id AS one, b.user_id AS other
    FROM sightings a JOIN sightings b USING (session_id)
    WHERE one <> other
), reachable AS (
    SELECT user_id, user_id AS member FROM sightings WHERE user_id IS NOT NULL
    UNION
    SELECT user_id, other FROM reachable JOIN links ON member = one
)
SELECT user_id, min(member) AS identity_id, count(*) AS identity_size FROM reachable GROUP BY 1

WITH RECURSIVE traces AS MATERIALIZED (
    SELECT _id AS user_id, 'login' AS kind, lower(trim(login, ' ')) AS v FROM user_docs
    UNION
    SELECT user_id, 'address', lower(trim(address, ' '))
    FROM deliveries JOIN ({{latest_orders}}) ON order_key = order_id
    WHERE user_id IN (SELECT _id FROM user_docs)
), links AS MATERIALIZED (
    SELECT DISTINCT a.user_id AS a, b.user_id AS b FROM traces a JOIN traces b USING (kind, v) WHERE v <> ''
), reached (user_id, other) AS (
    SELECT DISTINCT _id, _id FROM user_docs
    UNION
    SELECT user_id, b FROM reached JOIN links ON a = other
)
SELECT user_id, min(other) AS group_id, count(*) AS group_size FROM reached GROUP BY user_id

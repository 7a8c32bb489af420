WITH q AS (SELECT DISTINCT id FROM posts_all WHERE is_post AND post_type = '1' AND id IS NOT NULL),
     a AS (SELECT parent_id, count(*) AS n, sum(score) AS s FROM posts_all
           WHERE is_post AND post_type = '2' AND parent_id IS NOT NULL GROUP BY parent_id)
SELECT q.id, coalesce(a.n, 0) AS answers, CAST(coalesce(a.s, 0) AS BIGINT) AS total_score
FROM q LEFT JOIN a ON a.parent_id = q.id

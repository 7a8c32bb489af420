WITH q AS (SELECT id, tags FROM posts_all WHERE is_post AND post_type = '1' AND id IS NOT NULL AND tags IS NOT NULL),
     answered AS (SELECT DISTINCT parent_id FROM posts_all WHERE is_post AND post_type = '2' AND parent_id IS NOT NULL)
SELECT tag, count(*) AS questions
FROM (SELECT unnest(list_distinct(tags)) AS tag FROM q WHERE id NOT IN (SELECT parent_id FROM answered))
GROUP BY tag

WITH q AS (SELECT list_distinct(tags) AS t FROM posts_all WHERE is_post AND post_type = '1' AND tags IS NOT NULL),
     e AS (SELECT t, unnest(t) AS a FROM q)
SELECT a AS tag_a, b AS tag_b, count(*) AS questions
FROM (SELECT a, unnest(t) AS b FROM e)
WHERE a COLLATE "C" < b COLLATE "C"
GROUP BY a, b

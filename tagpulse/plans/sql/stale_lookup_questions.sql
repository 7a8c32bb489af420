WITH p AS (SELECT id, list_sort(list_distinct(list(tags))) AS s FROM posts_all
           WHERE is_post AND post_type = '1' AND id IS NOT NULL AND tags IS NOT NULL GROUP BY id),
     q AS (SELECT id, list_sort(list_distinct(list(tags))) AS s FROM question_lookup GROUP BY id)
SELECT coalesce(p.id, q.id) AS id,
       CASE WHEN q.id IS NULL THEN 'missing' WHEN p.id IS NULL THEN 'extra' ELSE 'different' END AS status
FROM p FULL OUTER JOIN q ON p.id = q.id
WHERE p.id IS NULL OR q.id IS NULL OR p.s <> q.s

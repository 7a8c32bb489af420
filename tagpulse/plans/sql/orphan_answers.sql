SELECT parent_id, count(*) AS answers
FROM posts_all a
WHERE is_post AND post_type = '2' AND parent_id IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM posts_all q WHERE q.is_post AND q.post_type = '1' AND q.id = a.parent_id)
GROUP BY parent_id

SELECT parent_id, score, owner_id
FROM posts_all
WHERE is_post AND post_type = '2' AND parent_id IS NOT NULL AND score IS NOT NULL
  AND owner_id IS NOT NULL AND owner_id <> -1

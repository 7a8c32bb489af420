SELECT parent_id, count(*) AS answers
FROM log_all a
WHERE is_post AND post_type = '2' AND parent_id IS NOT NULL AND score IS NOT NULL
  AND owner_id IS NOT NULL AND owner_id <> -1
  AND parent_id NOT IN (SELECT id FROM question_lookup)
  AND parent_id IN (SELECT id FROM log_all WHERE is_post AND post_type = '1' AND id IS NOT NULL)
GROUP BY parent_id

SELECT value, batch_id, post_type,
       CASE WHEN post_type = '1' AND id IS NULL THEN 'question_id'
            WHEN post_type = '1' AND tags IS NULL THEN 'question_tags'
            WHEN post_type = '2' AND parent_id IS NULL THEN 'answer_parent'
            WHEN post_type = '2' AND score IS NULL THEN 'answer_score'
            WHEN post_type = '2' AND owner_raw IS NOT NULL AND owner_raw <> '' AND owner_id IS NULL THEN 'answer_owner'
       END AS reason
FROM posts_all
WHERE is_post AND (
      (post_type = '1' AND (id IS NULL OR tags IS NULL))
   OR (post_type = '2' AND (parent_id IS NULL OR score IS NULL
                            OR (owner_raw IS NOT NULL AND owner_raw <> '' AND owner_id IS NULL))))

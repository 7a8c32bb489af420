WITH ranked AS (
    SELECT id, post_type, parent_id, score, owner_id, tags, batch_id, value,
           row_number() OVER (PARTITION BY id ORDER BY batch_id DESC, last_activity_raw IS NOT NULL DESC,
                              coalesce(last_activity_raw, '') DESC, value DESC) AS pick
    FROM posts_all WHERE is_post AND id IS NOT NULL)
SELECT id, post_type, parent_id, score, owner_id, tags, batch_id, value FROM ranked WHERE pick = 1

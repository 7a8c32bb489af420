WITH d AS (SELECT tag, count(*) AS n
           FROM (SELECT unnest(tags) AS tag FROM posts_all
                 WHERE is_post AND post_type = '1' AND tags IS NOT NULL AND batch_id > 300)
           GROUP BY tag)
SELECT s.tag, s.count + coalesce(d.n, 0) AS count
FROM tag_count_store s LEFT JOIN d ON s.tag = d.tag

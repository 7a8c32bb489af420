WITH c AS (SELECT tag, count(*) AS count
           FROM (SELECT unnest(tags) AS tag FROM posts_all WHERE is_post AND post_type = '1' AND tags IS NOT NULL)
           GROUP BY tag)
SELECT row_number() OVER (ORDER BY count DESC, tag COLLATE "C") AS rank, tag, count
FROM c ORDER BY count DESC, tag COLLATE "C" LIMIT 20

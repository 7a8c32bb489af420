SELECT tag, count(*) AS count
FROM (SELECT unnest(tags) AS tag FROM posts_all WHERE is_post AND post_type = '1' AND tags IS NOT NULL)
GROUP BY tag

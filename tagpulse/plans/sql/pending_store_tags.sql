SELECT tag, count(*) AS count
FROM (SELECT unnest(tags) AS tag FROM log_all WHERE is_post AND post_type = '1' AND tags IS NOT NULL)
WHERE tag NOT IN (SELECT tag FROM tag_count_store)
GROUP BY tag

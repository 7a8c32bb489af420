WITH r AS (SELECT tag, count(*) AS count
           FROM (SELECT unnest(tags) AS tag FROM posts_all WHERE is_post AND post_type = '1' AND tags IS NOT NULL)
           GROUP BY tag)
SELECT coalesce(s.tag, r.tag) AS tag, s.count AS stored, r.count AS recomputed,
       coalesce(r.count, 0) - coalesce(s.count, 0) AS diff
FROM tag_count_store s FULL OUTER JOIN r ON s.tag = r.tag
WHERE s.count IS DISTINCT FROM r.count

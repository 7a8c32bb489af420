SELECT CAST(date_trunc('month', CAST(strptime(created_raw, '%Y-%m-%dT%H:%M:%S.%g') AS DATE)) AS DATE) AS month, tag, count(*) AS count
FROM (SELECT created_raw, unnest(tags) AS tag FROM posts_all
      WHERE is_post AND post_type = '1' AND tags IS NOT NULL
        AND regexp_full_match(created_raw, '[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}\.[0-9]{3}'))
GROUP BY 1, 2

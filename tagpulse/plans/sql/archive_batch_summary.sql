SELECT batch_id, count(*) AS lines,
       count(*) FILTER (WHERE is_post) AS posts,
       count(*) FILTER (WHERE is_post AND post_type = '1') AS questions,
       count(*) FILTER (WHERE is_post AND post_type = '2') AS answers,
       count(*) - count(*) FILTER (WHERE is_post) AS malformed
FROM posts_all GROUP BY batch_id

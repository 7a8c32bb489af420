SELECT post_type, count(*) AS posts FROM posts_all WHERE is_post GROUP BY post_type

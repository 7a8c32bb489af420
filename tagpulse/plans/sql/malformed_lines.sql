SELECT value, batch_id FROM posts_all WHERE NOT is_post

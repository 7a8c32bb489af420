SELECT id, count(DISTINCT value) AS versions, count(*) AS lines, min(batch_id) AS first_batch, max(batch_id) AS last_batch
FROM posts_all WHERE is_post AND id IS NOT NULL
GROUP BY id HAVING count(DISTINCT value) >= 2

SELECT value, count(*) AS copies, count(DISTINCT batch_id) AS batches
FROM post_lines GROUP BY value HAVING count(*) >= 2

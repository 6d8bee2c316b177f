-- The first 5000 video rows in landing order.
SELECT row_number() OVER (ORDER BY b.processed_at, v.source_file, v.file_row) AS position, v.source_file, v.file_row, v.Id
FROM video_feed v JOIN feed_batches b USING (batch_id)
QUALIFY position <= 5000

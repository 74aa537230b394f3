-- Each event's first delivery (smallest stream_offset).
SELECT DISTINCT ON (event_id) * FROM stream_events ORDER BY event_id, stream_offset

-- The topic archive in its own layout, one row per message (archived copies once).
SELECT DISTINCT key, value, topic, "partition", "offset", "timestamp", timestampType FROM review_messages

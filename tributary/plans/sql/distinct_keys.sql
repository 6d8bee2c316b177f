-- Distinct raw channel ids named by the video feed.
SELECT DISTINCT ChannelId AS channel_id FROM video_feed WHERE ChannelId IS NOT NULL

SELECT 'song' AS dataset, file_path, count(*) AS records FROM song_data GROUP BY file_path
UNION ALL SELECT 'log', file_path, count(*) FROM log_events GROUP BY file_path

SELECT file_path, num_songs, artist_id, artist_latitude, artist_longitude, artist_location, artist_name, song_id, title, duration, year
FROM (SELECT *, row_number() OVER (PARTITION BY file_path ORDER BY line_no NULLS LAST) AS rn FROM song_data) WHERE rn = 1

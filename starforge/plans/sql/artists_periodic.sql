WITH p_songs AS (
  SELECT CAST(num_songs AS INTEGER) AS num_songs, artist_id, TRY_CAST(trunc(artist_latitude) AS DECIMAL(18,0)) AS artist_latitude,
         TRY_CAST(trunc(artist_longitude) AS DECIMAL(18,0)) AS artist_longitude, artist_location, artist_name, song_id, title,
         TRY_CAST(trunc(duration) AS DECIMAL(18,0)) AS duration, CAST(year AS INTEGER) AS year
  FROM song_data WHERE NOT (coalesce(strlen(artist_id) > 256, false) OR coalesce(strlen(artist_location) > 256, false) OR coalesce(strlen(artist_name) > 256, false) OR coalesce(strlen(song_id) > 256, false) OR coalesce(strlen(title) > 256, false)))
SELECT DISTINCT artist_id, artist_name AS name, artist_location AS location, artist_latitude AS latitude, artist_longitude AS longitude FROM p_songs

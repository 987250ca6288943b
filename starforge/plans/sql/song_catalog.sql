WITH songs_k AS (
  SELECT song_id, title, artist_id, CAST(year AS INTEGER) AS year, duration FROM (
    SELECT *, row_number() OVER (PARTITION BY song_id ORDER BY file_path NULLS LAST, line_no NULLS LAST) AS rn
    FROM song_data WHERE song_id IS NOT NULL) WHERE rn = 1),
artists_k AS (
  SELECT artist_id, artist_name AS name, artist_location AS location, artist_latitude AS latitude,
         artist_longitude AS longitude FROM (
    SELECT *, row_number() OVER (PARTITION BY artist_id ORDER BY song_id NULLS LAST, file_path NULLS LAST, line_no NULLS LAST) AS rn
    FROM song_data WHERE artist_id IS NOT NULL) WHERE rn = 1)
SELECT s.song_id, s.title, s.artist_id, a.name AS artist_name, s.duration FROM songs_k s JOIN artists_k a ON s.artist_id = a.artist_id

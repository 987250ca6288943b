WITH artists_k AS (
  SELECT artist_id, artist_name AS name, artist_location AS location, artist_latitude AS latitude,
         artist_longitude AS longitude FROM (
    SELECT *, row_number() OVER (PARTITION BY artist_id ORDER BY song_id NULLS LAST, file_path NULLS LAST, line_no NULLS LAST) AS rn
    FROM song_data WHERE artist_id IS NOT NULL) WHERE rn = 1)
SELECT * FROM artists_k

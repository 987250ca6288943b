WITH songs_k AS (
  SELECT song_id, title, artist_id, CAST(year AS INTEGER) AS year, duration FROM (
    SELECT *, row_number() OVER (PARTITION BY song_id ORDER BY file_path NULLS LAST, line_no NULLS LAST) AS rn
    FROM song_data WHERE song_id IS NOT NULL) WHERE rn = 1)
SELECT * FROM songs_k

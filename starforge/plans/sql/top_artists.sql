WITH songs_k AS (
  SELECT song_id, title, artist_id, duration FROM (
    SELECT *, row_number() OVER (PARTITION BY song_id ORDER BY file_path NULLS LAST, line_no NULLS LAST) AS rn
    FROM song_data WHERE song_id IS NOT NULL) WHERE rn = 1),
artists_k AS (
  SELECT artist_id, artist_name AS name FROM (
    SELECT *, row_number() OVER (PARTITION BY artist_id ORDER BY song_id NULLS LAST, file_path NULLS LAST, line_no NULLS LAST) AS rn
    FROM song_data WHERE artist_id IS NOT NULL) WHERE rn = 1),
cand AS (
  SELECT * FROM (
    SELECT s.song_id, s.title, s.artist_id, a.name AS artist_name, s.duration,
           row_number() OVER (PARTITION BY s.title, a.name, s.duration ORDER BY s.song_id) AS rn
    FROM songs_k s JOIN artists_k a ON s.artist_id = a.artist_id
    WHERE s.title IS NOT NULL AND a.name IS NOT NULL AND s.duration IS NOT NULL) WHERE rn = 1),
plays AS (
  SELECT c.artist_id,
         CASE WHEN regexp_matches(p.userId, '^\s*[+-]?[0-9]+\s*$') THEN TRY_CAST(regexp_replace(p.userId, '^\s+|\s+$', '', 'g') AS INTEGER) END AS user_id
  FROM log_events p JOIN cand c ON p.song = c.title AND p.artist = c.artist_name AND p.length = c.duration
  WHERE p.page = 'NextSong'),
top AS (
  SELECT artist_id, count(*) AS plays, count(DISTINCT user_id) AS listeners FROM plays
  GROUP BY artist_id ORDER BY plays DESC, artist_id LIMIT 10)
SELECT CAST(row_number() OVER (ORDER BY t.plays DESC, t.artist_id) AS INTEGER) AS rank, t.artist_id, a.name AS artist_name, t.plays, t.listeners
FROM top t LEFT JOIN artists_k a ON t.artist_id = a.artist_id

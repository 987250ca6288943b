WITH st_songs AS (
  SELECT CAST(num_songs AS INTEGER) AS num_songs, CASE WHEN artist_id IS NULL OR regexp_matches(artist_id, '^\s*$') THEN NULL WHEN strlen(artist_id) <= 256 THEN artist_id ELSE (SELECT left(artist_id, CAST(max(i) AS BIGINT)) FROM range(0, 1025) r(i) WHERE strlen(left(artist_id, CAST(i AS BIGINT))) <= 256) END AS artist_id,
         TRY_CAST(trunc(artist_latitude) AS DECIMAL(18,0)) AS artist_latitude, TRY_CAST(trunc(artist_longitude) AS DECIMAL(18,0)) AS artist_longitude,
         CASE WHEN artist_location IS NULL OR regexp_matches(artist_location, '^\s*$') THEN NULL WHEN strlen(artist_location) <= 256 THEN artist_location ELSE (SELECT left(artist_location, CAST(max(i) AS BIGINT)) FROM range(0, 1025) r(i) WHERE strlen(left(artist_location, CAST(i AS BIGINT))) <= 256) END AS artist_location, CASE WHEN artist_name IS NULL OR regexp_matches(artist_name, '^\s*$') THEN NULL WHEN strlen(artist_name) <= 256 THEN artist_name ELSE (SELECT left(artist_name, CAST(max(i) AS BIGINT)) FROM range(0, 1025) r(i) WHERE strlen(left(artist_name, CAST(i AS BIGINT))) <= 256) END AS artist_name,
         CASE WHEN song_id IS NULL OR regexp_matches(song_id, '^\s*$') THEN NULL WHEN strlen(song_id) <= 256 THEN song_id ELSE (SELECT left(song_id, CAST(max(i) AS BIGINT)) FROM range(0, 1025) r(i) WHERE strlen(left(song_id, CAST(i AS BIGINT))) <= 256) END AS song_id, CASE WHEN title IS NULL OR regexp_matches(title, '^\s*$') THEN NULL WHEN strlen(title) <= 256 THEN title ELSE (SELECT left(title, CAST(max(i) AS BIGINT)) FROM range(0, 1025) r(i) WHERE strlen(left(title, CAST(i AS BIGINT))) <= 256) END AS title, TRY_CAST(trunc(duration) AS DECIMAL(18,0)) AS duration,
         CAST(year AS INTEGER) AS year FROM song_data)
SELECT DISTINCT artist_id, artist_name AS name, artist_location AS location, artist_latitude AS latitude, artist_longitude AS longitude
FROM st_songs WHERE artist_id IS NOT NULL

SELECT 'song_data' AS table_name, 'num_songs' AS column_name, count(*) AS rows, count(*) FILTER (WHERE "num_songs" IS NULL) AS nulls, CAST(0 AS BIGINT) AS blanks, CAST(0 AS BIGINT) AS nans FROM song_data
UNION ALL SELECT 'song_data' AS table_name, 'artist_id' AS column_name, count(*) AS rows, count(*) FILTER (WHERE "artist_id" IS NULL) AS nulls, CAST(count(*) FILTER (WHERE regexp_matches("artist_id", '^\s*$')) AS BIGINT) AS blanks, CAST(0 AS BIGINT) AS nans FROM song_data
UNION ALL SELECT 'song_data' AS table_name, 'artist_latitude' AS column_name, count(*) AS rows, count(*) FILTER (WHERE "artist_latitude" IS NULL) AS nulls, CAST(0 AS BIGINT) AS blanks, CAST(count(*) FILTER (WHERE isnan("artist_latitude")) AS BIGINT) AS nans FROM song_data
UNION ALL SELECT 'song_data' AS table_name, 'artist_longitude' AS column_name, count(*) AS rows, count(*) FILTER (WHERE "artist_longitude" IS NULL) AS nulls, CAST(0 AS BIGINT) AS blanks, CAST(count(*) FILTER (WHERE isnan("artist_longitude")) AS BIGINT) AS nans FROM song_data
UNION ALL SELECT 'song_data' AS table_name, 'artist_location' AS column_name, count(*) AS rows, count(*) FILTER (WHERE "artist_location" IS NULL) AS nulls, CAST(count(*) FILTER (WHERE regexp_matches("artist_location", '^\s*$')) AS BIGINT) AS blanks, CAST(0 AS BIGINT) AS nans FROM song_data
UNION ALL SELECT 'song_data' AS table_name, 'artist_name' AS column_name, count(*) AS rows, count(*) FILTER (WHERE "artist_name" IS NULL) AS nulls, CAST(count(*) FILTER (WHERE regexp_matches("artist_name", '^\s*$')) AS BIGINT) AS blanks, CAST(0 AS BIGINT) AS nans FROM song_data
UNION ALL SELECT 'song_data' AS table_name, 'song_id' AS column_name, count(*) AS rows, count(*) FILTER (WHERE "song_id" IS NULL) AS nulls, CAST(count(*) FILTER (WHERE regexp_matches("song_id", '^\s*$')) AS BIGINT) AS blanks, CAST(0 AS BIGINT) AS nans FROM song_data
UNION ALL SELECT 'song_data' AS table_name, 'title' AS column_name, count(*) AS rows, count(*) FILTER (WHERE "title" IS NULL) AS nulls, CAST(count(*) FILTER (WHERE regexp_matches("title", '^\s*$')) AS BIGINT) AS blanks, CAST(0 AS BIGINT) AS nans FROM song_data
UNION ALL SELECT 'song_data' AS table_name, 'duration' AS column_name, count(*) AS rows, count(*) FILTER (WHERE "duration" IS NULL) AS nulls, CAST(0 AS BIGINT) AS blanks, CAST(count(*) FILTER (WHERE isnan("duration")) AS BIGINT) AS nans FROM song_data
UNION ALL SELECT 'song_data' AS table_name, 'year' AS column_name, count(*) AS rows, count(*) FILTER (WHERE "year" IS NULL) AS nulls, CAST(0 AS BIGINT) AS blanks, CAST(0 AS BIGINT) AS nans FROM song_data
UNION ALL SELECT 'song_data' AS table_name, 'file_path' AS column_name, count(*) AS rows, count(*) FILTER (WHERE "file_path" IS NULL) AS nulls, CAST(count(*) FILTER (WHERE regexp_matches("file_path", '^\s*$')) AS BIGINT) AS blanks, CAST(0 AS BIGINT) AS nans FROM song_data
UNION ALL SELECT 'song_data' AS table_name, 'line_no' AS column_name, count(*) AS rows, count(*) FILTER (WHERE "line_no" IS NULL) AS nulls, CAST(0 AS BIGINT) AS blanks, CAST(0 AS BIGINT) AS nans FROM song_data
UNION ALL SELECT 'log_events' AS table_name, 'artist' AS column_name, count(*) AS rows, count(*) FILTER (WHERE "artist" IS NULL) AS nulls, CAST(count(*) FILTER (WHERE regexp_matches("artist", '^\s*$')) AS BIGINT) AS blanks, CAST(0 AS BIGINT) AS nans FROM log_events
UNION ALL SELECT 'log_events' AS table_name, 'auth' AS column_name, count(*) AS rows, count(*) FILTER (WHERE "auth" IS NULL) AS nulls, CAST(count(*) FILTER (WHERE regexp_matches("auth", '^\s*$')) AS BIGINT) AS blanks, CAST(0 AS BIGINT) AS nans FROM log_events
UNION ALL SELECT 'log_events' AS table_name, 'firstName' AS column_name, count(*) AS rows, count(*) FILTER (WHERE "firstName" IS NULL) AS nulls, CAST(count(*) FILTER (WHERE regexp_matches("firstName", '^\s*$')) AS BIGINT) AS blanks, CAST(0 AS BIGINT) AS nans FROM log_events
UNION ALL SELECT 'log_events' AS table_name, 'gender' AS column_name, count(*) AS rows, count(*) FILTER (WHERE "gender" IS NULL) AS nulls, CAST(count(*) FILTER (WHERE regexp_matches("gender", '^\s*$')) AS BIGINT) AS blanks, CAST(0 AS BIGINT) AS nans FROM log_events
UNION ALL SELECT 'log_events' AS table_name, 'itemInSession' AS column_name, count(*) AS rows, count(*) FILTER (WHERE "itemInSession" IS NULL) AS nulls, CAST(0 AS BIGINT) AS blanks, CAST(0 AS BIGINT) AS nans FROM log_events
UNION ALL SELECT 'log_events' AS table_name, 'lastName' AS column_name, count(*) AS rows, count(*) FILTER (WHERE "lastName" IS NULL) AS nulls, CAST(count(*) FILTER (WHERE regexp_matches("lastName", '^\s*$')) AS BIGINT) AS blanks, CAST(0 AS BIGINT) AS nans FROM log_events
UNION ALL SELECT 'log_events' AS table_name, 'length' AS column_name, count(*) AS rows, count(*) FILTER (WHERE "length" IS NULL) AS nulls, CAST(0 AS BIGINT) AS blanks, CAST(count(*) FILTER (WHERE isnan("length")) AS BIGINT) AS nans FROM log_events
UNION ALL SELECT 'log_events' AS table_name, 'level' AS column_name, count(*) AS rows, count(*) FILTER (WHERE "level" IS NULL) AS nulls, CAST(count(*) FILTER (WHERE regexp_matches("level", '^\s*$')) AS BIGINT) AS blanks, CAST(0 AS BIGINT) AS nans FROM log_events
UNION ALL SELECT 'log_events' AS table_name, 'location' AS column_name, count(*) AS rows, count(*) FILTER (WHERE "location" IS NULL) AS nulls, CAST(count(*) FILTER (WHERE regexp_matches("location", '^\s*$')) AS BIGINT) AS blanks, CAST(0 AS BIGINT) AS nans FROM log_events
UNION ALL SELECT 'log_events' AS table_name, 'method' AS column_name, count(*) AS rows, count(*) FILTER (WHERE "method" IS NULL) AS nulls, CAST(count(*) FILTER (WHERE regexp_matches("method", '^\s*$')) AS BIGINT) AS blanks, CAST(0 AS BIGINT) AS nans FROM log_events
UNION ALL SELECT 'log_events' AS table_name, 'page' AS column_name, count(*) AS rows, count(*) FILTER (WHERE "page" IS NULL) AS nulls, CAST(count(*) FILTER (WHERE regexp_matches("page", '^\s*$')) AS BIGINT) AS blanks, CAST(0 AS BIGINT) AS nans FROM log_events
UNION ALL SELECT 'log_events' AS table_name, 'registration' AS column_name, count(*) AS rows, count(*) FILTER (WHERE "registration" IS NULL) AS nulls, CAST(0 AS BIGINT) AS blanks, CAST(count(*) FILTER (WHERE isnan("registration")) AS BIGINT) AS nans FROM log_events
UNION ALL SELECT 'log_events' AS table_name, 'sessionId' AS column_name, count(*) AS rows, count(*) FILTER (WHERE "sessionId" IS NULL) AS nulls, CAST(0 AS BIGINT) AS blanks, CAST(0 AS BIGINT) AS nans FROM log_events
UNION ALL SELECT 'log_events' AS table_name, 'song' AS column_name, count(*) AS rows, count(*) FILTER (WHERE "song" IS NULL) AS nulls, CAST(count(*) FILTER (WHERE regexp_matches("song", '^\s*$')) AS BIGINT) AS blanks, CAST(0 AS BIGINT) AS nans FROM log_events
UNION ALL SELECT 'log_events' AS table_name, 'status' AS column_name, count(*) AS rows, count(*) FILTER (WHERE "status" IS NULL) AS nulls, CAST(0 AS BIGINT) AS blanks, CAST(0 AS BIGINT) AS nans FROM log_events
UNION ALL SELECT 'log_events' AS table_name, 'ts' AS column_name, count(*) AS rows, count(*) FILTER (WHERE "ts" IS NULL) AS nulls, CAST(0 AS BIGINT) AS blanks, CAST(0 AS BIGINT) AS nans FROM log_events
UNION ALL SELECT 'log_events' AS table_name, 'userAgent' AS column_name, count(*) AS rows, count(*) FILTER (WHERE "userAgent" IS NULL) AS nulls, CAST(count(*) FILTER (WHERE regexp_matches("userAgent", '^\s*$')) AS BIGINT) AS blanks, CAST(0 AS BIGINT) AS nans FROM log_events
UNION ALL SELECT 'log_events' AS table_name, 'userId' AS column_name, count(*) AS rows, count(*) FILTER (WHERE "userId" IS NULL) AS nulls, CAST(count(*) FILTER (WHERE regexp_matches("userId", '^\s*$')) AS BIGINT) AS blanks, CAST(0 AS BIGINT) AS nans FROM log_events
UNION ALL SELECT 'log_events' AS table_name, 'file_path' AS column_name, count(*) AS rows, count(*) FILTER (WHERE "file_path" IS NULL) AS nulls, CAST(count(*) FILTER (WHERE regexp_matches("file_path", '^\s*$')) AS BIGINT) AS blanks, CAST(0 AS BIGINT) AS nans FROM log_events
UNION ALL SELECT 'arrivals' AS table_name, 'cicid' AS column_name, count(*) AS rows, count(*) FILTER (WHERE "cicid" IS NULL) AS nulls, CAST(0 AS BIGINT) AS blanks, CAST(count(*) FILTER (WHERE isnan("cicid")) AS BIGINT) AS nans FROM arrivals
UNION ALL SELECT 'arrivals' AS table_name, 'i94yr' AS column_name, count(*) AS rows, count(*) FILTER (WHERE "i94yr" IS NULL) AS nulls, CAST(0 AS BIGINT) AS blanks, CAST(count(*) FILTER (WHERE isnan("i94yr")) AS BIGINT) AS nans FROM arrivals
UNION ALL SELECT 'arrivals' AS table_name, 'i94mon' AS column_name, count(*) AS rows, count(*) FILTER (WHERE "i94mon" IS NULL) AS nulls, CAST(0 AS BIGINT) AS blanks, CAST(count(*) FILTER (WHERE isnan("i94mon")) AS BIGINT) AS nans FROM arrivals
UNION ALL SELECT 'arrivals' AS table_name, 'i94cit' AS column_name, count(*) AS rows, count(*) FILTER (WHERE "i94cit" IS NULL) AS nulls, CAST(0 AS BIGINT) AS blanks, CAST(count(*) FILTER (WHERE isnan("i94cit")) AS BIGINT) AS nans FROM arrivals
UNION ALL SELECT 'arrivals' AS table_name, 'i94res' AS column_name, count(*) AS rows, count(*) FILTER (WHERE "i94res" IS NULL) AS nulls, CAST(0 AS BIGINT) AS blanks, CAST(count(*) FILTER (WHERE isnan("i94res")) AS BIGINT) AS nans FROM arrivals
UNION ALL SELECT 'arrivals' AS table_name, 'i94port' AS column_name, count(*) AS rows, count(*) FILTER (WHERE "i94port" IS NULL) AS nulls, CAST(count(*) FILTER (WHERE regexp_matches("i94port", '^\s*$')) AS BIGINT) AS blanks, CAST(0 AS BIGINT) AS nans FROM arrivals
UNION ALL SELECT 'arrivals' AS table_name, 'arrdate' AS column_name, count(*) AS rows, count(*) FILTER (WHERE "arrdate" IS NULL) AS nulls, CAST(0 AS BIGINT) AS blanks, CAST(count(*) FILTER (WHERE isnan("arrdate")) AS BIGINT) AS nans FROM arrivals
UNION ALL SELECT 'arrivals' AS table_name, 'i94mode' AS column_name, count(*) AS rows, count(*) FILTER (WHERE "i94mode" IS NULL) AS nulls, CAST(0 AS BIGINT) AS blanks, CAST(count(*) FILTER (WHERE isnan("i94mode")) AS BIGINT) AS nans FROM arrivals
UNION ALL SELECT 'arrivals' AS table_name, 'i94addr' AS column_name, count(*) AS rows, count(*) FILTER (WHERE "i94addr" IS NULL) AS nulls, CAST(count(*) FILTER (WHERE regexp_matches("i94addr", '^\s*$')) AS BIGINT) AS blanks, CAST(0 AS BIGINT) AS nans FROM arrivals
UNION ALL SELECT 'arrivals' AS table_name, 'depdate' AS column_name, count(*) AS rows, count(*) FILTER (WHERE "depdate" IS NULL) AS nulls, CAST(0 AS BIGINT) AS blanks, CAST(count(*) FILTER (WHERE isnan("depdate")) AS BIGINT) AS nans FROM arrivals
UNION ALL SELECT 'arrivals' AS table_name, 'i94bir' AS column_name, count(*) AS rows, count(*) FILTER (WHERE "i94bir" IS NULL) AS nulls, CAST(0 AS BIGINT) AS blanks, CAST(count(*) FILTER (WHERE isnan("i94bir")) AS BIGINT) AS nans FROM arrivals
UNION ALL SELECT 'arrivals' AS table_name, 'i94visa' AS column_name, count(*) AS rows, count(*) FILTER (WHERE "i94visa" IS NULL) AS nulls, CAST(0 AS BIGINT) AS blanks, CAST(count(*) FILTER (WHERE isnan("i94visa")) AS BIGINT) AS nans FROM arrivals
UNION ALL SELECT 'arrivals' AS table_name, 'count' AS column_name, count(*) AS rows, count(*) FILTER (WHERE "count" IS NULL) AS nulls, CAST(0 AS BIGINT) AS blanks, CAST(count(*) FILTER (WHERE isnan("count")) AS BIGINT) AS nans FROM arrivals
UNION ALL SELECT 'arrivals' AS table_name, 'dtadfile' AS column_name, count(*) AS rows, count(*) FILTER (WHERE "dtadfile" IS NULL) AS nulls, CAST(count(*) FILTER (WHERE regexp_matches("dtadfile", '^\s*$')) AS BIGINT) AS blanks, CAST(0 AS BIGINT) AS nans FROM arrivals
UNION ALL SELECT 'arrivals' AS table_name, 'visapost' AS column_name, count(*) AS rows, count(*) FILTER (WHERE "visapost" IS NULL) AS nulls, CAST(count(*) FILTER (WHERE regexp_matches("visapost", '^\s*$')) AS BIGINT) AS blanks, CAST(0 AS BIGINT) AS nans FROM arrivals
UNION ALL SELECT 'arrivals' AS table_name, 'occup' AS column_name, count(*) AS rows, count(*) FILTER (WHERE "occup" IS NULL) AS nulls, CAST(count(*) FILTER (WHERE regexp_matches("occup", '^\s*$')) AS BIGINT) AS blanks, CAST(0 AS BIGINT) AS nans FROM arrivals
UNION ALL SELECT 'arrivals' AS table_name, 'entdepa' AS column_name, count(*) AS rows, count(*) FILTER (WHERE "entdepa" IS NULL) AS nulls, CAST(count(*) FILTER (WHERE regexp_matches("entdepa", '^\s*$')) AS BIGINT) AS blanks, CAST(0 AS BIGINT) AS nans FROM arrivals
UNION ALL SELECT 'arrivals' AS table_name, 'entdepd' AS column_name, count(*) AS rows, count(*) FILTER (WHERE "entdepd" IS NULL) AS nulls, CAST(count(*) FILTER (WHERE regexp_matches("entdepd", '^\s*$')) AS BIGINT) AS blanks, CAST(0 AS BIGINT) AS nans FROM arrivals
UNION ALL SELECT 'arrivals' AS table_name, 'entdepu' AS column_name, count(*) AS rows, count(*) FILTER (WHERE "entdepu" IS NULL) AS nulls, CAST(count(*) FILTER (WHERE regexp_matches("entdepu", '^\s*$')) AS BIGINT) AS blanks, CAST(0 AS BIGINT) AS nans FROM arrivals
UNION ALL SELECT 'arrivals' AS table_name, 'matflag' AS column_name, count(*) AS rows, count(*) FILTER (WHERE "matflag" IS NULL) AS nulls, CAST(count(*) FILTER (WHERE regexp_matches("matflag", '^\s*$')) AS BIGINT) AS blanks, CAST(0 AS BIGINT) AS nans FROM arrivals
UNION ALL SELECT 'arrivals' AS table_name, 'biryear' AS column_name, count(*) AS rows, count(*) FILTER (WHERE "biryear" IS NULL) AS nulls, CAST(0 AS BIGINT) AS blanks, CAST(count(*) FILTER (WHERE isnan("biryear")) AS BIGINT) AS nans FROM arrivals
UNION ALL SELECT 'arrivals' AS table_name, 'dtaddto' AS column_name, count(*) AS rows, count(*) FILTER (WHERE "dtaddto" IS NULL) AS nulls, CAST(count(*) FILTER (WHERE regexp_matches("dtaddto", '^\s*$')) AS BIGINT) AS blanks, CAST(0 AS BIGINT) AS nans FROM arrivals
UNION ALL SELECT 'arrivals' AS table_name, 'gender' AS column_name, count(*) AS rows, count(*) FILTER (WHERE "gender" IS NULL) AS nulls, CAST(count(*) FILTER (WHERE regexp_matches("gender", '^\s*$')) AS BIGINT) AS blanks, CAST(0 AS BIGINT) AS nans FROM arrivals
UNION ALL SELECT 'arrivals' AS table_name, 'insnum' AS column_name, count(*) AS rows, count(*) FILTER (WHERE "insnum" IS NULL) AS nulls, CAST(count(*) FILTER (WHERE regexp_matches("insnum", '^\s*$')) AS BIGINT) AS blanks, CAST(0 AS BIGINT) AS nans FROM arrivals
UNION ALL SELECT 'arrivals' AS table_name, 'airline' AS column_name, count(*) AS rows, count(*) FILTER (WHERE "airline" IS NULL) AS nulls, CAST(count(*) FILTER (WHERE regexp_matches("airline", '^\s*$')) AS BIGINT) AS blanks, CAST(0 AS BIGINT) AS nans FROM arrivals
UNION ALL SELECT 'arrivals' AS table_name, 'admnum' AS column_name, count(*) AS rows, count(*) FILTER (WHERE "admnum" IS NULL) AS nulls, CAST(0 AS BIGINT) AS blanks, CAST(count(*) FILTER (WHERE isnan("admnum")) AS BIGINT) AS nans FROM arrivals
UNION ALL SELECT 'arrivals' AS table_name, 'fltno' AS column_name, count(*) AS rows, count(*) FILTER (WHERE "fltno" IS NULL) AS nulls, CAST(count(*) FILTER (WHERE regexp_matches("fltno", '^\s*$')) AS BIGINT) AS blanks, CAST(0 AS BIGINT) AS nans FROM arrivals
UNION ALL SELECT 'arrivals' AS table_name, 'visatype' AS column_name, count(*) AS rows, count(*) FILTER (WHERE "visatype" IS NULL) AS nulls, CAST(count(*) FILTER (WHERE regexp_matches("visatype", '^\s*$')) AS BIGINT) AS blanks, CAST(0 AS BIGINT) AS nans FROM arrivals
UNION ALL SELECT 'arrivals' AS table_name, 'source_file' AS column_name, count(*) AS rows, count(*) FILTER (WHERE "source_file" IS NULL) AS nulls, CAST(count(*) FILTER (WHERE regexp_matches("source_file", '^\s*$')) AS BIGINT) AS blanks, CAST(0 AS BIGINT) AS nans FROM arrivals
UNION ALL SELECT 'temperatures' AS table_name, 'dt' AS column_name, count(*) AS rows, count(*) FILTER (WHERE "dt" IS NULL) AS nulls, CAST(count(*) FILTER (WHERE regexp_matches("dt", '^\s*$')) AS BIGINT) AS blanks, CAST(0 AS BIGINT) AS nans FROM temperatures
UNION ALL SELECT 'temperatures' AS table_name, 'average_temperature' AS column_name, count(*) AS rows, count(*) FILTER (WHERE "average_temperature" IS NULL) AS nulls, CAST(count(*) FILTER (WHERE regexp_matches("average_temperature", '^\s*$')) AS BIGINT) AS blanks, CAST(0 AS BIGINT) AS nans FROM temperatures
UNION ALL SELECT 'temperatures' AS table_name, 'average_temperature_uncertainty' AS column_name, count(*) AS rows, count(*) FILTER (WHERE "average_temperature_uncertainty" IS NULL) AS nulls, CAST(count(*) FILTER (WHERE regexp_matches("average_temperature_uncertainty", '^\s*$')) AS BIGINT) AS blanks, CAST(0 AS BIGINT) AS nans FROM temperatures
UNION ALL SELECT 'temperatures' AS table_name, 'city' AS column_name, count(*) AS rows, count(*) FILTER (WHERE "city" IS NULL) AS nulls, CAST(count(*) FILTER (WHERE regexp_matches("city", '^\s*$')) AS BIGINT) AS blanks, CAST(0 AS BIGINT) AS nans FROM temperatures
UNION ALL SELECT 'temperatures' AS table_name, 'country' AS column_name, count(*) AS rows, count(*) FILTER (WHERE "country" IS NULL) AS nulls, CAST(count(*) FILTER (WHERE regexp_matches("country", '^\s*$')) AS BIGINT) AS blanks, CAST(0 AS BIGINT) AS nans FROM temperatures
UNION ALL SELECT 'temperatures' AS table_name, 'latitude' AS column_name, count(*) AS rows, count(*) FILTER (WHERE "latitude" IS NULL) AS nulls, CAST(count(*) FILTER (WHERE regexp_matches("latitude", '^\s*$')) AS BIGINT) AS blanks, CAST(0 AS BIGINT) AS nans FROM temperatures
UNION ALL SELECT 'temperatures' AS table_name, 'longitude' AS column_name, count(*) AS rows, count(*) FILTER (WHERE "longitude" IS NULL) AS nulls, CAST(count(*) FILTER (WHERE regexp_matches("longitude", '^\s*$')) AS BIGINT) AS blanks, CAST(0 AS BIGINT) AS nans FROM temperatures
UNION ALL SELECT 'demographics' AS table_name, 'city' AS column_name, count(*) AS rows, count(*) FILTER (WHERE "city" IS NULL) AS nulls, CAST(count(*) FILTER (WHERE regexp_matches("city", '^\s*$')) AS BIGINT) AS blanks, CAST(0 AS BIGINT) AS nans FROM demographics
UNION ALL SELECT 'demographics' AS table_name, 'state' AS column_name, count(*) AS rows, count(*) FILTER (WHERE "state" IS NULL) AS nulls, CAST(count(*) FILTER (WHERE regexp_matches("state", '^\s*$')) AS BIGINT) AS blanks, CAST(0 AS BIGINT) AS nans FROM demographics
UNION ALL SELECT 'demographics' AS table_name, 'median_age' AS column_name, count(*) AS rows, count(*) FILTER (WHERE "median_age" IS NULL) AS nulls, CAST(count(*) FILTER (WHERE regexp_matches("median_age", '^\s*$')) AS BIGINT) AS blanks, CAST(0 AS BIGINT) AS nans FROM demographics
UNION ALL SELECT 'demographics' AS table_name, 'male_population' AS column_name, count(*) AS rows, count(*) FILTER (WHERE "male_population" IS NULL) AS nulls, CAST(count(*) FILTER (WHERE regexp_matches("male_population", '^\s*$')) AS BIGINT) AS blanks, CAST(0 AS BIGINT) AS nans FROM demographics
UNION ALL SELECT 'demographics' AS table_name, 'female_population' AS column_name, count(*) AS rows, count(*) FILTER (WHERE "female_population" IS NULL) AS nulls, CAST(count(*) FILTER (WHERE regexp_matches("female_population", '^\s*$')) AS BIGINT) AS blanks, CAST(0 AS BIGINT) AS nans FROM demographics
UNION ALL SELECT 'demographics' AS table_name, 'total_population' AS column_name, count(*) AS rows, count(*) FILTER (WHERE "total_population" IS NULL) AS nulls, CAST(count(*) FILTER (WHERE regexp_matches("total_population", '^\s*$')) AS BIGINT) AS blanks, CAST(0 AS BIGINT) AS nans FROM demographics
UNION ALL SELECT 'demographics' AS table_name, 'number_of_veterans' AS column_name, count(*) AS rows, count(*) FILTER (WHERE "number_of_veterans" IS NULL) AS nulls, CAST(count(*) FILTER (WHERE regexp_matches("number_of_veterans", '^\s*$')) AS BIGINT) AS blanks, CAST(0 AS BIGINT) AS nans FROM demographics
UNION ALL SELECT 'demographics' AS table_name, 'foreign_born' AS column_name, count(*) AS rows, count(*) FILTER (WHERE "foreign_born" IS NULL) AS nulls, CAST(count(*) FILTER (WHERE regexp_matches("foreign_born", '^\s*$')) AS BIGINT) AS blanks, CAST(0 AS BIGINT) AS nans FROM demographics
UNION ALL SELECT 'demographics' AS table_name, 'average_household_size' AS column_name, count(*) AS rows, count(*) FILTER (WHERE "average_household_size" IS NULL) AS nulls, CAST(count(*) FILTER (WHERE regexp_matches("average_household_size", '^\s*$')) AS BIGINT) AS blanks, CAST(0 AS BIGINT) AS nans FROM demographics
UNION ALL SELECT 'demographics' AS table_name, 'state_code' AS column_name, count(*) AS rows, count(*) FILTER (WHERE "state_code" IS NULL) AS nulls, CAST(count(*) FILTER (WHERE regexp_matches("state_code", '^\s*$')) AS BIGINT) AS blanks, CAST(0 AS BIGINT) AS nans FROM demographics
UNION ALL SELECT 'demographics' AS table_name, 'race' AS column_name, count(*) AS rows, count(*) FILTER (WHERE "race" IS NULL) AS nulls, CAST(count(*) FILTER (WHERE regexp_matches("race", '^\s*$')) AS BIGINT) AS blanks, CAST(0 AS BIGINT) AS nans FROM demographics
UNION ALL SELECT 'demographics' AS table_name, 'race_count' AS column_name, count(*) AS rows, count(*) FILTER (WHERE "race_count" IS NULL) AS nulls, CAST(count(*) FILTER (WHERE regexp_matches("race_count", '^\s*$')) AS BIGINT) AS blanks, CAST(0 AS BIGINT) AS nans FROM demographics
UNION ALL SELECT 'demographics' AS table_name, 'survey_year' AS column_name, count(*) AS rows, count(*) FILTER (WHERE "survey_year" IS NULL) AS nulls, CAST(count(*) FILTER (WHERE regexp_matches("survey_year", '^\s*$')) AS BIGINT) AS blanks, CAST(0 AS BIGINT) AS nans FROM demographics

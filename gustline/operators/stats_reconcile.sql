-- Sink rows against window means recomputed from the topic, over the time both cover.
WITH comp AS (SELECT window_start, city, province, avg_temp, avg_wind_speed FROM @window_stats_batch@ x),
sink AS (SELECT CAST(window_start AS TIMESTAMP) AS window_start, city, province, avg_temp, avg_wind_speed FROM weather_stats),
bounds AS (
    SELECT greatest((SELECT min(window_start) FROM sink), (SELECT min(window_start) FROM comp)) AS lo,
           least((SELECT max(window_start) FROM sink), (SELECT max(window_start) FROM comp)) AS hi
),
s AS (SELECT * FROM sink WHERE window_start BETWEEN (SELECT lo FROM bounds) AND (SELECT hi FROM bounds)),
c AS (SELECT * FROM comp WHERE window_start BETWEEN (SELECT lo FROM bounds) AND (SELECT hi FROM bounds)),
sagg AS (
    SELECT s.window_start, s.city, s.province, count(*) AS n,
           bool_or(
               c.window_start IS NOT NULL
               AND ((s.avg_temp IS NULL AND c.avg_temp IS NULL) OR s.avg_temp = c.avg_temp
                    OR isfinite(s.avg_temp) AND isfinite(c.avg_temp) AND abs(s.avg_temp - c.avg_temp) <= 1e-9 * greatest(abs(s.avg_temp), abs(c.avg_temp)))
               AND ((s.avg_wind_speed IS NULL AND c.avg_wind_speed IS NULL) OR s.avg_wind_speed = c.avg_wind_speed
                    OR isfinite(s.avg_wind_speed) AND isfinite(c.avg_wind_speed) AND abs(s.avg_wind_speed - c.avg_wind_speed) <= 1e-9 * greatest(abs(s.avg_wind_speed), abs(c.avg_wind_speed)))
           ) AS any_match
    FROM s LEFT JOIN c
      ON s.window_start = c.window_start AND s.city IS NOT DISTINCT FROM c.city AND s.province IS NOT DISTINCT FROM c.province
    GROUP BY s.window_start, s.city, s.province
)
SELECT coalesce(a.window_start, c.window_start) AS window_start,
       CASE WHEN a.n IS NULL THEN c.city ELSE a.city END AS city,
       CASE WHEN a.n IS NULL THEN c.province ELSE a.province END AS province,
       coalesce(a.n, 0) AS n_sink_rows,
       c.avg_temp AS computed_avg_temp,
       CASE WHEN a.n IS NULL THEN 'missing_in_sink' WHEN c.window_start IS NULL THEN 'extra_in_sink'
            WHEN a.any_match THEN 'match' ELSE 'differ' END AS status
FROM sagg a FULL JOIN c
  ON a.window_start = c.window_start AND a.city IS NOT DISTINCT FROM c.city AND a.province IS NOT DISTINCT FROM c.province

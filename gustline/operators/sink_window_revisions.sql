-- Window groups with two or more sink rows and their distinct mean pairs.
SELECT CAST(window_start AS TIMESTAMP) AS window_start, CAST(window_end AS TIMESTAMP) AS window_end,
       city, province, count(*) AS n_rows,
       count(DISTINCT {'t': avg_temp, 'w': avg_wind_speed}) AS n_distinct
FROM weather_stats
GROUP BY window_start, window_end, city, province HAVING count(*) >= 2

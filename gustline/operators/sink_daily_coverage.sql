-- Per local day and province: rows, distinct (window, city) pairs and cities.
SELECT CAST(window_start AS DATE) AS day, province, count(*) AS n_rows,
       count(DISTINCT {'w': window_start, 'c': city}) AS n_windows, count(DISTINCT city) AS n_cities
FROM weather_stats GROUP BY 1, 2

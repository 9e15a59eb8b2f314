-- Temperature range and mean of every zone in every hour.
SELECT locationtime, timezoneloc, max(temp) AS max_temp, min(temp) AS min_temp, avg(temp) AS avg_temp
FROM df
WHERE timezoneloc IS NOT NULL
GROUP BY locationtime, timezoneloc

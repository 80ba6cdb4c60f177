-- The main climate group of each city that has both means for all twelve months.
-- uses: history_days
WITH months AS (
    SELECT ville, month(date) AS mois, avg(temperature) AS t,
           avg(precipitation) * day(last_day(make_date(2001, month(date), 1))) AS p
    FROM history_days
    GROUP BY ville, month(date)
), cities AS (
    SELECT ville, avg(t) AS temperature_mean, min(t) AS coldest, max(t) AS warmest, sum(p) AS precipitation_year,
           if(round(avg(t) FILTER (mois NOT BETWEEN 4 AND 9), 6) > round(avg(t) FILTER (mois BETWEEN 4 AND 9), 6),
              sum(p) FILTER (mois NOT BETWEEN 4 AND 9), sum(p) FILTER (mois BETWEEN 4 AND 9)) AS summer
    FROM months
    GROUP BY ville
    HAVING count(t) = 12 AND count(p) = 12
)
SELECT * EXCLUDE (summer),
       20 * temperature_mean + CASE WHEN round(summer, 6) >= round(0.7 * precipitation_year, 6) THEN 280
                                    WHEN round(summer, 6) > round(0.3 * precipitation_year, 6) THEN 140
                                    ELSE 0 END AS dry_limit,
       CASE WHEN round(warmest, 6) < 10 THEN 5 WHEN round(precipitation_year, 6) < round(dry_limit, 6) THEN 2
            WHEN round(coldest, 6) >= 18 THEN 1 WHEN round(coldest, 6) > 0 THEN 3 ELSE 4 END AS climat_id,
       ['Tropical', 'Sec', 'Tempéré', 'Continental', 'Polaire'][climat_id] AS type
FROM cities

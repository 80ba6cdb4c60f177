-- Annual means with the change since the year before and the place within the year.
-- uses: city_years
SELECT this.ville, this.annee, this.n_days, this.temperature_mean,
       this.temperature_mean - before.temperature_mean AS change,
       CAST(row_number() OVER (
           PARTITION BY this.annee ORDER BY round(this.temperature_mean, 6) DESC NULLS LAST, this.ville
       ) AS INT) AS rank
FROM city_years AS this
LEFT JOIN city_years AS before ON before.ville = this.ville AND before.annee = this.annee - 1

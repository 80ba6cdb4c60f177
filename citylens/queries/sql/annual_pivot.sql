-- Annual means with one column per year.
-- uses: city_years
SELECT * FROM (SELECT ville, 'y' || annee AS heading, temperature_mean FROM city_years)
PIVOT (
    max(temperature_mean)
    FOR heading IN ('y2017', 'y2018', 'y2019', 'y2020', 'y2021', 'y2022', 'y2023', 'y2024', 'y2025')
)

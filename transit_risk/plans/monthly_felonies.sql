-- Monthly city-transit felonies labelled Subway, 2023 and 2024.
WITH kept AS (
    SELECT CASE
               WHEN regexp_matches(Month, '^[0-9]{2}/[0-9]{2}/[0-9]{4}$') THEN CAST(try_strptime(Month, '%m/%d/%Y') AS DATE)
               WHEN regexp_matches(Month, '^[0-9]{4}-[0-9]{2}-[0-9]{2}$') THEN CAST(try_strptime(Month, '%Y-%m-%d') AS DATE)
           END AS date_month,
           Felony_Count
    FROM felony_counts
    WHERE Agency = 'NYCT'
)
SELECT date_month, 'Subway' AS mode, CAST(sum(Felony_Count) AS BIGINT) AS felonies
FROM kept
WHERE date_month >= DATE '2023-01-01' AND date_month < DATE '2025-01-01'
GROUP BY date_month
ORDER BY date_month

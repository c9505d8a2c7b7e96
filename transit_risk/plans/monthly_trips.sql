-- Monthly measured Subway and Bus trips plus Pedestrian, Car and Bike estimated from mode shares.
WITH base AS (
    SELECT CAST(date_trunc('month', "Date") AS DATE) AS date_month,
           Mode AS mode,
           CAST(sum("Count") AS DOUBLE) AS trips
    FROM ridership_counts
    WHERE "Date" >= DATE '2023-01-01' AND "Date" < DATE '2025-01-01' AND Mode IN ('Subway', 'Bus')
    GROUP BY 1, 2
),
total AS (SELECT date_month, sum(trips) AS t FROM base GROUP BY 1)
SELECT date_month, mode, trips FROM base
UNION ALL SELECT date_month, 'Pedestrian', t * (45 / 17) FROM total
UNION ALL SELECT date_month, 'Car', t * (34 / 17) FROM total
UNION ALL SELECT date_month, 'Bike', t * (3 / 17) FROM total
ORDER BY 1, 2

-- Monthly injuries per mode: Bus and Subway accident rates times measured trips, street
-- casualties counted per crash month, November 2024 transit rows copied to December 2024.
WITH rides AS (
    SELECT CAST(date_trunc('month', "Date") AS DATE) AS date_month,
           Mode AS mode,
           CAST(sum("Count") AS DOUBLE) AS trips
    FROM ridership_counts
    WHERE "Date" >= DATE '2023-01-01' AND "Date" < DATE '2025-01-01' AND Mode IN ('Subway', 'Bus')
    GROUP BY 1, 2
),
transit AS (
    SELECT CASE
               WHEN regexp_matches(Month, '^[0-9]{2}/[0-9]{2}/[0-9]{4}$') THEN CAST(try_strptime(Month, '%m/%d/%Y') AS DATE)
               WHEN regexp_matches(Month, '^[0-9]{4}-[0-9]{2}-[0-9]{2}$') THEN CAST(try_strptime(Month, '%Y-%m-%d') AS DATE)
           END AS date_month,
           CASE WHEN Metric = 'Bus Customer Accidents per million customers' THEN 'Bus'
                WHEN Metric = 'Subway Customer Accidents' THEN 'Subway' END AS mode,
           CAST(Value AS DOUBLE) AS injuries
    FROM transit_safety
    WHERE Metric IN ('Bus Customer Accidents per million customers', 'Subway Customer Accidents')
),
street AS (
    SELECT CAST(date_trunc('month', CRASH_DATE) AS DATE) AS date_month,
           CASE PERSON_TYPE WHEN 'Occupant' THEN 'Car' WHEN 'Bicyclist' THEN 'Bike' ELSE PERSON_TYPE END AS mode,
           CAST(count(unique_id) AS DOUBLE) AS injuries
    FROM collision_persons
    WHERE CRASH_DATE >= DATE '2023-01-01' AND CRASH_DATE < DATE '2025-01-01'
      AND PERSON_INJURY IN ('Injured', 'Killed')
      AND PERSON_TYPE IN ('Occupant', 'Bicyclist', 'Pedestrian')
    GROUP BY 1, 2
),
adjusted AS (
    SELECT t.date_month, t.mode, (t.injuries / 1000000) * r.trips AS injuries
    FROM transit t LEFT JOIN rides r ON t.date_month = r.date_month AND t.mode = r.mode
    WHERE t.date_month >= DATE '2023-01-01' AND t.date_month < DATE '2025-01-01'
    UNION ALL
    SELECT date_month, mode, injuries FROM street
)
SELECT date_month, mode, injuries FROM adjusted
UNION ALL
SELECT DATE '2024-12-01', mode, injuries FROM adjusted
WHERE date_month = DATE '2024-11-01' AND mode IN ('Bus', 'Subway')
ORDER BY 1, 2

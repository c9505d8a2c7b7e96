-- Flagship: trips, injuries, felonies, incidents and incidents per million trips by month and
-- mode, over the three monthly fact tables named fct_ridership, fct_collisions, fct_felonies.
SELECT r.date_month,
       r.mode,
       round(r.trips, 0) AS trips,
       round(coalesce(c.injuries, 0), 0) AS injuries,
       CAST(coalesce(f.felonies, 0) AS BIGINT) AS felonies,
       round(coalesce(c.injuries, 0) + coalesce(f.felonies, 0), 0) AS safety_incidents,
       round(round(coalesce(c.injuries, 0) + coalesce(f.felonies, 0), 0) * 1000000
             / NULLIF(round(r.trips, 0), 0), 2) AS safety_incidents_per_million_trips
FROM fct_ridership r
LEFT JOIN fct_collisions c ON r.date_month = c.date_month AND r.mode = c.mode
LEFT JOIN fct_felonies f ON r.date_month = f.date_month AND r.mode = f.mode
ORDER BY 1, 2

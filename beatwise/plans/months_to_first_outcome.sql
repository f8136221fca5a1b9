-- needs: first_outcome_delays
SELECT crime_type, count(*) AS crimes, CAST(min(delay) AS INTEGER) AS min_delay,
       CAST(quantile_disc(delay, 0.5) AS INTEGER) AS median_delay,
       CAST(max(delay) AS INTEGER) AS max_delay, avg(delay) AS mean_delay
FROM first_outcome_delays GROUP BY crime_type

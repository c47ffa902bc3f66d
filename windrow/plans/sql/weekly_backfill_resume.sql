-- The verdicts of independent weekly runs.
SELECT date_trunc('week', measurement_date)::DATE AS week_start, *
FROM {{ daily_verdicts cleaned_measurements=weekly_cleaned_power }}

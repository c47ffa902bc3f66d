-- The best readings, each with the upper limits that apply to it.
SELECT readings.*, speed_limit, power_limit
FROM {{ dedupe_best }} AS readings, {{ run_settings }} AS settings

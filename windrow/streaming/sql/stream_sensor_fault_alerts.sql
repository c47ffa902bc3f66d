-- Each turbine's messages spelled as a word of B (bad) and G (good). An alert is a match of
-- BBB up to the next GGG or the end; matching it together with the text before it gives its place.
WITH numbered AS MATERIALIZED (
    SELECT *, row_number() OVER (PARTITION BY turbine_id ORDER BY measured_at, message_id) AS n,
           if(power_output BETWEEN 0 AND 5, 'G', 'B') AS letter
    FROM {{ live_messages }}
),
words AS (
    SELECT turbine_id,
           regexp_extract_all(string_agg(letter, '' ORDER BY n), '.*?BBB.*?(GGG|$)') AS parts
    FROM numbered
    GROUP BY turbine_id
),
alerts AS (
    SELECT turbine_id, part[strpos(part, 'BBB'):] AS alert,
           sum(length(part)) OVER (PARTITION BY turbine_id ORDER BY part_no) AS last_n
    FROM (SELECT *, unnest(parts) AS part, generate_subscripts(parts, 1) AS part_no FROM words)
)
SELECT a.turbine_id, raising.message_id AS raised_message_id, raising.measured_at AS raised_at,
       if(suffix(alert, 'GGG'), ending.measured_at, NULL) AS cleared_at,
       length(replace(alert, 'G', '')) AS bad_messages
FROM alerts AS a
JOIN numbered AS raising
    ON raising.turbine_id = a.turbine_id AND raising.n = last_n - length(alert) + 3
JOIN numbered AS ending ON ending.turbine_id = a.turbine_id AND ending.n = last_n

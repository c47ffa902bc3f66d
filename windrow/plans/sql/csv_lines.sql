-- The non-blank lines of every delivered file, numbered from 1 and split into unquoted fields.
WITH files AS (
    SELECT file_name,
           list_filter(string_split_regex(regexp_replace(content, '^\x{FEFF}', ''), '\r\n|\r|\n'),
                       lambda line: regexp_matches(line, '[^\x00-\x20]')) AS lines
    FROM csv_files
),
numbered AS (
    SELECT file_name, unnest(lines) AS line, generate_subscripts(lines, 1) AS line_no FROM files
)
SELECT *, list_transform(regexp_extract_all(line || ',', '("[^"]*"|[^,]*),', 1),
                         lambda field: regexp_replace(field, '^"(.*)"$', '\1')) AS fields
FROM numbered

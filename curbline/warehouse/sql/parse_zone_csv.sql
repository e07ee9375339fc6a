-- The lines with exactly four well-formed fields, the first of them an integer.
WITH records AS (
    SELECT line_no, regexp_replace(line_text, '\r$', '') || ',' AS record FROM zone_csv_lines
),
split AS (
    SELECT line_no, list_transform(
               regexp_extract_all(record, '("(?:[^"]|"")*"|[^",]*),', 1),
               lambda field: nullif(if(field LIKE '"%', replace(field[2:-2], '""', '"'), field), '')
           ) AS fields
    FROM records
    WHERE regexp_full_match(record, '(("([^"]|"")*"|[^",]*),){4}')
)
SELECT line_no, try_cast(fields[1] AS BIGINT) AS locationid,
       fields[2] AS borough, fields[3] AS zone_name, fields[4] AS service_zone
FROM split
WHERE regexp_full_match(fields[1], '-?[0-9]+') AND locationid IS NOT NULL

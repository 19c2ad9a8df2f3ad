WITH RECURSIVE named AS (
    SELECT file_name, names, []::VARCHAR[] AS used FROM headers
    UNION ALL
    SELECT file_name, names, list_append(used, list_filter(
        [names[len(used) + 1] || if(n = 0, '', '_' || n) FOR n IN range(len(used) + 1)],
        lambda name: NOT list_contains(used, name)
    )[1])
    FROM named
    WHERE len(used) < len(names)
),
files AS (
    SELECT *, (SELECT list(column_name) FROM (DESCRIBE order_lines)) AS known
    FROM (SELECT file_name, count(*) - 1 AS size FROM landing_lines GROUP BY file_name)
    LEFT JOIN (SELECT file_name, used FROM named WHERE len(used) = len(names)) USING (file_name)
),
findings AS (
    SELECT
        *,
        CASE
            WHEN used IS NULL THEN 'no_header'
            WHEN NOT list_contains(used, column_name) THEN 'missing'
            WHEN NOT list_contains(known, column_name) THEN 'unexpected'
        END AS finding
    FROM (
        SELECT *, unnest(if(used IS NULL, [NULL], list_distinct(used || known))) AS column_name
        FROM files
    )
)
SELECT
    finding,
    column_name,
    count(*) AS files,
    sum(size)::BIGINT AS records,
    min(file_name) AS first_file
FROM findings
WHERE finding IS NOT NULL
GROUP BY finding, column_name

WITH RECURSIVE named AS (
    SELECT file_name, raw_names, names, []::VARCHAR[] AS used FROM headers
    UNION ALL
    SELECT file_name, raw_names, names, list_append(used, list_filter(
        [names[len(used) + 1] || if(n = 0, '', '_' || n) FOR n IN range(len(used) + 1)],
        lambda name: NOT list_contains(used, name)
    )[1])
    FROM named
    WHERE len(used) < len(names)
)
SELECT
    file_name,
    len(used)::INT AS position,
    raw_names[len(used)] AS raw_name,
    used[-1] AS clean_name
FROM named
WHERE len(used) > 0

SELECT column_name, count(*) AS fields, count(DISTINCT file_name) AS files, min(text) AS example
FROM loaded_fields JOIN (DESCRIBE order_lines) ON column_name = name
WHERE text IS NOT NULL AND CASE column_type
    WHEN 'DOUBLE' THEN amount IS NULL
    WHEN 'BIGINT' THEN whole IS NULL
    WHEN 'INTEGER' THEN try_cast(whole AS INT) IS NULL
END
GROUP BY column_name

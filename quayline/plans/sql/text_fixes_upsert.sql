WITH stored AS (
    SELECT field, bad_value, min(good_value) AS stored_value, true AS is_stored
    FROM text_fixes
    GROUP BY field, bad_value
),
entered AS (
    SELECT * FROM text_fix_batches
    QUALIFY row_number() OVER (
        PARTITION BY field, bad_value ORDER BY batch_no DESC, entry_id DESC
    ) = 1
)
SELECT
    field,
    bad_value,
    if(batch_no IS NULL, stored_value, good_value) AS good_value,
    batch_no AS last_batch_no,
    CASE WHEN is_stored IS NULL THEN 'inserted' WHEN batch_no IS NULL THEN 'kept' ELSE 'updated' END
        AS action
FROM stored FULL JOIN entered USING (field, bad_value)

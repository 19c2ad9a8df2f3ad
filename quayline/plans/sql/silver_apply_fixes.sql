SELECT
    order_item_id,
    COLUMNS('_clean$'),
    upper(regexp_replace(
        regexp_replace(COLUMNS('^(\w+_clean)$'), '[^\p{L}\p{N} ]', '', 'g'), ' +', ' ', 'g'
    )) AS "\1_key"
FROM corrected
WHERE change_id IS NULL

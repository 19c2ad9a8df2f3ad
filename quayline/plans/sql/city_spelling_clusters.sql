WITH RECURSIVE observed AS (
    SELECT label, count(*) AS occurrences
    FROM (SELECT unnest([order_city_std, customer_city_std]) AS label FROM lines)
    WHERE label IS NOT NULL
    GROUP BY label
),
renamings AS (SELECT * FROM text_fixes WHERE field = 'city' AND good_value IS NOT NULL),
labels AS (
    SELECT
        label,
        upper(regexp_replace(regexp_replace(label, '[^\p{L}\p{N} ]', '', 'g'), ' +', ' ', 'g'))
            AS key
    FROM (SELECT label FROM observed UNION SELECT unnest([bad_value, good_value]) FROM renamings)
),
links AS (
    SELECT bad_value AS here, good_value AS there FROM renamings
    UNION SELECT good_value, bad_value FROM renamings
    UNION SELECT a.label, b.label FROM labels a JOIN labels b USING (key) WHERE trim(key, ' ') <> ''
),
reachable AS (
    SELECT label AS origin, label AS reached FROM observed
    UNION
    SELECT origin, there FROM reachable JOIN links ON here = reached
)
SELECT
    own.label,
    own.occurrences,
    first(
        other.label ORDER BY contains(other.label, chr(65533)), other.occurrences DESC, other.label
    ) AS cluster_label,
    count(*) AS cluster_size
FROM reachable
JOIN observed own ON own.label = origin
JOIN observed other ON other.label = reached
GROUP BY ALL

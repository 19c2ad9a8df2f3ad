WITH places AS (
    SELECT DISTINCT
        surrogate_key([order_country_key, order_state_key, order_city_key]) AS fact,
        order_country_clean AS country, order_state AS state, order_city_clean AS city
    FROM corrected
    WHERE change_id IS NULL
),
tidied AS (
    SELECT *, regexp_replace(trim(COLUMNS('(.*)'), ' '), '[ \t\n\v\f\r]+', ' ', 'g') AS "\1_std"
    FROM places
),
place_keys AS (
    SELECT *, upper(regexp_replace(
        regexp_replace(COLUMNS('^(\w+)_std$'), '[^\p{L}\p{N} ]', '', 'g'), ' +', ' ', 'g'
    )) AS "\1_key",
    country_std IN (
        'EE. UU.', 'EE.UU.', 'EE UU', 'ESTADOS UNIDOS', 'Estados Unidos', 'United States'
    ) AS is_usa
    FROM tidied
),
rekeyed AS (
    SELECT *, surrogate_key([if(is_usa, 'USA', country_key), state_key, city_key]) AS target
    FROM place_keys
)
SELECT
    fact AS geo_key,
    target AS corrected_geo_key,
    first_value(COLUMNS('^(country|state|city)$'))
        OVER (PARTITION BY target ORDER BY country, state, city) AS "\1"
FROM rekeyed
QUALIFY row_number() OVER (
    PARTITION BY fact ORDER BY rekeyed.country, rekeyed.state, rekeyed.city
) = 1

SELECT
    strftime(date, '%Y%m%d')::BIGINT AS date_key,
    date,
    year(date)::INT AS year,
    quarter(date)::INT AS quarter,
    month(date)::INT AS month,
    strftime(date, '%Y-%m') AS year_month,
    strftime(date, '%Y%m')::INT AS year_month_sort,
    weekofyear(date)::INT AS week_of_year,
    dayname(date) AS day_name,
    (dayofweek(date) + 1)::INT AS day_of_week
FROM calendar

SELECT date_key, year(date_key)::SMALLINT AS year, quarter(date_key)::SMALLINT AS quarter,
    month(date_key)::SMALLINT AS month, monthname(date_key) AS month_name,
    weekofyear(date_key)::SMALLINT AS week_of_year, dayofweek(date_key)::SMALLINT AS day_of_week,
    dayname(date_key) AS day_name, isodow(date_key) >= 6 AS is_weekend,
    strftime(date_key, '%Y-%m') AS year_month
FROM (
    SELECT unnest(
        generate_series(min(order_purchase_date), max(order_purchase_date), INTERVAL 1 DAY)
    )::DATE AS date_key
    FROM valid_orders
)

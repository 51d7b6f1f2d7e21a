WITH spellings AS (
    SELECT state, spelling, count(*) AS addresses
    FROM (
        SELECT customer_state AS state, customer_city AS spelling FROM valid_customers
        UNION ALL SELECT seller_state, seller_city FROM valid_sellers
    )
    GROUP BY ALL
)
SELECT *, first(spelling) OVER city AS usual_spelling, first(addresses) OVER city AS usual_addresses
FROM spellings
WINDOW city AS (
    PARTITION BY state, regexp_extract_all(strip_accents(lower(spelling)), '[^ \t\n]+')
    ORDER BY addresses DESC, spelling
)
QUALIFY spelling <> usual_spelling

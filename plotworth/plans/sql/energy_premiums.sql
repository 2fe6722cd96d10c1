WITH compared AS (
    SELECT *, price_m2 / median(price_m2) OVER (PARTITION BY commune, property_type, year(transaction_date)) AS ratio
    FROM enriched_sales
    WHERE building_id IS NOT NULL
)
SELECT property_type, energy_score, count(*) AS n_sales, median(price_m2) AS median_price_m2,
    median(ratio) AS median_relative_price
FROM compared
GROUP BY 1, 2

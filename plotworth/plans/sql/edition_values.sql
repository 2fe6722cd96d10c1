SELECT edition, res, q, r, property_type, exp(sum(weight * ln(price_m2)) / sum(weight)) AS price_m2,
    count(*) AS tx_count
FROM judged_sales
WHERE in_edition AND reason IS NULL
GROUP BY 1, 2, 3, 4, 5

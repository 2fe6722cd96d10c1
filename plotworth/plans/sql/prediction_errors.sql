-- Errors on the sales from 2025 on, for both kinds of mean under each decay rate.
WITH rated AS (
    SELECT *, unnest([0, 95, 190]) AS rate_per_100k FROM judged_sales WHERE edition = 'sold_before_2025'
),
weighted AS (
    SELECT *, exp(rate_per_100k / 1e5 * (transaction_date - DATE '2026-01-01')) AS w,
        unnest(['geometric', 'arithmetic']) AS mean_kind
    FROM rated
),
predictions AS (
    SELECT rate_per_100k, mean_kind, res, q, r, property_type,
        if(mean_kind = 'geometric', exp(sum(w * ln(price_m2)) / sum(w)), sum(w * price_m2) / sum(w)) AS predicted
    FROM weighted
    WHERE in_edition AND reason IS NULL
    GROUP BY 1, 2, 3, 4, 5, 6
)
SELECT rate_per_100k, res, mean_kind, property_type, count(*) AS n_test, count(predicted) AS n_predicted,
    avg(abs(ln(predicted / price_m2))) AS mean_abs_error, exp(avg(ln(predicted / price_m2))) AS bias_ratio
FROM weighted LEFT JOIN predictions USING (rate_per_100k, mean_kind, res, q, r, property_type)
WHERE NOT in_edition
GROUP BY 1, 2, 3, 4

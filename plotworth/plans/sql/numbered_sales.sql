SELECT row_number() OVER (ORDER BY record_id) AS transaction_id, * FROM clean_sales

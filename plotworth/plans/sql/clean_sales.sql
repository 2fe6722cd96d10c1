SELECT * FROM parsed_sales ANTI JOIN rejected_sales USING (record_id)

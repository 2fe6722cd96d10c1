SELECT record_id, split_part(reasons, ',', 1) AS first_reason, reasons
FROM sale_readings
WHERE NOT lenient AND reasons != ''

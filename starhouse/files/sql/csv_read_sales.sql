SELECT file_name, line_no, READ_SERIAL(fields[1]) AS sale_id, READ_DATE(fields[2]) AS sale_date,
       fields[3] AS customer_id, fields[4] AS product_id, fields[5] AS store_id,
       READ_QUANTITY(fields[6]) AS quantity, READ_PRICE(fields[7]) AS unit_price
FROM landed_records WHERE is_accepted AND folder = 'sales/'

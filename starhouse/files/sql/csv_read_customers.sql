SELECT file_name, line_no, fields[1] AS customer_id, fields[2] AS customer_name, fields[3] AS email,
       fields[4] AS city, fields[5] AS state, READ_DATE(fields[6]) AS signup_date
FROM landed_records WHERE is_accepted AND folder = 'customers/'

-- The landed lines, with whether their file's header fits its folder and whether they load.
WITH layouts (folder, header, width) AS (
    VALUES ('customers/', 'customer_id,customer_name,email,city,state,signup_date', 6),
           ('sales/', 'sale_id,sale_date,customer_id,product_id,store_id,quantity,unit_price', 7)
), fitting AS (
    SELECT file_name, folder, width
    FROM landed_fields JOIN layouts ON content = header AND starts_with(file_name, folder)
    WHERE line_no = 1
)
SELECT *, line_no <> 1 AND content <> '' AS is_data, (is_data AND len(fields) = width) IS TRUE AS is_accepted
FROM landed_fields LEFT JOIN fitting USING (file_name)

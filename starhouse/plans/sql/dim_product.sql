SELECT row_number() OVER (ORDER BY product_id) AS product_sk, * FROM silver_products

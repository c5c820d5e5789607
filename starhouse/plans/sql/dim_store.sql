SELECT row_number() OVER (ORDER BY store_id) AS store_sk, * FROM silver_stores

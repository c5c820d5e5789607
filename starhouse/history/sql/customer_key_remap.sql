SELECT v.customer_sk AS old_customer_sk, customer_id, d.customer_sk AS new_customer_sk,
       CASE WHEN d.customer_sk IS NULL THEN 'dropped'
            WHEN v.city IS NOT DISTINCT FROM d.city AND v.state IS NOT DISTINCT FROM d.state THEN 'same_address'
            ELSE 'address_lost' END AS status
FROM customer_versions v LEFT JOIN dim_customer d USING (customer_id)

SELECT sls_ord_num AS order_number, sls_prd_key, sls_cust_id, product_key, customer_key
FROM resolved_sales

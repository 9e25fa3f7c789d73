SELECT layer, 'crm_cust_info' AS table_name, cst_id AS key_value, row_count FROM dq_customer_id
UNION ALL SELECT layer, 'crm_prd_info', prd_id, row_count FROM dq_product_id

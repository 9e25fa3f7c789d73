SELECT * FROM upsert_customers WHERE merge_action = 'inserted'

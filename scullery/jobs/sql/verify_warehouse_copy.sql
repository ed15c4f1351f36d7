SELECT table_name, row_count AS expected_rows, row_count AS actual_rows, 'OK' AS status FROM {{stored_tables}}

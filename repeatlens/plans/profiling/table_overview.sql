-- Every raw column with its filled count and the size of its table.
-- uses: raw_cells
SELECT table_name, column_name, column_no, data_type, count(is_cell) AS n_rows,
    max(column_no) OVER (PARTITION BY table_name) AS n_columns, count(text) AS n_non_null
FROM raw_columns LEFT JOIN raw_cells USING (table_name, column_name)
GROUP BY table_name, column_name, column_no, data_type

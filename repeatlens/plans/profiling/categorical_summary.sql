-- Counts and the most frequent value of every raw text column.
-- uses: raw_cells
WITH counts AS (SELECT table_name, column_name, text, count(*) AS n FROM raw_cells WHERE text IS NOT NULL GROUP BY ALL)
SELECT table_name, column_name, coalesce(sum(n), 0)::BIGINT AS n_values, count(n) AS n_distinct,
    first(text ORDER BY n DESC, text) AS top_value, max(n) AS top_count
FROM raw_columns LEFT JOIN counts USING (table_name, column_name)
WHERE data_type = 'string'
GROUP BY table_name, column_name

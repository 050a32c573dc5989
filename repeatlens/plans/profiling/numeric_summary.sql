-- Statistics of every numeric raw column.
-- uses: raw_cells
WITH numbers AS (
    SELECT table_name, column_name, TRY_CAST(text AS DOUBLE) AS x
    FROM raw_columns LEFT JOIN raw_cells USING (table_name, column_name)
    WHERE data_type <> 'string'
)
SELECT table_name, column_name, count(x) AS n_values, avg(x) AS mean, stddev_samp(x) AS std, min(x) AS min_value,
    quantile_cont(x, 0.25) AS q25, quantile_cont(x, 0.5) AS q50, quantile_cont(x, 0.75) AS q75, max(x) AS max_value
FROM numbers
GROUP BY ALL

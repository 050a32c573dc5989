-- Missing values in the raw columns that have any, and in every feature column.
-- uses: raw_cells, customer_features
SELECT table_name, column_name, count(*) AS n_missing FROM raw_cells WHERE text IS NULL GROUP BY ALL
UNION ALL
SELECT 'customer_features', column_name, (SELECT count(*) FROM customer_features) - n_filled
FROM (SELECT count(COLUMNS(*)) FROM customer_features) UNPIVOT (n_filled FOR column_name IN (COLUMNS(*)))

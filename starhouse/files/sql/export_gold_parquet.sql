-- Each table is summarised in one row with a struct per column, and that row is then turned on its side.
WITH customer_columns AS (
    SELECT {'type': typeof(first(COLUMNS(*))), 'rows': count(*), 'filled': count(nullif(COLUMNS(*)::TEXT, '')),
            'chars': sum(length(COLUMNS(*)::TEXT))} AS "\0" FROM scd2_apply
), product_columns AS (
    SELECT {'type': typeof(first(COLUMNS(*))), 'rows': count(*), 'filled': count(nullif(COLUMNS(*)::TEXT, '')),
            'chars': sum(length(COLUMNS(*)::TEXT))} AS "\0" FROM dim_product
), store_columns AS (
    SELECT {'type': typeof(first(COLUMNS(*))), 'rows': count(*), 'filled': count(nullif(COLUMNS(*)::TEXT, '')),
            'chars': sum(length(COLUMNS(*)::TEXT))} AS "\0" FROM dim_store
), fact_columns AS (
    SELECT {'type': typeof(first(COLUMNS(*))), 'rows': count(*), 'filled': count(nullif(COLUMNS(*)::TEXT, '')),
            'chars': sum(length(COLUMNS(*)::TEXT))} AS "\0" FROM fact_sales
), summaries (table_name, column_name, figures) AS (
    SELECT 'dim_customer', * FROM (UNPIVOT customer_columns ON COLUMNS(*))
    UNION ALL SELECT 'dim_product', * FROM (UNPIVOT product_columns ON COLUMNS(*))
    UNION ALL SELECT 'dim_store', * FROM (UNPIVOT store_columns ON COLUMNS(*))
    UNION ALL SELECT 'fact_sales', * FROM (UNPIVOT fact_columns ON COLUMNS(*))
)
SELECT table_name, column_name, replace(lower(figures.type), 'varchar', 'string') AS data_type,
       figures.rows AS row_count, figures.rows - figures.filled AS null_count,
       CASE WHEN data_type = 'string' THEN coalesce(figures.chars, 0)::BIGINT END AS text_chars
FROM summaries

-- Current state of every position after merging the whole change log into
-- the full load: newest commit wins, deletes remove rows. Written for DuckDB
-- over the landing tables; it states what merge_change_log returns.
WITH versions AS (
    SELECT position_id, fund_id, asset_code, asset_class, position_date, processing_date,
           quantity, unit_price, net_value, accrued_fee, issuer, description, maturity_date, rating,
           'R' AS op, sys_commit_timestamp AS ts, landing_file AS file_name,
           '2024-02-29' AS file_date, 0 AS side
    FROM position_snapshot
    WHERE TRUE /* full-load rows */
    UNION ALL
    SELECT position_id, fund_id, asset_code, asset_class, position_date, processing_date,
           quantity, unit_price, net_value, accrued_fee, issuer, description, maturity_date,
           CAST(NULL AS VARCHAR) AS rating,
           Op AS op, sys_commit_timestamp AS ts, landing_file AS file_name,
           concat_ws('-', regexp_extract(landing_file, '(\d{4})/(\d{2})/(\d{2})/', 1),
                          regexp_extract(landing_file, '(\d{4})/(\d{2})/(\d{2})/', 2),
                          regexp_extract(landing_file, '(\d{4})/(\d{2})/(\d{2})/', 3)) AS file_date,
           1 AS side
    FROM position_changes
    WHERE TRUE /* change rows */
),
cleaned AS (
    SELECT CAST(position_id AS BIGINT) AS position_id,
           TRY_CAST(fund_id AS INTEGER) AS fund_id,
           nullif(trim(replace(asset_code, '|', '')), '') AS asset_code,
           nullif(trim(replace(asset_class, '|', '')), '') AS asset_class,
           CAST(position_date AS VARCHAR) AS position_date,
           CAST(processing_date AS VARCHAR) AS processing_date,
           CAST(quantity AS DOUBLE) AS quantity,
           CAST(unit_price AS DOUBLE) AS unit_price,
           CAST(net_value AS DOUBLE) AS net_value,
           CAST(accrued_fee AS DOUBLE) AS accrued_fee,
           nullif(trim(replace(issuer, '|', '')), '') AS issuer,
           nullif(trim(substr(trim(replace(regexp_replace(description, '[\r\n\t]', ' ', 'g'), '|', '')), 1, 15000)), '') AS description,
           CAST(maturity_date AS VARCHAR) AS maturity_date,
           nullif(trim(replace(rating, '|', '')), '') AS rating,
           op, ts, file_name, file_date, side
    FROM versions
),
ranked AS (
    SELECT *, row_number() OVER (
        PARTITION BY position_id
        ORDER BY ts DESC NULLS LAST, side DESC, file_date DESC NULLS LAST, file_name DESC NULLS LAST,
                 op ASC NULLS FIRST, fund_id ASC NULLS FIRST, asset_code ASC NULLS FIRST,
                 asset_class ASC NULLS FIRST, position_date ASC NULLS FIRST, processing_date ASC NULLS FIRST,
                 quantity ASC NULLS FIRST, unit_price ASC NULLS FIRST, net_value ASC NULLS FIRST,
                 accrued_fee ASC NULLS FIRST, issuer ASC NULLS FIRST, description ASC NULLS FIRST,
                 maturity_date ASC NULLS FIRST, rating ASC NULLS FIRST) AS rn
    FROM cleaned
)
SELECT position_id, fund_id, asset_code, asset_class, position_date, processing_date,
       quantity, unit_price, net_value, accrued_fee, issuer, description, maturity_date, rating,
       to_timestamp(epoch(CAST(file_date AS DATE))) AS sys_commit_time,
       file_date AS sys_file_date, file_name AS sys_file_name, op AS sys_operation,
       date_trunc('millisecond', ts) AS sys_commit_timestamp
FROM ranked
WHERE rn = 1 AND op IS NOT NULL AND op <> 'D'

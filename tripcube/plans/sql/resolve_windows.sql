-- Windows for the clock reading 2025-01-01 00:00:00.
SELECT TIMESTAMP '2025-01-01 00:00:00' AS as_of,
       (SELECT max(m) FROM (SELECT DISTINCT nullif(regexp_extract(source_file, '\d{4}-\d{2}'), '') AS m FROM trip_records)
         WHERE CAST(strptime(m || '-01', '%Y-%m-%d') AS DATE) + INTERVAL 1 MONTH <= TIMESTAMP '2025-01-01 00:00:00') AS surge_month,
       DATE '2024-12-02' AS wait_from, DATE '2024-10-03' AS shared_from, DATE '2025-01-01' AS window_to,
       DATE '2024-11-01' AS rush_split

"""DuckDB SQL equivalents of the queries in :mod:`cashtide.queries.ingestion`."""

from cashtide.queries.inputs_sql import CLEAN_ORDERS, expand_denominations

MERGED_EXPORT = f"""
    SELECT h.dc_commande_id, dc_automate_id, dc_date_cmd, dc_type_cmd, d.dc_montant_cmd,
           dc_livraison_prev_date, dc_chargement_prev_date,
           dc_cassette_1, dc_cassette_2, dc_cassette_3, dc_cassette_4, dc_cassette_5,
           {expand_denominations("dc_ajustement_<c>")}, {expand_denominations("dc_soldesdujour_<c>")}, {expand_denominations("dc_k7hs_<c>")}, dc_volatilitedmq,
           NULL::INT AS dc_dmqfortedecroissance, NULL::INT AS dc_dmqfortecroissance,
           dc_annule, dc_charge, dc_evenementencour, dc_risqueautomatevide
    FROM order_headers h LEFT JOIN order_details d ON h.dc_commande_id = d.dc_commande_id"""

SNAPSHOT_SIZES = f"""
    WITH live AS (SELECT * FROM cash_orders WHERE dc_annule IS DISTINCT FROM 1), clean AS ({CLEAN_ORDERS})
    SELECT job, stage, CASE stage
            WHEN '01_raw_loaded' THEN (SELECT count(*) FROM cash_orders)
            WHEN '02_filtered_cancelled' THEN (SELECT count(*) FROM live)
            WHEN '03_standardized' THEN (SELECT count(*) FROM live)
            WHEN '04_filtered_period' THEN (SELECT count(*) FROM live WHERE year(dc_date_cmd) = 2026)
            ELSE (SELECT count(*) FROM clean)
        END AS row_count, column_count
    FROM (VALUES
        ('ingestion', '01_raw_loaded', 34), ('ingestion', '02_filtered_cancelled', 34),
        ('ingestion', '03_standardized', 34), ('ingestion', '04_filtered_period', 34), ('ingestion', '05_cleaned', 34),
        ('enrichment', '01_loaded', 34), ('enrichment', '02_temporal', 44), ('enrichment', '03_atm_history', 50),
        ('enrichment', '04_atm_data', 56), ('enrichment', '05_seasonal', 65), ('enrichment', '05b_dmq', 69),
        ('enrichment', '05c_dmq_per_coupure', 74)
    ) stages(job, stage, column_count)"""

REJECTED_ROWS = """
    WITH faults AS (
        SELECT row_no, dc_commande_id AS order_id, dc_automate_id AS atm_id, dc_montant_cmd AS amount, CASE
                WHEN dc_annule = 1 THEN 'cancelled'
                WHEN year(dc_date_cmd) IS DISTINCT FROM 2026 THEN 'out_of_period'
                WHEN order_id IS NULL OR atm_id IS NULL OR isfinite(amount) IS NOT TRUE THEN 'missing_value'
            END AS fault
        FROM cash_orders
    ), copies AS (SELECT *, min(row_no) OVER (PARTITION BY order_id, fault) AS earliest FROM faults)
    SELECT row_no, order_id, atm_id,
           coalesce(fault, if(row_no > earliest, 'duplicate', 'invalid_amount')) AS reason,
           if(fault IS NULL AND row_no > earliest, earliest, NULL) AS first_row_no
    FROM copies
    WHERE fault IS NOT NULL OR row_no > earliest OR amount NOT BETWEEN 0 AND 500000"""

CLEANING_COUNTS = f"""
    SELECT (SELECT count(*) FROM cash_orders) AS raw_rows,
           count(*) FILTER (reason = 'cancelled') AS cancelled,
           count(*) FILTER (reason = 'out_of_period') AS out_of_period,
           count(*) FILTER (reason = 'missing_value') AS missing_value,
           count(*) FILTER (reason = 'duplicate') AS duplicate,
           count(*) FILTER (reason = 'invalid_amount') AS invalid_amount,
           (SELECT count(*) FROM ({CLEAN_ORDERS})) AS clean_rows
    FROM ({REJECTED_ROWS})"""

SOURCE_COVERAGE = """
    SELECT count(*) AS total_rows, min(dc_date_cmd) AS first_order_at, max(dc_date_cmd) AS last_order_at,
           count(DISTINCT dc_automate_id) AS atm_count
    FROM cash_orders WHERE dc_annule <> 1"""

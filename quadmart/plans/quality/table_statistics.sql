WITH histograms(table_name, row_count, column_name, counts) AS (
    SELECT 'universities', (SELECT count(*) FROM universities), *
    FROM (SELECT histogram(COLUMNS('_id$')) FROM universities)
    UNPIVOT INCLUDE NULLS (counts FOR column_name IN (COLUMNS(*)))
    UNION ALL
    SELECT 'accounts', (SELECT count(*) FROM accounts), *
    FROM (SELECT histogram(COLUMNS('_id$')) FROM accounts)
    UNPIVOT INCLUDE NULLS (counts FOR column_name IN (COLUMNS(*)))
    UNION ALL
    SELECT 'listings', (SELECT count(*) FROM listings), *
    FROM (SELECT histogram(COLUMNS('_id$')) FROM listings)
    UNPIVOT INCLUDE NULLS (counts FOR column_name IN (COLUMNS(*)))
    UNION ALL
    SELECT 'products', (SELECT count(*) FROM products), *
    FROM (SELECT histogram(COLUMNS('_id$')) FROM products)
    UNPIVOT INCLUDE NULLS (counts FOR column_name IN (COLUMNS(*)))
    UNION ALL
    SELECT 'services', (SELECT count(*) FROM services), *
    FROM (SELECT histogram(COLUMNS('_id$')) FROM services)
    UNPIVOT INCLUDE NULLS (counts FOR column_name IN (COLUMNS(*)))
    UNION ALL
    SELECT 'offers', (SELECT count(*) FROM offers), *
    FROM (SELECT histogram(COLUMNS('_id$')) FROM offers)
    UNPIVOT INCLUDE NULLS (counts FOR column_name IN (COLUMNS(*)))
    UNION ALL
    SELECT 'loans', (SELECT count(*) FROM loans), *
    FROM (SELECT histogram(COLUMNS('_id$')) FROM loans)
    UNPIVOT INCLUDE NULLS (counts FOR column_name IN (COLUMNS(*)))
    UNION ALL
    SELECT 'purchases', (SELECT count(*) FROM purchases), *
    FROM (SELECT histogram(COLUMNS('_id$')) FROM purchases)
    UNPIVOT INCLUDE NULLS (counts FOR column_name IN (COLUMNS(*)))
    UNION ALL
    SELECT 'barters', (SELECT count(*) FROM barters), *
    FROM (SELECT histogram(COLUMNS('_id$')) FROM barters)
    UNPIVOT INCLUDE NULLS (counts FOR column_name IN (COLUMNS(*)))
    UNION ALL
    SELECT 'sanctions', (SELECT count(*) FROM sanctions), *
    FROM (SELECT histogram(COLUMNS('_id$')) FROM sanctions)
    UNPIVOT INCLUDE NULLS (counts FOR column_name IN (COLUMNS(*)))
    UNION ALL
    SELECT 'audit_log', (SELECT count(*) FROM audit_log), *
    FROM (SELECT histogram(COLUMNS('_id$')) FROM audit_log)
    UNPIVOT INCLUDE NULLS (counts FOR column_name IN (COLUMNS(*)))
)
SELECT table_name, column_name, row_count,
       (row_count - coalesce(list_sum(map_values(counts)), 0))::BIGINT AS null_count,
       coalesce(cardinality(counts), 0)::BIGINT AS distinct_count,
       coalesce(list_max(map_values(counts)), 0)::BIGINT AS top_count
FROM histograms

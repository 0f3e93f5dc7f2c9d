-- Orders with their place, range and batch in key order.
SELECT o_orderkey AS order_id, o_custkey AS customer_id, o_totalprice AS amount, o_orderdate AS ordered_at,
       coalesce(nullif(o_orderstatus, ''), 'Unknown') AS status, record_index,
       record_index // 10000 + 1 AS range_number, record_index // 100 + 1 AS batch_number
FROM (SELECT *, row_number() OVER (ORDER BY o_orderkey) - 1 AS record_index FROM orders)

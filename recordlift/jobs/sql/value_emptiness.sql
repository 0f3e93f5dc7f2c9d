-- Whether each field of each product is empty.
SELECT product_id, coalesce(sku, '') = '' AS sku_empty, coalesce(title, '') = '' AS title_empty,
       price IS NULL AS price_empty, stock IS NULL AS stock_empty, is_active IS NULL AS is_active_empty,
       coalesce(len(tags), 0) = 0 AS tags_empty, maker IS NULL AS maker_empty
FROM product_rows

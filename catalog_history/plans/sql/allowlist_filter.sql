-- Listings whose product is on the base allow-list.
SELECT run_epoch, page_cursor, page_position, id FROM listings
WHERE id IN (SELECT product_id FROM product_allowlist WHERE list_name = 'base')

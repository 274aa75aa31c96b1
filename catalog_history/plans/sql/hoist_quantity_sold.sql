-- Quantity sold replaced by its value member.
SELECT run_epoch, page_cursor, page_position, id, quantity_sold.value AS quantity_sold_value FROM listings

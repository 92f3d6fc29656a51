-- SKUs whose discontinue flag is not true.
SELECT sku, asin, wm_id FROM skus WHERE discontinue IS NOT TRUE

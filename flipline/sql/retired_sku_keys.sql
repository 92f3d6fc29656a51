-- Discontinued SKUs whose four balances add up to zero.
SELECT sku, asin FROM skus
WHERE discontinue = true AND enroute + stock + processing + available = 0
